"""Ordered text reports: one line per group, and master-detail listings.

Reports replace cursor loops.  Lines are built with native string functions,
numbered with the distributed ``number_rows`` and written with a range sort,
so no task or driver holds the whole report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import write_lines


def report_line(parts: list[Column], sep: str) -> Column:
    """Parts joined by ``sep``; a null part prints as '' and keeps its separator."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def write_report(lines: DataFrame, position: str, line: str, path: str) -> None:
    """Write the ``line`` column as text in ``position`` order."""
    write_lines(lines, [F.col(position)], line, path)


def detail_array(detail: DataFrame, key: str, fields: list[str], sort_desc: bool = True) -> DataFrame:
    """Per ``key``, the distinct detail structs sorted on their first field.

    ``collect_set`` runs as an object-hash aggregation with partial
    aggregation, so each task sends one set per key.
    """
    s = F.struct(*[F.col(f) for f in fields])
    return detail.groupBy(key).agg(F.sort_array(F.collect_set(s), asc=not sort_desc).alias("details"))


def write_master_detail(
    headers: DataFrame,
    detail: DataFrame,
    key: str,
    position: str,
    header_line: Column,
    detail_line: Column,
    detail_order: Column,
    path: str,
) -> None:
    """Write each header line followed by its detail lines (flat form).

    Header and detail lines are one union sorted by (header position, 0 for
    the header / 1 for details, ``detail_order`` ascending, a whole-number
    key), so a header with many details
    is spread by the range sort instead of held in one array.
    """
    h = headers.select(
        F.col(position).alias("_p"), F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_o"),
        header_line.alias("line"),
    )
    d = detail.join(headers.select(key, position), key).select(
        F.col(position).alias("_p"), F.lit(1).alias("_kind"), detail_order.cast("bigint").alias("_o"),
        detail_line.alias("line"),
    )
    write_lines(h.unionByName(d), [F.col("_p"), F.col("_kind"), F.col("_o")], "line", path)
