"""Row admission, counter upkeep and exactly-one lookups as set-based jobs.

These replace per-row triggers and ``SELECT ... INTO`` lookups: the whole
batch is judged, counted or looked up with joins and aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named admission rule; the row passes only where ``passes`` is true."""

    reason: str
    passes: Column


@dataclass(frozen=True)
class Lookup:
    """Existence lookup: ``probe`` column of the rows against ``key`` of ``table``.

    After :func:`with_lookups`, ``flag`` is true where a match exists.
    """

    flag: str
    probe: Column
    table: DataFrame
    key: str


def with_lookups(rows: DataFrame, lookups: list[Lookup]) -> DataFrame:
    """Attach an existence flag per lookup (left join to the distinct keys)."""
    out = rows
    for lk in lookups:
        keys = lk.table.select(F.col(lk.key).alias(f"_{lk.flag}_key")).distinct().withColumn(lk.flag, F.lit(True))
        out = out.join(keys, lk.probe == F.col(f"_{lk.flag}_key"), "left").drop(f"_{lk.flag}_key")
        out = out.withColumn(lk.flag, F.coalesce(F.col(lk.flag), F.lit(False)))
    return out


def admit(rows: DataFrame, rules: list[Rule], error_code: int) -> DataFrame:
    """Judge every row: ``accepted``, and for rejects ``error_code`` and ``reason``.

    A rule whose test is unknown (a missing lookup or a null value) rejects.
    The reason is the first failing rule in list order.
    """
    failing = [F.when(~F.coalesce(r.passes, F.lit(False)), F.lit(r.reason)) for r in rules]
    reason = F.coalesce(*failing) if failing else F.lit(None).cast("string")
    judged = rows.withColumn("reason", reason)
    return judged.withColumn("accepted", F.col("reason").isNull()).withColumn(
        "error_code", F.when(F.col("reason").isNotNull(), F.lit(error_code)).cast("int")
    )


def count_deltas(transitions: DataFrame, old: str, new: str, key: str) -> DataFrame:
    """Net change per parent key from child moves.

    Each transition ``(old, new)`` is -1 for ``old`` and +1 for ``new``
    (a null side is no parent: an insert has no old, a delete no new).
    The deltas commute, so the order of the changes does not matter.
    """
    minus = transitions.select(F.col(old).alias(key), F.lit(-1).alias("_d"))
    plus = transitions.select(F.col(new).alias(key), F.lit(1).alias("_d"))
    return (
        minus.unionByName(plus).where(F.col(key).isNotNull())
        .groupBy(key).agg(F.sum("_d").cast("bigint").alias("_delta"))
    )


def apply_count_deltas(parents: DataFrame, counts: DataFrame, deltas: DataFrame | None, key: str, counter: str) -> DataFrame:
    """Every parent row with ``counter`` = starting count + net delta (0 if none).

    Counts or deltas for keys that name no parent are dropped.
    """
    base = counts.select(key, F.col(counter).alias("_base"))
    out = parents.join(base, key, "left")
    value = F.coalesce(F.col("_base"), F.lit(0))
    if deltas is not None:
        out = out.join(deltas, key, "left")
        value = value + F.coalesce(F.col("_delta"), F.lit(0))
    return out.select(*parents.columns, value.cast("bigint").alias(counter))


def count_children(children: DataFrame, key: str, counter: str) -> DataFrame:
    """Recount of children per non-null parent key."""
    return children.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(counter))


def lookup_one(keys: DataFrame, key: str, candidates: DataFrame, cand_key: str, value: str) -> DataFrame:
    """For every row of ``keys``, the single matching candidate's ``value``.

    ``status`` is ``ok`` (exactly one match; ``value`` set), ``none`` or
    ``many`` (``value`` null).  Candidates are aggregated per key first, so a
    key with many matches costs one row after partial aggregation.
    """
    agg = candidates.groupBy(F.col(cand_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(value).alias("_v")
    )
    joined = keys.join(agg, F.col(key) == F.col("_k"), "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    status = F.when(n == 1, "ok").when(n == 0, "none").otherwise("many")
    return joined.select(*keys.columns, status.alias("status"), F.when(n == 1, F.col("_v")).alias(value))
