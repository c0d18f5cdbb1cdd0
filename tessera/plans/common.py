"""Shared inputs of the jobs: typed table reads and the current-sales view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.snapshots import current_sales
from tessera.sources.readers import read_table


class WithCurrentSales(str):
    """A folder of tables whose current sales are at hand already.

    Jobs take it wherever they take a folder, and then start from ``current``
    instead of reducing the whole sales feed again::

        folder = WithCurrentSales("/data/dealers", latest_sales_snapshot(spark, "/tables/ventas_current"))
        sales.sales_by_dealer_year(spark, folder)

    ``current`` has one row per ``venta_id`` with the columns of ``ventas``, as
    ``maintain_sales_snapshot`` and ``current_sales_snapshot`` write them.
    Questions about the feed itself, such as corrections, still read the feed.
    """

    def __new__(cls, folder: str, current: DataFrame):
        made = super().__new__(cls, folder)
        made.current = current
        return made


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def sales(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Current sales: one row per ``venta_id`` (latest ``registrado``), dni normalised.

    With ``columns``, only those (plus ``venta_id`` and ``registrado``) are
    carried through the reduction: Spark cannot prune fields inside the
    ``max(struct(...))`` aggregate, so naming the needed columns here keeps
    the scan, the shuffle and the sort narrow.
    """
    known = isinstance(base, WithCurrentSales)
    ventas = base.current if known else read_table(spark, base, "ventas")
    if columns:
        keep = ["venta_id", "registrado"] + [c for c in columns if c not in ("venta_id", "registrado")]
        ventas = ventas.select(*[c for c in ventas.columns if c in keep])
    return ventas if known else current_sales(ventas)


# Current sales in SQL, as a WITH-clause entry named ``cur``.
CURRENT_SALES_SQL = """cur AS (
  SELECT venta_id, cifc, upper(trim(dni)) AS dni, codcoche, color, fecha, importe, registrado
  FROM ventas
  QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY registrado DESC) = 1
)"""
