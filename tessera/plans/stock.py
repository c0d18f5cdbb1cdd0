"""Jobs over dealer stock (``distribucion``) and the dealer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import group_totals, groups_above_average
from tessera.operators.changes import update_matching
from tessera.operators.constraints import check_violations
from tessera.operators.division import best_covers
from tessera.operators.intervals import count_containing
from tessera.operators.ranking import number_rows
from tessera.operators.reports import report_line, write_report
from tessera.plans.common import CURRENT_SALES_SQL, sales, table
from tessera.session import fresh_dir
from tessera.sources.sinks import write_snapshot


def dealers_above_average_stock(spark: SparkSession, base: str) -> DataFrame:
    """Dealers holding more stock than the average dealer, with their names.

    A dealer's total is the sum of its non-null stock quantities (negative
    values count); a dealer with only nulls has no total and is left out of
    the mean as well.  Totals are compared with the mean exactly.  Plan: one
    partial-then-final aggregation of the stock, a one-row scalar subquery for
    the mean, and a join of the (small) result to the dealer names.
    """
    above = groups_above_average(table(spark, base, "distribucion"), ["cifc"], "cantidad", "total_stock")
    dealers = table(spark, base, "concesionarios").select("cifc", "nombrec")
    return above.join(dealers, "cifc").select("cifc", "nombrec", F.col("total_stock").cast("decimal(30,0)"))


DEALERS_ABOVE_AVERAGE_STOCK_SQL = """
WITH t AS (SELECT cifc, sum(cantidad) AS total_stock FROM distribucion GROUP BY cifc HAVING sum(cantidad) IS NOT NULL)
SELECT t.cifc, c.nombrec, CAST(t.total_stock AS DECIMAL(30,0)) AS total_stock
FROM t JOIN concesionarios c ON c.cifc = t.cifc
WHERE t.total_stock * (SELECT count(*) FROM t) > (SELECT sum(total_stock) FROM t)
"""


def stock_in_range(spark: SparkSession, base: str, low: int = 10, high: int = 18) -> DataFrame:
    """Stock rows whose quantity lies in ``[low, high]``; null never qualifies."""
    d = table(spark, base, "distribucion")
    return d.where(F.col("cantidad").between(low, high)).select("cifc", "codcoche", "cantidad")


STOCK_IN_RANGE_SQL = "SELECT cifc, codcoche, cantidad FROM distribucion WHERE cantidad BETWEEN 10 AND 18"


def negative_stock(spark: SparkSession, base: str) -> DataFrame:
    """Stock rows breaking the rule ``cantidad >= 0``; a null quantity passes."""
    d = table(spark, base, "distribucion")
    return check_violations(d, "cantidad >= 0").select("cifc", "codcoche", "cantidad")


NEGATIVE_STOCK_SQL = "SELECT cifc, codcoche, cantidad FROM distribucion WHERE NOT (cantidad >= 0)"


def restock_sold_pairs(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Next stock snapshot: +10 units on each (dealer, model) pair sold in ``year``.

    The sold pairs are reduced to distinct keys before the join, so a pair
    sold many times is updated once.  A null quantity stays null.  The new
    snapshot is written to a new folder and read back.
    """
    stock = table(spark, base, "distribucion")
    sold = sales(spark, base, "cifc", "codcoche", "fecha").where(F.year("fecha") == year)
    nxt = update_matching(stock, ["cifc", "codcoche"], sold, {"cantidad": F.col("cantidad") + 10})
    return write_snapshot(nxt.select("cifc", "codcoche", "cantidad"), "distribucion")


RESTOCK_SOLD_PAIRS_SQL = f"""
WITH {CURRENT_SALES_SQL},
sold AS (SELECT DISTINCT cifc, codcoche FROM cur WHERE year(fecha) = 2024)
SELECT d.cifc, d.codcoche,
       CAST(CASE WHEN s.cifc IS NOT NULL THEN d.cantidad + 10 ELSE d.cantidad END AS DECIMAL(20,0)) AS cantidad
FROM distribucion d LEFT JOIN sold s ON s.cifc = d.cifc AND s.codcoche = d.codcoche
"""


def dealer_stock_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One printable line per dealer with stock: ``cifc / nombrec / total``.

    ``total`` is the sum of non-null quantities (empty when all are null), a
    plain integer; a missing dealer name prints as empty.  Lines are in
    dealer-id order, numbered from 1, and written as one text output.
    Returns ``position, cifc, line``.
    """
    totals = group_totals(table(spark, base, "distribucion"), ["cifc"], "cantidad")
    dealers = table(spark, base, "concesionarios").select("cifc", "nombrec")
    named = totals.join(dealers, "cifc", "left")
    lines = named.select("cifc", report_line([F.col("cifc"), F.col("nombrec"), F.col("total")], " / ").alias("line"))
    numbered = number_rows(lines, [F.col("cifc").asc()])
    write_report(numbered, "position", "line", out or fresh_dir(spark, "dealer_stock_report"))
    return numbered.select("position", "cifc", "line")


DEALER_STOCK_REPORT_SQL = """
WITH t AS (SELECT cifc, sum(cantidad) AS total FROM distribucion GROUP BY cifc)
SELECT CAST(row_number() OVER (ORDER BY t.cifc) AS BIGINT) AS position, t.cifc,
       concat_ws(' / ', t.cifc, coalesce(c.nombrec, ''), coalesce(CAST(t.total AS VARCHAR), '')) AS line
FROM t LEFT JOIN concesionarios c ON c.cifc = t.cifc
"""


def stock_turnover(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Per dealer and model: current sales in ``year`` against the units in stock.

    A full outer join of the year's sales counts with the stock rows, both
    keyed by (dealer, model): stocked models with no sale show 0 sold, and
    models sold without a stock row show a null stock.  Sales with a null
    dealer or model are not counted.
    """
    sold = (
        sales(spark, base, "cifc", "codcoche", "fecha")
        .where((F.year("fecha") == year) & F.col("cifc").isNotNull() & F.col("codcoche").isNotNull())
        .groupBy("cifc", "codcoche").agg(F.count(F.lit(1)).alias("units_sold"))
    )
    stock = table(spark, base, "distribucion").select("cifc", "codcoche", "cantidad")
    both = sold.join(stock, ["cifc", "codcoche"], "full")
    return both.select("cifc", "codcoche", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"), "cantidad")


STOCK_TURNOVER_SQL = f"""
WITH {CURRENT_SALES_SQL},
s AS (SELECT cifc, codcoche, count(*) AS units_sold FROM cur
      WHERE year(fecha) = 2024 AND cifc IS NOT NULL AND codcoche IS NOT NULL GROUP BY cifc, codcoche)
SELECT coalesce(s.cifc, d.cifc) AS cifc, coalesce(s.codcoche, d.codcoche) AS codcoche,
       coalesce(s.units_sold, 0) AS units_sold, d.cantidad
FROM s FULL OUTER JOIN distribucion d ON d.cifc = s.cifc AND d.codcoche = s.codcoche
"""


def stock_range_buyers(spark: SparkSession, base: str) -> DataFrame:
    """For every dealer, the buyers who bought the most of the models it has in stock, and whether that is all of them."""
    stocked = table(spark, base, "distribucion").where("cantidad > 0")
    return best_covers(sales(spark, base, "dni", "codcoche"), "dni", stocked, "cifc", "codcoche").select(
        "cifc", "dni", F.col("wanted").alias("stocked"), F.col("held").alias("bought"), (F.col("held") == F.col("wanted")).alias("complete"))


STOCK_RANGE_BUYERS_SQL = f"""WITH {CURRENT_SALES_SQL},
r AS (SELECT DISTINCT cifc, codcoche FROM distribucion WHERE cantidad > 0 AND codcoche IS NOT NULL),
b AS (SELECT DISTINCT dni, codcoche FROM cur),
n AS (SELECT cifc, dni, count(*) AS bought FROM r JOIN b USING (codcoche) GROUP BY cifc, dni)
SELECT cifc, dni, stocked, bought, bought = stocked AS complete FROM n JOIN (SELECT cifc, count(*) AS stocked FROM r GROUP BY cifc) USING (cifc)
QUALIFY bought = max(bought) OVER (PARTITION BY cifc)
"""


def sale_band_matches(spark: SparkSession, base: str) -> DataFrame:
    """For every current sale with a date and a price, how many dealers' price bands of that year contain the price."""
    cur = sales(spark, base, "fecha", "importe").where("fecha IS NOT NULL AND importe IS NOT NULL")
    priced = cur.select("venta_id", F.year("fecha").cast("bigint").alias("anio"), "importe")
    return count_containing(priced, "importe", table(spark, base, "bandas_precio"), "precio_min", "precio_max", "anio", "dealers")


SALE_BAND_MATCHES_SQL = f"""WITH {CURRENT_SALES_SQL},
p AS (SELECT DISTINCT year(fecha) AS anio, importe FROM cur WHERE fecha IS NOT NULL AND importe IS NOT NULL),
n AS (SELECT p.anio, p.importe, count(b.cifc) AS dealers FROM p LEFT JOIN bandas_precio b
      ON b.anio = p.anio AND coalesce(p.importe >= precio_min, true) AND coalesce(p.importe <= precio_max, true) GROUP BY p.anio, p.importe)
SELECT venta_id, n.anio, n.importe, dealers FROM cur JOIN n ON n.anio = year(fecha) AND n.importe = cur.importe
"""


def dealer_price_bands(spark: SparkSession, base: str) -> DataFrame:
    """Current sales priced outside their dealer's band of the year; a missing bound sets no limit."""
    cur = sales(spark, base, "cifc", "fecha", "importe").withColumn("anio", F.year("fecha").cast("bigint"))
    return cur.join(table(spark, base, "bandas_precio"), ["cifc", "anio"]).where("importe < precio_min OR importe > precio_max").select(
        "venta_id", "cifc", "anio", "importe", "precio_min", "precio_max")


DEALER_PRICE_BANDS_SQL = f"""WITH {CURRENT_SALES_SQL}
SELECT venta_id, cur.cifc, anio, importe, precio_min, precio_max FROM cur JOIN bandas_precio b ON b.cifc = cur.cifc AND b.anio = year(fecha)
WHERE importe < precio_min OR importe > precio_max
"""
