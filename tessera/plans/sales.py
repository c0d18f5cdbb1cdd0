"""Jobs over the current sales (the merged sales feed) and their dimensions.

All of them start from :func:`tessera.plans.common.sales`: one row per sale,
its latest delivered version, buyer id trimmed and upper-cased.  Parameters
that a question leaves open (a seed buyer, a dealer, a city) default to a
value derived from the data by a scalar subquery, so the job runs on any
copy of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_day_month_year
from tessera.functions.numbers import exact_above_mean, with_fraction_key
from tessera.functions.text import city_key
from tessera.operators.aggregates import rows_at_extreme
from tessera.operators.changes import judge_insert
from tessera.operators.quantifiers import having_all, having_none, having_only, peers_of
from tessera.operators.ranking import SortKey, number_rows, offset_fetch, page_with_ties, rank_at_most, skip_take_with_ties, top_k
from tessera.operators.reports import detail_array, report_line, write_master_detail
from tessera.operators.rules import lookup_one
from tessera.plans.common import CURRENT_SALES_SQL, sales, table
from tessera.session import fresh_dir
from tessera.sources.sinks import write_snapshot

W = f"WITH {CURRENT_SALES_SQL}"


def _purchases(cur: DataFrame) -> DataFrame:
    """Number of current sales per buyer."""
    return cur.groupBy("dni").agg(F.count(F.lit(1)).alias("num_sales"))


def current_sales_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Merge the raw sales feed into one current row per sale and publish it.

    Repeated deliveries collapse and later corrections replace earlier
    versions; the merge is idempotent.  Written to a new folder and returned
    as the read of the written snapshot.
    """
    return write_snapshot(sales(spark, base), "ventas_current")


CURRENT_SALES_SNAPSHOT_SQL = f"{W} SELECT * FROM cur"


def sales_with_buyer(spark: SparkSession, base: str) -> DataFrame:
    """Each current sale with its buyer's name; sales of unknown buyers drop out."""
    buyers = table(spark, base, "clientes").select("dni", "nombre", "apellido")
    return sales(spark, base, "dni").join(buyers, "dni").select("venta_id", "dni", "nombre", "apellido")


SALES_WITH_BUYER_SQL = f"{W} SELECT venta_id, cur.dni, nombre, apellido FROM cur JOIN clientes c ON c.dni = cur.dni"


def sale_details(spark: SparkSession, base: str) -> DataFrame:
    """Full detail of each sale: dealer, buyer, model, make and the dealer's stock of it.

    Five inner equi-joins; the sale fact is joined to its stock row first (a
    composite key), then to the smaller dimensions.  Spark's adaptive planner
    picks broadcast or shuffle per join from measured sizes.
    """
    cur = sales(spark, base, "cifc", "dni", "codcoche").select("venta_id", "cifc", "dni", "codcoche")
    stock = table(spark, base, "distribucion").select("cifc", "codcoche", "cantidad")
    dealers = table(spark, base, "concesionarios").select("cifc", "nombrec")
    buyers = table(spark, base, "clientes").select("dni", "apellido")
    cars = table(spark, base, "coches").select("codcoche", "nombrech", "cifm")
    makes = table(spark, base, "marcas").select("cifm", "nombrem")
    out = (
        cur.join(stock, ["cifc", "codcoche"])
        .join(cars, "codcoche")
        .join(makes, "cifm")
        .join(dealers, "cifc")
        .join(buyers, "dni")
    )
    return out.select("venta_id", "nombrec", "apellido", "nombrech", "nombrem", "cantidad")


SALE_DETAILS_SQL = f"""{W}
SELECT venta_id, d.nombrec, b.apellido, c.nombrech, m.nombrem, s.cantidad
FROM cur JOIN concesionarios d ON d.cifc = cur.cifc
JOIN clientes b ON b.dni = cur.dni
JOIN coches c ON c.codcoche = cur.codcoche
JOIN marcas m ON m.cifm = c.cifm
JOIN distribucion s ON s.cifc = cur.cifc AND s.codcoche = cur.codcoche
"""


def sales_with_stock_row(spark: SparkSession, base: str) -> DataFrame:
    """Each current sale matched to the stock row of its dealer and model."""
    stock = table(spark, base, "distribucion").select("cifc", "codcoche", "cantidad")
    return sales(spark, base, "cifc", "codcoche").join(stock, ["cifc", "codcoche"]).select("venta_id", "cifc", "codcoche", "cantidad")


SALES_WITH_STOCK_ROW_SQL = f"""{W}
SELECT venta_id, cur.cifc, cur.codcoche, s.cantidad FROM cur
JOIN distribucion s ON s.cifc = cur.cifc AND s.codcoche = cur.codcoche
"""


def same_city_sales(spark: SparkSession, base: str) -> DataFrame:
    """Current sales whose dealer and buyer are in the same city.

    Cities compare trimmed and lower-cased (accents count).  The city
    equality is part of the second join's key, so Spark joins on
    ``(dni, city)`` rather than filtering afterwards.
    """
    cur = sales(spark, base, "cifc", "dni").select("venta_id", "cifc", "dni")
    dealers = table(spark, base, "concesionarios").select("cifc", city_key("ciudadc").alias("city"))
    buyers = table(spark, base, "clientes").select(F.col("dni").alias("_dni"), city_key("ciudad").alias("_city"))
    with_dealer = cur.join(dealers.where(F.col("city").isNotNull()), "cifc")
    both = with_dealer.join(buyers, (F.col("dni") == F.col("_dni")) & (F.col("city") == F.col("_city")))
    return both.select("venta_id", "cifc", "dni", "city")


SAME_CITY_SALES_SQL = f"""{W}
SELECT venta_id, cur.cifc, cur.dni, lower(trim(d.ciudadc)) AS city FROM cur
JOIN concesionarios d ON d.cifc = cur.cifc
JOIN clientes b ON b.dni = cur.dni
WHERE lower(trim(d.ciudadc)) = lower(trim(b.ciudad))
"""


def models_sold_in_city(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """Car models sold by some dealer of ``city`` (each model once).

    ``city`` defaults to the first dealer city in binary order (after
    trimming and lower-casing).  Two semi-joins: sales of the city's
    dealers, then models of those sales; neither multiplies rows.
    """
    dealers = table(spark, base, "concesionarios")
    target = F.lit(city).cast("string") if city is not None else dealers.agg(F.min(city_key("ciudadc"))).scalar()
    local = dealers.where(city_key("ciudadc") == city_key(target)).select("cifc")
    sold = sales(spark, base, "cifc", "codcoche").join(local, "cifc", "left_semi").select("codcoche").distinct()
    cars = table(spark, base, "coches")
    return cars.join(sold, "codcoche", "left_semi").select("codcoche", "nombrech", "modelo")


MODELS_SOLD_IN_CITY_SQL = f"""{W},
c AS (SELECT min(lower(trim(ciudadc))) AS city FROM concesionarios)
SELECT codcoche, nombrech, modelo FROM coches WHERE codcoche IN (
  SELECT cur.codcoche FROM cur JOIN concesionarios d ON d.cifc = cur.cifc
  WHERE lower(trim(d.ciudadc)) = (SELECT city FROM c))
"""


def buyers_with_sale_above(spark: SparkSession, base: str, price: int = 40000) -> DataFrame:
    """Buyers with at least one current sale priced strictly above ``price``."""
    dear = sales(spark, base, "dni", "importe").where(F.col("importe") > price).select("dni").distinct()
    return table(spark, base, "clientes").join(dear, "dni", "left_semi").select("dni", "nombre", "apellido")


BUYERS_WITH_SALE_ABOVE_SQL = f"""{W}
SELECT dni, nombre, apellido FROM clientes b
WHERE EXISTS (SELECT 1 FROM cur WHERE cur.dni = b.dni AND cur.importe > 40000)
"""


def dealers_without_sales(spark: SparkSession, base: str) -> DataFrame:
    """Dealers with no current sale at all (``NOT EXISTS`` as an anti-join)."""
    sold = sales(spark, base, "cifc").select("cifc").distinct()
    return table(spark, base, "concesionarios").join(sold, "cifc", "left_anti").select("cifc", "nombrec")


DEALERS_WITHOUT_SALES_SQL = f"""{W}
SELECT cifc, nombrec FROM concesionarios d WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.cifc = d.cifc)
"""


def buyers_of_both_colours(spark: SparkSession, base: str, first: str = "rojo", second: str = "blanco") -> DataFrame:
    """Buyers with a current sale in ``first`` and one in ``second`` (possibly different sales).

    Colours compare trimmed and lower-cased; one grouped aggregation of two
    flags replaces two ``IN`` subqueries.
    """
    cur = sales(spark, base, "dni", "color")
    colour = city_key("color")
    return having_all(cur, "dni", [colour == first, colour == second])


BUYERS_OF_BOTH_COLOURS_SQL = f"""{W}
SELECT dni FROM cur WHERE lower(trim(color)) = 'rojo'
INTERSECT
SELECT dni FROM cur WHERE lower(trim(color)) = 'blanco'
"""


def buyers_only_at_dealer(spark: SparkSession, base: str, dealer: str | None = None) -> DataFrame:
    """Buyers all of whose current purchases were made at ``dealer``.

    ``dealer`` defaults to the dealer with the most current sales (lowest id
    among ties).
    """
    cur = sales(spark, base, "dni", "cifc")
    if dealer is None:
        target = cur.groupBy("cifc").agg(F.count(F.lit(1)).alias("n")).agg(
            F.min(F.struct((-F.col("n")).alias("k"), F.col("cifc").alias("cifc")))["cifc"]).scalar()
    else:
        target = F.lit(dealer)
    return having_only(cur, "dni", F.col("cifc") == target)


BUYERS_ONLY_AT_DEALER_SQL = f"""{W},
top AS (SELECT cifc FROM cur GROUP BY cifc ORDER BY count(*) DESC, cifc LIMIT 1)
SELECT DISTINCT dni FROM cur
EXCEPT
SELECT dni FROM cur WHERE cifc <> (SELECT cifc FROM top)
"""


def buyers_never_in_colour(spark: SparkSession, base: str, colour: str = "rojo") -> DataFrame:
    """Every buyer of the buyer table with no current sale in ``colour``."""
    cur = sales(spark, base, "dni", "color")
    buyers = table(spark, base, "clientes").select("dni", "nombre", "apellido")
    return having_none(buyers, cur, "dni", city_key("color") == colour)


BUYERS_NEVER_IN_COLOUR_SQL = f"""{W}
SELECT dni, nombre, apellido FROM clientes
WHERE dni NOT IN (SELECT dni FROM cur WHERE lower(trim(color)) = 'rojo' AND dni IS NOT NULL)
"""


def peers_of_buyer(spark: SparkSession, base: str, seed: str | None = None, include_seed: bool = False) -> DataFrame:
    """Buyers who bought at least one model that ``seed`` bought.

    ``seed`` defaults to the lowest buyer id among current sales.
    """
    cur = sales(spark, base, "dni", "codcoche")
    target = F.lit(seed) if seed is not None else cur.agg(F.min("dni")).scalar()
    return peers_of(cur, "dni", "codcoche", target, include_seed)


PEERS_OF_BUYER_SQL = f"""{W},
s AS (SELECT min(dni) AS dni FROM cur)
SELECT DISTINCT dni FROM cur
WHERE codcoche IN (SELECT codcoche FROM cur WHERE dni = (SELECT dni FROM s) AND codcoche IS NOT NULL)
  AND dni <> (SELECT dni FROM s)
"""


def sales_by_dealer_year(spark: SparkSession, base: str) -> DataFrame:
    """Number and value of current sales per dealer and sale year (null year kept)."""
    cur = sales(spark, base, "cifc", "fecha", "importe")
    return cur.groupBy("cifc", F.year("fecha").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("num_sales"), F.sum("importe").cast("decimal(22,2)").alias("total_importe")
    )


SALES_BY_DEALER_YEAR_SQL = f"""{W}
SELECT cifc, CAST(year(fecha) AS INTEGER) AS sale_year, count(*) AS num_sales,
       CAST(sum(importe) AS DECIMAL(22,2)) AS total_importe
FROM cur GROUP BY cifc, year(fecha)
"""


def buyers_by_purchase_count(spark: SparkSession, base: str, low: int = 10, high: int = 18) -> DataFrame:
    """Buyers whose number of current purchases lies in ``[low, high]``."""
    return _purchases(sales(spark, base, "dni")).where(F.col("num_sales").between(low, high))


BUYERS_BY_PURCHASE_COUNT_SQL = f"{W} SELECT dni, count(*) AS num_sales FROM cur GROUP BY dni HAVING count(*) BETWEEN 10 AND 18"


def dealers_with_outlier_sale(spark: SparkSession, base: str, factor: int = 2) -> DataFrame:
    """Dealers whose dearest sale is at least ``factor`` times their mean price.

    Exact: ``max * count >= factor * sum`` over the non-null prices.
    """
    cur = sales(spark, base, "cifc", "importe")
    per = cur.groupBy("cifc").agg(
        F.max("importe").alias("max_importe"), F.sum("importe").alias("_s"), F.count("importe").alias("_n")
    )
    hit = F.col("max_importe") * F.col("_n").cast("decimal(20,0)") >= F.col("_s") * F.lit(factor).cast("decimal(10,0)")
    return per.where((F.col("_n") > 0) & hit).select(
        "cifc", "max_importe", (F.col("_s").cast("double") / F.col("_n")).alias("mean_importe")
    )


DEALERS_WITH_OUTLIER_SALE_SQL = f"""{W}
SELECT cifc, max(importe) AS max_importe, CAST(sum(importe) AS DOUBLE) / count(importe) AS mean_importe
FROM cur GROUP BY cifc HAVING count(importe) > 0 AND max(importe) * count(importe) >= 2 * sum(importe)
"""


def dealer_mean_price_range(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest of the dealers' mean sale prices (one row).

    The nested ``MIN(AVG(x))`` of SQL as two aggregation steps.
    """
    cur = sales(spark, base, "cifc", "importe")
    means = cur.groupBy("cifc").agg((F.sum("importe").cast("double") / F.count("importe")).alias("m"))
    means = means.where(F.col("m").isNotNull())
    return means.agg(F.min("m").alias("lowest_mean"), F.max("m").alias("highest_mean"))


DEALER_MEAN_PRICE_RANGE_SQL = f"""{W},
m AS (SELECT cifc, CAST(sum(importe) AS DOUBLE) / count(importe) AS m FROM cur GROUP BY cifc HAVING count(importe) > 0)
SELECT min(m) AS lowest_mean, max(m) AS highest_mean FROM m
"""


def sales_above_mean_price(spark: SparkSession, base: str) -> DataFrame:
    """Current sales priced strictly above the mean price of all current sales.

    The mean is a one-row scalar subquery (count and sum of the non-null
    prices); the test ``importe * count > sum`` is exact.
    """
    cur = sales(spark, base, "importe")
    stats = cur.agg(F.struct(F.count("importe").alias("n"), F.sum("importe").alias("s"))).scalar()
    return cur.where(exact_above_mean(F.col("importe"), stats["n"], stats["s"])).select("venta_id", "importe")


SALES_ABOVE_MEAN_PRICE_SQL = f"""{W}
SELECT venta_id, importe FROM cur
WHERE importe * (SELECT count(importe) FROM cur) > (SELECT sum(importe) FROM cur)
"""


def cheapest_sales(spark: SparkSession, base: str) -> DataFrame:
    """Every current sale at the minimum price, all ties."""
    return rows_at_extreme(sales(spark, base, "importe"), "importe", "min").select("venta_id", "importe")


CHEAPEST_SALES_SQL = f"{W} SELECT venta_id, importe FROM cur WHERE importe = (SELECT min(importe) FROM cur)"


def dearest_sales(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive current sales (price descending, then id), numbered."""
    cur = sales(spark, base, "importe").where(F.col("importe").isNotNull())
    return top_k(cur, [F.col("importe").desc(), F.col("venta_id").asc()], k).select("position", "venta_id", "importe")


DEAREST_SALES_SQL = f"""{W}
SELECT CAST(row_number() OVER (ORDER BY importe DESC, venta_id) AS BIGINT) AS position, venta_id, importe
FROM cur WHERE importe IS NOT NULL ORDER BY importe DESC, venta_id LIMIT 10
"""


def latest_sales_page(spark: SparkSession, base: str, skip: int = 10, k: int = 10) -> DataFrame:
    """Rows ``skip+1 .. skip+k`` of the current sales, newest first (null dates last)."""
    order = [F.col("fecha").desc_nulls_last(), F.col("venta_id").asc()]
    return offset_fetch(sales(spark, base, "fecha"), order, skip, k).select("position", "venta_id", "fecha")


LATEST_SALES_PAGE_SQL = f"""{W}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY fecha DESC NULLS LAST, venta_id) AS BIGINT) AS position, venta_id, fecha FROM cur
) WHERE position BETWEEN 11 AND 20
"""


BY_COLOUR_AND_DAY = (SortKey("color"), SortKey("day", descending=True))


def sales_page(spark: SparkSession, base: str, skip: int = 1, take: int = 2, keys: tuple[SortKey, ...] = BY_COLOUR_AND_DAY) -> DataFrame:
    """A page of the current sales by colour and day, with every sale tied with the last one taken.

    ``keys`` may name any columns of the result and say how each is sorted.
    Among tied sales the lowest ids are skipped first.
    """
    cur = sales(spark, base, "color", "fecha").select("venta_id", city_key("color").alias("color"), F.to_date("fecha").alias("day"))
    return page_with_ties(cur, list(keys), "venta_id", skip, take)


SALES_PAGE_SQL = f"""{W},
s AS (SELECT venta_id, lower(trim(color)) AS color, CAST(fecha AS DATE) AS day FROM cur),
r AS (SELECT *, rank() OVER (ORDER BY color NULLS LAST, day DESC NULLS LAST) AS rk,
             row_number() OVER (ORDER BY color NULLS LAST, day DESC NULLS LAST, venta_id) AS rn FROM s)
SELECT venta_id, color, day FROM r WHERE rn > 1 AND rk <= 3
"""


def buyers_ranked_skip_take(spark: SparkSession, base: str, skip: int = 1, take: int = 3) -> DataFrame:
    """Buyers by purchases: skip ``skip``, take ``take``, plus ties with the last taken."""
    return skip_take_with_ties(_purchases(sales(spark, base, "dni")), "num_sales", "dni", skip, take)


BUYERS_RANKED_SKIP_TAKE_SQL = f"""{W},
n AS (SELECT dni, count(*) AS num_sales FROM cur GROUP BY dni),
r AS (SELECT dni, num_sales, rank() OVER (ORDER BY num_sales DESC) AS rk,
             row_number() OVER (ORDER BY num_sales DESC, dni) AS rn FROM n)
SELECT dni, num_sales FROM r WHERE rn > 1 AND rk <= 4
"""


def busiest_buyers_named(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """Names and purchase counts of the ``k`` busiest buyers, sorted and numbered.

    The top ``k`` is taken first (a bounded top-k), then joined to the buyer
    names; a taken buyer missing from the buyer table drops out.
    """
    top = top_k(_purchases(sales(spark, base, "dni")), [F.col("num_sales").desc(), F.col("dni").asc()], k, position=None)
    named = top.join(table(spark, base, "clientes").select("dni", "nombre", "apellido"), "dni")
    ranked = top_k(named, [F.col("num_sales").desc(), F.col("dni").asc()], k)
    return ranked.select("position", "dni", "nombre", "apellido", "num_sales")


BUSIEST_BUYERS_NAMED_SQL = f"""{W},
t AS (SELECT dni, count(*) AS num_sales FROM cur GROUP BY dni ORDER BY num_sales DESC, dni LIMIT 2)
SELECT CAST(row_number() OVER (ORDER BY t.num_sales DESC, t.dni) AS BIGINT) AS position,
       t.dni, c.nombre, c.apellido, t.num_sales
FROM t JOIN clientes c ON c.dni = t.dni
"""


def _years(cur: DataFrame, first: int, second: int) -> DataFrame:
    y = F.year("fecha")
    return cur.groupBy("dni").agg(
        F.bool_or(F.coalesce(y == first, F.lit(False))).alias("_a"),
        F.bool_or(F.coalesce(y == second, F.lit(False))).alias("_b"),
    )


def buyers_in_both_years(spark: SparkSession, base: str, first: int = 2023, second: int = 2024) -> DataFrame:
    """Buyers with current sales in both years (``INTERSECT`` as one aggregation)."""
    return _years(sales(spark, base, "dni", "fecha"), first, second).where("_a AND _b").select("dni")


BUYERS_IN_BOTH_YEARS_SQL = f"""{W}
SELECT dni FROM cur WHERE year(fecha) = 2023 INTERSECT SELECT dni FROM cur WHERE year(fecha) = 2024
"""


def buyers_lost_next_year(spark: SparkSession, base: str, first: int = 2023, second: int = 2024) -> DataFrame:
    """Buyers with current sales in ``first`` and none in ``second`` (``EXCEPT``)."""
    return _years(sales(spark, base, "dni", "fecha"), first, second).where("_a AND NOT _b").select("dni")


BUYERS_LOST_NEXT_YEAR_SQL = f"""{W}
SELECT dni FROM cur WHERE year(fecha) = 2023 EXCEPT SELECT dni FROM cur WHERE year(fecha) = 2024
"""


def sales_in_window(spark: SparkSession, base: str, start: str = "2024-01-01 00:00:00", end: str = "2024-03-31 23:59:59") -> DataFrame:
    """Current sales that happened between two timestamps (no zone), inclusive."""
    lo = F.to_timestamp_ntz(F.lit(start))
    hi = F.to_timestamp_ntz(F.lit(end))
    return sales(spark, base, "fecha").where(F.col("fecha").between(lo, hi)).select("venta_id", "fecha")


SALES_IN_WINDOW_SQL = f"""{W}
SELECT venta_id, fecha FROM cur WHERE fecha BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'
"""


def busiest_buyers_sales(spark: SparkSession, base: str, k: int = 2, view: str = "busiest_buyers") -> DataFrame:
    """Sales of the buyers ranked at most ``k`` by purchases, through a named view.

    The ranked buyers are registered as a temporary view and joined back to
    the current sales from the view, as a reusable named query would be.
    """
    cur = sales(spark, base, "dni", "cifc", "codcoche")
    rank_at_most(_purchases(cur), "num_sales", k, rank=None).select("dni").createOrReplaceTempView(view)
    return cur.join(spark.table(view), "dni").select("venta_id", "dni", "cifc", "codcoche")


BUSIEST_BUYERS_SALES_SQL = f"""{W},
n AS (SELECT dni, count(*) AS num_sales FROM cur GROUP BY dni),
v AS (SELECT dni FROM (SELECT dni, rank() OVER (ORDER BY num_sales DESC) AS rk FROM n) WHERE rk <= 2)
SELECT venta_id, cur.dni, cifc, codcoche FROM cur JOIN v ON v.dni = cur.dni
"""


def dealer_sales_counts(spark: SparkSession, base: str) -> DataFrame:
    """A per-dealer sales count used as a table and joined to the dealer names."""
    counts = sales(spark, base, "cifc").groupBy("cifc").agg(F.count(F.lit(1)).alias("num_sales")).alias("a")
    return counts.join(table(spark, base, "concesionarios"), "cifc").select("cifc", "nombrec", "num_sales")


DEALER_SALES_COUNTS_SQL = f"""{W}
SELECT a.cifc, d.nombrec, a.num_sales FROM (SELECT cifc, count(*) AS num_sales FROM cur GROUP BY cifc) a
JOIN concesionarios d ON d.cifc = a.cifc
"""


def parse_sale_dates(dated: DataFrame, since: str = "2020-01-01") -> DataFrame:
    """Parse ``date_text`` (day/month/year) and keep sales on or after ``since``.

    ``dated`` holds ``venta_id`` and ``date_text``; the mask is Spark's
    ``dd/MM/yyyy`` (``MM`` is the month, ``mm`` would be minutes).
    """
    parsed = dated.select("venta_id", "date_text", parse_day_month_year(F.col("date_text")).alias("sale_date"))
    return parsed.where(F.col("sale_date") >= F.lit(since).cast("date"))


def append_new_sales(target: DataFrame, batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Append ``batch`` to the ``target`` snapshot, rejecting rows whose sale id exists.

    Writes the batch, with the reason for each rejected row, and the next
    snapshot, each to a new folder, and returns the read of the new snapshot.
    """
    cols = ["venta_id", "cifc", "dni", "codcoche", "fecha", "importe"]
    judged = write_snapshot(judge_insert(target.select(*cols), batch.select(*cols), ["venta_id"]), "ventas_insert_judged")
    return write_snapshot(target.select(*cols).unionByName(judged.where("reject_reason IS NULL").select(*cols)), "ventas_after_insert")


def buyers_below_lowest_dealer_mean(spark: SparkSession, base: str, year: int = 2023,
                                    first: str = "rojo", second: str = "blanco") -> DataFrame:
    """Buyers whose mean price is at or below ``year``'s lowest dealer mean and who
    bought both colours.

    The threshold is the dealer of ``year`` with the lowest mean, found by
    ordering dealers on an exact key of their mean (``with_fraction_key``)
    and keeping its sum and count; each buyer's mean is then compared by
    cross-multiplying.  One aggregation per buyer also carries the two colour
    flags.
    """
    cur = sales(spark, base, "cifc", "dni", "fecha", "importe", "color")
    in_year = cur.where((F.year("fecha") == year) & F.col("importe").isNotNull())
    dealer = in_year.groupBy("cifc").agg(F.sum("importe").alias("s"), F.count(F.lit(1)).alias("n"))
    cents = dealer.withColumn("cents", (F.col("s") * 100).cast("decimal(38,0)"))
    keyed = with_fraction_key(cents, "cents", "n", "mean_key")
    lowest = keyed.agg(F.min(F.struct("mean_key", "s", "n"))).scalar()
    colour = city_key("color")
    per = cur.groupBy("dni").agg(
        F.sum("importe").alias("_s"), F.count("importe").alias("_n"),
        F.bool_or(F.coalesce(colour == first, F.lit(False))).alias("_a"),
        F.bool_or(F.coalesce(colour == second, F.lit(False))).alias("_b"),
    )
    at_or_below = F.col("_s") * lowest["n"].cast("decimal(20,0)") <= lowest["s"] * F.col("_n").cast("decimal(20,0)")
    chosen = per.where((F.col("_n") > 0) & F.col("_a") & F.col("_b") & at_or_below)
    buyers = table(spark, base, "clientes").select("dni", "nombre", "apellido")
    return chosen.join(buyers, "dni").select(
        "dni", "nombre", "apellido", (F.col("_s").cast("double") / F.col("_n")).alias("mean_importe")
    )


BUYERS_BELOW_LOWEST_DEALER_MEAN_SQL = f"""{W},
d AS (SELECT cifc, sum(importe) AS s, count(*) AS n FROM cur WHERE year(fecha) = 2023 AND importe IS NOT NULL GROUP BY cifc),
b AS (SELECT dni, sum(importe) AS s, count(importe) AS n,
             bool_or(coalesce(lower(trim(color)) = 'rojo', false)) AS a,
             bool_or(coalesce(lower(trim(color)) = 'blanco', false)) AS w
      FROM cur GROUP BY dni)
SELECT b.dni, c.nombre, c.apellido, CAST(b.s AS DOUBLE) / b.n AS mean_importe
FROM b JOIN clientes c ON c.dni = b.dni
WHERE b.n > 0 AND b.a AND b.w
  AND EXISTS (SELECT 1 FROM d)
  AND NOT EXISTS (SELECT 1 FROM d WHERE b.s * d.n > d.s * b.n)
"""


def buyer_sale_in_year(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Each buyer's single sale of ``year``: status ``ok``, ``none`` or ``many``."""
    cur = sales(spark, base, "dni", "fecha").where(F.year("fecha") == year)
    buyers = table(spark, base, "clientes").select("dni")
    return lookup_one(buyers, "dni", cur, "dni", "venta_id")


BUYER_SALE_IN_YEAR_SQL = f"""{W},
n AS (SELECT dni, count(*) AS n, min(venta_id) AS v FROM cur WHERE year(fecha) = 2024 GROUP BY dni)
SELECT c.dni, CASE WHEN n.n = 1 THEN 'ok' WHEN n.n IS NULL THEN 'none' ELSE 'many' END AS status,
       CASE WHEN n.n = 1 THEN n.v END AS venta_id
FROM clientes c LEFT JOIN n ON n.dni = c.dni
"""


def dealer_sales_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Dealer headers with sales figures, each with its distinct stocked models.

    Headers: dealers with at least one current sale, ordered by name
    descending (nulls last), sales descending, id; numbered from 1.  Details:
    the distinct models of which the dealer holds a positive stock, sorted by
    model id descending (an empty list when none).  The report is also
    written flat, each header line followed by its detail lines.
    """
    cur = sales(spark, base, "cifc", "importe")
    figures = cur.groupBy("cifc").agg(
        F.count(F.lit(1)).alias("num_sales"), F.sum("importe").cast("decimal(22,2)").alias("total_importe")
    )
    headers = table(spark, base, "concesionarios").select("cifc", "nombrec").join(figures, "cifc")
    order = [F.col("nombrec").desc_nulls_last(), F.col("num_sales").desc(), F.col("cifc").asc()]
    numbered = number_rows(headers, order)
    stocked = table(spark, base, "distribucion").where(F.col("cantidad") > 0).select("cifc", "codcoche")
    models = stocked.join(table(spark, base, "coches").select("codcoche", "nombrech", "modelo"), "codcoche")
    details = detail_array(models, "cifc", ["codcoche", "nombrech", "modelo"], sort_desc=True)
    empty = F.array().cast(details.schema["details"].dataType)
    result = numbered.join(details, "cifc", "left").select(
        "position", "cifc", "nombrec", "num_sales", "total_importe", F.coalesce("details", empty).alias("details")
    )
    write_master_detail(
        numbered, models, "cifc", "position",
        report_line([F.col("cifc"), F.col("nombrec"), F.col("num_sales"), F.col("total_importe")], " / "),
        report_line([F.lit("  "), F.col("codcoche"), F.col("nombrech"), F.col("modelo")], " / "),
        -F.col("codcoche"),
        out or fresh_dir(spark, "dealer_sales_report"),
    )
    return result


DEALER_SALES_REPORT_SQL = f"""{W},
h AS (SELECT d.cifc, d.nombrec, count(*) AS num_sales, CAST(sum(importe) AS DECIMAL(22,2)) AS total_importe
      FROM cur JOIN concesionarios d ON d.cifc = cur.cifc GROUP BY d.cifc, d.nombrec),
m AS (SELECT DISTINCT s.cifc, c.codcoche, c.nombrech, c.modelo FROM distribucion s
      JOIN coches c ON c.codcoche = s.codcoche WHERE s.cantidad > 0),
a AS (SELECT cifc, list({{'codcoche': codcoche, 'nombrech': nombrech, 'modelo': modelo}} ORDER BY codcoche DESC) AS details
      FROM m GROUP BY cifc)
SELECT CAST(row_number() OVER (ORDER BY h.nombrec DESC NULLS LAST, h.num_sales DESC, h.cifc) AS BIGINT) AS position,
       h.cifc, h.nombrec, h.num_sales, h.total_importe, coalesce(a.details, []) AS details
FROM h LEFT JOIN a ON a.cifc = h.cifc
"""


def corrected_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales delivered in more than one distinct version, with first and current price.

    Repeated identical deliveries are one version; a later correction is a
    new version.  One aggregation per sale keeps the earliest and the latest
    version (``min``/``max`` of a struct led by ``registrado``), so a sale
    with many deliveries costs one row per task after partial aggregation.
    """
    feed = table(spark, base, "ventas").select("venta_id", "registrado", "importe")
    per = feed.groupBy("venta_id").agg(
        F.count_distinct("registrado").alias("num_versions"),
        F.min(F.struct("registrado", "importe")).alias("_first"),
        F.max(F.struct("registrado", "importe")).alias("_last"),
    )
    return per.where(F.col("num_versions") > 1).select(
        "venta_id", "num_versions", F.col("_first.importe").alias("first_importe"),
        F.col("_last.importe").alias("current_importe"),
    )


CORRECTED_SALES_SQL = """
SELECT venta_id, count(DISTINCT registrado) AS num_versions,
       (list(importe ORDER BY registrado))[1] AS first_importe, (list(importe ORDER BY registrado DESC))[1] AS current_importe
FROM ventas GROUP BY venta_id HAVING count(DISTINCT registrado) > 1
"""


def late_recorded_sales(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Current sales recorded ``days`` or more after they happened, with the delay in days."""
    cur = sales(spark, base, "fecha")
    delay = F.datediff(F.to_date("registrado"), F.to_date("fecha"))
    return cur.where(delay >= days).select("venta_id", "fecha", "registrado", delay.alias("delay_days"))


LATE_RECORDED_SALES_SQL = f"""{W}
SELECT venta_id, fecha, registrado, CAST(date_diff('day', CAST(fecha AS DATE), CAST(registrado AS DATE)) AS INTEGER) AS delay_days
FROM cur WHERE date_diff('day', CAST(fecha AS DATE), CAST(registrado AS DATE)) >= 30
"""


def buyers_sharing_dealers(spark: SparkSession, base: str, seed: str | None = None, include_seed: bool = False) -> DataFrame:
    """Other buyers who bought at any dealer where ``seed`` bought.

    ``seed`` defaults to the lowest buyer id among current sales.
    """
    cur = sales(spark, base, "dni", "cifc")
    target = F.lit(seed) if seed is not None else cur.agg(F.min("dni")).scalar()
    return peers_of(cur, "dni", "cifc", target, include_seed)


BUYERS_SHARING_DEALERS_SQL = f"""{W},
s AS (SELECT min(dni) AS dni FROM cur)
SELECT DISTINCT dni FROM cur
WHERE cifc IN (SELECT cifc FROM cur WHERE dni = (SELECT dni FROM s) AND cifc IS NOT NULL)
  AND dni <> (SELECT dni FROM s)
"""
