"""Jobs over trips offered by agencies and their purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import rows_at_extreme
from tessera.operators.changes import Reference, judge_insert
from tessera.plans.common import table
from tessera.session import fresh_dir
from tessera.sources.sinks import write_parquet
from tessera.sources.specs import COMPRA


def insert_lines(books: DataFrame, batch: DataFrame, buyers: DataFrame, offers: DataFrame, out: str) -> DataFrame:
    """Insert a batch of purchases: key rules first, then an existing buyer and an existing offer.

    Writes to the folder ``out``, which must not exist: ``lines``, the whole batch
    with the reason for which each line was rejected, and ``books``, the next
    purchases on the books.  Those never lose or change a row, so the same batch
    inserted again adds nothing.  Returns ``linea``, ``accepted`` and ``reason``.
    """
    judged = judge_insert(books, batch, list(COMPRA.key), [
        Reference("fk_dni", ["dni"], buyers, ["dni"]),
        Reference("fk_offer", ["codagencia", "codoferta"], offers, ["codagencia", "codoferta"]),
    ])
    lines = write_parquet(judged, f"{out}/lines")
    accepted = lines.where("reject_reason IS NULL").withColumn("aceptada", F.lit(True))
    write_parquet(books.unionByName(accepted.select(*books.columns)), f"{out}/books")
    return lines.select("linea", F.col("reject_reason").isNull().alias("accepted"), F.col("reject_reason").alias("reason"))


def insert_purchases(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Insert the purchases that aren't on the books yet; results go to ``out``, by default a new folder."""
    purchases = table(spark, base, "compra")
    return insert_lines(purchases.where("aceptada"), purchases.where("NOT aceptada"), table(spark, base, "clientes"), table(spark, base, "esrealizada"),
                        out or fresh_dir(spark, "purchases"))


INSERT_PURCHASES_SQL = """
WITH b AS (SELECT *, count(*) OVER (PARTITION BY dni, codagencia, codoferta) AS times FROM compra WHERE NOT aceptada),
j AS (SELECT linea, CASE
    WHEN dni IS NULL OR codagencia IS NULL OR codoferta IS NULL THEN 'key_null'
    WHEN times > 1 THEN 'key_repeated'
    WHEN EXISTS (SELECT 1 FROM compra c WHERE c.aceptada AND c.dni = b.dni AND c.codagencia = b.codagencia AND c.codoferta = b.codoferta) THEN 'key_present'
    WHEN NOT EXISTS (SELECT 1 FROM clientes c WHERE c.dni = b.dni) THEN 'fk_dni'
    WHEN NOT EXISTS (SELECT 1 FROM esrealizada e WHERE e.codagencia = b.codagencia AND e.codoferta = b.codoferta) THEN 'fk_offer' END AS reason FROM b)
SELECT linea, reason IS NULL AS accepted, reason FROM j
"""


def purchase_details(purchases: DataFrame, offers: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per purchase and discount of its buyer, with the trip, its agency, the wholesaler and the buyer.

    Purchases without an offer, a wholesaler, a buyer or a discount drop out, as
    do discounts without a code; a discount listed twice counts twice.
    """
    lines = purchases.select("linea", "dni", "codagencia", "codoferta", "importedefinitivo", F.explode("descuentos").alias("d")).where("d.coddescuento IS NOT NULL")
    trips = offers.where("codmayorista IS NOT NULL").select("codagencia", "codoferta", "nombremayorista", "nombreagencia", "destino")
    return lines.join(trips, ["codagencia", "codoferta"]).join(buyers.select("dni", "nombre"), "dni").select(
        "linea", "dni", "codagencia", "codoferta", "d.coddescuento", "nombremayorista", "nombreagencia", "destino", "importedefinitivo", "nombre", "d.porcentaje")


def purchase_detail_report(spark: SparkSession, base: str) -> DataFrame:
    """Details of every purchase on the books, one row per discount."""
    return purchase_details(table(spark, base, "compra").where("aceptada"), table(spark, base, "esrealizada"), table(spark, base, "clientes"))


PURCHASE_DETAIL_REPORT_SQL = """
SELECT c.linea, c.dni, c.codagencia, c.codoferta, c.d.coddescuento AS coddescuento, e.nombremayorista, e.nombreagencia, e.destino,
       c.importedefinitivo, b.nombre, c.d.porcentaje AS porcentaje
FROM (SELECT *, unnest(descuentos) AS d FROM compra WHERE aceptada) c
JOIN esrealizada e ON e.codagencia = c.codagencia AND e.codoferta = c.codoferta AND e.codmayorista IS NOT NULL
JOIN clientes b ON b.dni = c.dni
WHERE c.d.coddescuento IS NOT NULL
"""


def cheapest_open_offers(spark: SparkSession, base: str) -> DataFrame:
    """The cheapest offers that still have seats, ties included, with the agency that makes each."""
    open_ = table(spark, base, "esrealizada").where("plazasdisponibles > 0")
    return rows_at_extreme(open_, "precio", "min").select("codoferta", "codagencia", "nombreagencia", "precio")


CHEAPEST_OPEN_OFFERS_SQL = """
SELECT codoferta, codagencia, nombreagencia, precio FROM esrealizada
WHERE plazasdisponibles > 0 AND precio = (SELECT min(precio) FROM esrealizada WHERE plazasdisponibles > 0)
"""
