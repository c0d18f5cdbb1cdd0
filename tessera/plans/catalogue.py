"""Jobs over the car catalogue, makes, dealers and buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import city_key
from tessera.operators.joins import pairs_sharing, theta_join
from tessera.operators.ranking import number_rows
from tessera.plans.common import table


def buyer_surname_city(spark: SparkSession, base: str) -> DataFrame:
    """Surname and city of every buyer, renamed, duplicates kept."""
    return table(spark, base, "clientes").select(F.col("apellido").alias("surname"), F.col("ciudad").alias("city"))


BUYER_SURNAME_CITY_SQL = "SELECT apellido AS surname, ciudad AS city FROM clientes"


def distinct_model_trims(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (model name, trim) pairs, compared exactly; nulls equal each other."""
    return table(spark, base, "coches").select("nombrech", "modelo").distinct()


DISTINCT_MODEL_TRIMS_SQL = "SELECT DISTINCT nombrech, modelo FROM coches"


def models_with_trim(spark: SparkSession, base: str, trims: tuple[str, ...] = ("gtd", "tdi")) -> DataFrame:
    """Car models whose trim equals one of ``trims`` exactly (case and spaces count)."""
    cars = table(spark, base, "coches")
    return cars.where(F.col("modelo").isin(*trims)).select("codcoche", "nombrech", "modelo")


MODELS_WITH_TRIM_SQL = "SELECT codcoche, nombrech, modelo FROM coches WHERE modelo IN ('gtd', 'tdi')"


def buyers_with_surname_prefix(spark: SparkSession, base: str, prefix: str = "Ba") -> DataFrame:
    """Buyers whose stored surname starts with ``prefix`` (case-sensitive, untrimmed)."""
    return table(spark, base, "clientes").where(F.col("apellido").startswith(prefix)).select("dni", "apellido")


BUYERS_WITH_SURNAME_PREFIX_SQL = "SELECT dni, apellido FROM clientes WHERE starts_with(apellido, 'Ba')"


def makes_per_model_name(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct makes offering each model name (null name is one group)."""
    cars = table(spark, base, "coches")
    return cars.groupBy("nombrech").agg(F.count_distinct("cifm").alias("num_makes"))


MAKES_PER_MODEL_NAME_SQL = "SELECT nombrech, count(DISTINCT cifm) AS num_makes FROM coches GROUP BY nombrech"


def models_offered_by_other_make(spark: SparkSession, base: str) -> DataFrame:
    """Car models whose name and trim are also offered under a different make.

    A row qualifies exactly when its (name, trim) group holds at least two
    distinct makes, so the correlated ``EXISTS ... cifm <> cifm`` becomes one
    aggregation (min and max make per group) and a join back; no pairs of
    rows are formed.
    """
    cars = table(spark, base, "coches").where(
        F.col("nombrech").isNotNull() & F.col("modelo").isNotNull() & F.col("cifm").isNotNull()
    )
    groups = cars.groupBy("nombrech", "modelo").agg(F.min("cifm").alias("_lo"), F.max("cifm").alias("_hi"))
    shared = groups.where(F.col("_lo") != F.col("_hi")).select("nombrech", "modelo")
    return cars.join(shared, ["nombrech", "modelo"], "left_semi").select("codcoche", "nombrech", "modelo", "cifm")


MODELS_OFFERED_BY_OTHER_MAKE_SQL = """
SELECT codcoche, nombrech, modelo, cifm FROM coches a
WHERE EXISTS (SELECT 1 FROM coches b WHERE b.nombrech = a.nombrech AND b.modelo = a.modelo AND b.cifm <> a.cifm)
"""


def make_pairs_in_city(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs of different makes with the same head-office city, both ways."""
    pairs = pairs_sharing(table(spark, base, "marcas"), "ciudadm", "cifm")
    return pairs.select("cifm_a", "cifm_b", F.col("ciudadm").alias("city"))


MAKE_PAIRS_IN_CITY_SQL = """
SELECT a.cifm AS cifm_a, b.cifm AS cifm_b, a.ciudadm AS city FROM marcas a JOIN marcas b
ON a.ciudadm = b.ciudadm AND a.cifm <> b.cifm
"""


def makes_and_dealers_apart(spark: SparkSession, base: str) -> DataFrame:
    """Every (make, dealer) pair whose cities are both known and differ.

    A non-equi join; cities compare trimmed and lower-cased.
    """
    makes = table(spark, base, "marcas").select("cifm", city_key("ciudadm").alias("_cm")).where("_cm IS NOT NULL")
    dealers = table(spark, base, "concesionarios").select("cifc", city_key("ciudadc").alias("_cc")).where("_cc IS NOT NULL")
    return theta_join(dealers, makes, F.col("_cm") != F.col("_cc")).select("cifm", "cifc")


MAKES_AND_DEALERS_APART_SQL = """
SELECT m.cifm, d.cifc FROM marcas m, concesionarios d
WHERE lower(trim(m.ciudadm)) <> lower(trim(d.ciudadc))
"""


def dealer_and_make_cities(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cities with a dealer or a make head office (``UNION``)."""
    dealers = table(spark, base, "concesionarios").select(F.col("ciudadc").alias("city"))
    makes = table(spark, base, "marcas").select(F.col("ciudadm").alias("city"))
    return dealers.union(makes).distinct()


DEALER_AND_MAKE_CITIES_SQL = "SELECT ciudadc AS city FROM concesionarios UNION SELECT ciudadm FROM marcas"


def dealers_by_city(spark: SparkSession, base: str) -> DataFrame:
    """All dealers ordered by city (binary order, nulls last), then id descending, numbered."""
    dealers = table(spark, base, "concesionarios")
    order = [F.col("ciudadc").asc_nulls_last(), F.col("cifc").desc()]
    return number_rows(dealers, order).select("position", "cifc", "ciudadc")


DEALERS_BY_CITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ciudadc ASC NULLS LAST, cifc DESC) AS BIGINT) AS position, cifc, ciudadc
FROM concesionarios
"""


def makes_and_cities_count(spark: SparkSession, base: str) -> DataFrame:
    """One row: number of makes and number of distinct head-office cities (as stored)."""
    makes = table(spark, base, "marcas")
    return makes.agg(F.count(F.lit(1)).alias("num_makes"), F.count_distinct("ciudadm").alias("num_cities"))


MAKES_AND_CITIES_COUNT_SQL = "SELECT count(*) AS num_makes, count(DISTINCT ciudadm) AS num_cities FROM marcas"
