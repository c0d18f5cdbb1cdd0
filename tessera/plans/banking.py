"""Jobs over bank branches, whose rows hold their accounts and loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import city_key
from tessera.plans.common import table


def holders(branches: DataFrame) -> DataFrame:
    """Every customer of every branch with the number of ``accounts`` and ``loans`` held there.

    A joint one counts for each holder, once however often it names them.
    Missing lists, entries and holders count for nobody.
    """
    def entries(column: str, accounts: int, loans: int) -> Column:
        listed = F.coalesce(F.col(column)["titulares"], F.array())
        return F.transform(listed, lambda who: F.struct(F.array_distinct(who).alias("who"), F.lit(accounts).alias("accounts"), F.lit(loans).alias("loans")))

    held = branches.select("codsucursal", F.explode(F.concat(entries("cuentas", 1, 0), entries("prestamos", 0, 1))).alias("e"))
    each = held.select("codsucursal", F.explode("e.who").alias("dni"), "e.accounts", "e.loans").where("dni IS NOT NULL")
    return each.groupBy("codsucursal", "dni").agg(F.sum("accounts").alias("accounts"), F.sum("loans").alias("loans"))


def branch_customers(spark: SparkSession, base: str) -> DataFrame:
    """Who has accounts, loans or both at each branch."""
    return holders(table(spark, base, "sucursal"))


BRANCH_CUSTOMERS_SQL = """
WITH e AS (
  SELECT codsucursal, unnest(cuentas).titulares AS who, 1 AS accounts, 0 AS loans FROM sucursal
  UNION ALL SELECT codsucursal, unnest(prestamos).titulares, 0, 1 FROM sucursal
),
h AS (SELECT codsucursal, unnest(list_distinct(who)) AS dni, accounts, loans FROM e)
SELECT codsucursal, dni, CAST(sum(accounts) AS BIGINT) AS accounts, CAST(sum(loans) AS BIGINT) AS loans FROM h WHERE dni IS NOT NULL GROUP BY codsucursal, dni
"""


def branches_above_city(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """Branches with more assets than some branch of ``city``; ``above_all``: more than each of them.

    The city defaults to the one with the most branches, the first by name among ties.
    """
    branches = table(spark, base, "sucursal").select("codsucursal", "nombre_sucursal", "activo", city_key("ciudad_sucursal").alias("city"))
    most = branches.where("city IS NOT NULL").groupBy("city").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "city").limit(1).select("city")
    chosen = most.scalar() if city is None else city_key(F.lit(city))
    bounds = branches.where(F.col("city") == chosen).agg(F.struct(F.min("activo").alias("least"), F.max("activo").alias("most"))).scalar()
    return branches.where(F.col("activo") > bounds["least"]).select("codsucursal", "nombre_sucursal", "activo", (F.col("activo") > bounds["most"]).alias("above_all"))


BRANCHES_ABOVE_CITY_SQL = """
WITH b AS (SELECT *, lower(trim(ciudad_sucursal)) AS city FROM sucursal),
c AS (SELECT activo FROM b WHERE city = (SELECT city FROM b WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1))
SELECT codsucursal, nombre_sucursal, activo, activo > ALL (SELECT activo FROM c) AS above_all FROM b WHERE activo > ANY (SELECT activo FROM c)
"""
