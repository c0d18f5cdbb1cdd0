"""Staged loads: check every table of a set, then publish them together.

A load marks each row of each table with the first rule it breaks
(``reject_reason``; null when clean) and writes each table once, to a folder
for tables being checked.  Only when all are checked and counted do they get
their names, ``<run folder>/<table>``, split into ``outcome=published`` and
``outcome=quarantined``.  The counts of all tables are written last, to
``summary``: a set without them is not complete, and ``read_published`` refuses
it.  Tables whose keys refer to
each other are first copied with ``stage``, so that all checks see one state
of them.  A folder being read is never overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import rename_folder, run_concurrently
from tessera.sources.specs import SPECS

REASON, OUTCOME = "reject_reason", "outcome"


def first_failing(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose ``failed`` test is true; null if none."""
    return F.coalesce(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in rules], F.lit(None)).cast("string")


def mark(df: DataFrame, columns: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    """The table's ``columns`` plus ``reject_reason`` from ``rules``."""
    return df.select(*columns, first_failing(rules).alias(REASON))


def stage(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Copy the tables as they are to ``<out>/staged`` and return the reads of the copies."""
    run_concurrently(lambda t=t, df=df: df.write.mode("errorifexists").parquet(f"{out}/staged/{t}") for t, df in tables.items())
    return {t: df.sparkSession.read.schema(df.schema).parquet(f"{out}/staged/{t}") for t, df in tables.items()}


def publish_checked(spark: SparkSession, marked: dict[str, DataFrame], out: str, fail_on_reject: bool = False) -> DataFrame:
    """Check all ``marked`` tables, then publish them, clean and rejected rows apart, and complete the set by its summary.

    ``out`` is the run folder; it must not hold tables of these names yet.
    Returns the summary: ``table_name, rows_in, rows_published,
    rows_quarantined``.  With ``fail_on_reject`` nothing is published if a single
    row is rejected.
    """
    outcome = F.when(F.col(REASON).isNull(), "published").otherwise("quarantined")
    split = {t: df.withColumn(OUTCOME, outcome) for t, df in marked.items()}
    run_concurrently(lambda t=t, df=df: df.write.mode("errorifexists").partitionBy(OUTCOME).parquet(f"{out}/checked/{t}") for t, df in split.items())
    counts = [
        spark.read.schema(df.schema).parquet(f"{out}/checked/{t}").agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col(OUTCOME) == "published").alias("rows_published"),
            F.count_if(F.col(OUTCOME) == "quarantined").alias("rows_quarantined"),
        ).select(F.lit(t).alias("table_name"), "*")
        for t, df in split.items()
    ]
    summary = reduce(DataFrame.unionByName, counts).collect()  # one row per table
    if fail_on_reject and (bad := {r.table_name: r.rows_quarantined for r in summary if r.rows_quarantined}):
        raise ValueError(f"load rejected rows: {bad}")
    for t in marked:
        rename_folder(spark, f"{out}/checked/{t}", f"{out}/{t}")
    spark.createDataFrame(summary, "table_name string, rows_in bigint, rows_published bigint, rows_quarantined bigint").coalesce(1).write.mode(
        "errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def _read(spark: SparkSession, out: str, name: str, outcome: str) -> DataFrame:
    if not spark.read.parquet(f"{out}/summary").where(F.col("table_name") == name).count():
        raise ValueError(f"{out} holds no published table {name}")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in SPECS[name].schema]
    rows = spark.read.schema(", ".join([*fields, f"{REASON} string", f"{OUTCOME} string"])).parquet(f"{out}/{name}")
    return rows.where(F.col(OUTCOME) == outcome).drop(OUTCOME)


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The clean rows of declared table ``name`` from a completed load in folder ``out``."""
    return _read(spark, out, name, "published").drop(REASON)


def read_quarantined(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The rejected rows of declared table ``name``, with ``reject_reason``."""
    return _read(spark, out, name, "quarantined")
