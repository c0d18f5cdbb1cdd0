"""Typed reads of the declared tables.

Every table is read with its declared schema, never inferred, so a file that
drifts from the declaration fails at read time instead of silently changing
a type downstream.  Reads are lazy: filters and projections applied later
reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import json
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.sources.specs import SPECS, TableSpec


# Columns and own schema of the tables seen by each session; finding them starts a Spark job.
_seen: WeakKeyDictionary[SparkSession, dict[str, tuple[set[str], StructType | None]]] = WeakKeyDictionary()


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def schema_path(base: str, name: str) -> str:
    """Where a table published with a schema of its own keeps it, beside its rows."""
    return f"{base.rstrip('/')}/{name}.schema"


def _own_schema(spark: SparkSession, base: str, name: str) -> StructType | None:
    try:
        return StructType.fromJson(json.loads(spark.read.text(schema_path(base, name), wholetext=True).first()[0]))
    except AnalysisException:  # no such file
        return None


def read_table(spark: SparkSession, base: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema.

    A schema saved beside the table, by ``publish_table``, takes the place of the
    one in ``SPECS``.

    A file that lacks a declared column is refused; Spark alone would fill the
    column with nulls.  A session looks at the columns of each path once.
    """
    path = table_path(base, name)
    seen = _seen.setdefault(spark, {})
    if path not in seen:
        seen[path] = set(spark.read.parquet(path).columns), _own_schema(spark, base, name)
    columns, own = seen[path]
    schema = spec.schema if spec else own or SPECS[name].schema
    if missing := set(schema.names) - columns:
        del seen[path]
        raise ValueError(f"{path} lacks the declared columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def publish_table(df: DataFrame, spec: TableSpec, base: str) -> DataFrame:
    """Write ``df`` and the schema of ``spec`` to the folder ``base``, where ``read_table`` finds both; return that read."""
    spark = df.sparkSession
    df.select(*spec.columns).write.mode("errorifexists").parquet(table_path(base, spec.name))
    spark.createDataFrame([(spec.schema.json(),)], "value string").coalesce(1).write.mode("errorifexists").text(schema_path(base, spec.name))
    return read_table(spark, base, spec.name)


def read_tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream.

    Streaming file sources need the schema up front; the declared one is used.
    """
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
