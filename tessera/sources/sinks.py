"""Writing snapshots, quarantines and text reports.

Snapshots are immutable: each write goes to a new folder and returns a lazy
read of what was written, so the caller continues from the published data
(lineage is cut there) and never overwrites a folder that is being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_dir


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_split(df: DataFrame, accepted: Column, path: str) -> DataFrame:
    """Write accepted and rejected rows apart, to ``outcome=accepted`` and ``outcome=rejected`` below ``path``, in one pass; read both back."""
    split = df.withColumn("outcome", F.when(accepted, "accepted").otherwise("rejected"))
    split.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return df.sparkSession.read.schema(split.schema).parquet(path).drop("outcome")


def write_snapshot(df: DataFrame, label: str) -> DataFrame:
    """Publish ``df`` as the next snapshot in a fresh folder; return its read."""
    return write_parquet(df, fresh_dir(df.sparkSession, label))


def write_lines(df: DataFrame, order: list[Column], line: str, path: str) -> None:
    """Write one text line per row, in ``order``.

    The sort is a distributed range sort; part files are numbered in range
    order, so reading the folder's parts by name yields the lines in order.
    No single task holds the whole report.
    """
    df.orderBy(*order).select(line).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)
