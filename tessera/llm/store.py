"""Intermediate tables of the text operators, kept in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_dir


#: Folders that ``materialise`` made for the innermost ``only_result_stays`` function being run.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def own_id() -> Column:
    """``doc_id``, or for a row without one a number made of its text, beyond all usual ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).bitwiseAND(2**62 - 1) + F.lit(2**62))


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and return the read of it.

    The files outlive lost executors and keep later steps from computing
    ``df`` again.
    """
    path = fresh_dir(df.sparkSession, label)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_result_stays(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have ``step``, a function of a DataFrame, write its result and then remove the tables it materialised on the way."""
    @wraps(step)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        made: list[str] = []
        outer = _made.set(made)
        try:
            result = step(docs, *args, **kwargs)
            _made.reset(outer)
            return materialise(result, step.__name__.replace("_", "-"))
        finally:
            if _made.get() is made:
                _made.reset(outer)
            for path in made:
                _remove(docs.sparkSession, path)
    return run
