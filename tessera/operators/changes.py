"""Inserts, updates and deletes as next-snapshot DataFrames.

Parquet tables cannot be updated in place, so each change returns the next
snapshot as a DataFrame; sinks write it to a new folder.  SQL semantics are
kept: all assignments of an update read the old row, a row whose condition
is unknown is neither updated nor deleted, and keys chosen through other
tables update a row once however often they match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.constraints import fk_flag
from tessera.sources.specs import TableSpec


@dataclass(frozen=True)
class Reference:
    """``columns`` of new rows must occur together in ``parent`` as ``parent_columns``; ``reason`` names a breach."""

    reason: str
    columns: list[str]
    parent: DataFrame
    parent_columns: list[str]


def judge_insert(target: DataFrame, rows: DataFrame, key: list[str], references: Sequence[Reference] = ()) -> DataFrame:
    """``rows`` with the first rule that keeps each from being appended to ``target`` as ``reject_reason``.

    In order: ``key_null``, ``key_repeated`` (the key stands on several of the
    rows, which all fail), ``key_present`` (it is in ``target``), then each
    reference without a parent.  Rows to insert have no reason.  One aggregation
    over both sides' keys finds the first three.
    """
    keys = target.select(*key, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        rows.select(*key, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    taken = keys.groupBy(*key).agg(F.max("_old").alias("_old"), F.sum("_new").alias("_new")).where("_new > 1 OR (_old = 1 AND _new = 1)")
    judged = rows.join(taken, key, "left")
    missing = reduce(or_, [F.col(k).isNull() for k in key])
    reason = F.when(missing, "key_null").when(F.col("_new") > 1, "key_repeated").when(F.col("_old") == 1, "key_present")
    for i, ref in enumerate(references):
        judged = fk_flag(judged, ref.columns, ref.parent, ref.parent_columns, f"_orphan{i}")
        reason = reason.when(F.col(f"_orphan{i}"), ref.reason)
    return judged.select(*rows.columns, reason.alias("reject_reason"))


def insert(target: DataFrame, rows: DataFrame, key: list[str], references: Sequence[Reference] = ()) -> tuple[DataFrame, DataFrame]:
    """Append the ``rows`` that ``judge_insert`` lets pass.

    Returns ``(next_snapshot, rejected)``: existing rows are never changed;
    rejected rows carry their ``reject_reason``.
    """
    judged = judge_insert(target, rows.select(*target.columns), key, references)
    accepted = judged.where("reject_reason IS NULL").drop("reject_reason")
    return target.unionByName(accepted), judged.where("reject_reason IS NOT NULL")


def count_references(keys: DataFrame, key: str, references: dict[str, DataFrame]) -> DataFrame:
    """``keys`` with the number of rows that refer to each, one column per entry of ``references``.

    Each reference is a DataFrame whose only column holds the keys referred to.
    It is counted per key before the join, so a key that many rows name is no
    hot spot.
    """
    for name, refs in references.items():
        counts = refs.groupBy(F.col(refs.columns[0]).alias(key)).agg(F.count(F.lit(1)).alias(name))
        keys = keys.join(counts, key, "left").fillna(0, [name])
    return keys


def update(df: DataFrame, sets: dict[str, Column], where: Column) -> DataFrame:
    """``UPDATE df SET col = expr, ... WHERE where`` as the next snapshot.

    All expressions read the old row (one ``select``); types are kept.
    """
    hit = F.coalesce(where, F.lit(False))
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in sets:
            out.append(F.when(hit, sets[c].cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def update_matching(df: DataFrame, keys: list[str], matches: DataFrame, sets: dict[str, Column]) -> DataFrame:
    """Update the rows of ``df`` whose ``keys`` occur in ``matches``, once each.

    ``matches`` is reduced to its distinct keys before the join, so several
    matching rows never multiply or repeat an update.
    """
    chosen = matches.select(*keys).where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).distinct()
    flagged = df.join(chosen.withColumn("_chosen", F.lit(True)), keys, "left")
    return update(flagged, sets, F.col("_chosen")).select(*df.columns)


def delete(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM df WHERE where``: rows where it is unknown stay."""
    return df.where(~F.coalesce(where, F.lit(False)))


def add_column(df: DataFrame, spec: TableSpec, name: str, dtype: T.DataType, default) -> tuple[DataFrame, TableSpec]:
    """``ALTER TABLE ADD name DEFAULT default``: filled column and the new spec."""
    return df.withColumn(name, F.lit(default).cast(dtype)), spec.with_column(name, dtype, required=default is not None)
