"""Periods of validity, lookups in them, and ranges that contain a value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import running_total


def validity_periods(base: DataFrame, changes: DataFrame, key: str, fields: list[str], at: str, change_id: str = "change_id", op: str = "op",
                     image: str = "after") -> DataFrame:
    """The periods in which each ``key`` had the same ``fields``, from an extract and the changes to it.

    At any time the change with the highest ``change_id`` so far decides: ``I``
    and ``U`` set the fields to those of ``image``, ``D`` ends the key.  Before a
    key's first change its row in ``base`` holds, if it has one.  Other ops, and
    changes of keys that are neither in ``base`` nor ever inserted, are ignored;
    repeated changes and their order of arrival change nothing.

    Returns the key, ``valid_from`` (inclusive; null: since ever), ``valid_to``
    (exclusive; null: open) and the fields, one row per longest stretch without a
    change of them; nulls are equal.  The changes of one key are sorted together,
    in one task.
    """
    when = changes.schema[at].dataType
    start = base.select(key, F.lit(None).cast(when).alias("valid_from"), F.lit(None).cast("bigint").alias("_id"), F.lit(True).alias("_known"),
                        F.struct(*fields).alias("_state"))
    moves = changes.where(F.col(op).isin("I", "U", "D")).select(
        key, F.col(at).alias("valid_from"), F.col(change_id).alias("_id"), (F.col(op) == "I").alias("_known"),
        F.when(F.col(op) != "D", F.struct(*[F.col(image)[f].alias(f) for f in fields])).alias("_state"))
    in_time = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first(), F.col("_id").desc_nulls_first())
    rows = start.unionByName(moves).withColumns({
        "_known": F.max("_known").over(Window.partitionBy(key)),
        "_highest": F.max("_id").over(in_time.rowsBetween(Window.unboundedPreceding, -1))})
    rows = rows.where("_known AND (_id IS NULL OR _highest IS NULL OR _id > _highest)")
    rows = rows.withColumn("_before", F.lag(F.struct("_state")).over(in_time)).where(F.col("_before").isNull() | ~F.col("_state").eqNullSafe(F.col("_before._state")))
    rows = rows.withColumn("valid_to", F.lead("valid_from").over(in_time)).where("_state IS NOT NULL")
    return rows.select(key, "valid_from", "valid_to", *[F.col("_state")[f].alias(f) for f in fields])


def as_of(lookups: DataFrame, periods: DataFrame, key: str, at: str) -> DataFrame:
    """``lookups`` with the fields of the period of their ``key`` that holds the time ``at``; null if none does.

    ``periods`` of one key do not overlap, as ``validity_periods`` gives them, so
    every lookup stays one row.
    """
    p = periods.withColumnRenamed(key, "_key")
    time = F.col(at)
    inside = (F.col("valid_from").isNull() | (F.col("valid_from") <= time)) & (F.col("valid_to").isNull() | (time < F.col("valid_to")))
    return lookups.join(p, (F.col(key) == F.col("_key")) & time.isNotNull() & inside, "left").drop("_key", "valid_from", "valid_to")


def count_containing(points: DataFrame, value: str, ranges: DataFrame, low: str, high: str, by: str, name: str) -> DataFrame:
    """``points`` with the number of ``ranges`` of the same ``by`` that contain their ``value``, bounds included.

    A null bound sets no limit on its side; a range with ``low`` above ``high``
    contains nothing.  Points without a value or a ``by`` are in no range.

    Bounds and points are sorted together and one running total counts the
    ranges opened and not yet closed.  No point meets a range, so neither wide
    ranges nor many equal values add work.
    """
    kind = points.schema[value].dataType
    edge = ranges.where(F.col(by).isNotNull() & ~F.coalesce(F.col(low) > F.col(high), F.lit(False)))
    no_point = F.lit(None).cast(points.schema)

    def bound(column: str, opens: bool) -> DataFrame:
        """Bounds of the ranges; one that is null lies beyond all values."""
        beyond = F.when(F.col(column).isNull(), -1 if opens else 1).otherwise(0)
        return edge.select(F.col(by).alias("_by"), beyond.alias("_beyond"), F.col(column).alias("_value"), F.lit(0 if opens else 2).alias("_turn"),
                           F.lit(1 if opens else -1).alias("_open"), F.monotonically_increasing_id().alias("_nth"), no_point.alias("row"))

    marks = points.where(F.col(by).isNotNull() & F.col(value).isNotNull()).select(
        F.col(by).alias("_by"), F.lit(0).alias("_beyond"), F.col(value).cast(kind).alias("_value"), F.lit(1).alias("_turn"), F.lit(0).alias("_open"),
        F.monotonically_increasing_id().alias("_nth"), F.struct(*points.columns).alias("row"))
    swept = running_total(reduce(DataFrame.union, [bound(low, True), marks, bound(high, False)]),
                          [F.col(c) for c in ("_by", "_beyond", "_value", "_turn", "_nth")], "_open", name)
    outside = points.where(F.col(by).isNull() | F.col(value).isNull()).withColumn(name, F.lit(0).cast("bigint"))
    return swept.where("_turn = 1").select("row.*", F.col(name).cast("bigint").alias(name)).unionByName(outside)
