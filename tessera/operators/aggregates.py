"""Group comparisons: groups against the mean, groups and rows at an extreme.

Each operator is one grouped aggregation (partial aggregation before the
shuffle) plus a one-row summary used as a scalar subquery.  The summary has
exactly one row by construction, so inlining it needs no broadcast of
anything that grows with the data and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import exact_above_mean


def group_totals(df: DataFrame, keys: list[str], measure: str, total: str = "total") -> DataFrame:
    """Sum of the non-null ``measure`` per group; null when all are null."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(total))


def groups_above_average(df: DataFrame, keys: list[str], measure: str, total: str = "total") -> DataFrame:
    """Groups whose total is strictly above the mean of the non-null group totals.

    Groups whose measure is all null have no total and are left out of both
    the mean and the result.  The test ``total * n > sum(totals)`` is exact.
    """
    totals = group_totals(df, keys, measure, total).where(F.col(total).isNotNull())
    stats = totals.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum(total).alias("s"))).scalar()
    return totals.where(exact_above_mean(F.col(total), stats["n"], stats["s"]))


def groups_at_extreme(counts: DataFrame, measure: str, label: str = "extreme") -> DataFrame:
    """Every group at the highest (``most``) and the lowest (``fewest``) value.

    Ties are all kept; when all values are equal each group appears twice.
    """
    ext = counts.agg(F.struct(F.max(measure).alias("hi"), F.min(measure).alias("lo"))).scalar()
    m = F.col(measure)
    most = counts.where(m == ext["hi"]).withColumn(label, F.lit("most"))
    fewest = counts.where(m == ext["lo"]).withColumn(label, F.lit("fewest"))
    return most.unionByName(fewest)


def rows_at_extreme(df: DataFrame, col: str, which: str = "min") -> DataFrame:
    """Every row whose ``col`` equals the minimum (or maximum); all ties."""
    agg = F.min(col) if which == "min" else F.max(col)
    return df.where(F.col(col) == df.agg(agg).scalar())


def children_per_parent(df: DataFrame, node: str, parent: str, count: str = "num_children") -> DataFrame:
    """Child count of every row of ``df`` that is the parent of some row.

    Parent ids naming no row of ``df`` drop out, as do childless rows.
    """
    counts = df.where(F.col(parent).isNotNull()).groupBy(parent).agg(F.count(F.lit(1)).alias(count))
    existing = df.select(F.col(node).alias(parent))
    return counts.join(existing, parent, "left_semi")


def mean_of(values: Column) -> Column:
    """Mean as a double (the mean is reported, never compared)."""
    return F.avg(values).cast("double")
