"""Integrity constraints as validation jobs.

Parquet tables accept no primary key or check constraint and do not enforce
``NOT NULL``.  Each check here returns its violations as a DataFrame, so the
caller can fail a batch or quarantine rows.  Key checks are grouped
aggregations (partial aggregation first, so a repeated key does not overload
one task); foreign keys are shuffle-capable anti-joins against the parent's
distinct keys; row rules are filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.specs import TableSpec


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _all_set(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def pk_violations(df: DataFrame, key: list[str], count: str = "num_rows") -> DataFrame:
    """Key values that are null in some column or occur in more than one row.

    Nulls group together.  One row per violating key with its row count.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias(count))
    return counts.where(_any_null(key) | (F.col(count) > 1))


def unique_violations(df: DataFrame, key: list[str], count: str = "num_rows") -> DataFrame:
    """Candidate-key values held by more than one row; all-null keys are exempt."""
    candidates = df.where(~reduce(lambda a, b: a & b, [F.col(c).isNull() for c in key]))
    counts = candidates.groupBy(*key).agg(F.count(F.lit(1)).alias(count))
    return counts.where(F.col(count) > 1)


def null_violations(df: DataFrame, required: list[str], ids: list[str], column: str = "column_name") -> DataFrame:
    """One row per input row and required column that is null in it (one scan)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    missing = F.filter(names, lambda x: x.isNotNull())
    return df.select(*ids, F.explode(missing).alias(column))


def check_violations(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the rule is false; an unknown result passes, as in SQL ``CHECK``."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~p)


def parent_keys(parent: DataFrame, parent_cols: list[str], cols: list[str]) -> DataFrame:
    """Distinct parent keys renamed to the child's column names."""
    return parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()


def fk_violations(df: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Child rows whose fully set foreign key has no parent; null keys are exempt."""
    return df.where(_all_set(cols)).join(parent_keys(parent, parent_cols, cols), cols, "left_anti")


def fk_flag(df: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str], flag: str) -> DataFrame:
    """``df`` plus boolean ``flag``: true where a fully set key has no parent."""
    keys = parent_keys(parent, parent_cols, cols).withColumn("_found", F.lit(True))
    joined = df.join(keys, cols, "left")
    return joined.withColumn(flag, _all_set(cols) & F.col("_found").isNull()).drop("_found")


def repeated_flag(df: DataFrame, key: list[str], flag: str) -> DataFrame:
    """``df`` plus boolean ``flag``: true on every row whose key occurs twice or more.

    The repeated keys are found by an aggregation and attached by a join, so a
    heavily repeated key is split by the adaptive skew-join handling rather
    than gathered into one window partition.
    """
    repeated = (
        df.where(_all_set(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select(*key).withColumn("_rep", F.lit(True))
    )
    joined = df.join(repeated, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col("_rep"), F.lit(False))).drop("_rep")


def cardinality(df: DataFrame, left: str, right: str) -> DataFrame:
    """How a link between two columns behaves: ``1:1``, ``1:N``, ``N:1`` or ``N:N``.

    Over distinct non-null pairs: the largest number of distinct right values
    for one left value, and the reverse.  One row.
    """
    pairs = df.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l IS NOT NULL AND r IS NOT NULL").distinct()
    per_left = pairs.groupBy("l").agg(F.count(F.lit(1)).alias("_n"))
    per_right = pairs.groupBy("r").agg(F.count(F.lit(1)).alias("_n"))
    r_per_l = per_left.agg(F.max("_n")).scalar()
    l_per_r = per_right.agg(F.max("_n")).scalar()
    one = df.sparkSession.range(1)
    out = one.select(
        F.coalesce(r_per_l, F.lit(0)).cast("bigint").alias("max_right_per_left"),
        F.coalesce(l_per_r, F.lit(0)).cast("bigint").alias("max_left_per_right"),
    )
    kind = (
        F.when((F.col("max_right_per_left") <= 1) & (F.col("max_left_per_right") <= 1), "1:1")
        .when(F.col("max_left_per_right") <= 1, "1:N")
        .when(F.col("max_right_per_left") <= 1, "N:1")
        .otherwise("N:N")
    )
    return out.withColumn("cardinality", kind)


def cardinality_report(links: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """``cardinality`` of several named links in one job.

    The distinct (link, left, right) pairs of all links form one union (values
    compared as text, which keeps equality as stored); two grouped counts
    give the largest fan-out each way per link.  One row per link.
    """
    pairs = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("link_name"), F.col(left).cast("string").alias("l"), F.col(right).cast("string").alias("r"))
        for name, df, left, right in links
    ]).where("l IS NOT NULL AND r IS NOT NULL").distinct()
    per_left = pairs.groupBy("link_name", "l").agg(F.count(F.lit(1)).alias("_n")).groupBy("link_name").agg(
        F.max("_n").alias("max_right_per_left"))
    per_right = pairs.groupBy("link_name", "r").agg(F.count(F.lit(1)).alias("_n")).groupBy("link_name").agg(
        F.max("_n").alias("max_left_per_right"))
    names = links[0][1].sparkSession.createDataFrame([(name,) for name, *_ in links], "link_name string")
    out = names.join(per_left, "link_name", "left").join(per_right, "link_name", "left").select(
        "link_name",
        F.coalesce("max_right_per_left", F.lit(0)).cast("bigint").alias("max_right_per_left"),
        F.coalesce("max_left_per_right", F.lit(0)).cast("bigint").alias("max_left_per_right"),
    )
    kind = (
        F.when((F.col("max_right_per_left") <= 1) & (F.col("max_left_per_right") <= 1), "1:1")
        .when(F.col("max_left_per_right") <= 1, "1:N")
        .when(F.col("max_right_per_left") <= 1, "N:1")
        .otherwise("N:N")
    )
    return out.withColumn("cardinality", kind)


def validate(frames: dict[str, DataFrame], specs: dict[str, TableSpec], tables: list[str]) -> DataFrame:
    """Count the violations of every named constraint of ``tables``.

    Constraints: ``pk_<table>`` (rows whose key has a null or repeats),
    ``fk_<table>_<columns>`` (rows whose set key has no parent) and
    ``ck_<table>_<check>`` (rows where the rule is false).  Foreign keys are
    attached as flags (left joins to the parents' distinct keys, broadcast by
    the adaptive planner when small), so all foreign-key and check rules of a
    table are counted in one aggregation over one scan; the key rule is one
    grouped count.  One row per constraint, zeros included.
    """
    parts = []
    for t in tables:
        spec, df = specs[t], frames[t]
        pk = pk_violations(df, list(spec.key), "_n").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
        parts.append(pk.select(F.lit(f"pk_{t}").alias("constraint_name"), F.lit(t).alias("table_name"), "violations"))
        flagged, counts = df, []
        for fk in spec.foreign_keys:
            flag = f"_fk_{fk.name}"
            flagged = fk_flag(flagged, list(fk.columns), frames[fk.parent], list(fk.parent_columns), flag)
            counts.append((f"fk_{t}_{fk.name}", F.count(F.when(F.col(flag), 1))))
        for c in spec.checks:
            counts.append((f"ck_{t}_{c.name}", F.count(F.when(~F.expr(c.predicate), 1))))
        if counts:
            row = flagged.agg(*[expr.alias(f"_c{i}") for i, (_, expr) in enumerate(counts)])
            stack = ", ".join(f"'{name}', `_c{i}`" for i, (name, _) in enumerate(counts))
            parts.append(row.selectExpr(f"stack({len(counts)}, {stack}) AS (constraint_name, violations)")
                         .select("constraint_name", F.lit(t).alias("table_name"), "violations"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("constraint_name", "table_name", F.col("violations").cast("bigint"))
