"""Quantified comparisons and entity questions with SQL semantics.

Spark SQL has no ``x op ALL (subquery)`` / ``x op ANY (subquery)``, and its
``NOT IN`` is planned as a null-aware broadcast join.  Here the compared set
is summarised once (row count, non-null count, minimum, maximum) as a scalar
subquery: Spark runs it as one aggregation job and inlines the result, so the
main query is a plain filter over its scan with no join at all, and nothing
is broadcast whose size grows with the data.

Quantifier truth table (first case that applies):

=========================================  ================  ================
case                                       ``x op ALL S``    ``x op ANY S``
=========================================  ================  ================
S is empty (even if x is null)             true              false
comparison with the extreme settles it     false if it fails true if it holds
x is null, or S holds a null               unknown           unknown
otherwise                                  true              false
=========================================  ================  ================

The hardest value for ``>``/``>=`` is the maximum and the easiest the
minimum; ``<``/``<=`` reverse them.  Only rows where the quantified
comparison is *true* are returned, as in a ``WHERE`` clause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
}


def set_summary(values: DataFrame, col: str) -> Column:
    """Scalar-subquery struct ``(n, n_values, lo, hi)`` of column ``col``."""
    c = F.col(col)
    return values.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.count(c).alias("n_values"),
            F.min(c).alias("lo"),
            F.max(c).alias("hi"),
        )
    ).scalar()


def _extremes(op: str, summary: Column) -> tuple[Column, Column]:
    hardest, easiest = ("hi", "lo") if op in (">", ">=") else ("lo", "hi")
    return summary[hardest], summary[easiest]


def quantified_all(x: Column, op: str, summary: Column) -> Column:
    """True exactly where ``x op ALL S`` is true under SQL rules."""
    hardest, _ = _extremes(op, summary)
    n, nv = summary["n"], summary["n_values"]
    return (n == 0) | (x.isNotNull() & (nv == n) & _OPS[op](x, hardest))


def quantified_any(x: Column, op: str, summary: Column) -> Column:
    """True exactly where ``x op ANY S`` is true under SQL rules."""
    _, easiest = _extremes(op, summary)
    return (summary["n_values"] > 0) & x.isNotNull() & F.coalesce(_OPS[op](x, easiest), F.lit(False))


def compare_all(df: DataFrame, col: str, op: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` where ``df.col op ALL (SELECT other_col FROM other)`` holds."""
    return df.where(quantified_all(F.col(col), op, set_summary(other, other_col)))


def compare_any(df: DataFrame, col: str, op: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` where ``df.col op ANY (SELECT other_col FROM other)`` holds."""
    return df.where(quantified_any(F.col(col), op, set_summary(other, other_col)))


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` where ``col NOT IN (SELECT other_col FROM other)`` is true.

    Not an anti-join: a single null in the set makes the predicate unknown for
    every row, and a null probe survives only an empty set.  The set's counts
    decide those cases; membership is a shuffle-capable ``left_anti`` join
    (Spark's adaptive planner broadcasts the set only if it proves small).
    """
    s = set_summary(other, other_col)
    x = F.col(col)
    keep = (s["n"] == 0) | ((s["n_values"] == s["n"]) & x.isNotNull())
    members = other.select(F.col(other_col).alias("_member")).where(F.col("_member").isNotNull()).distinct()
    return df.where(keep).join(members, x == F.col("_member"), "left_anti")


def having_all(df: DataFrame, key: str | list[str], preds: list[Column]) -> DataFrame:
    """Keys with, for every predicate, at least one row where it is true.

    The rows may differ per predicate ("bought a red car and a white car").
    One grouped aggregation of ``bool_or`` flags replaces a chain of ``IN``
    subqueries or an ``INTERSECT``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    flags = [F.bool_or(F.coalesce(p, F.lit(False))).alias(f"_p{i}") for i, p in enumerate(preds)]
    grouped = df.groupBy(*keys).agg(*flags)
    return grouped.where(F.expr(" AND ".join(f"_p{i}" for i in range(len(preds))))).select(*keys)


def having_only(df: DataFrame, key: str | list[str], pred: Column) -> DataFrame:
    """Keys with at least one row and no row where ``pred`` is false.

    An unknown ``pred`` is not a counterexample, as with ``all MINUS
    counterexamples`` in SQL.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grouped = df.groupBy(*keys).agg(F.bool_and(F.coalesce(pred, F.lit(True))).alias("_only"))
    return grouped.where("_only").select(*keys)


def having_none(population: DataFrame, df: DataFrame, on: str | list[str], pred: Column) -> DataFrame:
    """Rows of ``population`` with no row of ``df`` (same key) where ``pred`` is true."""
    keys = [on] if isinstance(on, str) else list(on)
    matches = df.where(pred).select(*keys).distinct()
    return population.join(matches, keys, "left_anti")


def peers_of(df: DataFrame, entity: str, via: str, seed: Column, include_seed: bool = False) -> DataFrame:
    """Entities sharing at least one ``via`` value with the ``seed`` entity.

    ``seed`` is a literal or a scalar-subquery column.  Each entity appears
    once; the seed itself only when ``include_seed``.
    """
    shared = df.where(F.col(entity) == seed).select(via).where(F.col(via).isNotNull())
    peers = df.join(shared, via, "left_semi").select(entity).distinct()
    return peers if include_seed else peers.where(F.col(entity) != seed)


def edge_roles(nodes: DataFrame, edges: DataFrame, node: str, src: str, dst: str) -> DataFrame:
    """Role of every node: ``sends_only``, ``receives_only``, ``both`` or ``neither``.

    Both edge ends are projected into one column and reduced by a single
    aggregation (a self loop counts as sending and receiving); edges naming
    unknown nodes affect no row.
    """
    ends = edges.select(F.col(src).alias(node), F.lit(True).alias("_s"), F.lit(False).alias("_r")).unionByName(
        edges.select(F.col(dst).alias(node), F.lit(False).alias("_s"), F.lit(True).alias("_r"))
    )
    flags = ends.groupBy(node).agg(F.bool_or("_s").alias("_sends"), F.bool_or("_r").alias("_receives"))
    sends = F.coalesce(F.col("_sends"), F.lit(False))
    receives = F.coalesce(F.col("_receives"), F.lit(False))
    role = (
        F.when(sends & receives, "both")
        .when(sends, "sends_only")
        .when(receives, "receives_only")
        .otherwise("neither")
    )
    return nodes.join(flags, node, "left").select(*nodes.columns, role.alias("role"))
