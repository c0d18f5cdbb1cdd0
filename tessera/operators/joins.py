"""Join shapes beyond a plain equi-join.

Equi-joins are left to Spark's planner with adaptive execution: a side is
broadcast only when its measured size is under the broadcast threshold,
otherwise the join shuffles (and splits skewed partitions).  The helpers
here cover self-joins, parent lookups, edges joined to both endpoints,
natural joins and non-equi joins.  For a non-equi join too, Spark chooses
from its own estimate of the sides' bytes what to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pairs_sharing(df: DataFrame, by: str, id_col: str, cols: list[str] | None = None) -> DataFrame:
    """Ordered pairs of different rows with equal non-null ``by``, both orientations.

    An equi-join on ``by`` with the residual ``a.id <> b.id``.  The output is
    quadratic in the size of each ``by`` group by definition.
    """
    cols = cols or [id_col]
    base = df.where(F.col(by).isNotNull())
    a = base.select(F.col(by).alias("_by"), *[F.col(c).alias(f"{c}_a") for c in cols])
    b = base.select(F.col(by).alias("_by"), *[F.col(c).alias(f"{c}_b") for c in cols])
    return a.join(b, "_by").where(F.col(f"{id_col}_a") != F.col(f"{id_col}_b")).withColumnRenamed("_by", by)


def with_parent(df: DataFrame, id_col: str, parent_col: str, cols: list[str], prefix: str = "parent_") -> DataFrame:
    """Each row with its parent's ``cols`` as ``prefix + col``; roots and orphans drop out."""
    parent = df.select(F.col(id_col).alias("_pid"), *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(parent, F.col(parent_col) == F.col("_pid")).drop("_pid")


def with_endpoints(edges: DataFrame, nodes: DataFrame, src: str, dst: str, node_id: str, cols: list[str],
                   src_prefix: str = "src_", dst_prefix: str = "dst_") -> DataFrame:
    """Edges with the ``cols`` of both end nodes; edges with a missing end drop out.

    Two equi-joins on the node key; repeated edges each keep their row.
    """
    s = nodes.select(F.col(node_id).alias("_s"), *[F.col(c).alias(src_prefix + c) for c in cols])
    d = nodes.select(F.col(node_id).alias("_d"), *[F.col(c).alias(dst_prefix + c) for c in cols])
    return edges.join(s, F.col(src) == F.col("_s")).join(d, F.col(dst) == F.col("_d")).drop("_s", "_d")


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on every column name the two sides share; each shared column once."""
    shared = [c for c in left.columns if c in right.columns]
    return left.join(right, shared, "inner")


def theta_join(left: DataFrame, right: DataFrame, cond: Column) -> DataFrame:
    """Join on a condition with no equality.

    Spark broadcasts a side that it estimates to be small, and otherwise pairs
    partitions with each other.
    """
    return left.join(right, cond, "inner")
