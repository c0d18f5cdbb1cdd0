"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import materialise


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among it and them.

    ``larger_only``: every node's larger neighbours are linked; otherwise each
    node and its smaller neighbours are.
    """
    around = edges if not larger_only else edges.union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("centre"))
    if larger_only:
        linked = moved.where(F.col("a") > F.col("centre")).select("a", "b")
    else:
        linked = moved.select("a", "b").union(least.select("a", F.col("least").alias("b")))
    return linked.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``, in any direction, repeated or
    not.  Returns ``node`` and ``component`` for every node that is linked with
    another one; links of a node to itself and links with a null end are
    ignored.  Neighbours are tied to ever smaller nodes until each component is
    a star around its smallest node, which takes about as many passes as the
    logarithm of the longest path.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialise(edges, "links")
    before = _state(edges)
    while before[0]:
        edges = materialise(_star(_star(edges, larger_only=True), larger_only=False), "links")
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
