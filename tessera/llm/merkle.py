"""A Merkle tree over a dataset: one root digest, and for each row the proof that it belongs to it.

Rows are leaves, ranked within their group; one more tree joins the groups.  A
node is labelled with the interval of ranks that it covers, ``lo`` to ``hi``.
Eight neighbours share a parent, whose interval contains theirs.  A node finds
its ancestor by containment among the few nodes in the same bucket of ranks at
the ancestor's level, and its siblings are what the parent covers outside the
node's own interval.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import materialise
from tessera.operators.ranking import number_rows

FANOUT = 8


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256."""
    return F.sha2(text, 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, path: Column) -> Column:
    """The root to which a row's digest leads by the digests beside its path."""
    return F.aggregate(path, leaf, lambda below, beside: digest(F.concat(beside["before"], below, beside["after"])))


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _beside(siblings: Column, lo: Column, hi: Column) -> Column:
    """Digests of what a parent covers before and after the interval from ``lo`` to ``hi``."""
    return F.array(F.struct(_joined(F.filter(siblings, lambda s: s["hi"] < lo)).alias("before"),
                            _joined(F.filter(siblings, lambda s: s["lo"] > hi)).alias("after")))


def _bucket(height: int) -> Column:
    return F.expr(f"lo div {FANOUT**height}L")


def _parents(nodes: DataFrame, height: int, *kept: str) -> DataFrame:
    """The nodes of level ``height`` with their ``children``; a tree whose level below has one node ends there.

    On the first level a row that is alone in its tree stands for itself.
    """
    going_on = nodes.where(F.col("size") > FANOUT ** (height - 1)) if height > 1 else nodes
    runs = going_on.groupBy("tree", "size", _bucket(height).alias("bucket")).agg(
        F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", *kept))).alias("children"))
    first, last = F.col("children")[0], F.element_at("children", -1)
    return runs.select("tree", "size", first["lo"].alias("lo"), last["hi"].alias("hi"), "children",
                       F.when(F.col("size") == 1, first["digest"]).otherwise(digest(_joined(F.col("children")))).alias("digest"))


def _levels(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """All nodes above the leaves, the lowest level first; ``largest`` is the size of the largest tree."""
    levels = [materialise(_parents(leaves, 1, "row"), "tree-level")]
    while FANOUT ** len(levels) < largest:
        levels.append(materialise(_parents(levels[-1], len(levels) + 1), "tree-level"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The ``tree`` and ``digest`` of each tree's highest node."""
    return reduce(DataFrame.union, [nodes.where(F.col("size") <= FANOUT**height).select("tree", "digest") for height, nodes in enumerate(levels, 1)])


def _leaves_with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The ``row`` and ``digest`` of each leaf with its ``path``; ``above`` has the ``path`` from each tree's highest node on."""
    carried = [c for c in above.columns if c != "tree"]
    known = None
    for height in range(len(levels), 0, -1):
        nodes = levels[height - 1]
        here = nodes.where(F.col("size") <= FANOUT**height).join(above, "tree")
        if known is not None:
            ancestors = known.select("tree", _bucket(height + 1).alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                                     F.col("children").alias("siblings"), *carried)
            inner = nodes.where(F.col("size") > FANOUT**height).withColumn("bucket", _bucket(height + 1)).join(ancestors, ["tree", "bucket"])
            inner = inner.where("from <= lo AND hi <= to").withColumn("path", F.concat(_beside(F.col("siblings"), F.col("lo"), F.col("hi")), "path"))
            here = here.unionByName(inner.select(here.columns))
        known = here
    leaf = known.select("size", "children", F.explode("children").alias("own"), *carried)
    beside = _beside(F.col("children"), F.col("own.lo"), F.col("own.hi"))
    path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(beside, "path"))
    return leaf.select("own.row", "own.digest", *[path.alias(c) if c == "path" else c for c in carried])


def manifest(rows: DataFrame, leaf: str, group: str, order: list[str]) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all and the ``path`` of each row.

    ``leaf`` names the column with each row's digest.  Leaves stand in the order
    of the columns ``order`` within their ``group``, groups in their own order;
    nulls come first and form a group like any other, and rows equal in all of
    these are told apart by nothing, so end ``order`` with the digest.  While
    several nodes remain, each eight in a row, the last ones maybe fewer, become
    the digest of their digests.  ``path`` has, per level upwards, the digests
    ``before`` and ``after`` the node among its siblings: ``fold`` leads from the
    leaf to the root by them.  Columns of ``rows`` with these names are replaced.
    An empty table has no root.
    """
    rows = materialise(rows.drop("subroot", "root", "path"), "leaves")  # sorting reads them twice
    ranked = number_rows(rows.select(F.struct(*rows.columns).alias("row")), [F.col(f"row.{c}").asc_nulls_first() for c in [group, *order]])
    group = F.col(f"row.{group}")
    groups = ranked.groupBy(group.alias("name")).agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    groups = materialise(groups, "groups")
    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    rank = F.col("position") - F.col("tree")
    leaves = ranked.join(groups, group.eqNullSafe(F.col("name"))).select(
        "tree", "size", rank.alias("lo"), rank.alias("hi"), F.col(f"row.{leaf}").alias("digest"), "row")
    levels = _levels(leaves, largest)

    rank = F.col("position") - 1
    subroots = number_rows(_tops(levels), [F.col("tree")]).select(
        F.lit(0).alias("tree"), F.lit(n_groups).alias("size"), rank.alias("lo"), rank.alias("hi"), "digest", F.struct("tree").alias("row"))
    joined = _levels(subroots, n_groups)
    top = _tops(joined).select("tree", F.col("digest").alias("root"), F.expr("CAST(array() AS array<struct<before:string,after:string>>)").alias("path"))
    above = _leaves_with_paths(joined, top).select("row.tree", F.col("digest").alias("subroot"), "root", "path")
    return _leaves_with_paths(levels, materialise(above, "subroots")).select("row.*", "subroot", "root", "path")
