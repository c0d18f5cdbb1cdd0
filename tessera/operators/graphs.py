"""Lines and networks followed to any depth, a bounded number of Spark jobs at a time.

Both operators work in passes over a table of what is known so far, which each
pass writes to the shared folder: a lost executor costs part of one pass, and
no plan grows with the depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import write_snapshot
from tessera.session import fresh_dir


def lines_to_top(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """For each row, where its line of parents ends: ``top`` and the number of ``levels`` up to it.

    A line ends at a row whose parent is null or no row's id; such a row is its
    own top.  Lines that run into a circle have neither.  Ids are unique.

    Each pass replaces what a row points to by what that one points to, so lines
    of ``d`` levels take about ``log2(d)`` passes.  Rows that point to a top are
    done and no longer joined, so a top that many lead to is no hot spot.  A pass
    that finishes no line leaves only circles.
    """
    parents = df.select(F.col(id_col).alias("parent"))
    known = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("above")).join(parents, F.col("above") == F.col("parent"), "left")
    known = write_snapshot(known.select(
        "id", F.coalesce("parent", "id").alias("at"), F.col("parent").isNotNull().cast("bigint").alias("levels"), F.col("parent").isNull().alias("done")), "lines")
    left, before = known.where("NOT done").count(), None
    while left and left != before:
        further = known.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("levels").alias("more"), F.col("done").alias("ends"))
        moved = known.where("NOT done").join(further, "at").select("id", F.col("next").alias("at"), F.expr("levels + more").alias("levels"), F.col("ends").alias("done"))
        known = write_snapshot(known.where("done").unionByName(moved), "lines")
        left, before = known.where("NOT done").count(), left
    return known.select(F.col("id").alias(id_col), F.when(F.col("done"), F.col("at")).alias("top"), F.when(F.col("done"), F.col("levels")).alias("levels"))


def reach(edges: DataFrame, src: str, dst: str, seed: Column) -> DataFrame:
    """Every node that edges lead to from ``seed``, in their direction: ``node`` and the fewest ``steps``.

    The seed is there with 0 steps, unless it is null.  Repeated edges, loops and
    circles change nothing.  Each pass follows the edges of the nodes found in the
    one before and keeps those not seen yet; nodes lie in a folder per number of
    steps, so nothing is written twice.
    """
    spark = edges.sparkSession
    links = write_snapshot(edges.select(F.col(src).alias("node"), F.col(dst).alias("to")).where("node <> to").distinct(), "links")
    out = fresh_dir(spark, "reached")
    found, steps = spark.range(1).select(seed.cast(links.schema["node"].dataType).alias("node")).where("node IS NOT NULL"), 0
    schema = f"node {links.schema['node'].dataType.simpleString()}, steps bigint"
    while True:
        found.write.parquet(f"{out}/steps={steps}")
        newest = spark.read.schema(found.schema).parquet(f"{out}/steps={steps}")
        reached = spark.read.schema(schema).parquet(out)
        if newest.isEmpty():
            return reached
        found = links.join(newest, "node").select(F.col("to").alias("node")).distinct().join(reached.select("node"), "node", "left_anti")
        steps += 1
