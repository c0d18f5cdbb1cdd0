"""Which holders have the whole of a set of items, or the most of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_root

#: Meetings of a holder with a demander over an item that one task counts, about.
MEETINGS = 1_000_000
#: Share of holders, those of the most items, that are compared first.
LARGEST = 0.01


def best_covers(holdings: DataFrame, holder: str, demands: DataFrame, demander: str, item: str) -> DataFrame:
    """For each ``demander``, every ``holder`` of the most of the items that it demands.

    Returns both with ``wanted``, the number of different items demanded, and
    ``held``, how many of them the holder has; equal numbers mean all.  Repeated
    rows count once, null items and holders not at all, and a demander of whose
    items nobody has any drops out.

    Holders with the same items are compared once, through the least of them, so
    the many who have just one popular item cost no more than one of them.  The
    holders of the largest sets come first: how much they cover tells which
    smaller sets can't be the best and needn't be compared.  The others are dealt
    out by their number, so a task gets no more of them in a larger table.
    """
    wants = demands.select(demander, item).where(F.col(item).isNotNull()).distinct()
    own = holdings.select(holder, item).where(F.col(holder).isNotNull() & F.col(item).isNotNull()).join(wants.select(item).distinct(), item, "left_semi")
    sets = own.groupBy(holder).agg(F.array_sort(F.collect_set(item)).alias("items"))
    work_root(holdings.sparkSession)
    members = sets.join(sets.groupBy("items").agg(F.min(holder).alias("like")), "items").select(holder, "like", "items").checkpoint()
    firsts = members.where(F.col(holder) == F.col("like")).select("like", F.size("items").alias("size"), F.explode("items").alias(item))
    meetings = firsts.groupBy(item).agg(F.count(F.lit(1)).alias("holders")).join(wants.groupBy(item).agg(F.count(F.lit(1)).alias("demanders")), item)
    tasks = -(-(meetings.agg(F.sum(F.col("holders") * F.col("demanders"))).first()[0] or 1) // MEETINGS)
    large = members.agg(F.percentile_approx(F.size("items"), 1 - LARGEST)).first()[0] or 0

    def common(sets: DataFrame, wants: DataFrame) -> DataFrame:
        met = sets.repartition(tasks, item).join(wants, item).where("size >= least")
        return met.repartition(tasks, demander, "like").groupBy(demander, "like").agg(F.count(F.lit(1)).alias("held"), F.max("least").alias("least")).where("held >= least")

    least = common(firsts.where(F.col("size") >= large), wants.withColumn("least", F.lit(1))).groupBy(demander).agg(F.max("held").alias("least"))
    near = common(firsts, wants.join(least, demander, "left").withColumn("least", F.coalesce("least", F.lit(1))))
    most = near.groupBy(demander).agg(F.max("held").alias("held"))
    sizes = wants.groupBy(demander).agg(F.count(F.lit(1)).alias("wanted"))
    best = near.join(most, [demander, "held"]).join(sizes, demander)
    return best.join(members.select(holder, "like"), "like").select(demander, holder, "wanted", "held")
