"""Moving an existing sharded layout to shards of other sizes with the least traffic.

Each old shard is divided into blocks by a hash of the document id.  How many
bytes go from which old shard to which new one is a transport problem: supplies
are the old sizes, demands the new capacities, and a byte costs nothing where
it stays.  It is solved as a minimum-cost flow between shards, a graph whose
size depends on the number of shards alone; blocks then follow the flow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tessera.llm.store import materialise
from tessera.session import fresh_dir

#: Blocks of each old shard: the finest portion that moves as a whole.
BLOCKS = 4096


def min_cost_flow(supply: list[int], demand: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts to send from each source to each sink, at the least total cost.

    Successive shortest paths: each round sends as much as possible along the
    cheapest way from an unsent supply to an unmet demand, which may take back
    earlier amounts.  ``sum(supply)`` must equal ``sum(demand)``.
    """
    supply, demand = list(supply), list(demand)
    sources, sinks = range(len(supply)), range(len(demand))
    sent = [[0] * len(demand) for _ in supply]
    while any(supply):
        far = [0 if supply[i] else math.inf for i in sources] + [math.inf] * len(demand)
        via = [None] * len(far)
        changed = True
        while changed:
            changed = False
            for i in sources:
                for j in sinks:
                    k = len(supply) + j
                    if far[i] + cost[i][j] < far[k]:
                        far[k], via[k], changed = far[i] + cost[i][j], i, True
                    if sent[i][j] and far[k] - cost[i][j] < far[i]:
                        far[i], via[i], changed = far[k] - cost[i][j], k, True
        end = min((j for j in sinks if demand[j]), key=lambda j: far[len(supply) + j])
        path, node = [], len(supply) + end
        while via[node] is not None:
            path.append((via[node], node))
            node = via[node]
        amount = min([supply[node], demand[end], *(sent[b][a - len(supply)] for a, b in path if a >= len(supply))])
        for a, b in path:
            if a < len(supply):
                sent[a][b - len(supply)] += amount
            else:
                sent[b][a - len(supply)] -= amount
        supply[node] -= amount
        demand[end] -= amount
    return sent


def plan_moves(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each block, given as old shard, block and bytes, for equal new sizes."""
    old = sorted({s for s, _, _ in blocks})
    total = sum(n for _, _, n in blocks)
    supply = [sum(n for s, _, n in blocks if s == o) for o in old]
    demand = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    sent = min_cost_flow(supply, demand, [[int(o != j) for j in range(shards)] for o in old])
    open_ = [[float(x) for x in row] for row in sent]
    room = [float(d) for d in demand]
    to = {}
    # Largest first, each to where most of the flow is still open; what rounding leaves goes where there is most room.
    for shard, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        row = open_[old.index(shard)]
        j = max(range(shards), key=lambda j: (min(row[j], room[j]) >= size, min(row[j], room[j]) if row[j] >= size else room[j], j == shard))
        to[shard, block] = j
        row[j] -= size
        room[j] -= size
    return to


def text_bytes() -> Column:
    """Bytes a document takes: its text in UTF-8, and one more."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def reshard(docs: DataFrame, old_shard: Column, shards: int) -> tuple[DataFrame, DataFrame]:
    """Rewrite ``docs``, now in shards ``old_shard``, into ``shards`` shards of near equal bytes.

    Returns the documents in their new layout, with columns ``shard`` and
    ``old_shard`` and all others, and the moves (``old_shard``, ``block``,
    ``shard``).  Only shards that win or lose documents are written again, below
    the session's shared folder; the others are read where they are.  ``docs``
    needs ``doc_id`` and ``text``, both may be null; columns named ``shard``,
    ``old_shard`` or ``block`` are replaced.  Documents without an old shard
    count as stored in shard -1, which none stays in.  Sizes differ by about the size of
    the largest block, which a single very long document can be.
    """
    spark = docs.sparkSession
    # Rows without an id, or sharing one, are told apart by their text.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int")
    placed = docs.drop("shard").withColumns({"old_shard": F.coalesce(old_shard.cast("int"), F.lit(-1)), "block": block})
    sizes = placed.groupBy("old_shard", "block").agg(F.sum(text_bytes()).alias("bytes"))
    moves = plan_moves([tuple(r) for r in sizes.collect()], shards)  # as many rows as there are blocks
    plan = spark.createDataFrame([(*k, v) for k, v in moves.items()], "old_shard int, block int, shard int")
    touched = {s for (o, _), s in moves.items() if o != s} | {o for (o, _), s in moves.items() if o != s}
    moved = placed.join(F.broadcast(plan), ["old_shard", "block"])  # at most old shards x BLOCKS rows
    changed = F.col("shard").isin(sorted(touched)) if touched else F.lit(False)
    folder = fresh_dir(spark, "shards")
    rewritten = moved.where(changed)
    rewritten.write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(rewritten.schema).parquet(folder).select(rewritten.columns)
    return (written if touched.issuperset(range(shards)) else written.union(moved.where(~changed))), plan


def balanced_shards(spark: SparkSession, folder: str, shards: int = 8, old_shards: int = 6) -> DataFrame:
    """Documents stored by source in ``old_shards`` shards, moved to ``shards`` equal ones.

    Returns each document's size, text checksum, shard and position there.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    layout, _ = reshard(docs, F.pmod(F.xxhash64("source"), F.lit(old_shards)), shards)
    rows = materialise(layout.select(
        "doc_id", text_bytes().alias("size"), F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
        "shard", "old_shard", "block"), "placed")
    # Positions: those of earlier blocks of the shard first, then the order within the block.
    counts = rows.groupBy("shard", "old_shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("shard").orderBy("old_shard", "block").rowsBetween(W.unboundedPreceding, -1))
    starts = counts.withColumn("before", F.coalesce(before, F.lit(0))).drop("n")
    place = F.row_number().over(W.partitionBy("shard", "old_shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(starts, ["shard", "old_shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("place") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "old_shard")
