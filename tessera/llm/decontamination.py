"""Documents that hold benchmark items, whole or with their parts in another order.

A passage shared by a document and an item is a tile: a run of equal words.
Greedy string tiling covers an item with the longest tiles first, so moved
sentences still count.  Tiles have at least ``SEED`` words, hence each holds a
run of that many words which document and item share; only documents with such
a seed are compared, and only their words within seeds.  A shorter text has one
seed, all its words, so a short item is found in documents that say nothing else.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import materialise, only_result_stays, own_id
from tessera.llm.words import SMALL_SLICE, hash_words, mix, shingles, split_words, text_slices

#: Words of the shortest tile.
SEED = 5
#: Bits of the table that says which seeds the benchmark may hold: 2 MB whatever its size.
TABLE_BITS = 24


def _seeds(batches):
    """Each item's word hashes and its seeds."""
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            words = split_words(texts)
            hashes = hash_words(words, fold_case=True)
            seeds, splits = shingles(hashes, words.splits, SEED, whole_if_short=True)
            yield pa.RecordBatch.from_arrays([
                rows.column("item_id"),
                pa.ListArray.from_arrays(words.splits.astype(np.int32), pa.array(hashes.view(np.int64))),
                pa.ListArray.from_arrays(splits.astype(np.int32), pa.array(seeds.view(np.int64))),
            ], names=["item_id", "item_words", "seeds"])


def _hits(batches, table: np.ndarray):
    """Documents with seeds that the table knows: these seeds, and the words within them.

    Words of seeds that don't touch are parted by a zero, which equals no word.
    """
    for batch in batches:
        for rows, texts in text_slices(batch, "text", SMALL_SLICE):
            words = split_words(texts)
            hashes = hash_words(words, fold_case=True)
            seeds, splits = shingles(hashes, words.splits, SEED, whole_if_short=True)
            slot = seeds >> np.uint64(64 - TABLE_BITS)
            hit = np.flatnonzero((table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
            row = np.searchsorted(splits, hit, "right") - 1
            found = []
            for i in np.unique(row):
                here = hit[row == i]
                starts = here - splits[i] + words.splits[i]
                inside = np.unique(np.minimum(starts[:, None] + np.arange(SEED), words.splits[i + 1] - 1))
                gaps = np.flatnonzero(np.diff(inside) > 1) + 1
                found.append((int(i), np.insert(hashes[inside], gaps, 0).view(np.int64), np.unique(seeds[here]).view(np.int64)))
            if found:
                ids = rows.column("doc_id").take(pa.array([i for i, _, _ in found]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([w for _, w, _ in found], pa.list_(pa.int64())), pa.array([s for _, _, s in found], pa.list_(pa.int64()))],
                    names=["doc_id", "doc_words", "seeds"])


def _windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of windows of unmarked words, and their Karp-Rabin hashes."""
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    base = np.uint64(0x9E3779B97F4A7C15)
    power = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words), base, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[: len(words)])])
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    # Each hash is brought to the same power, so equal windows have equal hashes wherever they start.
    return starts, mix((sums[starts + length] - sums[starts]) * power[len(words) - starts])


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """Non-overlapping equal runs of ``item`` and ``text``, longest first: (start in item, start in text, length)."""
    # The same length for both sides keeps their hashes comparable.
    size = max(len(item), len(text))
    a = np.concatenate([item, np.zeros(size - len(item), np.uint64)])
    b = np.concatenate([text, np.zeros(size - len(text), np.uint64)])
    free_a, free_b = a != 0, b != 0
    tiles, length = [], min(len(item), len(text))

    def matches(n: int):
        at_a, hash_a = _windows(a, free_a, n)
        at_b, hash_b = _windows(b, free_b, n)
        _, i, j = np.intersect1d(hash_a, hash_b, return_indices=True)
        return at_a[i], at_b[j]

    while length >= least:
        low, high = least - 1, length
        while low < high:  # a match of some length holds one of every smaller length
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(middle)[0]) else (low, middle - 1)
        length = low
        if length < least:
            break
        for i, j in sorted(zip(*(x.tolist() for x in matches(length)), strict=True)):
            if free_a[i : i + length].all() and free_b[j : j + length].all():
                free_a[i : i + length] = free_b[j : j + length] = False
                tiles.append((i, j, length))
    return tiles


def _coverage(batches):
    for pairs in batches:
        tiles = [greedy_tiles(i.view(np.uint64), d.view(np.uint64), min(SEED, len(i))) for i, d in zip(pairs.item_words, pairs.doc_words, strict=True)]
        yield pd.DataFrame({
            "doc_id": pairs.doc_id, "item_id": pairs.item_id, "n_tiles": [len(t) for t in tiles],
            "covered_words": [sum(n for _, _, n in t) for t in tiles], "item_words": [len(i) for i in pairs.item_words]})


@only_result_stays
def contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 50) -> DataFrame:
    """Pairs of a document and a benchmark item whose tiles cover ``percent`` of the item's words or more.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``benchmark`` ``item_id``
    (long) and ``text``; other columns are ignored.  Words are compared with
    A-Z taken as a-z.  Returns ``doc_id``, ``item_id``, ``n_tiles``,
    ``covered_words`` and ``item_words``.  Null and empty texts and rows without
    an id are in no pair.  An item of fewer than ``SEED`` words is in a pair with
    documents of exactly these words, as it stands in many others by chance.  Items that
    repeat an id, and documents that do, are compared row by row, and a pair
    then has the row with the largest coverage.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null")
    items = materialise(items.mapInArrow(_seeds, "item_id long, item_words array<long>, seeds array<long>"), "items")
    seeds = items.select("item_id", F.explode("seeds").alias("seed")).groupBy("item_id", "seed").agg(F.count("*").alias("uses"))
    slot = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    filled = seeds.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - TABLE_BITS}) & 63 as int))")).alias("bits"))
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    for at, bits in filled.collect():
        table[at] = bits & 0xFFFFFFFFFFFFFFFF
    hits = materialise(docs.mapInArrow(partial(_hits, table=table), "doc_id long, doc_words array<long>, seeds array<long>"), "hits")
    shared = hits.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed")
    # A seed covers SEED words at most wherever it stands in the item, so too few of them can't reach the coverage.
    pairs = shared.groupBy("doc_id", "item_id").agg(F.sum("uses").alias("n"))
    pairs = pairs.join(items.select("item_id", "item_words"), "item_id").where(F.col("n") * SEED * 100 >= F.size("item_words") * percent)
    pairs = pairs.join(hits.select("doc_id", "doc_words"), "doc_id").select("doc_id", "item_id", "item_words", "doc_words")
    covered = pairs.mapInPandas(_coverage, "doc_id long, item_id long, n_tiles long, covered_words long, item_words long")
    best = covered.where(F.col("covered_words") * 100 >= F.col("item_words") * percent).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("covered_words", "item_words", "n_tiles")).alias("best"))
    return best.select("doc_id", "item_id", "best.n_tiles", "best.covered_words", "best.item_words")


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold at least half of a benchmark item."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold at least half of a benchmark item; rows without an id are compared like others."""
    found = contaminated(docs.select(own_id().alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select(F.col("doc_id").alias("found_id")).distinct(), own_id() == F.col("found_id"), "left_anti")
