"""What each text filter removes on its own and beside the others, for every order of applying them.

A document is removed by the first filter of an order that it fails.  With a
matrix that holds 0 where a document fails a filter and infinity elsewhere, and
one with the position of each filter in each order, that first step is their
min-plus product.  Documents that fail the same filters and carry the same
labels act alike, so the product is taken once for all of them, by their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import hash_words, mix, split_words, text_slices

#: Short; repetitive; shouting; with symbols of markup or code; copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 100, 80, 10
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _fails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters of single texts that each row fails, as bits of ``mask`` in the order of FILTERS."""
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            words = split_words(texts)
            n_words = np.diff(words.splits)
            owner = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
            _, first = np.unique(hash_words(words, fold_case=False) ^ mix(owner + np.uint64(1)), return_index=True)
            distinct = np.bincount(owner[first].astype(np.int64), minlength=len(texts))
            capitals = _sums((words.data >= 65) & (words.data <= 90), words.offsets)
            points = _sums((words.data & 0xC0) != 0x80, words.offsets)
            failed = (n_words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * n_words,
                      100 * capitals > MOST_CAPITALS_PERCENT * points, _sums(_SYMBOL[words.data], words.offsets) > 0)
            mask = sum(f.astype(np.int32) << i for i, f in enumerate(failed))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "part", "digest")), pa.array(mask, pa.int32())],
                                             names=["doc_id", "part", "digest", "mask"])


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Numbers of documents by ``part``, failed filters ``mask`` (bits in the order of FILTERS), ``good`` and ``toxic``.

    Copies of a text fail the same filters of single texts, so only their
    numbers and least id meet: a text with any number of copies is one row per
    part and label.
    """
    one_text = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)).alias("digest"), F.col("text").cast("string").alias("text"),
    ).mapInArrow(_fails, "doc_id long, part string, digest binary, mask int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = one_text.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]).groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    # Of the rows of a kind, those with the least id may be the text's first; rows without an id come after all others.
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("n").alias("times"))
    copies = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(first).alias("first"))
    copies = copies.withColumn("least", F.min(F.struct("first.no_id", "first.doc_id")).over(Window.partitionBy("digest")))
    copies = copies.withColumn("originals", F.when(F.col("least") == F.struct("first.no_id", "first.doc_id"), F.col("first.times")).otherwise(0))
    copy = F.lit(1 << FILTERS.index("E"))
    split = F.explode(F.array(F.struct("mask", F.col("originals").alias("n")),
                              F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - F.col("originals")).alias("n"))))
    return copies.select("part", "good", "toxic", split.alias("s")).groupBy("part", "good", "toxic", "s.mask").agg(F.sum("s.n").alias("n"))


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The min-plus product: per row of ``fails`` and order, the place of the first failed filter; infinity if none."""
    return (np.where(fails, 0.0, np.inf)[:, None, :] + places).min(axis=2)


def _interactions(kinds: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its rows of ``failed_filters``."""
    size = len(FILTERS)
    orders = np.array(list(permutations(range(size))))
    places = np.argsort(orders, axis=1)
    mask, n = kinds["mask"].to_numpy(), kinds["n"].to_numpy()
    fails = (mask[:, None] >> np.arange(size) & 1).astype(bool)
    step = removal_steps(fails, places)

    def scatter(weights: np.ndarray) -> np.ndarray:
        """Per order and step, the weights of what is removed there."""
        out = np.zeros((len(orders), size), np.int64)
        kind, order = np.nonzero(np.isfinite(step))
        np.add.at(out, (order, step[kind, order].astype(int)), weights[kind])
        return out

    removed = scatter(n)
    failing = (fails * n[:, None]).sum(axis=0)
    alone = (fails & (fails.sum(axis=1) == 1)[:, None]).T @ n
    shapley = np.bincount(orders.ravel(), removed.ravel(), size).astype(np.int64)
    columns = {
        "kept": n.sum() - removed.cumsum(axis=1), "removed": removed, "redundant": failing[orders] - removed, "unique_fails": alone[orders],
        "good_lost": scatter(n * kinds["good"].to_numpy()), "toxic_lost": scatter(n * kinds["toxic"].to_numpy()), "shapley": shapley[orders],
    }
    return pd.DataFrame({
        "part": kinds["part"].iloc[0], "filter_order": np.repeat(["".join(FILTERS[i] for i in order) for order in orders], size),
        "step": np.tile(np.arange(1, size + 1), len(orders))} | {name: columns[name].ravel() for name in COUNTS})


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the filters interact: one row per part, order of the filters and step.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.  A part is
    a language; documents without one form the part "".  A null text is empty.
    A text's documents with the least id are its originals, also if rows repeat
    that id; all others are copies, and those without an id come last.  A
    document has a label if any of its rows in ``labels`` gives it.  Without
    documents there are no parts.

    Counts, all of documents of the part: ``kept`` after the step, ``removed``
    in it, ``redundant`` (they fail the step's filter but went before),
    ``unique_fails`` (they fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed in the step, with that label), ``shapley`` (removed
    by the filter, summed over all orders).
    """
    kinds = failed_filters(docs, labels)
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return kinds.groupBy("part").applyInPandas(_interactions, schema)


def documents_by_filter_order(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents in ``folder``."""
    return audit(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
