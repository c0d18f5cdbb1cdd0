"""Quality rules for documents, with a cutoff per stratum that rarely rejects good ones.

Fixed rules reject very short and very repetitive texts.  The rest get a score:
the largest of four shares (symbols, repeated lines, repeated word windows,
capital letters), each over the value from which it is conspicuous.  Labelled
documents choose the score from which documents are rejected, per stratum: a
cutoff is only allowed if an exact binomial test shows that it rejects no more
than a set share of the good documents, at a confidence that holds for all
strata together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import materialise
from tessera.llm.words import SMALL_SLICE, hash_words, shingles, split_words, text_slices

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
#: Words of the windows whose repetition within a text counts.
WINDOW = 8
#: Cutoffs to choose from: powers of two in quarter steps, 1 being conspicuous.
STEPS, FIRST, LAST = 4, -16, 16
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    data, at = words.data, words.offsets
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] = 1
    inside[words.ends] -= 1
    letter = np.cumsum(inside[:-1], dtype=np.int8) > 0

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    windows, splits = shingles(hash_words(words, fold_case=False), words.splits, WINDOW, whole_if_short=False)
    repeated = np.zeros(len(texts), np.int64)
    for i, (a, b) in enumerate(zip(splits[:-1], splits[1:], strict=True)):
        order = np.argsort(windows[a:b], kind="stable")
        same = np.diff(windows[a:b][order]) == 0
        if same.any():
            twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            edges = np.bincount(twice, minlength=b - a + WINDOW) - np.bincount(twice + WINDOW, minlength=b - a + WINDOW)[: b - a + WINDOW]
            repeated[i] = (np.cumsum(edges) > 0).sum()
    lines, again = [], []
    for text in texts.to_pylist():
        filled = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        lines.append(len(filled))
        again.append(len(filled) - len(set(filled)))
    return [np.diff(words.splits), count(letter & ((data & 0xC0) != 0x80)), count(_SYMBOL[data]), np.array(again), repeated,
            np.array(lines), count((data >= 65) & (data <= 90))]


def _measured(batches, columns: list[str]):
    for batch in batches:
        for rows, texts in text_slices(batch, "text", SMALL_SLICE):
            values = [pa.array(x.astype(np.int64)) for x in _measure(texts)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), *values], names=[*columns, *MEASURES])


def measure(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The counts in MEASURES of each whole text (null: none), beside ``columns`` of ``docs``."""
    kinds = [docs.schema[c] for c in columns]
    schema = ", ".join([f"`{k.name}` {k.dataType.simpleString()}" for k in kinds] + [f"{m} long" for m in MEASURES])

    def measured(batches):
        return _measured(batches, columns)

    return docs.select(*columns, F.col("text").cast("string").alias("text")).mapInArrow(measured, schema)


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def score() -> Column:
    """How conspicuous a text is: the largest of its shares, each over the value at which it stands out."""
    share = lambda part, whole, usual: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)) / usual
    return F.greatest(share("n_symbols", "n_words", 0.1), share("n_dup_lines", "n_lines", 0.3),
                      share("n_repeat_words", "n_words", 0.2), share("n_capitals", "word_chars", 0.2))


def _step() -> Column:
    """The highest cutoff that the score reaches; below the lowest one FIRST - 1."""
    return F.when(F.col("score") > 0, F.greatest(F.lit(FIRST - 1), F.least(F.lit(LAST), F.floor(F.log2("score") * STEPS + 1e-9)))).otherwise(FIRST - 1).cast("int")


def rejections_bounded(rejected: int, good: int, share: float, doubt: float) -> bool:
    """Whether ``rejected`` of ``good`` rules out, but for a chance of ``doubt``, that over ``share`` are rejected.

    The exact one-sided binomial test; the same as a Clopper-Pearson bound of at most ``share``.
    """
    if rejected >= good:
        return False
    terms = [math.lgamma(good + 1) - math.lgamma(i + 1) - math.lgamma(good - i + 1) + i * math.log(share) + (good - i) * math.log1p(-share) for i in range(rejected + 1)]
    top = max(terms)
    return top + math.log(sum(math.exp(t - top) for t in terms)) <= math.log(doubt)


def choose_cutoff(counts: pd.DataFrame, share: float, doubt: float) -> int | None:
    """The cutoff step for one stratum, from numbers of ``good`` and ``bad`` documents by ``step``.

    Cutoffs are tested from the highest down until one fails, which needs no
    further correction.  Of those that pass, the one is taken that rejects most
    bad documents, a good one weighing as much as ten; the highest if several do.
    """
    steps = range(LAST, FIRST - 1, -1)
    good, bad, best, chosen = int(counts.good.sum()), int(counts.bad.sum()), 0.0, None
    for s in steps:
        above = counts[counts.step >= s]
        if not good or not rejections_bounded(int(above.good.sum()), good, share, doubt):
            break
        gain = above.bad.sum() / max(bad, 1) - 10 * above.good.sum() / good
        if gain > best:
            best, chosen = gain, s
    return chosen


def cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, share: float, doubt: float) -> DataFrame:
    """``stratum`` and ``cutoff`` (a step) for each stratum whose labelled documents allow one."""
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    judged = measured.where(~base_failed()).withColumn("step", _step()).join(labels, "doc_id")
    counts = judged.groupBy(stratum, "step").agg(
        F.sum((F.col("good") == 1).cast("long")).alias("good"), F.sum((F.col("good") != 1).cast("long")).alias("bad"))
    strata = max(1, judged.select(stratum).distinct().count())

    def chosen(rows: pd.DataFrame) -> pd.DataFrame:
        cutoff = choose_cutoff(rows, share, doubt / strata)
        return pd.DataFrame({stratum: rows[stratum][:1], "cutoff": [cutoff]}).dropna(subset=["cutoff"]).astype({"cutoff": "int32"})

    return counts.groupBy(stratum).applyInPandas(chosen, f"{stratum} string, cutoff int")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", share: float = 0.05, doubt: float = 0.1, beside: Sequence[str] = ()) -> DataFrame:
    """Measures and verdict for each document.

    ``docs`` needs ``doc_id``, ``text`` and the column ``stratum``; ``labels``
    ``doc_id`` and ``quality`` (1: good; the better one holds where labels
    disagree).  Returns ``doc_id``, ``stratum``, the MEASURES, ``score``,
    ``base_failed`` and ``kept``, one row per row of ``docs``, and its columns
    ``beside``.

    At most ``share`` of each stratum's good documents are rejected by the
    cutoffs, unless chance, at most ``doubt`` for all strata together, deceives.
    A stratum without enough labelled documents gets no cutoff: there only the
    fixed rules reject.  A null stratum is one of its own.  A null text counts
    as empty and fails.
    """
    docs = docs.withColumn(stratum, F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    measured = materialise(measure(docs, ["doc_id", stratum, *beside]).withColumn("score", score()), "measures")
    # Strata that have a cutoff have dozens of labelled documents each, so one small map holds them all.
    found = cutoffs(measured, labels, stratum, share, doubt).agg(F.map_from_entries(F.collect_list(F.struct(stratum, "cutoff"))).alias("cutoffs"))
    return measured.withColumn("cutoffs", found.scalar()).withColumn("cutoff", F.element_at("cutoffs", F.col(stratum))).select(
        "doc_id", stratum, *MEASURES, "score", base_failed().alias("base_failed"),
        (~base_failed() & (F.col("cutoff").isNull() | (_step() < F.col("cutoff")))).alias("kept"), *beside)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for all documents."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", *MEASURES[:5], "base_failed", "kept", "score", "lang")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject, each row by its own text, whatever its id."""
    text = docs.text.cast("string")
    row = {"doc_id": docs.doc_id, "lang": F.coalesce(docs.lang.cast("string"), F.lit("")), "text_key": F.xxhash64(text), "text_check": F.xxhash64(F.lit(1), text)}
    judged = judge(docs.select(docs.text, *(value.alias(name) for name, value in row.items())), spark.read.parquet(f"{folder}/labels.parquet"),
                   beside=["text_key", "text_check"])
    rejected = judged.where("not kept").select(*row).distinct()
    return docs.join(rejected, [value.eqNullSafe(rejected[name]) for name, value in row.items()], "left_anti")
