"""Removal of long passages that an earlier document holds already.

Texts are cut into chunks where their own content says so: a gear rolling
hash of the text's last 16 bytes is read at every word end, and a chunk ends where it
falls into a fixed quarter of its range.  A passage therefore gets the same
chunks wherever it stands, whatever was inserted before it.  As chunks are
short, each is compared together with the two after it, by digest over all
documents; runs of chunks that earlier documents hold, long enough to be a
passage, are cut out.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared_keys import held_by_several
from tessera.llm.store import materialise
from tessera.llm.words import Words, hash_words, mix, split_words, text_slices

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def gear_hash(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash after each byte: every step shifts the hash left by one and adds the byte's value.

    It starts anew at each of ``offsets``, so that a text's hashes don't depend on the one before it.
    """
    value = _GEAR[data]
    for step in (1, 2, 4, 8):
        before = value[:-step] << np.uint16(step)
        across = (offsets[:, None] - np.arange(1, step + 1)).ravel()
        before[across[(across >= 0) & (across < len(before))]] = 0
        value[step:] = value[step:] + before
    return value


def chunks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions where chunks start and end, and their digests; every text ends its last chunk."""
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    cut = gear_hash(words.data, words.offsets)[words.ends - 1] < 1 << 14
    cut[words.splits[1:][np.diff(words.splits) > 0] - 1] = True
    ends = np.flatnonzero(cut) + 1
    starts = np.concatenate([[0], ends[:-1]])
    hashes = hash_words(words, fold_case=False)
    place = np.arange(n) - np.repeat(starts, ends - starts)
    digests = np.add.reduceat(mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts)
    return starts, ends, mix(digests)


def _threes(digests: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The digest of each chunk and the two after it; zeros stand for what lies beyond the text."""
    end = np.repeat(of[1:], np.diff(of))
    out = digests
    for step in (1, 2):
        after = np.concatenate([digests[step:], np.zeros(min(step, len(digests)), np.uint64)])
        after[np.arange(len(digests)) + step >= end] = 0
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + after)
    return out


def _digests(batches):
    """Each document's distinct chunk digests."""
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            words = split_words(texts)
            starts, _, digests = chunks(words)
            of = np.searchsorted(starts, words.splits)
            digests = _threes(digests, of)
            each = [np.unique(digests[i:j]) for i, j in zip(of[:-1], of[1:], strict=True)]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, each)]).astype(np.int32), pa.array(np.concatenate(each).view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], names=["doc_id", "digests"])


SPANS = "array<struct<start:long,end:long,words:long,first_id:long>>"


def _cut(batches, least_words: int):
    """Cut out the passages of each text whose chunks earlier documents hold."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64()), ("first_id", pa.int64())]))
    for batch in batches:
        at = 0
        for rows, texts in text_slices(batch, "text"):
            words = split_words(texts)
            starts, ends, digests = chunks(words)
            of = np.searchsorted(starts, words.splits)
            digests = _threes(digests, of)
            kept, spans = [], []
            for i, text in enumerate(texts.to_pylist()):
                known = batch.column("known")[at + i].values
                order = np.argsort(held := known.field("digest").to_numpy())
                held, first = held[order], known.field("first_id").to_numpy()[order]
                own = digests[of[i] : of[i + 1]].view(np.int64)
                place = np.minimum(np.searchsorted(held, own), len(held) - 1)
                repeated = held[place] == own
                source = first[place]
                for _ in range(2):  # a digest stands for two more chunks
                    source[1:] = np.where(repeated[1:], source[1:], source[:-1])
                    repeated[1:] = repeated[1:] | repeated[:-1]
                edge = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]])))
                raw = text.encode()
                begin = int(words.offsets[i])
                found, left, pieces = [], 0, []
                for a, b in edge.reshape(-1, 2).tolist():
                    lo, hi = starts[of[i] + a], ends[of[i] + b - 1]
                    if hi - lo >= least_words:
                        x, y = int(words.starts[lo]) - begin, int(words.ends[hi - 1]) - begin
                        pieces.append(raw[left:x])
                        found.append((x, y, int(hi - lo), int(source[a:b].min())))
                        left = y
                pieces.append(raw[left:])
                kept.append(b"".join(pieces).decode())
                spans.append([{"start": len(raw[:x].decode()), "end": len(raw[:y].decode()), "words": n, "first_id": f} for x, y, n, f in found])
            at += len(texts)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(kept, pa.string()), pa.array(spans, kind)], names=["doc_id", "kept_text", "removed"])


def repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """Documents with passages that documents of smaller id hold too, and their texts without these.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A passage is a run of chunks covering at least ``least_words`` words, each
    chunk found in a document of smaller id.  Chunks end about every four
    words, so a shared passage is found to within a few words at either end.
    Returns ``doc_id``, ``kept_text`` and ``removed`` (code points ``start`` to
    ``end``, number of ``words``, and ``first_id``, the smallest id of a
    document that holds the start of the passage).  Documents without such
    passages have no row; so have null or empty texts and rows without an id.
    The document of smallest id keeps a passage, however often it repeats it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    cut = materialise(docs.mapInArrow(_digests, "doc_id long, digests array<long>"), "chunks")
    known = held_by_several(cut, "digests").where("first_id < doc_id").withColumnRenamed("key", "digest")
    known = known.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "first_id")).alias("known"))
    return docs.join(known, "doc_id").mapInArrow(
        partial(_cut, least_words=least_words), f"doc_id long, kept_text string, removed {SPANS}").where("size(removed) > 0")


def documents_with_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that repeat passages of earlier ones, with the passages and the remaining text."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
