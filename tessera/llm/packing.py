"""Token sequences of a fixed length, packed in document order with little padding.

Documents are tokenized and laid end to end.  Where each sequence ends is
chosen by dynamic programming over document ends and sentence ends: the cost of
a sequence is its padding, plus a penalty if it ends within a document, and a
higher one if it ends within a sentence.  As a sequence may start at any earlier
cut no further than its length away, the best start is the least entry of a
sliding window, which a monotone queue keeps at its front.
"""

from __future__ import annotations

import os
from collections import deque
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_ids import coder
from tessera.llm.words import SMALL_SLICE, split_words, text_slices

LENGTH = 2048
#: Id after each document.
END_ID = 1
#: What it costs, in tokens of padding, to end a sequence after a sentence within a document, and within a sentence.
SENTENCE_CUT, WORD_CUT = 8, 64
#: Tokens laid out before their sequences are chosen; the last, unfilled one is carried on.
STRETCH = 1 << 20
_END = np.array([END_ID], "<u4")
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int, to_end: bool) -> list[int]:
    """Places at which sequences end, from the first place to the last, at the least total cost.

    ``places`` rise by at most ``length``; the first is a start.  Unless
    ``to_end``, what follows the cheapest way to a cut near the end stays open.
    """
    at, fees = places.tolist(), penalties.tolist()
    cost, origin, queue = [0.0] * len(at), [0] * len(at), deque([(at[0], 0)])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        least, i = queue[0]
        cost[j] = least + length - here + fees[j]
        origin[j] = i
        entry = cost[j] + here
        while queue and queue[-1][0] >= entry:
            queue.pop()
        queue.append((entry, j))
    j = len(at) - 1
    if not to_end:  # the last sequence isn't full yet: go on from where the cheapest one starts
        j = origin[j]
    cuts = []
    while j:
        cuts.append(at[j])
        j = origin[j]
    return cuts[::-1]


class _Packer:
    """Lays out documents one after another and gives out the pieces of full sequences."""

    def __init__(self, length: int):
        self.length, self.sequence = length, TaskContext.get().partitionId() << 33
        self.tokens, self.size = [], 0  # arrays of ids, and how many they hold
        self.documents: list[tuple] = []  # id, start (negative if it began in earlier sequences), number of tokens
        self.places, self.penalties = [np.zeros(1, np.int64)], [np.zeros(1)]

    def add(self, doc_id, ids: np.ndarray, sizes: np.ndarray, sentence_end: np.ndarray) -> None:
        """Lay out a document: its ids, how many each word has, and which words end a sentence."""
        ends = np.cumsum(sizes)
        total = len(ids) + 1
        places = ends[sentence_end]
        fees = np.full(len(places), float(SENTENCE_CUT))
        places = places[(places > 0) & (places < total - 1)]
        fees = fees[: len(places)]
        stops = np.concatenate([[0], places, [total]])
        if (far := np.flatnonzero(np.diff(stops) > self.length // 8)).size:  # long sentences may be cut every so often
            more = np.concatenate([np.arange(stops[i] + self.length // 16, stops[i + 1], self.length // 16) for i in far])
            places, fees = np.concatenate([places, more]), np.concatenate([fees, np.full(len(more), float(WORD_CUT))])
            order = np.argsort(places, kind="stable")
            places, fees = places[order], fees[order]
        self.documents.append((doc_id, self.size, total))
        self.places.append(np.append(places, total) + self.size)
        self.penalties.append(np.append(fees, 0.0))
        self.tokens += [ids, _END]
        self.size += total

    def pieces(self, last: bool) -> pa.RecordBatch | None:
        """The pieces of the sequences chosen so far; ``last``: of all."""
        places, penalties = np.concatenate(self.places), np.concatenate(self.penalties)
        cuts = best_cuts(places, penalties, self.length, to_end=last) if self.size else []
        if not cuts:
            return None
        stream = np.concatenate(self.tokens)
        done = cuts[-1]
        starts = np.array([s for _, s, _ in self.documents])
        edges = np.unique(np.concatenate([[0], cuts, starts[(starts > 0) & (starts < done)]]))
        begin, end = edges[:-1], edges[1:]
        doc = np.searchsorted(starts, begin, "right") - 1
        sequence = np.searchsorted(cuts, begin, "right")
        from_ = np.concatenate([[0], cuts])[sequence]
        batch = pa.RecordBatch.from_arrays([
            pa.array([self.documents[i][0] for i in doc], pa.int64()), pa.array(begin - starts[doc]), pa.array(end - begin),
            pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(stream)]),
            pa.array([self.documents[i][2] for i in doc], pa.int64()), pa.array(sequence + self.sequence), pa.array(begin - from_),
        ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts)
        open_from = int(np.searchsorted(starts, done, "right")) - 1
        self.documents = [(i, s - done, n) for i, s, n in self.documents[open_from:] if s - done + n > 0]
        rest = places > done
        self.places, self.penalties = [np.zeros(1, np.int64), places[rest] - done], [np.zeros(1), penalties[rest]]
        self.tokens, self.size = [stream[done:]], self.size - done
        return batch


def _pack(batches, tokenizer: str, length: int):
    packer = _Packer(length)
    for batch in batches:
        for rows, texts in text_slices(batch, "text", SMALL_SLICE):
            words = split_words(texts)
            stops = _STOP[words.data[words.ends - 1]] if len(words.ends) else np.zeros(0, bool)
            ids, ends = coder(tokenizer).code(words)
            at = np.concatenate([[0], ends])
            sizes, from_ = np.diff(at), at[words.splits].tolist()
            for i, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                a, b = words.splits[i], words.splits[i + 1]
                packer.add(doc_id, ids[from_[i] : from_[i + 1]], sizes[a:b], stops[a:b])
                if packer.size >= STRETCH and (pieces := packer.pieces(last=False)):
                    yield pieces
    if pieces := packer.pieces(last=True):
        yield pieces


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Sequences of at most ``length`` tokens that hold all documents, as pieces of documents.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a ``tokenizers`` file as ``tessera.llm.word_ids``
    describes it, readable on every machine.  Each document is its ids, then END_ID; a
    null or empty text is END_ID alone.

    Returns for each piece its ``doc_id``, its ``start`` in the document's ids,
    its ``length``, its ``ids`` (little-endian unsigned 32-bit), the document's
    number of ids ``doc_tokens``, and its ``sequence_id`` and ``offset`` there.
    Each partition of ``docs`` is packed by itself, in order, and leaves one
    sequence unfilled at most, so partitions should hold many sequences.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(partial(_pack, tokenizer=tokenizer, length=length), PIECES)


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed, with a checksum of each piece's ids."""
    return pack_into_sequences(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` packed, with a checksum of each piece's ids."""
    pieces = pack(docs, tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
