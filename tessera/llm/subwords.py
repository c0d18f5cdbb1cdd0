"""Subword ids of whole texts by byte-pair merges, and texts back from ids, many words at a time.

The vocabulary is a sentencepiece BPE model.  The distinct words of a slice of
text are merged together, in rounds (see ``tessera.llm.merges``).
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.merges import Merges, gather
from tessera.llm.words import Words, hash_words, text_slices

_POINTS = 0x110000

codecs.register_error("one_mark_per_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Vocabulary:
    """Pieces of a model and the pairs of pieces that make another one.

    A symbol is the id of a piece, or, for a character that is no piece, the
    number of pieces plus its code point.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        sample = " a  b\tc\n d "
        if model.normalize(sample) != "▁" + sample.replace(" ", "▁") or not any(map(model.is_byte, range(len(model)))):
            raise ValueError(f"{path}: only models that leave text as it is and fall back to bytes are supported")
        self.size = len(model)
        self.bytes = np.zeros(256, np.int32)
        names = [model.id_to_piece(i).replace("▁", " ") for i in range(self.size)]
        raw, ids = [name.encode() for name in names], {}
        self.control = np.array([model.is_control(i) for i in range(self.size)])
        for i, name in enumerate(names):
            if model.is_byte(i):
                value = int(name[3:-1], 16)
                self.bytes[value], raw[i] = i, bytes([value])
            elif model.is_unknown(i):
                raw[i] = " ⁇ ".encode()
            elif not model.is_control(i):
                ids[name] = i
        at_start = [r[1:] if r[:1] == b" " and not model.is_unknown(i) and not model.is_byte(i) else r for i, r in enumerate(raw)]
        #: Bytes of each piece, then of each piece as the first of a text.
        self.raw = pa.array(raw + at_start, pa.large_binary())
        self.symbols = np.arange(self.size, self.size + _POINTS, dtype=np.int64)
        for name, i in ids.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        scores = np.array([-model.get_score(i) for i in range(self.size)])
        rank = np.unique(scores, return_inverse=True)[1].tolist()
        pairs = {(ids[name[:k]], ids[name[k:]]): (rank[i], i) for name, i in ids.items() for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids}
        touching = {(int(self.symbols[ord(a)]), int(self.symbols[ord(b)])) for name in ids for a, b in zip(name, name[1:])}
        self.merges = Merges(pairs, touching, self.size + _POINTS)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The model's vocabulary, read once per worker process."""
    return Vocabulary(path)


def word_ids(vocab: Vocabulary, text: bytes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that lie end to end in ``text``, in one flat array, and where each word's begin.

    ``words`` holds the place in characters at which each word starts.
    """
    points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), np.diff(words, append=len(points)))
    symbols = vocab.merges.merge(vocab.symbols[points], owner)
    left = symbols >= 0
    symbols, owner = symbols[left], owner[left]
    sizes = np.ones(len(symbols), np.int64)
    other = np.flatnonzero(symbols >= vocab.size)
    if len(other):  # characters that are no pieces: one id for each of their bytes
        odd = symbols[other] - vocab.size
        sizes[other] = 1 + (odd > 0x7F) + (odd > 0x7FF) + (odd > 0xFFFF)
        raw = np.frombuffer(odd.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        spread = np.repeat(symbols >= vocab.size, sizes)
        symbols, owner = np.repeat(symbols, sizes), np.repeat(owner, sizes)
        symbols[spread] = vocab.bytes[raw]
    return symbols.astype(np.int32), np.searchsorted(owner, np.arange(len(words) + 1))


def text_ids(vocab: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """The ids of each text of a large_string array without nulls."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.replace_substring(texts, "▁", " ")
    texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, nothing), nothing, space), texts, nothing)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if texts.buffers()[2] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array([], pa.int32()))
    # A word is a run of spaces with the characters up to the next one; no piece reaches further.
    space = data == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))
    splits = np.searchsorted(starts, offsets)
    hashes = hash_words(Words(data, offsets, starts, ends, splits), fold_case=False)
    _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    distinct, sizes = gather(data, starts[sample], (ends - starts)[sample])
    characters = np.concatenate([[0], np.cumsum((distinct & 0xC0) != 0x80)])
    ids, cuts = word_ids(vocab, distinct.tobytes(), characters[np.concatenate([[0], sizes[:-1]])])
    ids, ends = gather(ids, cuts[which], np.diff(cuts)[which])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends])[splits], pa.int32()), pa.array(ids, pa.int32()))


def ids_text(vocab: Vocabulary, lists: pa.Array) -> pa.Array:
    """The text of each list of ids; nulls and control ids, such as those of a text's begin and end, say nothing."""
    sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    ids = np.array(pc.fill_null(lists.flatten(), int(np.argmax(vocab.control))))
    spoken = ~vocab.control[ids]
    splits = np.concatenate([[0], np.cumsum(spoken)])[np.concatenate([[0], np.cumsum(sizes)])]
    ids = ids[spoken]
    ids[splits[:-1][np.diff(splits) > 0]] += vocab.size
    taken = vocab.raw.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1][splits] if len(taken) else np.zeros(len(splits), np.int64)
    data = taken.buffers()[2] or pa.py_buffer(b"")
    texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets.tobytes()), data])
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:  # ids of single bytes that are no characters
        return pa.array([raw.decode(errors="one_mark_per_byte") for raw in texts.to_pylist()], pa.large_string())


def _encode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), text_ids(vocabulary(model), texts)], names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ids_text(vocabulary(model), batch.column("ids")).cast(pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "text"])


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids``, the subword ids of each whole text, as the sentencepiece library gives them.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored,
    every row gives one, and a null or empty text has no ids.  ``model`` is the
    path of a sentencepiece BPE model with byte fallback that leaves text as it
    is, readable on every machine.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(partial(_encode, model=model), "doc_id long, ids array<int>")


def decode(coded: DataFrame, model: str) -> DataFrame:
    """``coded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for; without ids it is empty."""
    coded = coded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids"))
    return coded.mapInArrow(partial(_decode, model=model), "doc_id long, ids array<int>, text string")


def coded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again, as checksums, by the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), model), model)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
