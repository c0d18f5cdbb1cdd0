"""Words and word n-grams of text columns as 64-bit hashes, whole Arrow batches at a time.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return).  Those bytes never occur inside a multi-byte UTF-8 character, so the
text is handled as bytes and never decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time within a task, so that memory follows this and the longest text.
SLICE_BYTES = 4 << 20
#: The same for steps that look at each text by itself and gain nothing from more.
SMALL_SLICE = 1 << 20
#: Bytes of consecutive words whose hashes are computed in one numpy pass.
_PASS = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(n, _PASS), base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers[:] = tables
    return _powers


class Words(NamedTuple):
    """Words of consecutive texts: byte positions in ``data``; text ``i`` has words splits[i]:splits[i+1]
    and bytes offsets[i]:offsets[i+1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    splits: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive slices of a batch with about ``size`` bytes of text each, with their texts (null: empty)."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at), texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array) -> Words:
    """The words of a large_string array without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    first[offsets[filled]] = inside[offsets[filled]]
    last[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    starts = np.flatnonzero(first)
    return Words(data, offsets, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def hash_words(words: Words, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each word; ``fold_case`` takes A-Z as a-z."""
    values = _FOLDED if fold_case else _EXACT
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        lo = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, lo + _PASS, "right")))
        hi = words.ends[to - 1]
        up, down = _power_tables(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[words.data[lo:hi]] * up[: hi - lo], out=sums[1:])
        starts = words.starts[at:to] - lo
        out[at:to] = mix((sums[words.ends[at:to] - lo] - sums[starts]) * down[starts])
        at = to
    return out


def shingles(hashes: np.ndarray, splits: np.ndarray, size: int, whole_if_short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, in order, and their splits.

    ``whole_if_short``: a text with fewer words, but at least one, gives one
    hash of its whole sequence; otherwise it gives none.
    """
    counts = np.diff(splits)
    kept = np.maximum(counts - size + 1, (counts > 0) if whole_if_short else 0)
    out_splits = np.concatenate([[0], np.cumsum(kept)])
    out = np.empty(out_splits[-1], np.uint64)
    for length in range(1 if whole_if_short else size, size + 1):
        rows = np.flatnonzero(counts == length if length < size else counts >= size)
        if not len(rows):
            continue
        n = kept[rows]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        source = np.repeat(splits[rows], n) + within
        value = np.full(len(source), length, np.uint64)
        for i in range(length):
            value = mix(value * np.uint64(_BASE) + hashes[source + i])
        out[np.repeat(out_splits[rows], n) + within] = value
    return out, out_splits
