"""Ids of words by a lower-casing BPE tokenizer with marked word ends, for whole slices of text.

The tokenizer drops white space and never joins words, so a text's ids are those
of its words.  Words of plain characters are split and merged here, all distinct
ones of a slice together; the others go through the tokenizer itself, as one text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np

from tessera.llm.merges import Merges, gather
from tessera.llm.words import Words, hash_words

#: Code points below this may be plain: visible ASCII and the Latin letters that follow it, if they have a simple lower case.
_PLAIN = 0x180
_LETTER, _DIGIT, _OTHER = 1, 2, 3
#: Endings that the tokenizer splits off after an apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: What it splits texts into, and how it prepares them.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PREPARED = ["NFC", "Replace", "Lowercase"]


def _byte_names() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names, free = {}, 256
    for byte in range(256):
        names[byte] = chr(byte if byte in visible else free)
        free += byte not in visible
    return [names[byte] for byte in range(256)]


class WordCoder:
    """Ids of words by one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        model, end = told["model"], told["model"]["end_of_word_suffix"]
        if ([n["type"] for n in told["normalizer"]["normalizers"]], told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]) != (_PREPARED, _SPLIT):
            raise ValueError(f"{path}: only tokenizers that lower-case and split texts in the known way are supported")
        vocab, names = model["vocab"], _byte_names()
        first = {name: vocab[name] for name in names}
        self.inner, self.last = (np.array([vocab[name + mark] for name in names], np.int64) for mark in ("", end))
        pairs = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        touching = set()
        for word in vocab:
            parts = [first[c] for c in word.removesuffix(end)] if all(c in first for c in word.removesuffix(end)) else []
            if word.endswith(end) and parts:
                parts[-1] = vocab[word.removesuffix(end)[-1] + end]
            touching |= set(zip(parts, parts[1:]))
        self.merges = Merges(pairs, touching, max(vocab.values()) + 1)

        self.kind, self.lower = np.zeros(_PLAIN, np.int8), np.arange(_PLAIN, dtype=np.uint32)
        for point in range(33, _PLAIN):
            char, lower = chr(point), chr(point).lower()
            letter = unicodedata.category(char)[0] == "L"
            if point < 127 or letter and len(lower) == 1 and ord(lower) < _PLAIN:
                self.kind[point] = _LETTER if letter else _DIGIT if char.isdigit() else _OTHER
                self.lower[point] = ord(lower)

    def _tokens(self, points: np.ndarray, kind: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which characters begin a part that is merged by itself; ``starts``: where words begin."""
        begins = np.zeros(len(points) + 4, bool)
        begins[starts] = True
        begins[1 : len(points)] |= (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        quotes = np.flatnonzero((points == ord("'")) & begins[: len(points)])
        limit = np.append(starts[1:], len(points))[np.searchsorted(starts, quotes, "right") - 1]
        padded = np.append(points, [0, 0])
        for ending in _ENDINGS:
            hit = quotes + len(ending) < limit
            for i, char in enumerate(ending, 1):
                hit &= padded[np.minimum(quotes + i, len(points))] == ord(char)
            begins[quotes[hit] + 1] = False
            begins[quotes[hit] + 1 + len(ending)] = True
        return begins[: len(points)]

    def _plain(self, points: np.ndarray, kind: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words that lie end to end, and the word of each."""
        points = self.lower[points]
        begins = np.flatnonzero(self._tokens(points, kind, starts))
        raw = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        place = np.concatenate([[0], np.cumsum(1 + (points > 127))])
        cuts = place[begins]
        part = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=len(raw)))
        symbols = self.inner[raw]
        lasts = np.append(cuts[1:], len(raw)) - 1
        symbols[lasts] = self.last[raw[lasts]]
        ids = self.merges.merge(symbols, part)
        left = np.flatnonzero(ids >= 0)
        return ids[left].astype("<u4"), np.searchsorted(place[starts], left, "right") - 1

    def _others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words by the tokenizer, and the word of each, found by the place of each id in their joined text."""
        coded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        begins = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
        places = np.fromiter((start for start, _ in coded.offsets), np.int64, len(coded.ids))
        return np.array(coded.ids, "<u4"), np.searchsorted(begins, places, "right") - 1

    def code(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, as unsigned 32-bit numbers, and how many there are up to the end of each word."""
        if not len(words.starts):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        _, sample, which = np.unique(hash_words(words, fold_case=False), return_index=True, return_inverse=True)
        raw, ends = gather(words.data, words.starts[sample], (words.ends - words.starts)[sample])
        text = raw.tobytes().decode()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[np.concatenate([[0], ends[:-1]])]
        kind = self.kind[np.minimum(points, _PLAIN - 1)]
        kind[points >= _PLAIN] = 0
        odd = kind == 0
        odd[:-1] |= (points[:-1] == ord("<")) & (points[1:] == ord("|"))  # special tokens may stand in the text
        odd = np.logical_or.reduceat(odd, starts)
        sizes = np.diff(starts, append=len(points))
        spread = np.repeat(odd, sizes)
        begins = np.concatenate([[0], np.cumsum(sizes[~odd])])[:-1]
        ids, owner = self._plain(points[~spread], kind[~spread], begins) if len(begins) else (np.zeros(0, "<u4"), np.zeros(0, np.int64))
        counts = np.zeros(len(sample), np.int64)
        counts[~odd] = np.bincount(owner, minlength=len(begins))
        if odd.any():
            rest = np.flatnonzero(odd)
            more, owner = self._others([text[a : a + n] for a, n in zip(starts[rest].tolist(), sizes[rest].tolist())])
            counts[rest] = np.bincount(owner, minlength=len(rest))
            ids = np.concatenate([ids, more])
        order = np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])
        at = np.empty(len(sample), np.int64)
        at[order] = np.cumsum(counts[order]) - counts[order]
        return gather(ids, at[which], counts[which])


@lru_cache(maxsize=2)
def coder(path: str) -> WordCoder:
    """The tokenizer of a file, read once per worker process."""
    return WordCoder(path)
