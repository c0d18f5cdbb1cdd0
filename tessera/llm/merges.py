"""Byte-pair merges of many words at a time.

All words lie in one flat array of symbols.  In each round every word merges the
pair of its lowest rank wherever it stands, from the left and without overlaps,
and the array closes up; words in which no pair is left drop out.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Rounds for all words together; the few stretches still unfinished are merged one by one.
ROUNDS = 200
NO_PAIR = np.iinfo(np.int32).max
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class _PairTable:
    """Rank and result of pairs of symbols, looked up for whole arrays; free slots say NO_PAIR."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]], symbols: int):
        bits = (8 * len(pairs) + 64).bit_length()
        self.symbols, self.shift = symbols, np.uint64(64 - bits)
        # A few more slots than there are hashes, as a taken one sends its pair to the next.
        self.keys = np.full((1 << bits) + len(pairs) + 1, -1, np.int64)
        self.rank, self.made = np.full(len(self.keys), NO_PAIR, np.int32), np.zeros(len(self.keys), np.int32)
        for (left, right), (rank, made) in pairs.items():
            key = left * symbols + right
            at = int(np.uint64(key * int(_SPREAD) % 2**64) >> self.shift)
            while self.keys[at] >= 0:
                at += 1
            self.keys[at], self.rank[at], self.made[at] = key, rank, made

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The slot of each pair, or a free one."""
        keys = left * self.symbols + right
        at = ((keys.view(np.uint64) * _SPREAD) >> self.shift).view(np.int64)
        there = self.keys[at]
        other = np.flatnonzero((there != keys) & (there >= 0))
        while len(other):
            at[other] += 1
            there = self.keys[at[other]]
            other = other[(there != keys[other]) & (there >= 0)]
        return at


class Merges:
    """Which pairs of symbols merge, in which order and into what.

    ``pairs`` gives for each pair its rank and the symbol made of it; lower ranks
    go first, equal ones from the left.  ``touching`` holds the pairs of first
    symbols that stand side by side in any result: no merge crosses another pair.
    ``symbols`` is more than any symbol.
    """

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]], touching: set[tuple[int, int]], symbols: int):
        self.pairs = pairs
        self._table = _PairTable(pairs, symbols)
        self._touching = _PairTable(dict.fromkeys(touching, (0, 0)), symbols)

    def _made(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair makes and its rank; the rank is NO_PAIR if it makes nothing."""
        at = self._table.find(left, right)
        return self._table.made[at], self._table.rank[at]

    def _stretches(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Number the stretches of words that merges never cross."""
        apart = self._touching.rank[self._touching.find(symbols[:-1], symbols[1:])] == NO_PAIR
        return np.concatenate([[0], np.cumsum((words[1:] != words[:-1]) | apart)]).astype(np.int32)

    def _one(self, symbols: list[int]) -> list[tuple[int, int]]:
        """Merges of one stretch in order of rank, then place: the symbols left, with their places."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < len(symbols) and (pair := self.pairs.get((symbols[i], symbols[j]))):
                heapq.heappush(queue, (pair[0], i, symbols[i], symbols[j], pair[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while queue:
            _, i, left, right, made = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j == len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = made, -1, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [(i, s) for i, s in enumerate(symbols) if s >= 0]

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Merge pairs within words until none is left.

        ``words`` rises with the word of each symbol (both int64).  Returns, in
        place of the first part of each remaining symbol, that symbol, and -1
        elsewhere.
        """
        out = np.full(len(symbols), -1, np.int64)
        if not len(symbols):
            return out
        place, stretch = np.arange(len(symbols), dtype=np.int32), self._stretches(symbols, words)
        made, rank = self._made(symbols, np.append(symbols[1:], 0))
        rank[np.flatnonzero(np.diff(stretch))] = NO_PAIR
        rank[-1] = NO_PAIR
        for _ in range(ROUNDS):
            first = np.flatnonzero(np.diff(stretch, prepend=-1))
            least = np.minimum.reduceat(rank, first)
            sizes = np.diff(first, append=len(stretch))
            going = least != NO_PAIR
            if not going.all():  # nothing is left to merge there
                open_ = np.repeat(going, sizes)
                done = ~open_
                out[place[done]] = symbols[done]
                symbols, place, stretch, made, rank = (x[open_] for x in (symbols, place, stretch, made, rank))
                sizes, least = sizes[going], least[going]
                if not len(symbols):
                    return out
            at = np.flatnonzero(rank == np.repeat(least, sizes))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
            at = at[(at - run) % 2 == 0]
            now, group, piece = rank[at], stretch[at], made[at].astype(np.int64)
            # What stands beside each new symbol when it's made: those to the left are merged already, those to the right aren't.
            left = symbols[at - 1]
            beside = np.flatnonzero(np.diff(at, prepend=-9) == 2)
            left[beside] = piece[beside - 1]
            made_left, rank_left = self._made(left, piece)
            rank_left[(at == 0) | (stretch[at - 1] != group)] = NO_PAIR
            after = np.minimum(at + 2, len(symbols) - 1)
            made_right, rank_right = self._made(piece, symbols[after])
            rank_right[(at + 2 >= len(symbols)) | (stretch[after] != group)] = NO_PAIR
            # A new pair that ranks before the rest goes first: put off the later places of its stretch.
            sooner = np.minimum(rank_left, rank_right) <= now
            if sooner.any():
                before = np.concatenate([[0], np.cumsum(sooner)[:-1]])
                opening = np.flatnonzero(np.diff(group, prepend=-1))
                kept = before == np.repeat(before[opening], np.diff(opening, append=len(at)))
                at, piece, made_left, rank_left, made_right, rank_right = (x[kept] for x in (at, piece, made_left, rank_left, made_right, rank_right))
            symbols[at], made[at], rank[at] = piece, made_right, rank_right
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            linked = at > 0
            # The symbol before a new one may be the second half of another, which goes: then the pair starts at the first half.
            before = at[linked] - 1
            before -= ~stays[before]
            made[before], rank[before] = made_left[linked], rank_left[linked]
            symbols, place, stretch, made, rank = (x[stays] for x in (symbols, place, stretch, made, rank))
        for part in np.split(np.arange(len(symbols)), np.flatnonzero(np.diff(stretch)) + 1):
            for i, symbol in self._one(symbols[part].tolist()):
                out[place[part[i]]] = symbol
        return out


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of an array one after another, given by their starts and sizes, and where each ends."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends
