"""A compressed full-text index over integer symbols, searched for many patterns at once.

The text's suffixes are sorted by their first ``DEPTH`` symbols, which is exact for
patterns up to that length. The transformed text is kept in a wavelet matrix: one packed
bit vector per symbol bit, with a running count per 64 bits.
"""

from __future__ import annotations

import numpy as np

DEPTH = 64


class BitVector:
    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """The number of set bits before each position."""
        word = at >> 6
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))


def sort_suffixes(text: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Suffix starts in order of their first ``depth`` symbols; a shorter suffix comes first."""
    rank, size = text.astype(np.int64) + 1, 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[: len(rank) - size] = rank[size:]
        key = rank * (int(rank.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        found = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(found[1:] != found[:-1])]) if len(key) else []
        size *= 2
        if size >= depth or len(key) and rank[order[-1]] == len(key):
            return order


class FMIndex:
    """Counts occurrences of patterns by backward search; ``text`` holds symbols from 0."""

    def __init__(self, text: np.ndarray):
        order = sort_suffixes(text)
        previous = text[order - 1].astype(np.int64) + 1
        if len(text):
            previous[order == 0] = 0
        # The empty suffix comes first; the last symbol stands before it.
        column = np.concatenate([text[-1:].astype(np.int64) + 1, previous])
        self.size = len(column)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(column, minlength=int(column.max(initial=0)) + 2))])
        self.levels: list[tuple[int, BitVector, int]] = []
        first = np.zeros(len(self.smaller), np.int64)
        codes = np.arange(len(first))
        for shift in reversed(range(max(1, int(column.max(initial=0)).bit_length()))):
            bits = (column >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits), int((~bits).sum())))
            ones = self.levels[-1][1].ones(first)
            first = np.where(codes >> shift & 1, self.levels[-1][2] + ones, first - ones)
            column = np.concatenate([column[~bits], column[bits]])
        self.shift = self.smaller - first

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the patterns after putting ``symbol`` before each of them."""
        code = symbol.astype(np.int64) + 1
        both = np.concatenate([low, high])
        twice = np.concatenate([code, code])
        for shift, bits, zeros in self.levels:
            ones = bits.ones(both)
            both = np.where(twice >> shift & 1, zeros + ones, both - ones)
        both += self.shift[twice]
        return both[: len(code)], both[len(code) :]

    def longest_left(self, text: np.ndarray, end: np.ndarray, least: np.ndarray, times: int = 2) -> np.ndarray:
        """For each ``end``, the smallest start from ``least`` on whose span up to it occurs ``times`` times or more."""
        start, active = end.copy(), np.arange(len(end))
        low, high = np.zeros(len(end), np.int64), np.full(len(end), self.size)
        while len(active):
            low, high = self.extend(text[start[active] - 1], low, high)
            good = high - low >= times
            start[active[good]] -= 1
            good &= start[active] > least[active]
            active, low, high = active[good], low[good], high[good]
        return start
