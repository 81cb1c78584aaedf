"""A compressed full-text index (FM-index) over a sequence of words, in numpy.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix, one
bit per word and level plus running counts. Backward search for many patterns
goes on together, one word of all patterns a step.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words)
        self.before = np.concatenate([[0], np.cumsum(counts[:-1], dtype=np.int64)])
        self.zeros = len(bits) - int(counts.sum(dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class TextIndex:
    """Index of ``symbols`` (positive numbers; 0 parts texts), for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.order = self._suffixes(symbols, depth)
        self.bits = max(1, int(symbols.max()).bit_length())
        count = np.bincount(symbols, minlength=1 << self.bits)
        self.smaller = np.concatenate([[0], np.cumsum(count)])
        row = symbols[self.order - 1]
        self.levels = []
        for level in reversed(range(self.bits)):
            bits = (row >> level) & 1 == 1
            self.levels.append(BitRow(bits))
            row = np.concatenate([row[~bits], row[bits]])
        self.begin = self._descend(np.arange(1 << self.bits), np.zeros(1 << self.bits, np.int64))

    @staticmethod
    def _suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
        """Order of all suffixes by their first ``depth`` symbols, by doubling the part that is ranked."""
        rank, known, n = symbols.astype(np.int64), 1, len(symbols)
        while True:
            step = min(known, depth - known)
            following = np.zeros(n, np.int64)
            following[: n - step] = rank[step:] if step else 0
            key = rank * (int(rank.max()) + 1) + following if step else rank
            order = np.argsort(key)
            if known + step >= depth:
                return order
            rank[order] = np.cumsum(np.diff(key[order], prepend=-1) > 0)
            known += step

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in zip(reversed(range(self.bits)), self.levels):
            ones = bits.ones(at)
            at = np.where((symbol >> level) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def search(self, patterns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 place in ``order`` of each pattern; ``patterns[k]`` has the k-th symbol of all.

        Every pattern occurs in the text. Once a suffix of it occurs only once,
        so does the pattern, and its search ends; such a pattern gets the place
        of that suffix, a range of its own, too.
        """
        low, high = self.smaller[patterns[-1]], self.smaller[patterns[-1] + 1]
        open_ = np.flatnonzero(high - low > 1)
        for symbols in patterns[-2::-1]:
            symbol = symbols[open_]
            base = self.smaller[symbol] - self.begin[symbol]
            low[open_] = base + self._descend(symbol, low[open_])
            high[open_] = base + self._descend(symbol, high[open_])
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high
