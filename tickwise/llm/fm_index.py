"""A compressed full-text index of short symbol strings: a Burrows-Wheeler transform under a wavelet matrix.

Symbols take four bits. The suffixes are ordered by their first 32 symbols,
which is exact for the patterns searched here, all shorter than that. The
transform is kept as four bit vectors with a running count every 64 bits, so the
index takes a byte for each symbol, and one backward step for many patterns at
once is a few array operations.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0
LONGEST_PATTERN = 31
_BITS = (3, 2, 1, 0)


class _Bits:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        key = np.zeros(len(symbols) + 32, np.uint64)
        key[: len(symbols)] = symbols
        for step in (1, 2, 4, 8):
            key[:-step] = (key[:-step] << np.uint64(4 * step)) | key[step:]
        n = len(symbols)
        order = np.lexsort((key[16 : n + 16], key[:n]))
        sequence = symbols[order - 1]
        counts = np.bincount(symbols, minlength=16)
        self.first = np.cumsum(counts) - counts
        self.levels = []
        for bit in _BITS:
            ones = (sequence >> bit & 1).astype(bool)
            self.levels.append(_Bits(ones))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        codes = np.arange(16)
        self.start = self._descend(codes, np.zeros(16, np.int64))

    def _descend(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, level in zip(_BITS, self.levels):
            ones = level.ones(at)
            at = np.where(codes >> bit & 1, level.zeros + ones, at - ones)
        return at

    def matches(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For the strings of ``length`` symbols at the given places: their interval's start, and how often they occur.

        The search runs backwards from each string's last symbol and drops a
        string as soon as it is unique, when its interval no longer matters.
        """
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.symbols), np.int64)
        live = np.arange(len(at))
        for step in range(length - 1, -1, -1):
            code = self.symbols[at[live] + step]
            base = self.first[code] - self.start[code]
            low[live] = base + self._descend(code, low[live])
            high[live] = base + self._descend(code, high[live])
            live = live[high[live] - low[live] > 1]
        return low, high - low
