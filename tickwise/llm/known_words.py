"""Token ids of the words seen so far, in flat arrays, so that each word is encoded once."""

from __future__ import annotations

import numpy as np

from tickwise.llm.int_map import IntMap


def take_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def _with(array: np.ndarray, used: int, new: np.ndarray) -> np.ndarray:
    """``array`` with ``new`` after its first ``used`` items; it doubles when full, so that it is seldom copied."""
    if used + len(new) > len(array):
        array = np.concatenate([array[:used], np.zeros(used + 2 * len(new), array.dtype)])
    array[used : used + len(new)] = new
    return array


class KnownWords:
    """Ids by the 64-bit hash of a word. Beyond ``limit`` words, those that came up only once are forgotten."""

    def __init__(self, limit: int):
        self.limit = limit
        self._start()

    def _start(self) -> None:
        self.count, self.total, self.places = 0, 0, IntMap()
        self.names, self.ids, self.ends, self.again = (np.zeros(1 << 10, kind) for kind in (np.uint64, np.int32, np.int64, bool))

    def find(self, names: np.ndarray) -> np.ndarray:
        """The number of each word, or -1 for new ones."""
        found = self.places.get(names)
        self.again[found[found >= 0]] = True
        return found

    def add(self, names: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        """Add distinct new words: their ids one after the other, and how many each has."""
        self.places.add(names, np.arange(self.count, self.count + len(names), dtype=np.int32))
        self.names, self.again = _with(self.names, self.count, names), _with(self.again, self.count, np.zeros(len(names), bool))
        self.ends, self.ids = _with(self.ends, self.count, self.total + np.cumsum(length)), _with(self.ids, self.total, ids)
        self.count, self.total = self.count + len(names), self.total + len(ids)

    def trim(self) -> None:
        """Make room if there are too many words; numbers given before are void then."""
        if self.count > self.limit:
            keep = np.flatnonzero(self.again[: self.count])
            if 2 * len(keep) > self.limit:
                keep = keep[:0]
            names, (ids, length) = self.names[keep], self.of(keep)
            self._start()
            self.add(names, ids, length)

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given words in order, and how many each has."""
        start = np.where(numbers > 0, self.ends[numbers - 1], 0)
        length = self.ends[numbers] - start
        return self.ids[take_ranges(start, length)], length
