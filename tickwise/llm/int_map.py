"""A hash table of integers that is filled and read with whole arrays at a time."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
FREE = np.int32(-1)


class IntMap:
    """64-bit keys with values of 0 or more; neighbouring slots take what collides, and at most half of them are filled."""

    def __init__(self, slots: int = 1 << 12):
        self.size = 0
        self.keys, self.values = np.zeros(slots, np.uint64), np.full(slots, FREE)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _ODD >> np.uint64(65 - len(self.values).bit_length())).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        slot, last = self._slots(keys), len(self.values) - 1
        out = self.values[slot]
        left = np.flatnonzero((self.keys[slot] != keys) & (out != FREE))
        while len(left):
            slot[left] = (slot[left] + 1) & last
            out[left] = self.values[slot[left]]
            left = left[(self.keys[slot[left]] != keys[left]) & (out[left] != FREE)]
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are distinct and not in the table yet."""
        self.size += len(keys)
        if 2 * self.size > len(self.values):
            full = self.values != FREE
            keys, values = np.concatenate([self.keys[full], keys]), np.concatenate([self.values[full], values])
            slots = 1 << (4 * self.size - 1).bit_length()
            self.keys, self.values = np.zeros(slots, np.uint64), np.full(slots, FREE)
        slot, last = self._slots(keys), len(self.values) - 1
        left = np.arange(len(keys))
        while len(left):
            free = left[self.values[slot[left]] == FREE]
            self.values[slot[free]] = free  # of keys that want the same slot one wins
            won = free[self.values[slot[free]] == free]
            self.keys[slot[won]], self.values[slot[won]] = keys[won], values[won]
            wait = np.ones(len(keys), bool)
            wait[won] = False
            left = left[wait[left]]
            slot[left] = (slot[left] + 1) & last
