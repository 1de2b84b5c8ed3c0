"""An R-tree over count vectors, for finding sets that may overlap enough.

A set's items are dealt into groups by their hash, and the counts per group are
the set's point. Two sets cannot share more items than the sum, over all
groups, of the smaller count, and a set cannot share more with any set below a
node than with the node's upper corner. Both bounds only ever overestimate, so
a search loses no pair.

A second bound decides between sets that have much in common. It needs one bit for
each eighth of a group: whether the count there is odd. Two sets differ in one
item at least wherever these bits differ. This tells sets below the similarity
from those above it where counts alone would let most of them through.

Sets of different sizes use different numbers of groups (4 to 8 items a group),
which keeps the bounds sharp for long texts. Sets that are similar enough to be
compared differ by one step at most; the finer point is folded to the coarser.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 16
WORK_BYTES = 1 << 24


def n_groups(size: int) -> int:
    return max(8, 1 << max(0, int(size).bit_length() - 3))


def point(hashes: np.ndarray) -> np.ndarray:
    """Of a set of 64-bit hashes: a byte for each group with its count, then as many bytes of odd bits."""
    g = n_groups(len(hashes))
    counts = np.bincount((hashes >> np.uint64(20)).astype(np.int64) & (8 * g - 1), minlength=8 * g)
    odd = np.packbits((counts & 1).astype(bool), bitorder="little")
    return np.concatenate([np.minimum(counts.reshape(8, g).sum(0), 255).astype(np.uint8), odd])


def needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap with which sets of these sizes reach the similarity: 100 * i >= percent * (a + b - i)."""
    return -(-percent * (a + b) // (100 + percent))


def most_apart(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """In how many items sets of these sizes may differ and still reach the similarity."""
    return a + b - 2 * needed(a, b, percent)


def may_link(a: int, b: int, size_a: int, size_b: int, percent: int) -> bool:
    """Whether the odd bits of two sets, each as one number, allow the similarity."""
    if 100 * min(size_a, size_b) < percent * max(size_a, size_b):
        return False
    bits_a, bits_b = 8 * n_groups(size_a), 8 * n_groups(size_b)
    while bits_a > bits_b:
        bits_a //= 2
        a = (a >> bits_a) ^ (a & ((1 << bits_a) - 1))
    while bits_b > bits_a:
        bits_b //= 2
        b = (b >> bits_b) ^ (b & ((1 << bits_b) - 1))
    return (a ^ b).bit_count() <= most_apart(size_a, size_b, percent)


def _fold(points: np.ndarray, groups: int) -> np.ndarray:
    while points.shape[1] > groups:
        half = points.shape[1] // 2
        points = np.minimum(points[:, :half].astype(np.uint16) + points[:, half:], 65535)
    return points


class CountTree:
    """Points of one number of groups, packed into nodes of ``FANOUT``, searched for many queries at once."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*points[:, :4].T, sizes))
        corner, least = points[self.order], sizes[self.order]
        self.levels = [(corner, least, least)]
        most = least
        while len(corner) > 1:
            at = np.arange(0, len(corner), FANOUT)
            corner, least, most = np.maximum.reduceat(corner, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at)
            self.levels.append((corner, least, most))

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of two members that may reach the similarity, each once: a member is compared with those behind it only."""
        points, sizes, _ = self.levels[0]
        for query, member in self.search(points, sizes, percent, behind=True):
            yield self.order[query], member

    def search(self, points: np.ndarray, sizes: np.ndarray, percent: int, behind: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, member) that may reach the similarity, in portions of bounded size.

        With ``behind``, the queries are the members in the tree's order, and each finds those after it.
        """
        block = max(1, WORK_BYTES // (points.shape[1] * FANOUT * 64))
        for first in range(0, len(points), block):
            query = np.arange(first, min(first + block, len(points)))
            yield from self._below(len(self.levels) - 1, query, np.zeros(len(query), np.int64), points, sizes, percent, behind)

    def _below(self, level: int, query: np.ndarray, node: np.ndarray, points: np.ndarray, sizes: np.ndarray, percent: int, behind: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        corner, least, most = self.levels[level]
        size = sizes[query]
        near = (100 * least[node] <= size * 10_000 // percent + 1) & (100 * most[node] >= size * percent)
        if behind:
            near &= (node + 1) * FANOUT**level > query + 1
        query, node, size = query[near], node[near], size[near]
        step = max(1, WORK_BYTES // points.shape[1])
        for first in range(0, len(query), step):
            q, n = query[first : first + step], node[first : first + step]
            bound = np.minimum(points[q], corner[n]).sum(1, dtype=np.int64)
            fits = bound >= needed(size[first : first + step], np.maximum(least[n], -(-size[first : first + step] * percent // 100)), percent)
            q, n = q[fits], n[fits]
            if not level:
                yield q, self.order[n]
            elif len(q):
                below = (n[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                q = np.repeat(q, FANOUT)
                real = below < len(self.levels[level - 1][0])
                yield from self._below(level - 1, q[real], below[real], points, sizes, percent, behind)


def candidate_pairs(points: list[np.ndarray], sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs i, j of sets whose points allow the similarity; each pair once."""
    groups = np.array([len(p) // 2 for p in points])

    def near(odd_a: np.ndarray, odd_b: np.ndarray, a: np.ndarray, b: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = max(1, WORK_BYTES // (8 * odd_a.shape[1]))
        for first in range(0, len(a), step):
            i, j = a[first : first + step], b[first : first + step]
            apart = np.bitwise_count(odd_a[i] ^ odd_b[j]).sum(1, dtype=np.int64)
            i, j = rows_a[i], rows_b[j]
            fits = apart <= most_apart(sizes[i], sizes[j], percent)
            yield i[fits], j[fits]

    for g in np.unique(groups):
        own = np.flatnonzero(groups == g)
        table = np.stack([points[i] for i in own])
        counts, odd = table[:, :g], np.ascontiguousarray(table[:, g:]).view(np.uint64)
        tree = CountTree(counts, sizes[own])
        for q, m in tree.pairs(percent):
            yield from near(odd, odd, q, m, own, own)
        finer = np.flatnonzero(groups == 2 * g)
        if len(finer):
            table = np.stack([points[i] for i in finer])
            folded = np.ascontiguousarray(table[:, 2 * g : 3 * g] ^ table[:, 3 * g :]).view(np.uint64)
            for q, m in tree.search(_fold(table[:, : 2 * g], g), sizes[finer], percent):
                yield from near(folded, odd, q, m, finer, own)
