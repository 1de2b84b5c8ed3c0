"""Words, word sequences and their hashes, for whole Arrow batches of text at once.

The operators on text compare runs of consecutive words. This module finds the
words of many documents in one pass over their bytes and hashes them without a
Python loop over words or documents. Texts are read in slices of bounded size,
so memory does not depend on the size of a batch; only a single text larger than
a slice is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickwise.workers import kept

SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64

# Byte classes. A separator table marks the bytes that end a word.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.zeros(256, bool)
NOT_LETTERS[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
UNCHANGED = np.arange(256, dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x + _ODD
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def _series(size: int) -> list[np.ndarray]:
    rows = [np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    for row in rows:
        row[0] = 1
        np.cumprod(row, out=row)
    return rows


def _powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of the base and of its inverse.

    Those for a slice are worked out once in a process, for all tasks that it runs; a larger text has its own.
    """
    size = SLICE_BYTES + 1
    return kept("powers of the hash base", size, lambda: _series(size)) if n <= size else _series(n)


class Texts(NamedTuple):
    """Some documents: their bytes in one buffer, and where each one starts (one more start than documents)."""

    data: np.ndarray
    starts: np.ndarray
    rows: slice

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.starts[i + 1]].tobytes()


class Words(NamedTuple):
    """The words of some documents, in order: byte range, document (counted in the slice) and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """A text column in slices of about ``limit`` bytes; NULL reads as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], slice(first, last))
        first = last


def prefix_hashes(data: np.ndarray, table: np.ndarray = UNCHANGED) -> np.ndarray:
    """Running polynomial sums over bytes; ``range_hashes`` turns two of them into the hash of the bytes between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[table][data] * _powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    lengths = (end - start).astype(np.uint64)
    return mix((sums[end] - sums[start]) * _powers(len(sums))[1][start] + lengths * _ODD)


def words(texts: Texts, separators: np.ndarray = WHITE_SPACE, table: np.ndarray = UNCHANGED) -> Words:
    """All words of a slice. ``table`` maps bytes before they are hashed, such as ``LOWER``."""
    data, starts = texts.data, texts.starts
    inside = ~separators[table[data]]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    begins = inside & ~before[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = inside[edges]  # a document's first byte never continues the previous document
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = starts[1:][starts[1:] > 0] - 1
    ends[last] = inside[last]
    end = np.flatnonzero(ends) + 1
    doc = np.searchsorted(starts, start, "right") - 1
    return Words(start, end, doc, range_hashes(prefix_hashes(data, table), start, end))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each ``length`` consecutive items; entry i covers items i to i + length - 1."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    done, out, power, size = 0, None, hashes, 1
    n = len(hashes) - length + 1
    while True:
        if length & size:
            part = power[done : done + n]
            out = part if out is None else mix(out * _MIX_1 + part)
            done += size
        if done == length:
            return mix(out + np.uint64(length))
        power = mix(power[: len(power) - size] * _MIX_2 + power[size:])
        size *= 2


def windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` words that lie in one document: index of the first word, and hash."""
    hashes = runs(found.hash, length)
    at = np.flatnonzero(found.doc[: len(hashes)] == found.doc[length - 1 :][: len(hashes)]) if len(hashes) else np.zeros(0, np.int64)
    return at, hashes[at]


def shingle_sets(found: Words, n_docs: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles: (document, hash), sorted by both.

    A document with fewer than ``length`` words has its whole word sequence as
    its one shingle, and a document without words has none.
    """
    at, hashes = windows(found, length)
    counts = np.bincount(found.doc, minlength=n_docs)
    docs = found.doc[at]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        first = np.searchsorted(found.doc, short)
        whole = np.array([runs(found.hash[f : f + counts[d]], int(counts[d]))[0] for f, d in zip(first, short)], np.uint64)
        docs, hashes = np.concatenate([docs, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return docs[new], hashes[new]
