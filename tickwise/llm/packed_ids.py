"""Word-aligned packing of small integers (Simple-8b), a block at a time.

A 64-bit word starts with a four-bit selector that says how many values of which
width fill the other 60 bits. Every block of ``BLOCK`` values starts a new word and
blocks have offsets, so all blocks of a file are packed and read side by side with
array operations. A value of more than 60 bits follows an escape selector in a word
of its own.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
BLOCKS_AT_ONCE = 1 << 7
ESCAPE = 15
# Values in a word and bits for each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
# The number of bits of every 16-bit value.
_WIDTH_OF = np.repeat(np.arange(17), np.append(1, 1 << np.arange(16))).astype(np.uint8)


def _bits(values: np.ndarray) -> np.ndarray:
    """The number of bits of each value."""
    low = np.uint64(0xFFFF)
    out = _WIDTH_OF[values & low]
    for shift in (16, 32, 48):
        part = values >> np.uint64(shift)
        if not part.any():
            break
        part &= low
        out = np.where(part > 0, _WIDTH_OF[part] + np.uint8(shift), out)
    return out


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit words, and the number of words before each block. Working memory does not grow with the values."""
    step = BLOCK * BLOCKS_AT_ONCE
    parts = [_pack(values[i : i + step]) for i in range(0, max(len(values), 1), step)]
    before = np.cumsum([0, *(len(words) for words, _ in parts[:-1])])
    return np.concatenate([words for words, _ in parts]), np.concatenate([offsets + n for (_, offsets), n in zip(parts, before)])


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = values.astype(np.uint64)
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grid = np.zeros((blocks, BLOCK + 60), np.uint64)
    grid[:, :BLOCK] = np.append(values, np.zeros(blocks * BLOCK - len(values), np.uint64)).reshape(blocks, BLOCK)
    # From every position on, the selector with the most values that all fit.
    choice = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    widest, size = _bits(grid), 1
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        while size < count:
            step = min(size, count - size)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            size += step
        choice[widest[:, :BLOCK] <= WIDTHS[selector]] = selector
    at, live, steps = np.zeros(blocks, np.int64), np.arange(blocks), []
    ends = np.full(blocks, BLOCK)
    ends[-1] = len(values) - (blocks - 1) * BLOCK
    counts = np.append(COUNTS, [0, 1])
    while len(live):
        steps.append(np.stack([live, at[live]]))
        at[live] += counts[choice[live, at[live]]]
        live = live[at[live] < ends[live]]
    block, start = np.concatenate(steps, axis=1)
    order = np.lexsort((start, block))
    block, start = block[order], start[order]
    selector = choice[block, start]
    long = selector == ESCAPE
    place = np.arange(len(block)) + np.cumsum(long) - long
    words = np.zeros(len(block) + int(long.sum()), np.uint64)
    words[place] = selector.astype(np.uint64) << np.uint64(60)
    words[place[long] + 1] = grid[block[long], start[long]]
    flat = grid.ravel()
    for s in np.unique(selector[~long]):
        own = np.flatnonzero(selector == s)
        first = block[own] * grid.shape[1] + start[own]
        word = flat[first]
        for i in range(1, COUNTS[s]):
            word |= flat[first + i] << np.uint64(i * WIDTHS[s])
        words[place[own]] |= word
    return words, place[np.searchsorted(block, np.arange(blocks))]


def unpack(words: np.ndarray, offsets: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values of consecutive blocks, given their words and offsets."""
    raw = np.zeros(len(words), bool)  # words that follow an escape and hold a value as it is
    for i in np.flatnonzero(words >> np.uint64(60) == ESCAPE):
        if not raw[i]:
            raw[i + 1] = True
    place = np.flatnonzero(~raw)
    selector = (words[place] >> np.uint64(60)).astype(np.int64)
    count = np.append(COUNTS, [0, 1])[selector]
    block = np.searchsorted(offsets, place, "right") - 1
    start = np.cumsum(count) - count
    first = np.searchsorted(place, offsets)
    start += (np.arange(len(offsets)) * BLOCK - start[first])[block] if len(first) else 0
    ends = np.minimum((block + 1) * BLOCK, total)
    out = np.zeros(total, np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == ESCAPE:
            out[start[own]] = words[place[own] + 1]
            continue
        mask, word, at, end = np.uint64((1 << int(WIDTHS[s])) - 1), words[place[own]], start[own], ends[own]
        for i in range(COUNTS[s]):
            if i and (at + i >= end).any():  # the last word of a block may be filled up
                real = at + i < end
                word, at, end = word[real], at[real], end[real]
            out[at + i] = word >> np.uint64(i * WIDTHS[s]) & mask
    return out
