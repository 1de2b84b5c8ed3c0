"""Finding benchmark items inside training documents, exact or edited.

A pair is two neighbouring words of an item that stand in a document in their order,
with at most one other word between. Every copy that reaches the asked score holds a
number of its item's pairs that follows from the item's length alone (``least_pairs``).
Places with that many pairs are aligned with the item by Smith-Waterman, which scores
copies with words changed, added or left out. So no copy is passed over, however large
the corpus is and however often an item has leaked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import words
from tickwise.llm.tables import arrow_map

LEAST_WORDS = 3
ITEMS_AT_ONCE = 20_000
HITS_AT_ONCE = 1 << 20
FILTER_BITS = 20
MATCH, MISMATCH, GAP = 2, -1, -1
ALIGN_CELLS = 1 << 20


def align(texts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of ``texts`` with the same row of ``items``, and the column where it ends.

    Rows are word numbers, filled up with -1 in texts and -2 in items. All rows
    advance together, one word of their items at a time.
    """
    step = np.arange(texts.shape[1], dtype=np.int32) * GAP
    scores = np.zeros(texts.shape, np.int32)
    best, end = np.zeros(len(texts), np.int32), np.zeros(len(texts), np.int64)
    for word in items.T:
        diagonal = np.zeros_like(scores)
        diagonal[:, 1:] = scores[:, :-1]
        here = np.maximum(diagonal + np.where(texts == word[:, None], MATCH, MISMATCH), scores + GAP)
        # A gap along the text costs GAP a word: a running maximum after taking the slope out.
        here = np.maximum(np.maximum.accumulate(np.maximum(here, 0) - step, axis=1) + step, 0)
        scores = np.where(word[:, None] == -2, 0, here).astype(np.int32)
        column = scores.argmax(1)
        top = scores[np.arange(len(scores)), column]
        better = top > best
        best[better], end[better] = top[better], column[better]
    return best, end


def least_pairs(lengths: np.ndarray, least: float) -> np.ndarray:
    """The fewest pairs in an alignment that reaches the share ``least`` of the score of items of these lengths.

    Where two matched words in a row are no pair, either an item's word is passed
    over, which costs its match and an error, or two words are added, which costs two errors.
    With p pairs an item of n words therefore scores at most (n + 3 * p + 3) / 2.
    """
    return np.maximum(np.ceil(((2 * MATCH * least - 1) * lengths - 3) / 3 - 1e-9), 1).astype(np.int64)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return words.mix(words.mix(first) + second)


class _Items:
    """Some benchmark items: their words, and the pairs to look for, sorted by hash."""

    def __init__(self, ids: list, texts: list[str], least: float):
        found = [words.words(part, words.NOT_LETTERS, words.LOWER) for part in words.slices(pa.array(texts, pa.large_string()), 1 << 40)][0]
        self.ids, self.hash, self.doc = ids, found.hash, found.doc
        self.starts = np.searchsorted(found.doc, np.arange(len(ids) + 1))
        self.lengths = np.diff(self.starts)
        at = np.flatnonzero((self.doc[:-1] == self.doc[1:]) & (self.lengths[self.doc[:-1]] >= LEAST_WORDS))
        # Of three words, the outer two alone can reach half the score.
        outer = self.starts[:-1][self.lengths == 3]
        self.at = np.concatenate([at, outer])
        self.pairs = _pair(self.hash[self.at], self.hash[np.concatenate([at + 1, outer + 2])])
        self._drop_common(least)
        order = np.argsort(self.pairs, kind="stable")
        self.at, self.pairs = self.at[order], self.pairs[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.pairs >> np.uint64(64 - FILTER_BITS)] = True

    def _drop_common(self, least: float) -> None:
        """Leave out the pairs that most items hold, and ask for as many fewer.

        A copy that holds n pairs of its item still holds n - k when k of them are not looked for.
        """
        needed = least_pairs(self.lengths, least)
        dropped = needed // 2
        _, name, times = np.unique(self.pairs, return_inverse=True, return_counts=True)
        item = self.doc[self.at]
        order = np.lexsort((-times[name], item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        kept = order[rank >= dropped[item[order]]]
        self.at, self.pairs, self.needed = self.at[kept], self.pairs[kept], needed - dropped


def _hits(items: _Items, found: words.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in the text and in the items where a copy's pairs begin, for whole documents at a time."""
    places, firsts, counts = [], [], []
    for step in (1, 2):
        pairs = _pair(found.hash[:-step], found.hash[step:])
        at = np.flatnonzero(items.filter[pairs >> np.uint64(64 - FILTER_BITS)] & (found.doc[:-step] == found.doc[step:]))
        first, last = (np.searchsorted(items.pairs, pairs[at], side) for side in ("left", "right"))
        places.append(at[last > first])
        firsts.append(first[last > first])
        counts.append((last - first)[last > first])
    place, first, times = (np.concatenate(x) for x in (places, firsts, counts))
    order = np.argsort(place, kind="stable")
    place, first, times = place[order], first[order], times[order]
    ends, doc = np.cumsum(times), found.doc[place]
    low = 0
    while low < len(place):
        # As many documents as stay under the limit, and one at least.
        high = int(np.searchsorted(ends, ends[low] - times[low] + HITS_AT_ONCE, "right"))
        if high < len(place):
            high = int(np.searchsorted(doc, doc[high]))
        if high <= low:
            high = int(np.searchsorted(doc, doc[low], "right"))
        own = slice(low, high)
        low = high
        at = np.repeat(place[own], times[own])
        seed = items.at[np.arange(len(at)) + np.repeat(first[own] - np.cumsum(times[own]) + times[own], times[own])]
        item = items.doc[seed]
        order = np.argsort(item * len(found.hash) + at)
        at, seed, item = at[order], seed[order], item[order]
        # A copy is at most twice as long as its item: enough pairs have to follow within that length.
        last = np.arange(len(at)) + items.needed[item] - 1
        inside = last < len(at)
        last = np.minimum(last, len(at) - 1)
        good = inside & (item[last] == item) & (found.doc[at[last]] == found.doc[at]) & (at[last] - at < 2 * items.lengths[item])
        yield at[good], seed[good]


def _find(items: _Items, least: float):
    lengths = items.lengths

    def find(batch: pa.RecordBatch) -> Iterator[dict]:
        for texts in words.slices(batch.column("text")):
            found = words.words(texts, words.NOT_LETTERS, words.LOWER)
            hits = list(_hits(items, found))
            if not hits:
                continue
            at, seed = (np.concatenate(x) for x in zip(*hits))
            item, doc = items.doc[seed], found.doc[at]
            # Pairs of one copy lie near one diagonal; one alignment serves all within an item's length.
            begin = at - (seed - items.starts[item])
            cell = begin // np.maximum(lengths[item], 1)
            _, one = np.unique(np.stack([doc, item, cell]), axis=1, return_index=True)
            doc, item, begin = doc[one], item[one], cell[one] * lengths[item[one]]
            order = np.argsort(lengths[item], kind="stable")
            doc, item, begin = doc[order], item[order], begin[order]
            text_starts = np.searchsorted(found.doc, np.arange(len(texts.starts)))
            results = []
            low = 0
            while low < len(doc):
                high = low + 1
                while high < len(doc) and (high - low) * 4 * lengths[item[high]] < ALIGN_CELLS:
                    high += 1
                own = slice(low, high)
                low = high
                wide = int(lengths[item[own]].max())
                left = begin[own] - lengths[item[own]]
                place = left[:, None] + np.arange(4 * wide)
                inside = (place >= text_starts[doc[own]][:, None]) & (place < text_starts[doc[own] + 1][:, None])
                text = np.where(inside, found.hash[np.clip(place, 0, len(found.hash) - 1)].view(np.int64), -1)
                place = items.starts[item[own]][:, None] + np.arange(wide)
                own_words = np.where(place < items.starts[item[own] + 1][:, None], items.hash[np.clip(place, 0, len(items.hash) - 1)].view(np.int64), -2)
                score, end = align(text, own_words)
                share = score / (MATCH * lengths[item[own]])
                good = share >= least
                results.append((doc[own][good], item[own][good], share[good], (left + end)[good] - text_starts[doc[own][good]]))
            if results:
                doc, item, share, end = (np.concatenate(x) for x in zip(*results))
                order = np.lexsort((end, -share, item, doc))
                doc, item, share, end = doc[order], item[order], share[order], end[order]
                one = np.unique(np.stack([doc, item]), axis=1, return_index=True)[1]
                yield {
                    "doc_id": batch.column("doc_id")[texts.rows].take(pa.array(doc[one])),
                    "item": pa.array(item[one].astype(np.int64)), "score": share[one], "last_word": end[one].astype(np.int64),
                }

    return find


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", least: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, score, last_word), one row for each pair.

    ``score`` is the alignment's share of the score of a whole exact copy, at
    least ``least``; ``last_word`` is where the copy ends in the document,
    counted in words from 0. Words are runs of letters and digits, compared
    without case for A-Z. Items and documents that are NULL, or items with fewer
    than three words, match nothing. Rows with equal ids give a row each.

    For a ``least`` of 0.5 or more, every such pair is found. Below that, copies
    more than twice as long as their item, or without two of its neighbouring
    words close together, can be missed.

    Items are sent to the tasks ``ITEMS_AT_ONCE`` at a time, so what a task holds
    is bounded, and a larger benchmark takes several passes over the documents.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).where("text is not null")
    kind, item_kind = (x.schema[c].dataType.simpleString() for x, c in ((rows, "doc_id"), (items, "item_id")))
    parts, held = [], []

    def search(some: list) -> DataFrame:
        own = _Items([r.item_id for r in some], [r.text for r in some], least)
        found = arrow_map(rows, _find(own, least), f"doc_id {kind}, item long, score double, last_word long")
        names = rows.sparkSession.createDataFrame(list(enumerate(own.ids)), f"item long, item_id {item_kind}")
        return found.join(F.broadcast(names), "item").select("doc_id", "item_id", "score", "last_word")

    for row in items.toLocalIterator():
        held.append(row)
        if len(held) == ITEMS_AT_ONCE:
            parts.append(search(held))
            held = []
    if held or not parts:
        parts.append(search(held) if held else rows.sparkSession.createDataFrame([], f"doc_id {kind}, item_id {item_kind}, score double, last_word long"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
