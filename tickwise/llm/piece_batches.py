"""Segmenting many words side by side with an Aho-Corasick automaton over pieces.

The automaton reads one byte of every word at a time. At each position the pieces that
end there are tried, longest first, along the output links: a piece extends the best
segmentation known where it begins. All steps are array operations over the words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickwise.llm.int_map import IntMap

ROWS = 1 << 13
LONGEST = 64  # bytes; longer words are better segmented one by one
MOST_PAIRS = 1 << 20


class Tables(NamedTuple):
    """The automaton, and what merging does inside each piece; arrays that any process can use as they are."""

    edges: np.ndarray  # node * 256 + byte, sorted by target
    fail: np.ndarray  # the node of the longest proper suffix
    piece: np.ndarray  # the piece that ends at a node, or -1
    link: np.ndarray  # the next shorter suffix where a piece ends, or 0
    size: np.ndarray  # bytes of each piece
    score: np.ndarray
    merges: bool
    whole: np.ndarray  # pieces that merging their own text gives
    steps_at: np.ndarray  # where each piece's merging steps begin
    steps: np.ndarray  # score of the merge to come
    first: np.ndarray  # first part before it
    last: np.ndarray  # last part before it
    joins: np.ndarray  # (left part, right part, joined piece)


def build(ids: dict[str, int], scores: list[float], merging: dict[int, list[tuple[float, str, str]]] | None) -> Tables:
    """``merging`` has, for BPE models, each piece's steps: the score of the merge to come, and the first and last part before it."""
    count = len(scores)
    edges: dict[int, int] = {}
    piece, depth_nodes = [-1], [[0]]
    size = np.zeros(count + 1, np.int64)
    for text, i in ids.items():
        node, raw = 0, text.encode()
        size[i] = len(raw)
        for depth, byte in enumerate(raw, 1):
            key = node << 8 | byte
            node = edges.get(key, -1)
            if node < 0:
                node = edges[key] = len(piece)
                piece.append(-1)
                while len(depth_nodes) <= depth:
                    depth_nodes.append([])
                depth_nodes[depth].append(key)
        piece[node] = i
    fail, link = [0] * len(piece), [0] * len(piece)
    for keys in depth_nodes[1:]:
        for key in keys:
            node, up, byte = edges[key], key >> 8, key & 255
            while up:
                up = fail[up]
                suffix = edges.get(up << 8 | byte)
                if suffix is not None:
                    fail[node] = suffix
                    break
            link[node] = fail[node] if piece[fail[node]] >= 0 else link[fail[node]]
    order = sorted(edges, key=edges.__getitem__)
    parts = dict(ids)
    steps_at, steps, joins, whole = np.zeros(count + 1, np.int64), [], [], np.zeros(count + 1, bool)
    for i, own in (merging or {}).items():
        steps_at[i] = len(steps)
        steps += [(score, parts.setdefault(first, count + len(parts)), parts.setdefault(last, count + len(parts))) for score, first, last in own]
        whole[i] = ids.get(own[-1][1]) == i
    if merging:
        joins = [(parts[t[:k]], parts[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in parts and t[k:] in parts]
    own, first, last = (np.array([s[k] for s in steps], kind) for k, kind in enumerate((float, np.int32, np.int32)))
    return Tables(
        np.array(order, np.uint64), np.array(fail, np.int32), np.array(piece, np.int32), np.array(link, np.int32), size, np.append(scores, 0.0),
        merging is not None, whole, steps_at, own, first, last, np.array(joins, np.int32).reshape(-1, 3),
    )


class Segmenter:
    def __init__(self, tables: Tables):
        self.tables = tables
        self.moves = IntMap()  # moves of the automaton, those along failure links added when met
        self.moves.add(tables.edges, np.arange(1, len(tables.edges) + 1, dtype=np.int32))
        self.joined = IntMap()
        self.joined.add(self._pair(tables.joins[:, 0], tables.joins[:, 1]), tables.joins[:, 2].astype(np.int32))
        self.pairs = IntMap()

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)

    def _move(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        keys = node.astype(np.uint64) << np.uint64(8) | byte
        out = self.moves.get(keys)
        if (out < 0).any():
            new = np.unique(keys[out < 0])
            found, at = np.zeros(len(new), np.int32), (new >> np.uint64(8)).astype(np.int64)
            left = np.flatnonzero(at)
            while len(left):
                at[left] = self.tables.fail[at[left]]
                found[left] = self.moves.get(at[left].astype(np.uint64) << np.uint64(8) | new[left] & np.uint64(255))
                left = left[(found[left] < 0) & (at[left] > 0)]
            self.moves.add(new, np.maximum(found, 0))
            out = self.moves.get(keys)
        return out

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joint text of two pieces gives the two: either side merges as it does alone until a merge across comes first."""
        t = self.tables
        i, j, out = t.steps_at[left], t.steps_at[right], np.zeros(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            own, other = t.steps[i[rows]], t.steps[j[rows]]
            across = self.joined.get(self._pair(t.last[i[rows]], t.first[j[rows]]))
            score = np.where(across >= 0, t.score[across], -np.inf)
            open_ = ~((across >= 0) & (score > own) & (score >= other))
            done = open_ & (own >= other) & (own == -np.inf)
            out[rows[done]] = True
            ahead = own >= other
            i[rows[ahead]] += 1 * ~done[ahead]
            j[rows[~ahead]] += 1
            rows = rows[open_ & ~done]
        return out

    def _follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves ``piece`` whole after ``before`` (or at a word's start, which has the number of no piece)."""
        keys = self._pair(before, piece)
        out = self.pairs.get(keys)
        if (out < 0).any():
            if self.pairs.size > MOST_PAIRS:
                self.pairs = IntMap()
                out[:] = -1
            new = np.unique(keys[out < 0])
            left, right = (new >> np.uint64(32)).astype(np.int64), (new & np.uint64(0xFFFFFFFF)).astype(np.int64)
            fits = self.tables.whole[right]
            inner = np.flatnonzero(fits & (left < len(self.tables.size) - 1))
            fits[inner] = self._stay_apart(left[inner], right[inner])
            self.pairs.add(new, fits.astype(np.int32))
            out = self.pairs.get(keys)
        return out > 0

    def segment(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words of up to ``LONGEST`` bytes, and how many each has; none for words that pieces cannot make up."""
        order = np.argsort(-size, kind="stable")
        count, parts = np.zeros(len(size), np.int64), []
        for first in range(0, len(order), ROWS):
            own = order[first : first + ROWS]
            ids, count[own] = self._segment(data, start[own], size[own])
            parts.append(ids)
        flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        back = np.cumsum(count[order]) - count[order]
        place = np.empty(len(order), np.int64)
        place[order] = back
        ends = np.cumsum(count)
        return flat[np.arange(len(flat)) + np.repeat(place - ends + count, count)], count

    def _segment(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        t, rows, width = self.tables, len(size), int(size[0])
        last = np.full((rows, width + 1), -1, np.int32)
        last[:, 0] = len(t.size) - 1
        total = np.zeros((rows, width + 1)) if not t.merges else None
        node = np.zeros(rows, np.int32)
        for i in range(width):
            live = int(np.searchsorted(-size, -i))
            node[:live] = self._move(node[:live], data[start[:live] + i])
            at = node[:live]
            at = np.where(t.piece[at] >= 0, at, t.link[at])
            word = np.flatnonzero(at)
            at = at[word]
            while len(word):
                piece = t.piece[at]
                begin = i + 1 - t.size[piece]
                before = last[word, begin]
                fits = before >= 0
                if t.merges:  # only one piece fits here
                    fits[fits] = self._follow(before[fits], piece[fits])
                    go_on = ~fits
                else:
                    score = total[word, begin] + t.score[piece]
                    fits &= (last[word, i + 1] < 0) | (score > total[word, i + 1])
                    total[word[fits], i + 1] = score[fits]
                    go_on = np.ones(len(word), bool)
                last[word[fits], i + 1] = piece[fits]
                at = t.link[at]
                go_on &= at > 0
                word, at = word[go_on], at[go_on]
        end, steps = size.copy(), []
        end[last[np.arange(rows), size] < 0] = 0
        while end.any():
            piece = np.where(end > 0, last[np.arange(rows), end], -1)
            steps.append(piece)
            end -= np.where(piece >= 0, t.size[piece], 0)
        found = np.stack(steps[::-1], axis=1) if steps else np.zeros((rows, 0), np.int32)
        return found[found >= 0], np.count_nonzero(found >= 0, axis=1)
