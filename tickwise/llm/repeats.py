"""Removing passages that repeat across documents: every window of 20 words that also starts earlier.

Every window holds a landmark, the smallest hash among its runs of eight words,
so equal windows have equal landmarks. Consecutive windows with the same
landmark form a piece. Pieces are shuffled by landmark into shards, packed by
shard so that Spark moves a few large rows. A task cuts a few megabytes of text at
a time and first sets aside the pieces that these hold several times.

A shard drops the landmarks it saw once and builds a compressed FM-index
(``fm_index``) of the remaining pieces, with words as four-bit symbols. Backward
search gives every window's occurrences; a 32-bit hash of the window's words
tells apart what the small symbols confuse. All but the earliest occurrence are
reported as word ranges, which are joined to the documents at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import words
from tickwise.llm.fm_index import SEPARATOR, FMIndex
from tickwise.llm.tables import arrow_map, as_batch, bounds, partitions

LANDMARK_WORDS = 8
LAST = (1 << 63) - 1
SEARCH_ROWS = 1 << 18
SHARE_BYTES = 4 << 20

_FIELDS = {"landmark": np.uint64, "place": np.int64, "copy": np.int64, "start": np.int32, "n": np.uint8}
_LISTS = {"symbols": np.uint8, "checks": np.uint32}
_SCHEMA = "shard int, " + ", ".join(f"{name} binary" for name in [*_FIELDS, *_LISTS])
_REMOVED = "place long, copy long, first array<int>, last array<int>"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest value among each ``width`` consecutive ones."""
    index, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        right = values[step:]
        lower = right < values[:-step]
        values = np.where(lower, right, values[:-step])
        index = np.where(lower, index[step:], index[:-step])
        size += step
    return index


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each length, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _pieces(texts: words.Texts, place: np.ndarray, copy: np.ndarray, width: int) -> dict[str, np.ndarray]:
    found = words.words(texts)
    at, checks = words.windows(found, width)
    if not len(at):
        return {}
    landmark = _smallest(words.runs(found.hash, LANDMARK_WORDS), width - LANDMARK_WORDS + 1)[at]
    new = np.ones(len(at), bool)
    new[1:] = (landmark[1:] != landmark[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(at)))
    begin = at[first]
    doc = found.doc[begin]
    return {
        "landmark": words.runs(found.hash, LANDMARK_WORDS)[landmark[first]],
        "place": place[doc], "copy": copy[doc],
        "start": (begin - np.searchsorted(found.doc, doc)).astype(np.int32), "n": n.astype(np.uint8),
        "symbols": (found.hash[_spread(begin, n + width - 1)] % np.uint64(15) + np.uint64(1)).astype(np.uint8),
        "checks": (checks >> np.uint64(32)).astype(np.uint32),
    }


def _take(pieces: dict[str, np.ndarray], rows: np.ndarray, width: int) -> dict[str, np.ndarray]:
    n = pieces["n"].astype(np.int64)
    out = {name: pieces[name][rows] for name in _FIELDS}
    for name, extra in (("symbols", width - 1), ("checks", 0)):
        length = n + extra
        out[name] = pieces[name][_spread((np.cumsum(length) - length)[rows], length[rows])]
    return out


def _copies(pieces: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pieces to keep, one for each content and the earliest, and pieces of other places with the same content."""
    n = pieces["n"].astype(np.int64)
    ends = np.cumsum(n)
    content = np.add.reduceat(words.mix(pieces["checks"].astype(np.uint64) + (_spread(np.zeros(len(n), np.int64), n).astype(np.uint64) << np.uint64(32))), ends - n)
    content = words.mix(content ^ pieces["landmark"])
    order = np.lexsort((pieces["start"], pieces["copy"], pieces["place"], content))
    at = bounds(content[order])
    kept = order[at[:-1]]
    source = np.repeat(kept, np.diff(at))
    elsewhere = np.zeros(len(order), bool)
    for name in ("place", "copy", "start"):
        elsewhere |= pieces[name][order] != pieces[name][source]
    return kept, order[elsewhere]


def _ranges(place: np.ndarray, copy: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Word ranges by document, ranges that touch merged."""
    if not len(place):
        return
    order = np.lexsort((first, copy, place))
    place, copy, first, last = place[order], copy[order], first[order].astype(np.int64), last[order].astype(np.int64)
    docs = bounds(place, copy)
    lift = np.repeat(np.arange(len(docs) - 1), np.diff(docs)) << 32
    reach = np.maximum.accumulate(last + lift)
    new = np.ones(len(first), bool)
    new[1:] = first[1:] + lift[1:] > reach[:-1]
    at = np.flatnonzero(new)
    ends = np.append(at[1:], len(first)) - 1
    offsets = np.searchsorted(at, docs).astype(np.int32)
    yield as_batch({
        "place": place[docs[:-1]], "copy": copy[docs[:-1]],
        "first": pa.ListArray.from_arrays(offsets, pa.array(first[at].astype(np.int32))),
        "last": pa.ListArray.from_arrays(offsets, pa.array((reach - lift)[ends].astype(np.int32))),
    })


def _by_share(function: Callable[[pa.RecordBatch], Iterator[dict]]) -> Callable[[pa.RecordBatch], Iterator[dict]]:
    """``function`` applied to rows with about ``SHARE_BYTES`` of text at a time, so that its memory does not grow with the batch."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for texts in words.slices(batch.column("text"), SHARE_BYTES):
            yield from function(batch[texts.rows])

    return run


def _cut(shards: int, width: int):
    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        place, copy = batch.column("place").to_numpy(), batch.column("copy").to_numpy()
        parts = [p for t in words.slices(batch.column("text")) if (p := _pieces(t, place[t.rows], copy[t.rows], width))]
        if not parts:
            return
        pieces = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
        kept, again = _copies(pieces)
        shard = (pieces["landmark"] % np.uint64(shards)).astype(np.int64)
        kept = kept[np.argsort(shard[kept], kind="stable")]
        at = bounds(shard[kept])
        rows = []
        for first, last in zip(at[:-1], at[1:]):
            rows.append([int(shard[kept[first]]), *(v.tobytes() for v in _take(pieces, np.sort(kept[first:last]), width).values())])
        if len(again):
            # A piece with n = 0 checks is known to repeat; it only carries its range to the shard's output.
            known = {name: pieces[name][again] for name in _FIELDS} | {"symbols": np.zeros(0, np.uint8), "checks": np.zeros(0, np.uint32)}
            rows.append([int(shard[again[0]]), *(v.tobytes() for v in known.values())])
        names = ["shard", *_FIELDS, *_LISTS]
        yield {name: pa.array([r[i] for r in rows], pa.int32() if not i else pa.binary()) for i, name in enumerate(names)}

    return _by_share(cut)


def _repeated(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[dict[str, np.ndarray]] = []
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in (_FIELDS | _LISTS).items()}
                if len(part["checks"]):
                    parts.append(part)
                else:
                    yield from _ranges(part["place"], part["copy"], part["start"], part["start"] + part["n"] + (width - 1))
        if not parts:
            return
        names, seen = np.unique(np.concatenate([p["landmark"] for p in parts]), return_counts=True)
        names = names[seen > 1]
        if not len(names):
            return
        shared = []
        for part in parts:
            at = np.minimum(np.searchsorted(names, part["landmark"]), len(names) - 1)
            shared.append(_take(part, np.flatnonzero(names[at] == part["landmark"]), width))
        parts.clear()
        pieces = {name: np.concatenate([p[name] for p in shared]) for name in shared[0]}
        shared.clear()
        kept, again = _copies(pieces)
        end = pieces["start"] + pieces["n"] + (width - 1)
        yield from _ranges(*(v[again] for v in (pieces["place"], pieces["copy"], pieces["start"], end)))
        pieces = _take(pieces, kept, width)
        n = pieces["n"].astype(np.int64)
        total = n + width - 1
        begin = np.cumsum(total + 1) - total - 1
        text = np.full(int((total + 1).sum()), SEPARATOR, np.uint8)
        text[_spread(begin, total)] = pieces["symbols"]
        index = FMIndex(text)
        at, piece = _spread(begin, n), np.repeat(np.arange(len(n)), n)
        found = [index.matches(at[i : i + SEARCH_ROWS], width) for i in range(0, len(at), SEARCH_ROWS)]
        low, times = (np.concatenate(x) for x in zip(*found))
        many = np.flatnonzero(times > 1)
        start = pieces["start"][piece] + at - begin[piece]
        rank = np.lexsort((start[many], pieces["copy"][piece[many]], pieces["place"][piece[many]]))
        many = many[rank]
        order = np.lexsort((np.arange(len(many)), pieces["checks"][many], pieces["landmark"][piece[many]], low[many]))
        many = many[order]
        later = np.ones(len(many), bool)
        later[bounds(low[many], pieces["checks"][many], pieces["landmark"][piece[many]])[:-1]] = False
        # Equal places are one row of the input that stands there twice.
        many = many[later] if len(many) else many
        yield from _ranges(pieces["place"][piece[many]], pieces["copy"][piece[many]], start[many], start[many] + width)

    return run


def _without(text: bytes, first: list[int], last: list[int]) -> tuple[bytes, int, int]:
    """Text without the words in the given ranges, the number of words, and how many went."""
    total = len(text.split())
    if not first:
        return text, total, 0
    found = words.words(words.Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), slice(0, 1)))
    gone = np.zeros(total + 1, np.int64)
    np.add.at(gone, first, 1)
    np.add.at(gone, last, -1)
    keep = np.cumsum(gone[:-1]) == 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
    follows = np.append(found.start[1:], len(text))
    kept = b"".join(text[found.start[a] if a else 0 : follows[b - 1]] for a, b in edge.reshape(-1, 2))
    return kept, total, total - int(keep.sum())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = 20) -> DataFrame:
    """``docs`` without words that lie in a window of ``window_words`` words which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same
    document. Windows are judged on the input, not on what is left. Words are
    runs of bytes other than ASCII white space, compared unchanged. What is kept
    of a text keeps its own white space.

    The text column is replaced and ``n_words`` and ``n_removed`` are appended
    (an input column of that name is replaced). NULL texts stay NULL with no
    words. NULL ids come after all others. Rows with equal ids are told apart by
    their texts; rows equal in both count as one document and fare alike.
    """
    if not LANDMARK_WORDS <= window_words <= 31:
        raise ValueError("window_words must be from 8 to 31")
    place, copy = F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)), F.xxhash64(F.col(text_column))
    shards = partitions(docs)
    pieces = arrow_map(docs.select(place.alias("place"), copy.alias("copy"), F.col(text_column).alias("text")), _cut(shards, window_words), _SCHEMA)
    removed = pieces.repartition(shards, "shard").mapInArrow(_repeated(window_words), _REMOVED)
    removed = removed.groupBy("place", "copy").agg(
        F.flatten(F.collect_list("first")).alias("first"), F.flatten(F.collect_list("last")).alias("last")
    )
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    others = F.struct(*(c for c in columns if c != text_column))
    whole = docs.select(others.alias("row"), F.col(text_column).alias("text"), place.alias("place"), copy.alias("copy"))
    joined = whole.join(removed, ["place", "copy"], "left").select("row", "text", "first", "last")

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column("text")
        first, last = batch.column("first").to_pylist(), batch.column("last").to_pylist()
        out = [_without((t.as_buffer().to_pybytes() if t.is_valid else b""), a or [], b or []) for t, a, b in zip(texts, first, last)]
        yield {
            "row": batch.column("row"),
            "kept": pa.array([x[0] if t.is_valid else None for x, t in zip(out, texts)], pa.binary()).cast(pa.string()),
            "n_words": pa.array([x[1] for x in out], pa.int64()), "n_removed": pa.array([x[2] for x in out], pa.int64()),
        }

    row = joined.schema["row"].dataType.simpleString()
    done = arrow_map(joined, _by_share(cut), f"row {row}, kept string, n_words long, n_removed long")
    return done.select(*(F.col("kept").alias(c) if c == text_column else F.col(f"row.`{c}`").alias(c) for c in columns), "n_words", "n_removed")
