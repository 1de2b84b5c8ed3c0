"""Removing every copy of long byte strings that occur more than once in a collection.

Each window of 400 bytes has a landmark, the smallest hash among its runs of 32 bytes.
Windows next to each other that share a landmark form a piece, about one for every 200
bytes. Pieces that are equal as a whole are settled by counting them. What remains are
landmarks whose pieces differ, such as where a copied passage begins or ends.

Their texts are brought together and sorted column by column: each round adds one byte of
every piece, to the right of the landmark and then to the left, and splits the classes of
pieces that were equal so far. This is how a suffix array of many documents is built one
symbol a round, and the round in which two pieces part is their common prefix. A window is
repeated when another piece is in its class on both sides. Bytes are compared here, not hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import words
from tickwise.llm.ordering import LAST
from tickwise.llm.tables import arrow_map, as_batch, bounds, grouped, stored, tiles, whole_groups

LANDMARK_BYTES = 32
GROUP_ROWS = 4096

_PIECE = "landmark long, content long, place long, copy long, start int, n int, left int"


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest hash among each ``width`` consecutive ones."""
    bits = np.uint64(max(1, len(hashes).bit_length()))
    packed = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    full = np.full(-(-len(packed) // width) * width + width, np.iinfo(np.uint64).max)
    full[: len(packed)] = packed
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(packed) - width + 1
    lowest = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
    return (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _pieces(length: int):
    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        place, copy = batch.column("place").to_numpy(), batch.column("copy").to_numpy()
        for texts in words.slices(batch.column("text")):
            size = len(texts.data)
            if size < length:
                continue
            sums = words.prefix_hashes(texts.data)
            at = np.arange(size - LANDMARK_BYTES + 1)
            grams = words.range_hashes(sums, at, at + LANDMARK_BYTES)
            landmark = _smallest(grams, length - LANDMARK_BYTES + 1)
            # Windows that run over a document's end belong to no piece.
            inside = np.zeros(len(landmark) + 1, np.int64)
            long = np.flatnonzero(np.diff(texts.starts) >= length)
            np.add.at(inside, texts.starts[long], 1)
            np.add.at(inside, texts.starts[long + 1] - length + 1, -1)
            inside = np.cumsum(inside[:-1]) > 0
            new = inside.copy()
            new[1:] &= ~inside[:-1] | (landmark[1:] != landmark[:-1])
            new[texts.starts[long]] = True
            first = np.flatnonzero(new)
            n = np.diff(np.append(np.cumsum(inside)[first], inside.sum() + 1))
            doc = np.searchsorted(texts.starts, first, "right") - 1
            yield {
                "landmark": grams[landmark[first]].view(np.int64),
                "content": words.range_hashes(sums, first, first + n + length - 1).view(np.int64),
                "place": place[texts.rows][doc], "copy": copy[texts.rows][doc],
                "start": (first - texts.starts[doc]).astype(np.int32), "n": n.astype(np.int32), "left": (landmark[first] - first).astype(np.int32),
            }

    return cut


def _classes(texts: np.ndarray, starts: np.ndarray, sizes: np.ndarray, group: np.ndarray, step: int, rounds: int) -> np.ndarray:
    """Classes of pieces that agree on their first bytes, after each round; row 0 is the group alone."""
    out = np.empty((rounds + 1, len(group)), np.int32)
    out[0] = group
    for done in range(rounds):
        # A piece that has ended agrees with none: its window is not complete there.
        symbol = np.where(done < sizes, texts[np.clip(starts + step * done, 0, len(texts) - 1)].astype(np.int64), 256)
        out[done + 1] = np.unique(out[done] * np.int64(257) + symbol, return_inverse=True)[1]
    return out


def _repeated(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["landmark", "tile"]):
            fields = {c: table.column(c).to_numpy() for c in ("landmark", "tile", "place", "copy", "start", "n", "left")}
            edges = bounds(fields["landmark"], fields["tile"])
            first = 0
            while first < len(edges) - 1:
                last = max(first + 1, int(np.searchsorted(edges, edges[first] + GROUP_ROWS, "right")) - 1)
                rows = slice(edges[first], edges[last])
                group = np.repeat(np.arange(last - first), np.diff(edges[first : last + 1]))
                yield from _compare({c: v[rows] for c, v in fields.items()}, table.column("bytes").slice(rows.start, rows.stop - rows.start), group, length)
                first = last

    return run


def _compare(own: dict[str, np.ndarray], texts: pa.ChunkedArray, group: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    # A row that stands twice in the input brings its pieces twice.
    once = np.unique(np.stack([group, own["place"], own["copy"], own["start"]]), axis=1, return_index=True)[1]
    own, group, texts = {c: v[once] for c, v in own.items()}, group[once], texts.take(pa.array(once))
    whole = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)
    size = own["n"].astype(np.int64) + length - 1
    begin = np.cumsum(size) - size
    left = own["left"].astype(np.int64)
    right = _classes(whole, begin + left, size - left, group, 1, length)
    before = _classes(whole, begin + left - 1, left, group, -1, length - LANDMARK_BYTES)
    hits = []
    for back in range(length - LANDMARK_BYTES + 1):
        # Windows that start ``back`` bytes before the landmark.
        here = np.flatnonzero((back <= left) & (back > left - own["n"]))
        key = before[back][here].astype(np.int64) * (len(group) + 1) + right[length - back][here]
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        again = here[times[which] > 1]
        hits.append(np.stack([again, left[again] - back]))
    piece, at = np.concatenate(hits, axis=1)
    start = own["start"][piece] + at
    order = np.lexsort((start, piece))
    piece, start = piece[order], start[order]
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    if len(first):
        ends = start[np.append(first[1:], len(piece)) - 1] + length
        yield as_batch({"place": own["place"][piece[first]], "copy": own["copy"][piece[first]], "first": start[first].astype(np.int32), "last": ends.astype(np.int32)})


def remove_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400) -> DataFrame:
    """Each text without the bytes of any string of ``length`` bytes that also starts anywhere else.

    Texts are read as UTF-8 bytes, and strings never cross documents. Every copy
    goes, the first one too; strings that overlap count. Returns (id, n_bytes,
    n_removed, n_spans, kept): ``n_spans`` counts maximal removed runs and ``kept``
    is binary, since a cut may fall inside a character. NULL reads as empty text.
    Rows with equal ids are told apart by their texts; rows equal in both count as
    one document and fare alike.
    """
    if length <= LANDMARK_BYTES:
        raise ValueError(f"length must be over {LANDMARK_BYTES}")
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("place"), F.xxhash64(text_column).alias("copy"), F.col(text_column).alias("text")
    )
    pieces = stored(arrow_map(rows.drop("id"), _pieces(length), _PIECE), "byte-pieces")
    spot = F.xxhash64("place", "copy", "start")
    contents = pieces.groupBy("landmark", "content").agg(F.min(spot).alias("spot"), F.max(spot).alias("other"))
    several = contents.groupBy("landmark").count().where("count > 1").select("landmark", F.lit(True).alias("open"))
    # What to do with a content: all its places go when it has several, and one place stands for it where the landmark has other contents.
    fates = contents.join(several, "landmark", "left").select("landmark", "content", "spot", F.expr("spot <> other").alias("whole"), F.expr("open is not null").alias("open")).where("whole or open")
    pieces = stored(pieces.join(fates, ["landmark", "content"]).withColumn("open", F.col("open") & (F.col("spot") == spot)).drop("spot").where("whole or open"), "byte-pieces-shared")
    settled = pieces.where("whole").select("place", "copy", F.col("start").alias("first"), (F.col("start") + F.col("n") + (length - 1)).alias("last"))
    wanted = pieces.where("open").groupBy("place", "copy").agg(F.collect_list(F.struct("landmark", "content", "start", "n", "left")).alias("pieces"))
    # The columns of this join are those of the last one, so that Spark shuffles the texts once for both.
    found = rows.join(wanted, ["place", "copy"]).select("id", "place", "copy", "text", "pieces")

    def texts(batch: pa.RecordBatch) -> Iterator[dict]:
        lists = batch.column("pieces")
        own = lists.flatten()
        row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        fields = {c: own.field(c) for c in ("landmark", "content", "start", "n", "left")}
        for first in range(0, len(row), 4096):
            part = slice(first, min(first + 4096, len(row)))
            raw = [batch.column("text")[i].as_buffer() for i in row[part].tolist()]
            cut = [t[a : a + n + length - 1].to_pybytes() for t, a, n in zip(raw, fields["start"][part].to_pylist(), fields["n"][part].to_pylist())]
            yield {"place": batch.column("place").take(pa.array(row[part])), "copy": batch.column("copy").take(pa.array(row[part])), **{c: v[part] for c, v in fields.items()}, "bytes": pa.array(cut, pa.binary())}

    cut = arrow_map(found, texts, "place long, copy long, landmark long, content long, start int, n int, left int, bytes binary")
    cut = grouped(tiles(cut, "landmark", "content", GROUP_ROWS), ["landmark", "tile"]).drop("content")
    ranges = settled.unionByName(cut.mapInArrow(_repeated(length), "place long, copy long, first int, last int"))
    ranges = ranges.groupBy("place", "copy").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("ranges"))

    def remove(batch: pa.RecordBatch) -> Iterator[dict]:
        out = []
        for text, some in zip(batch.column("text"), batch.column("ranges")):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, done, spans = [], 0, 0
            if some.is_valid:
                end = -1
                for first, last in zip(*(some.values.field(c).to_pylist() for c in ("first", "last"))):
                    if first > end:
                        spans += 1
                        kept.append(raw[done:first])
                    end = done = max(end, last)
            kept = b"".join([*kept, raw[done:]])
            out.append((len(raw), len(raw) - len(kept), spans, kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
        yield {"id": batch.column("id"), **dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), columns))}

    kind = rows.schema["id"].dataType.simpleString()
    joined = rows.join(ranges, ["place", "copy"], "left").select("id", "text", "ranges")
    return arrow_map(joined, remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
