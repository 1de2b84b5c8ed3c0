"""Drawing documents so that their words follow those of a target corpus.

Words are hashed into buckets. A bucket's gain is the logarithm of its share in the
target over its share in the documents, and a document's weight is the sum over its
words. With Gumbel noise added, taking the highest scores is a draw without replacement
in proportion to the weights.

The draw needs exact ranks over all documents, which parallel sorting by regular
sampling gives: every task sorts its rows into a run and stores it; rows at regular places
of the runs give splitters; each run is cut at them; the pieces of one segment are merged
in one task; and the sizes of the segments before it turn places into ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm import words
from tickwise.llm.ordering import LAST
from tickwise.llm.tables import as_batch, bounds, extended, partitions, stored

BUCKETS = 10_000
LONG_FEATURE = 256
SAMPLES = 64  # keys that each run adds to the choice of splitters


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & np.uint32(1), table >> np.uint32(1) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def crc32_of_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of many byte ranges: one byte of all of them at a time, and long ones on their own."""
    length = end - start
    order = np.argsort(-np.minimum(length, LONG_FEATURE + 1).astype(np.int16), kind="stable")
    at, size = start[order], length[order]
    out = np.full(len(order), 0xFFFFFFFF, np.uint32)
    long = int(np.count_nonzero(size > LONG_FEATURE))
    for i in range(int(size[long]) if long < len(size) else 0):
        live = slice(long, len(size) - int(np.searchsorted(size[long:][::-1], i, "right")))
        value = out[live]
        out[live] = _CRC[(value ^ data[at[live] + i]) & np.uint32(255)] ^ value >> np.uint32(8)
    out ^= np.uint32(0xFFFFFFFF)
    for i in range(long):
        out[i] = zlib.crc32(data[at[i] : at[i] + size[i]])
    back = np.empty_like(out)
    back[order] = out
    return back


class Features(NamedTuple):
    """The features of some documents, each with its document and bucket, and the number of words of each document."""

    doc: np.ndarray
    bucket: np.ndarray
    words: np.ndarray


def features(texts: words.Texts, longest: int = 1, buckets: int = BUCKETS) -> Features:
    """All runs of 1 to ``longest`` words (letters and digits, A-Z in lower case), joined by one space, hashed by CRC-32."""
    found = words.words(texts, words.NOT_LETTERS, words.LOWER)
    size = found.end - found.start
    end = np.cumsum(size + 1) - 1
    start = end - size
    joined = np.full(int(end[-1]) + 1 if len(end) else 0, ord(" "), np.uint8)
    inside = np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)
    joined[inside] = words.LOWER[texts.data[np.repeat(found.start - start, size) + inside]]
    docs, hashes = [], []
    for length in range(1, longest + 1):
        first = np.arange(max(len(size) - length + 1, 0))
        first = first[found.doc[first] == found.doc[first + length - 1]]
        docs.append(found.doc[first])
        hashes.append(crc32_of_ranges(joined, start[first], end[first + length - 1]))
    return Features(np.concatenate(docs), np.concatenate(hashes).astype(np.int64) % buckets, np.bincount(found.doc, minlength=len(texts.starts) - 1))


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS, text_column: str = "text") -> np.ndarray:
    """How many features of all whole texts fall into each bucket; each task adds up its own before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                total += np.bincount(features(texts, longest, buckets).bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield as_batch({"bucket": seen, "n": total[seen]})

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"]] = found["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the logarithm of its share in the target over that in the source, one feature added to each bucket."""
    n, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the sum of the gains of all its features; NULL and empty texts have none."""

    def run(batch: pa.RecordBatch) -> Iterator[tuple[slice, dict]]:
        for texts in words.slices(batch.column("text")):
            found = features(texts, longest, len(gain))
            n = len(found.words)
            weight = np.bincount(found.doc, gain[found.bucket], minlength=n).astype(np.int64)
            yield texts.rows, {"n_words": found.words, "n_features": np.bincount(found.doc, minlength=n), "weight": weight}

    return extended(docs, {"text": text_column}, run, "n_words long, n_features long, weight long")


def gumbel(id_column: Column, seed: int) -> Column:
    """Noise of an id, the same in every run with this seed, in thousandths and rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit("")))
    share = (F.conv(F.sha2(text, 256).substr(1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def _runs(rows: DataFrame) -> DataFrame:
    """Sort the rows of each task, highest score first, and number them; then store them, so that a task run again finds the same."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, run = 0, TaskContext.get().partitionId()
        for batch in batches:
            numbers = pa.array(np.arange(at, at + batch.num_rows))
            yield batch.append_column("at", numbers).append_column("run", pa.array(np.full(batch.num_rows, run)))
            at += batch.num_rows

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, at long, run long"
    return stored(rows.sortWithinPartitions(F.desc("score"), "place").mapInArrow(number, schema), "sorted-runs")


def _splitters(runs: DataFrame, segments: int) -> np.ndarray:
    """Keys (negative score, place, run, number) that cut all rows into about equal segments.

    Each run gives at most ``SAMPLES`` keys at regular places, so what reaches the driver
    grows with the number of tasks only, and no segment exceeds its share by more
    than a 32nd of all rows, whatever the scores are.
    """
    sizes = runs.groupBy("run").agg(F.count("*").alias("size"))
    step = F.greatest(F.ceil(F.col("size") / SAMPLES), F.lit(1))
    picked = runs.join(F.broadcast(sizes), "run").where(F.col("at") % step == 0).select((-F.col("score")).alias("score"), "place", "run", "at", step.alias("step")).toPandas()
    picked = picked.sort_values(["score", "place", "run", "at"])
    before = np.cumsum(picked["step"].to_numpy()) - picked["step"].to_numpy()
    cut = np.searchsorted(before, np.arange(1, segments) * (picked["step"].sum() / segments)) if len(picked) else np.zeros(0, np.int64)
    cut = np.unique(cut[cut < len(picked)])
    return picked[["score", "place", "run", "at"]].to_numpy(np.int64)[cut]


def _segments(runs: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Cut each run at the splitters: a row belongs to the segment after all keys up to its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [-batch.column("score").to_numpy(), *(batch.column(c).to_numpy() for c in ("place", "run", "at"))]
            segment = np.zeros(batch.num_rows, np.int32)
            edges = bounds(keys[2])
            for first, last in zip(edges[:-1], edges[1:]):
                for splitter in splitters:
                    low, high = first, last
                    for key, value in zip(keys, splitter):  # narrow down to the rows that equal the splitter so far
                        low, high = (low + np.searchsorted(key[low:high], value, side) for side in ("left", "right"))
                        if low == high:
                            break
                    if low == last:
                        break
                    segment[low:last] += 1
            yield batch.append_column("segment", pa.array(segment))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema)
    return runs.mapInArrow(cut, f"{schema}, segment int")


def draw(scored: DataFrame, share: float, eligible: Column, id_column: str = "doc_id") -> DataFrame:
    """``scored`` (an integer id and columns of numbers, ``score`` among them) with ``rank``.

    Of the rows for which ``eligible`` holds, the given share (rounded down) with the highest scores
    is ranked 1, 2, 3 and so on; all others have NULL. Equal scores: the smaller id
    first, NULL ids last, and rows equal in both in any order.
    """
    names = {"place", "at", "run", "segment", "eligible", "rank"}.intersection(scored.columns)
    if names:
        raise ValueError(f"columns {sorted(names)} are used by the draw")
    columns = scored.columns
    runs = _runs(scored.select("*", F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("place"), F.coalesce(eligible, F.lit(False)).alias("eligible")))
    able = runs.where("eligible")
    parts = partitions(scored)
    segments = _segments(able, _splitters(able, parts))
    sizes = dict(segments.groupBy("segment").count().collect())
    before = np.cumsum([0, *(sizes.get(s, 0) for s in range(parts))])
    drawn = math.floor(share * int(before[-1]) + 1e-9)
    reached = int(np.searchsorted(before, drawn))  # segments from here on hold no drawn row

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in batches:
            places = at + before[batch.column("segment").to_numpy()] + np.arange(1, batch.num_rows + 1)
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(places, mask=places > drawn)], names=[*columns, "rank"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.schema)
    merged = segments.where(F.col("segment") < reached).repartitionById(parts, "segment").sortWithinPartitions(F.desc("score"), "place", "run", "at")
    others = segments.where(F.col("segment") >= reached).unionByName(runs.where("not eligible").withColumn("segment", F.lit(0)))
    return merged.mapInArrow(rank, f"{schema}, rank long").unionByName(others.select(*columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, share: float, least_words: int = 20, seed: int = 2024, longest: int = 1, buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw a share of the documents that have ``least_words`` words, so that their words follow those of ``target``.

    Returns a row for every document: id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``
    (NULL unless drawn). Repeated rows are documents of their own. An empty table gives an empty
    one, and an empty target prefers documents with rare words.
    """
    gain = gains(bucket_counts(docs, longest, buckets, text_column), bucket_counts(target, longest, buckets, text_column))
    weighed = weigh(docs.select(F.col(id_column), F.col(text_column).alias("_text")), gain, longest, "_text").drop("_text")
    scored = weighed.withColumn("score", F.col("weight") + gumbel(F.col(id_column), seed))
    return draw(scored, share, F.col("n_words") >= least_words, id_column)
