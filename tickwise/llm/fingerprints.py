"""Document fingerprints that grow with the text: every shingle hash below a fixed fraction of all hashes.

Such a sketch is a fair sample of a document's shingles whatever its length, so
the part of a short text that stands in a long one can be estimated, which
sketches of a fixed size cannot do. Sketches merge: the union of two, cut at the
lower of both limits, is the sketch of the joined shingle sets. A short text
keeps its ``LEAST_HASHES`` smallest hashes even above the fraction; its limit is
then the largest hash kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import words
from tickwise.llm.ordering import LAST, id_ranges
from tickwise.llm.tables import arrow_map, as_batch

FRACTION = 1 / 8
LEAST_HASHES = 64
SHINGLE_WORDS = 5


def shingles(texts: list[str], words_each: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """All shingles of each text, as ascending 64-bit hashes."""
    out = []
    for part in words.slices(pa.array(texts, pa.large_string())):
        count = len(part.starts) - 1
        doc, hashes = words.shingle_sets(words.words(part), count, words_each)
        at = np.searchsorted(doc, np.arange(count + 1))
        out += [hashes[first:last] for first, last in zip(at[:-1], at[1:])]
    return out


def sketch(hashes: np.ndarray, fraction: float = FRACTION) -> np.ndarray:
    """The part of a text's shingles that its fingerprint keeps."""
    return hashes[: max(LEAST_HASHES, int(np.searchsorted(hashes, np.uint64(int(fraction * 2**64)))))]


def sketches(texts: list[str], words_each: int = SHINGLE_WORDS, fraction: float = FRACTION) -> list[np.ndarray]:
    """The sketch of each text, as ascending 64-bit hashes; a text without words has an empty one."""
    return [sketch(own, fraction) for own in shingles(texts, words_each)]


def written(sketch: np.ndarray) -> str:
    """A sketch as text: 16 hexadecimal digits for each hash, ascending."""
    return sketch.astype(">u8").tobytes().hex()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def held_share(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller of two sets of hashes that the other set holds; 1 for two empty sets, 0 for one."""
    fewer = min(len(a), len(b))
    return float(np.isin(a, b, assume_unique=True).sum() / fewer) if fewer else float(len(a) == len(b))


def containment(a: np.ndarray, b: np.ndarray, fraction: float = FRACTION) -> float:
    """``held_share`` of two texts' shingles, estimated from their sketches.

    Beside a long text only a short text's hashes below ``fraction`` can be
    compared. With the default, a text of n shingles has none there in (7/8)^n
    of cases, and the estimate is then 0: under 1 % of cases from 35 shingles on.
    Where the texts are at hand, ``held_share`` of their ``shingles`` is exact.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    limit = np.uint64(int(fraction * 2**64))
    shared_limit = min(max(a[-1], limit), max(b[-1], limit))
    a, b = a[: np.searchsorted(a, shared_limit, "right")], b[: np.searchsorted(b, shared_limit, "right")]
    fewer = min(len(a), len(b))
    return float(np.isin(a, b, assume_unique=True).sum() / fewer) if fewer else 0.0


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; NULL reads as empty text, whose fingerprint is empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {"id": batch.column("id"), "fingerprint": [written(s) for s in sketches(batch.column("text").fill_null("").to_pylist())]}

    kind = rows.schema["id"].dataType.simpleString()
    return arrow_map(rows, run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_column)


def edit_stability(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: each text against itself with its last third replaced, and against its neighbour.

    The neighbour is the next document by descending id, the first one after the
    last. The last ``n_chars // 3`` code points make way for as many from the
    start of the neighbour's text, or for all of it. NULL reads as empty text.
    NULL ids come first in descending order; rows with equal ids follow by the hash of their text.
    ``near_edited`` and ``near_next`` compare the fingerprints; ``held_edited`` and ``held_next`` compare all
    shingles of both texts, so they are exact for texts of any length and show how good the estimates are.

    Documents are dealt into ranges of ids. The first of a range also goes to the
    end of the range before it, so every neighbour is at hand and each text is
    shuffled once.
    """
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(LAST))
    slot, n = id_ranges(docs, place)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), place.alias("place"), slot.alias("slot"))
    firsts = sorted(docs.select(place.alias("place"), slot.alias("slot")).groupBy("slot").agg(F.max("place")).collect(), reverse=True)
    if not firsts:
        firsts = [(0, 0)]
    # The first document of each range closes the range before it; that of the first range closes the last.
    closes = F.create_map(*(F.lit(int(x)) for (_, first), (before, _) in zip(firsts, [firsts[-1], *firsts[:-1]]) for x in (first, before)))
    target = closes[F.col("place")]
    copies = F.array(F.struct(F.col("slot"), F.lit(False).alias("closing")), F.struct(target.cast("int").alias("slot"), F.lit(True).alias("closing")))
    own = F.array(F.struct(F.col("slot"), F.lit(False).alias("closing")))
    ranged = rows.withColumn("to", F.explode(F.when(target.isNotNull(), copies).otherwise(own))).select(
        "id", "text", "place", F.col("to.slot").alias("slot"), F.col("to.closing").alias("closing")
    )
    ranged = ranged.repartition(n, "slot").sortWithinPartitions("slot", "closing", F.desc("place"), F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, str, bool]] = []
        for batch in batches:
            for part in words.slices(batch.column("text")):
                ids, texts, closing = (batch.column(c)[part.rows].to_pylist() for c in ("id", "text", "closing"))
                rows = held + list(zip(ids, texts, closing))
                held = rows[-1:]
                pairs = [(i, a, rows[i + 1][1]) for i, (_, a, end) in enumerate(rows[:-1]) if not end]
                edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for _, a, b in pairs]
                own, changed = shingles([r[1] for r in rows]), shingles(edited)
                short, short_changed = [sketch(s) for s in own], [sketch(s) for s in changed]
                yield as_batch({
                    "id": pa.array([rows[i][0] for i, _, _ in pairs], pa.int64()),
                    "n_chars": pa.array([len(a) for _, a, _ in pairs], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    "fingerprint": pa.array([written(short[i]) for i, _, _ in pairs], pa.string()),
                    "edited_fingerprint": pa.array([written(s) for s in short_changed], pa.string()),
                    "near_edited": pa.array([containment(short[i], s) for (i, _, _), s in zip(pairs, short_changed)], pa.float64()),
                    "near_next": pa.array([containment(short[i], short[i + 1]) for i, _, _ in pairs], pa.float64()),
                    "held_edited": pa.array([held_share(own[i], s) for (i, _, _), s in zip(pairs, changed)], pa.float64()),
                    "held_next": pa.array([held_share(own[i], own[i + 1]) for i, _, _ in pairs], pa.float64()),
                })

    return ranged.select("id", "text", "closing").mapInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, held_edited double, held_next double"
    ).withColumnRenamed("id", id_column)
