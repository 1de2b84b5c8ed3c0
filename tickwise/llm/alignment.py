"""Which token ids of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers encode each text, and a token of one is linked to every token of the
other with which it shares bytes. The index of links is inverted: documents are dealt into
blocks, and in each block a pair of ids has a compressed bitmap of the documents that link it.
The bits, OR-merged from all links, count the pair's documents. Further bitmaps, the planes, hold the
binary digits of how many more times than once a document links it, and so count its links.

A pair's counts are summed over the blocks and joined back to them, where the postings
return them to the documents. A block holds a bounded number of links (or one document),
and each pair once, so neither common pairs nor long documents make a task large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm import words
from tickwise.llm.known_words import take_ranges
from tickwise.llm.pieces import Pieces, read_model, shared_encoder, shared_tables
from tickwise.llm.tables import bounds, stored
from tickwise.llm.token_files import Encoder
from tickwise.workers import kept

BLOCK_DOCS = 1 << 16
BLOCK_LINKS = 1 << 22
_SLOT = np.uint64(16)

MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Bitmaps(NamedTuple):
    """Sets of documents of a block, one for each of some ascending keys.

    A set of more than a sixteenth of the documents is a bitmap, a smaller one a list of 16-bit numbers.
    """

    keys: np.ndarray
    sizes: np.ndarray
    lists: bytes
    bits: bytes

    @staticmethod
    def pack(keys: np.ndarray, slots: np.ndarray, documents: int) -> Bitmaps:
        """``keys`` ascend; every (key, slot) comes once."""
        runs = bounds(keys)
        sizes = np.diff(runs)
        dense = np.repeat(16 * sizes > documents, sizes)
        row = np.repeat(np.cumsum(16 * sizes > documents) - 1, sizes)[dense]
        bits = np.zeros((int(np.count_nonzero(16 * sizes > documents)), -(-documents // 8)), np.uint8)
        np.bitwise_or.at(bits, (row, slots[dense] >> 3), np.left_shift(1, slots[dense] & 7).astype(np.uint8))
        return Bitmaps(keys[runs[:-1]], sizes, slots[~dense].astype("<u2").tobytes(), bits.tobytes())

    def unpack(self, documents: int) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``keys``, slot) of every document of every set."""
        dense = 16 * self.sizes > documents
        bits = np.frombuffer(self.bits, np.uint8).reshape(-1, -(-documents // 8))
        row, slot = np.nonzero(np.unpackbits(bits, axis=1, bitorder="little"))
        places = np.concatenate([np.repeat(np.flatnonzero(~dense), self.sizes[~dense]), np.flatnonzero(dense)[row]])
        return places, np.concatenate([np.frombuffer(self.lists, "<u2").astype(np.int64), slot])


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, given where the tokens of two cuts of the same bytes end."""
    first = np.searchsorted(ends_a, np.append(0, ends_b[:-1]), "right")
    count = np.searchsorted(ends_a, ends_b, "left") - first + 1
    return take_ranges(first, count), np.repeat(np.arange(len(ends_b)), count)


class Aligner:
    """Encodes texts with a byte-level tokenizer and a piece model, and links their tokens."""

    def __init__(self, tokenizer: str, pieces: Pieces):
        self.first, self.second = Encoder(tokenizer), pieces
        self.first.tokenizer.encode_special_tokens = True  # their names inside a text are plain text
        self.sizes_a, self.sizes_b = self.first.sizes, np.array([len(w) for w in pieces.written])
        self.at_b, self.bytes_b = np.cumsum(self.sizes_b) - self.sizes_b, np.frombuffer(b"".join(pieces.written), np.uint8)
        a, b = (np.arange(len(s)).astype(str).astype(object) for s in (self.sizes_a, self.sizes_b))
        self.written = np.concatenate([a + ",", a + "|", b + ",", b + ";"])

    def __call__(self, texts: list[str]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray]:
        """The measures of each text, and all links as (text, pair), a pair being the first id times the size of the second vocabulary plus the second id."""
        spaced = next(words.slices(pa.array([" " + t for t in texts], pa.large_string()), 1 << 62))
        ids_a, n_a = self.first.encode(spaced)
        ids_b, n_b = self.second.encode(texts)
        # Texts that the pieces do not give back byte for byte take no part, nor do empty ones.
        sizes, size = self.sizes_b[ids_b], np.diff(spaced.starts)
        before = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(n_b))]
        usable = (np.diff(before) == size) & (size > 1)
        raw = self.bytes_b[take_ranges(self.at_b[ids_b], sizes)]
        for i in np.flatnonzero(usable):
            usable[i] = np.array_equal(raw[before[i] : before[i + 1]], spaced.data[spaced.starts[i] : spaced.starts[i + 1]])
        ids_a, ids_b = ids_a[np.repeat(usable, n_a)].astype(np.int64), ids_b[np.repeat(usable, n_b)].astype(np.int64)
        n_a, n_b = n_a * usable, n_b * usable
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        link_a, link_b = overlaps(ends_a, ends_b)
        doc = np.repeat(np.arange(len(texts)), n_b)
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        measures = {
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(doc[last_b], minlength=len(texts)), "n_links": np.bincount(doc[link_b], minlength=len(texts)),
            "groups_sha256": self._digests(ids_a, ids_b, last_a, last_b, n_a + n_b),
        }
        return measures, doc[link_b], ids_a[link_a] * len(self.sizes_b) + ids_b[link_b]

    def _digests(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ids of the first tokenizer, a bar and ids of the second, with semicolons between groups."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.zeros(len(ids_a) + len(ids_b), np.int64)
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        order[np.arange(len(ids_a)) + (np.cumsum(size_b) - size_b)[group_a]] = ids_a + len(self.sizes_a) * last_a
        order[np.arange(len(ids_b)) + np.cumsum(size_a)[group_b]] = 2 * len(self.sizes_a) + ids_b + len(self.sizes_b) * last_b
        ends = np.cumsum(n).tolist()
        return [hashlib.sha256("".join(self.written[order[a:b]].tolist())[:-1].encode()).hexdigest() if b > a else "" for a, b in zip([0, *ends], ends)]


def _index(docs: DataFrame, tokenizer_file: str, model_file: str, id_column: str, text_column: str) -> DataFrame:
    """Blocks of documents: a row with the measures of each, and a row for the documents and each plane of all pairs."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    model = read_model(model_file)
    tables = shared_tables(model)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    measures = T.StructType([rows.schema["id"], *T.StructType.fromDDL(MEASURES)])
    schema = T.StructType([*T.StructType.fromDDL("block long, plane int, pairs array<long>, sizes array<long>, lists binary, bits binary"), T.StructField("docs", T.ArrayType(measures))])

    def rows_of(block: int, parts: list[pa.StructArray], links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        own = pa.concat_arrays(parts)
        keys = np.concatenate(links)
        keys.sort()
        runs = bounds(keys)
        keys, more = keys[runs[:-1]], np.diff(runs) - 1
        pairs, slots = (keys >> _SLOT).astype(np.int64), (keys & np.uint64(BLOCK_DOCS - 1)).astype(np.int64)
        found = [Bitmaps.pack(pairs, slots, len(own))]
        for digit in range(int(more.max(initial=0)).bit_length()):
            has = more >> digit & 1 > 0
            found.append(Bitmaps.pack(pairs[has], slots[has], len(own)))
        for plane, maps in enumerate(found):
            lists = pa.ListArray.from_arrays([0, len(own) if plane == 0 else 0], own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([plane], pa.int32()), pa.array([maps.keys]), pa.array([maps.sizes]), pa.array([maps.lists], pa.binary()), pa.array([maps.bits], pa.binary()), lists], names=schema.names
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = kept("aligner", (tokenizer, model), lambda: Aligner(tokenizer, shared_encoder(model, tables)))
        block, parts, links, held, count = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in batches:
            for part in words.slices(batch.column("text")):
                texts = batch.column("text")[part.rows].fill_null("").to_pylist()
                for first in range(0, len(texts), BLOCK_DOCS // 2):
                    some = texts[first : first + BLOCK_DOCS // 2]
                    if count + len(some) > BLOCK_DOCS or held > BLOCK_LINKS:
                        yield from rows_of(block, parts, links)
                        block, parts, links, held, count = block + 1, [], [], 0, 0
                    found, doc, pair = align(some)
                    ids = batch.column("id")[part.rows][first : first + len(some)]
                    parts.append(pa.StructArray.from_arrays([ids, *(pa.array(v) for v in found.values())], names=measures.names))
                    links.append(pair.astype(np.uint64) << _SLOT | (doc + count).astype(np.uint64))
                    held, count = held + len(doc), count + len(some)
        if parts:
            yield from rows_of(block, parts, links)

    return stored(rows.mapInArrow(run, schema), "token-pairs")


def align(docs: DataFrame, tokenizer_file: str, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Link the tokens of a byte-level tokenizer (a) and of a piece model (b) in every whole text.

    Returns documents and pairs. Documents have their id, ``n_a`` and ``n_b`` tokens, ``n_groups`` (smallest
    groups of tokens that cover the same bytes), ``n_links``, ``n_best`` (links whose pair is the commonest of
    its b id in the corpus, ties included), ``count_sum`` (over links, how often the corpus has the pair) and
    ``groups_sha256``. Pairs have ``a``, ``b``, ``documents`` and ``links``.

    Texts that are NULL or empty, or that the pieces do not give back byte for byte, have no
    tokens: zeros and an empty digest. Rows with equal ids are documents of their own.
    """
    index = _index(docs, tokenizer_file, model_file, id_column, text_column)
    second = len(Pieces(read_model(model_file), encodes=False).written)
    each = index.select("block", "plane", F.explode(F.arrays_zip("pairs", "sizes")).alias("of"))
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    sums = each.groupBy(F.col("of.pairs").alias("pair")).agg(
        F.sum(F.when(F.col("plane") == 0, F.col("of.sizes"))).alias("documents"), F.sum(F.col("of.sizes") * weight).alias("links")
    )
    pairs = stored(sums.select((F.expr(f"pair div {second}")).alias("a"), (F.col("pair") % second).alias("b"), "documents", "links", "pair"), "pair-counts")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))  # a row for each id of a vocabulary at most
    counts = pairs.join(F.broadcast(most), "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    back = each.where("plane = 0").select(F.col("block").alias("home"), F.col("of.pairs").alias("pair")).join(counts, "pair")
    kind = index.schema["docs"].dataType.elementType
    result = T.StructType([*kind.fields, *T.StructType.fromDDL("n_best long, count_sum long")])

    def returned(planes: pa.Table, scores: pa.Table) -> pa.Table:
        """Hand the counts of a block's pairs to its documents, along the postings."""
        own = next(x for x in planes.column("docs") if len(x)).values
        order = np.argsort(scores.column("pair").to_numpy()) if scores.num_rows else np.zeros(0, np.int64)
        pair, links, best = (scores.column(c).to_numpy()[order] for c in ("pair", "links", "best"))
        n_best, count_sum = np.zeros((2, len(own)), np.int64)
        for row in planes.drop_columns(["docs"]).to_batches(max_chunksize=1):
            keys, sizes = (row.column(c)[0].values.to_numpy() for c in ("pairs", "sizes"))
            place, slot = Bitmaps(keys, sizes, row.column("lists")[0].as_py(), row.column("bits")[0].as_py()).unpack(len(own))
            at, times = np.searchsorted(pair, keys)[place], 1 << max(row.column("plane")[0].as_py() - 1, 0)
            np.add.at(count_sum, slot, links[at] * times)
            np.add.at(n_best, slot, best[at] * times)
        return pa.Table.from_arrays([*own.flatten(), pa.array(n_best), pa.array(count_sum)], names=result.names)

    found = index.groupBy("block").cogroup(back.groupBy("home")).applyInArrow(returned, result)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return found.select(F.col("id").alias(id_column), *columns), pairs.drop("pair")
