"""Token ids of whole documents in binary files, in the order of document ids.

A file holds documents of one range of ids: a header, the ids that occur by
falling frequency, each document's id and end, the offset of each block, and the
packed words. Ids are packed as their frequency rank, so common ones take few bits
(``packed_ids``). Everything is little-endian, and every array can be read in place.

Files are written to a folder on shared storage that PyArrow can open, each first
under a name of its own attempt and then renamed, so a task that is lost or run
twice leaves one whole file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import packed_ids, words
from tickwise.llm.ordering import LAST, id_ranges
from tickwise.llm.tables import arrow_map, as_batch, bounds

MAGIC = 0x31534449
END_OF_DOCUMENT = 0
CACHE_TOKENS = 1 << 25
JOINED_WORDS = 200
FILE_IDS = 1 << 24
PARTITIONS_EACH = 2  # larger files meet fewer new words for each text

_ASCII = np.arange(256)
_LETTER = ((_ASCII | 32) >= ord("a")) & ((_ASCII | 32) <= ord("z")) & (_ASCII < 128)
_VISIBLE = (_ASCII > 0x20) & (_ASCII < 0x7F)


def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places where a byte-level BPE tokenizer always starts a new word, besides the documents' starts.

    These are a single space between visible characters, a sign after a letter
    (but "|", which stands in the names of special tokens), and a letter after a
    single line end. Letters are those of ASCII and of the two-byte Latin-1 range.
    """
    latin = np.zeros(len(data), bool)
    latin[:-1] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    begins = _LETTER[data] | latin
    ends = _LETTER[data]
    ends[1:] |= latin[:-1]
    shown = _VISIBLE[data]
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 0x20) & (shown | ends)[:-2] & (shown | begins)[2:]
    cut[1:] |= shown[1:] & ~_LETTER[data][1:] & (data[1:] != ord("|")) & ends[:-1]
    cut[2:] |= begins[2:] & (data[1:-1] == 0x0A) & (shown | ends)[:-2]
    cut[starts[:-1][starts[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with a tokenizer given as JSON, each distinct word once.

    Splitting where the tokenizer itself always splits changes no id. Ids of the
    words seen so far are kept in flat arrays, which start afresh when they hold
    ``CACHE_TOKENS`` ids.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # A byte-level vocabulary writes each byte as one character.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.names, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in found), np.int64)

    def _learn(self, names: np.ndarray, texts: list[bytes]) -> None:
        """Encode new words, many at a time where that changes no id.

        Words that begin with a space are joined as they are. Words that begin with a
        letter follow a line end, whose id is dropped again. Others stay alone.
        """
        kind = np.array([1 if t[0] == 0x20 else 2 if (t[0] >= 0xC3 or chr(t[0]).isalpha()) and t[-1] > 0x20 else 0 for t in texts])
        order = np.argsort(kind, kind="stable")
        names, kind, texts = names[order], kind[order], [texts[i] for i in order.tolist()]
        alone, spaced = np.searchsorted(kind, [1, 2]).tolist()
        parts = [t.decode() for t in texts[:alone]]
        for some, line in ((texts[alone:spaced], b""), (texts[spaced:], b"\n")):
            parts += [(line + line.join(some[i : i + JOINED_WORDS])).decode() for i in range(0, len(some), JOINED_WORDS)]
        ids = self._ids(parts)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(np.array([len(t) for t in texts]) + (kind == 2))) + 1
        keep = np.ones(len(ids), bool)
        keep[np.append(0, ends[:-1])[kind == 2]] = False
        ids, ends = ids[keep], np.cumsum(keep)[ends - 1]
        order = np.concatenate([self.order, np.arange(len(names)) + len(self.starts) - 1])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        names = np.concatenate([self.names, names])
        sort = np.argsort(names)
        self.names, self.order = names[sort], order[sort]

    def encode(self, texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and the number of ids of each text."""
        data, count = texts.data, len(texts.starts) - 1
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(count, np.int64)
        at = _cuts(data, texts.starts)
        end = np.append(at[1:], len(data))
        names = words.range_hashes(words.prefix_hashes(data), at, end)
        distinct, first, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self.ids) > CACHE_TOKENS:
            self._forget()
        slot = np.searchsorted(self.names, distinct)
        new = np.ones(len(distinct), bool)
        inside = slot < len(self.names)
        new[inside] = self.names[slot[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b] for a, b in zip(at[first[new]].tolist(), end[first[new]].tolist())])
        word = self.order[np.searchsorted(self.names, distinct)][which]
        length = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(length)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[word] - ends + length, length)]
        before = np.concatenate([[0], ends])
        return ids, np.diff(before[np.searchsorted(at, texts.starts)])


def to_bytes(places: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: documents by id, the number of ids of each, and all ids."""
    times = np.bincount(ids)
    order = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]
    rank = np.zeros(len(times), np.uint32)
    rank[order] = np.arange(len(order))
    packed, offsets = packed_ids.pack(rank[ids])
    head = np.array([MAGIC, len(places), len(ids), len(order), len(offsets)], "<i8")
    parts = [head, places.astype("<i8"), np.cumsum(counts).astype("<i8"), offsets.astype("<i8"), packed.astype("<u8"), order.astype("<u4")]
    return b"".join(p.tobytes() for p in parts)


def from_bytes(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents' ids, the end of each among the token ids, and the token ids."""
    magic, docs, total, distinct, blocks = np.frombuffer(raw, "<i8", 5).tolist()
    if magic != MAGIC:
        raise ValueError("not a token file")
    places, ends = (np.frombuffer(raw, "<i8", docs, 40 + 8 * docs * i) for i in (0, 1))
    offsets = np.frombuffer(raw, "<i8", blocks, 40 + 16 * docs)
    start = 40 + 16 * docs + 8 * blocks
    packed = np.frombuffer(raw, "<u8", (len(raw) - start - 4 * distinct) // 8, start)
    ids = np.frombuffer(raw, "<u4", distinct, len(raw) - 4 * distinct)
    return places, ends, ids[packed_ids.unpack(packed, offsets, total).astype(np.int64)]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> list[tuple[str, int]]:
    """Encode every whole text and write the ids to ``folder``; return each file's name and number of ids, in order.

    A file holds a range of ascending ids; NULL ids come last, and rows with
    equal ids stand by the hash of their text. Each document ends with the id 0;
    NULL or empty text gives that id alone. A file is closed once it has
    ``FILE_IDS`` ids, so a task's memory does not grow with its range.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(LAST))
    slot, n = id_ranges(docs, place, PARTITIONS_EACH)
    rows = docs.select(slot.alias("slot"), place.alias("place"), F.col(text_column).alias("text"))
    rows = rows.repartition(n, "slot").sortWithinPartitions("slot", "place", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        slot, number, held = -1, 0, []  # parts of the next file: places, numbers of ids, ids

        def file() -> pa.RecordBatch:
            places, counts, ids = map(np.concatenate, zip(*held))
            name = f"part-{slot:06d}-{number:06d}.ids"
            attempt = f"{root}/.{name}-{uuid.uuid4().hex}"
            with store.open_output_stream(attempt) as out:
                out.write(to_bytes(places, counts, ids))
            store.move(attempt, f"{root}/{name}")
            held.clear()
            return as_batch({"name": [name], "n": [len(ids)]})

        for batch in batches:
            slots, places = batch.column("slot").to_numpy(), batch.column("place").to_numpy()
            edges = bounds(slots)
            for first, last in zip(edges[:-1], edges[1:]):
                if slots[first] != slot:
                    if held:
                        yield file()
                    slot, number = int(slots[first]), 0
                for texts in words.slices(batch.column("text").slice(first, last - first)):
                    own, count = encoder.encode(texts)
                    held.append((places[first:last][texts.rows], count + 1, np.insert(own, np.cumsum(count), END_OF_DOCUMENT)))
                    if sum(len(ids) for _, _, ids in held) >= FILE_IDS:
                        yield file()
                        number += 1
        if held:
            yield file()

    return sorted((r.name, r.n) for r in rows.mapInArrow(run, "name string, n long").collect())


def read_token_files(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files; ``ids`` is binary, unsigned 32-bit little-endian.

    ``start`` is the number of ids of all documents before it.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not files:
        return spark.createDataFrame([], schema)
    before = dict(zip((name for name, _ in files), np.cumsum([0, *(n for _, n in files)]).tolist()))

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            places, ends, ids = from_bytes(content.as_buffer().to_pybytes())
            starts = np.concatenate([[0], ends[:-1]])
            for first in range(0, len(places), 1000):
                last = min(first + 1000, len(places))
                part = ids[starts[first] : ends[last - 1]].astype("<u4").tobytes()
                offsets = np.append(starts[first:last], ends[last - 1]) - starts[first]
                yield {
                    "doc_id": pa.array(places[first:last], mask=places[first:last] == LAST),
                    "start": starts[first:last] + before[path.rsplit("/", 1)[-1]],
                    "n_tokens": ends[first:last] - starts[first:last],
                    "ids": pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer((4 * offsets).astype(np.int32).tobytes()), pa.py_buffer(part)]),
                }

    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.ids").load(folder).select("path", "content")
    return arrow_map(found, run, schema)
