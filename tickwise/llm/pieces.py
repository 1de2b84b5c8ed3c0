"""SentencePiece encoding and decoding by one pass of an Aho-Corasick automaton over the pieces.

The automaton reports every piece that ends at a position, longest first, along
its output links. Each one extends the best segmentation known where it begins:

* In a unigram model the best is the highest sum of scores.
* In a BPE model it is the segmentation that merging gives. Merging a text up to
  some position has one last piece, and a piece can follow it exactly when merging
  the two pieces' text alone leaves them apart; so at most one piece fits.

No piece of the supported models goes on past a word's end, so words are encoded on
their own, and each distinct word once for as long as the cache holds it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwise.llm import piece_batches
from tickwise.llm import words as byte_words
from tickwise.llm.known_words import KnownWords
from tickwise.llm.tables import extended
from tickwise.workers import kept

SPACE = "▁"
CACHE_WORDS = 1 << 19
SLICE_BYTES = 1 << 19  # bytes of text encoded at a time
DECODED_ROWS = 500
CACHE_PAIRS = 1 << 18
_SPACE = SPACE.encode()
_UNIGRAM, _BPE = 1, 2


class Pieces:
    def __init__(self, model: bytes, encodes: bool = True, tables: piece_batches.Tables | None = None):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.trainer_spec.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        self.written = [b"" if p.type in (kind.CONTROL, kind.UNKNOWN) else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        if not encodes:
            return
        self.merges = spec.trainer_spec.model_type == _BPE
        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        self.text = [p.piece for p in spec.pieces]
        self.score = [p.score for p in spec.pieces]
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kind.UNKNOWN)
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that reach into the next word are not supported")
        self.characters = {p for p in self.ids if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.worst = min((self.score[i] for i in self.ids.values()), default=0) - 10
        self.steps: dict[int, list[tuple[float, str, str]]] = {}
        self.apart: dict[tuple[int | None, int], bool] = {}
        self.alone = np.array([chr(b) not in self.ids if b < 128 else False for b in range(256)])
        self.known = KnownWords(CACHE_WORDS)
        self.batches = piece_batches.Segmenter(tables or self.tables())

    def tables(self) -> piece_batches.Tables:
        """What the automaton over many words needs; worked out once and then shared by all tasks."""
        return piece_batches.build(self.ids, self.score, {i: self._merging(i) for i in self.ids.values()} if self.merges else None)

    def _merging(self, piece: int) -> list[tuple[float, str, str]]:
        """BPE as defined, over a piece's own text: merge the neighbours that form the best piece, the leftmost of equals, until none do.

        Each step is the score of the merge to come, and the first and last part before it.
        """
        steps = self.steps.get(piece)
        if steps is None:
            parts, steps = list(self.text[piece]), []
            while True:
                joined = [x + y for x, y in zip(parts, parts[1:])]
                best = max(((self.score[self.ids[x]], -i) for i, x in enumerate(joined) if x in self.ids), default=None)
                steps.append((best[0] if best else -np.inf, parts[0], parts[-1]))
                if best is None:
                    break
                i = -best[1]
                parts[i : i + 2] = [joined[i]]
            self.steps[piece] = steps
        return steps

    def _stays_apart(self, before: int, piece: int) -> bool:
        """Whether merging two pieces' joint text gives the two: either side merges as it does alone until a merge across comes first."""
        left, right = self._merging(before), self._merging(piece)
        i = j = 0
        while True:
            own, _, last = left[i]
            other, first, _ = right[j]
            across = self.ids.get(last + first)
            if across is not None and self.score[across] > own and self.score[across] >= other:
                return False
            if own >= other:
                if own == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def _follows(self, before: int | None, piece: int) -> bool:
        """Whether merging leaves ``piece`` whole after ``before``, or at a word's start after None."""
        whole = self._merging(piece)[-1][1] == self.text[piece]
        fits = self.apart[before, piece] = whole and (before is None or self._stays_apart(before, piece))
        return fits

    def _segment(self, word: str) -> list[int]:
        """The best segmentation of a word whose characters are all pieces."""
        last: list[int | None] = [None] * (len(word) + 1)
        if self.merges:
            apart = self.apart
            for end, (length, piece) in self.automaton.iter(word):
                end += 1
                if last[end] is None:
                    before = last[end - length]
                    if before is not None or end == length:
                        fits = apart.get((before, piece))
                        if fits or (fits is None and self._follows(before, piece)):
                            last[end] = piece
        else:
            total = [0.0, *[-np.inf] * len(word)]
            for end, (length, piece) in self.automaton.iter(word):
                score = total[end + 1 - length] + self.score[piece]
                if score > total[end + 1]:
                    total[end + 1], last[end + 1] = score, piece
        out, end = [], len(word)
        while end:
            piece = last[end]
            out.append(piece)
            end -= len(self.text[piece])
        return out[::-1]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if len(self.apart) > CACHE_PAIRS:
            self.apart.clear()
        if self.characters.issuperset(word):
            return tuple(self._segment(word))
        out, first = [], 0
        for i, character in enumerate(word):
            if character not in self.ids:
                out += self._segment(word[first:i]) if i > first else []
                out += [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]
                first = i + 1
        return tuple(out + (self._segment(word[first:]) if first < len(word) else []))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        written = [self.normalize(t).encode() for t in texts]
        data = np.frombuffer(b"".join(written), np.uint8)
        starts = np.cumsum([0, *map(len, written)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space = np.zeros(len(data) + 3, bool)
        space[3:-2] = (data[:-2] == _SPACE[0]) & (data[1:-1] == _SPACE[1]) & (data[2:] == _SPACE[2])
        begins = space[3:] & ~space[:-3]  # of several spaces the first begins a word
        begins[starts[:-1][starts[:-1] < len(data)]] = True
        alone = self.alone[data]  # nothing merges across a character that is no piece
        begins |= alone
        begins[1:] |= alone[:-1]
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        names, first, which = np.unique(byte_words.range_hashes(byte_words.prefix_hashes(data), start, end), return_index=True, return_inverse=True)
        self.known.trim()
        new = self.known.find(names) < 0
        self._learn(data, names[new], start[first[new]], end[first[new]])
        ids, length = self.known.of(self.known.places.get(names)[which])
        before = np.concatenate([[0], np.cumsum(length)])
        return ids, np.diff(before[np.searchsorted(start, starts)])

    def _learn(self, data: np.ndarray, names: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode new words: short ones side by side, long ones and those with characters that are no pieces one by one."""
        short = end - start <= piece_batches.LONGEST
        ids, length = self.batches.segment(data, start[short], (end - start)[short])
        done = length > 0
        self.known.add(names[short][done], ids, length[done])
        rest = np.concatenate([np.flatnonzero(short)[~done], np.flatnonzero(~short)])
        found = [self._encode_word(data[a:b].tobytes().decode()) for a, b in zip(start[rest].tolist(), end[rest].tolist())]
        self.known.add(names[rest], np.fromiter(chain.from_iterable(found), np.int32), np.array([len(f) for f in found], np.int64))

    def decode(self, ids: np.ndarray) -> str:
        """The normalized text of the ids; control ids leave nothing, and broken byte sequences a replacement sign."""
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def shared_tables(model: bytes) -> bytes:
    """What all tasks need to encode with a model, worked out once."""
    return kept("piece tables", model, lambda: pickle.dumps(tuple(Pieces(model).batches.tables)))


def shared_encoder(model: bytes, tables: bytes) -> Pieces:
    """One encoder for all tasks that a Python worker runs, so that they share what it has learned about words."""
    return kept("piece encoder", model, lambda: Pieces(model, tables=piece_batches.Tables(*pickle.loads(tables))))


def encode(docs: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of every whole text in ``ids_column`` (array<int>); NULL and empty texts have none.

    An input column of that name is replaced. The ids are those that the
    SentencePiece library gives for the same model.
    """
    model = read_model(model_file)
    tables = shared_tables(model)

    def run(batch: pa.RecordBatch) -> Iterator[tuple[slice, dict]]:
        pieces = shared_encoder(model, tables)
        for part in byte_words.slices(batch.column("text"), SLICE_BYTES):
            ids, length = pieces.encode(batch.column("text")[part.rows].fill_null("").to_pylist())
            yield part.rows, {ids_column: pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), ids)}

    return extended(docs, {"text": text_column}, run, f"`{ids_column}` array<int>")


def decode(encoded: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in ``text_column``; NULL ids read as none, and an input column of that name is replaced."""
    model = read_model(model_file)

    def run(batch: pa.RecordBatch) -> Iterator[tuple[slice, dict]]:
        pieces = kept("piece decoder", model, lambda: Pieces(model, encodes=False))
        for first in range(0, batch.num_rows, DECODED_ROWS):
            rows = slice(first, first + DECODED_ROWS)
            texts = [pieces.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in batch.column("ids")[rows]]
            yield rows, {text_column: pa.array(texts, pa.string())}

    return extended(encoded, {"ids": ids_column}, run, f"`{text_column}` string")
