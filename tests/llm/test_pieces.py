"""Piece ids against the SentencePiece library, for the BPE model and for the same pieces as a unigram model."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tickwise.llm.int_map import IntMap
from tickwise.llm.known_words import KnownWords
from tickwise.llm.pieces import Pieces, decode, encode

# Made-up texts with odd white space, unknown characters and long runs.
TEXTS = [
    "", " ", "a", "Hello  world\n\n next\tline ", "naïve façade, Größe; ¿qué? 漢字 \U00013000 mixed", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 20, "x " * 500,
    "thhationtheandingererness thetheththeandonon reationtheing.\nOnthnt (1234567890) == {a: b}", "    indented = code[1]\n        return", "<s> </s> <unk> <0x41>",
]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("unigram", [False, True])
def test_ids_equal_the_library(unigram):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    from tests.conftest import duck, sf_dir

    with open(model_path(), "rb") as file:
        model = file.read()
    if unigram:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec.trainer_spec.model_type = 1
        for i, piece in enumerate(spec.pieces):
            piece.score = -8 - (i * 7919 % 4096) / 512
        model = spec.SerializeToString()
    own, library = Pieces(model), SentencePieceProcessor(model_proto=model)
    texts = TEXTS + [t for (t,) in duck("sf0.001").sql(f"select text from '{sf_dir('sf0.001')}/documents.parquet' where text is not null").fetchall()]
    found, length = own.encode(texts)
    for text, ids in zip(texts, np.split(found, np.cumsum(length)[:-1])):
        if unigram:  # equal sums may be split either way
            total = lambda some: sum(own.score[i] for i in some if i not in own.bytes.values())
            assert total(ids.tolist()) == pytest.approx(total(library.encode(text)), rel=1e-5)
        else:
            assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == text


def test_known_words_forget_only_what_came_up_once():
    known = KnownWords(limit=3)
    names = np.array([5, 6, 7, 8], np.uint64)
    known.add(names, np.array([1, 2, 2, 3, 3, 3, 9], np.int32), np.array([1, 2, 3, 1]))
    known.find(names[1:2])
    known.trim()
    assert known.find(names).tolist() == [-1, 0, -1, -1] and known.count == 1
    ids, length = known.of(np.array([0, 0]))
    assert ids.tolist() == [2, 2, 2, 2] and length.tolist() == [2, 2]


def test_table_of_integers():
    draw, table, plain = np.random.default_rng(5), IntMap(4), {}
    for _ in range(20):
        keys = np.unique(draw.integers(0, 3000, 400)).astype(np.uint64) << np.uint64(40)
        keys = keys[table.get(keys) < 0]
        values = draw.integers(0, 99, len(keys)).astype(np.int32)
        table.add(keys, values)
        plain.update(zip(keys.tolist(), values.tolist()))
    asked = np.arange(3000, dtype=np.uint64) << np.uint64(40)
    assert table.get(asked).tolist() == [plain.get(k, -1) for k in asked.tolist()]


def test_tables(spark):
    rows = [(i, t, "kept") for i, t in enumerate([None, *TEXTS])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode(encode(docs, model_path()), model_path()).orderBy("doc_id").collect()
    assert [r.decoded for r in found] == [t or "" for _, t, _ in rows]
    assert found[0].ids == [] and found[0].text is None
    assert decode(encode(docs.limit(0), model_path()), model_path()).collect() == []
