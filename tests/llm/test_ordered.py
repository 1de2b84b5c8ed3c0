"""Work in the order of ids: token files and fingerprints of edited texts, against plain loops over all documents."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from tickwise.llm import fingerprints, packed_ids, token_files

# Made-up texts with odd white space, signs, contractions and the name of a special token.
TEXTS = [
    None, "", " ", "\n\n", "A  b\n\nC\n d", "it's Été, naïve: 3×4÷2!? x|y", "one <|endoftext|> two<|endoftext|>three", "a b  c　", "tab\tand\r\nline. \nNext",
    "emoji 😀 and 漢字 mixed", "word " * 900, "don't stop,we'll   go\n", "the quick brown fox jumps over the lazy dog " * 3,
]


def rows():
    return [(i * 5 % 37, t) for i, t in enumerate(TEXTS * 2)]


def test_packing_round_trip():
    draw = np.random.default_rng(1)
    for n in (0, 1, 61, 4096, 4097, 30000):
        values = draw.integers(0, 1 << 63, n, dtype=np.uint64) >> draw.integers(0, 63, n).astype(np.uint64)
        values[: n // 50] = np.uint64(2**64 - 1)
        assert (packed_ids.unpack(*packed_ids.pack(values), n) == values).all()


@pytest.mark.parametrize("most", [None, 300])
def test_token_files_equal_whole_encoding(spark, tmp_path, monkeypatch, most):
    from tokenizers import Tokenizer

    if most:  # several files for each range of ids
        monkeypatch.setattr(token_files, "FILE_IDS", most)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(rows(), "doc_id long, text string").repartition(3)
    files = token_files.write_token_files(docs, f"file://{tmp_path}/ids", path)
    found = token_files.read_token_files(spark, f"file://{tmp_path}/ids", files).collect()
    whole, start = Tokenizer.from_file(path), 0
    expected = []
    for doc, text in sorted(rows()):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted((r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in found) == expected


def test_token_files_of_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(empty, f"file://{tmp_path}/none", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert files == [] and token_files.read_token_files(spark, f"file://{tmp_path}/none", files).count() == 0


def test_edited_texts(spark):
    found = {r.doc_id: r for r in fingerprints.edit_stability(spark.createDataFrame(rows(), "doc_id long, text string").repartition(4)).collect()}
    order = sorted(((d, t or "") for d, t in rows()), reverse=True)
    assert len(found) == len(order)
    own = {t: fingerprints.written(fingerprints.sketches([t])[0]) for _, t in order}
    for (doc, text), (_, following) in zip(order, [*order[1:], order[0]]):
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        row = found[doc]
        assert (row.n_chars, row.fingerprint) == (len(text), own[text])
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.edited_fingerprint == fingerprints.written(fingerprints.sketches([edited])[0])
        shares = lambda x, y: len(x & y) / min(len(x), len(y)) if x and y else float(x == y)
        whole = [set(fingerprints.shingles([t])[0].tolist()) for t in (text, edited, following)]
        assert (row.held_edited, row.held_next) == (shares(whole[0], whole[1]), shares(whole[0], whole[2]))


def test_likeness_comes_from_the_fingerprints_alone(spark):
    from tests.conftest import sf_dir

    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    rows = sorted(fingerprints.edit_stability(docs).collect(), key=lambda r: -r.doc_id)
    kept = [fingerprints.read(r.fingerprint) for r in rows]
    for row, own, following in zip(rows, kept, [*kept[1:], kept[0]]):
        assert row.near_edited == fingerprints.containment(own, fingerprints.read(row.edited_fingerprint))
        assert row.near_next == fingerprints.containment(own, following)
    off = np.array([(r.near_edited - r.held_edited, r.near_next - r.held_next) for r in rows])
    assert np.abs(off).mean() < 0.04


def test_containment_is_close_to_the_true_share():
    draw = np.random.default_rng(2)
    long = [f"w{x}" for x in draw.integers(0, 10**6, 20000)]
    sketch = fingerprints.sketches([" ".join(long), " ".join(long[3000:7000]), " ".join(long[10:60]), "other words in a short text"])
    assert fingerprints.containment(sketch[0], sketch[1]) == pytest.approx(1, abs=0.02)
    assert fingerprints.containment(sketch[0], sketch[2]) == pytest.approx(1, abs=0.2)
    assert fingerprints.containment(sketch[0], sketch[3]) == 0
    assert (fingerprints.read(fingerprints.written(sketch[1])) == sketch[1]).all()


@pytest.mark.parametrize("some", [[], [(None, "a b"), (None, "c d"), (4, "e f g"), (4, "e f g"), (None, None)]])
def test_edited_texts_odd_ids(spark, some):
    assert fingerprints.edit_stability(spark.createDataFrame(some, "doc_id long, text string")).count() == len(some)


def test_short_text_inside_its_long_neighbour(spark):
    long = [f"w{i}" for i in range(3000)]
    texts = [" ".join(long) if i % 2 else " ".join(long[i * 20 : i * 20 + 12]) for i in range(40)]
    found = fingerprints.edit_stability(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.held_next for r in found] == [1] * 40
