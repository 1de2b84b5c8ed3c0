"""Language profiles against a plain count of letter sequences, on held-out labels, and with odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tickwise.llm import languages

TEXTS = ["the cat, the hat", "", "123 !?", "ÉTÉ été", "x", "der hut und der bär", "the\nThe\tTHE", "漢字 かな 漢字"]


def _plain_counts(text: str) -> Counter:
    found = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        found.update(word)
        edged = f" {word} "
        found.update(edged[i : i + 2] for i in range(len(edged) - 1))
        found.update(edged[i : i + 3] for i in range(len(edged) - 2))
    return found


def _plain_places(counts: Counter, length: int) -> dict[str, float]:
    ordered = sorted(counts.values(), reverse=True)
    return {g: ordered.index(n) + (ordered.count(n) - 1) / 2 for g, n in counts.items() if ordered.index(n) < length}


def _written(gram: int) -> str:
    return "".join(chr(c) for c in (gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF) if c)


def test_counts_of_letter_sequences():
    found = languages.gram_counts(TEXTS)
    for i, text in enumerate(TEXTS):
        own = found.doc == i
        assert {_written(g): n for g, n in zip(found.gram[own].tolist(), found.n[own].tolist())} == _plain_counts(text)


def test_many_different_letters_in_one_batch():
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 20000)]
    texts = ["".join(letters[i : i + 5]) for i in range(0, 20000, 5)]
    found = languages.gram_counts(texts)
    assert len(found.doc) == sum(len(_plain_counts(t)) for t in texts)


def test_distance_equals_plain_out_of_place_measure(spark):
    length = 12
    rows = [("en", "the cat and the hat"), ("de", "der hut und die katze"), ("en", "that other thing"), (None, "zzz"), ("de", None)]
    profiles = languages.fit(spark.createDataFrame(rows, "lang string, text string"), length=length)
    assert profiles.languages == ["de", "en"]
    counts = languages.gram_counts(TEXTS)
    found = languages.distances(counts, len(TEXTS), profiles, length)
    for column, lang in enumerate(profiles.languages):
        total = sum((_plain_counts(t) for label, t in rows if label == lang and t), Counter())
        best = dict(sorted(total.items(), key=lambda x: (-x[1], [ord(c) for c in x[0].rjust(3, "\0")]))[:length])
        known = _plain_places(Counter(best), length)
        for row, text in enumerate(TEXTS):
            own = _plain_places(_plain_counts(text), length)
            off = [min(abs(known[g] - p), length) if g in known else length for g, p in own.items()]
            assert np.isclose(found[row, column], sum(off) / (length * len(off)) if off else 1)


def test_held_out_labels(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.predict(docs.where(held), languages.fit(docs.where(~held)))
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.995


def test_odd_rows(spark):
    rows = [(1, "the cat", "x", "a.b"), (1, "the cat", "x", "a.b"), (None, None, None, None), (2, "", "", ""), (3, "42 !", "y", ""), (4, "the " * 300_000, "z", "")]
    docs = spark.createDataFrame(rows, "`doc.id` int, text string, score string, row string")
    profiles = languages.fit(spark.createDataFrame([("en", "the cat")], "lang string, text string"))
    found = languages.predict(docs, profiles)
    assert found.columns == ["doc.id", "text", "row", "lang_pred", "score"]
    assert sorted((r["doc.id"] or 0, r.lang_pred) for r in found.collect()) == [(0, "und"), (1, "en"), (1, "en"), (2, "und"), (3, "und"), (4, "en")]
    assert languages.predict(docs.limit(0), profiles).collect() == []
    empty = languages.fit(spark.createDataFrame([], "lang string, text string"))
    assert {(r.lang_pred, r.score) for r in languages.predict(docs, empty).collect()} == {("und", 0.0)}
