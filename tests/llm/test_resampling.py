"""The draw against a plain version of it, the hashes of features, and odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import sf_dir
from tickwise.llm import resampling, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text: str | None, longest: int = 1) -> list[int]:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
    return [zlib.crc32(r.encode()) % resampling.BUCKETS for r in runs]


def _plain(docs: list[tuple], target: list[str], share: float, least: int) -> dict:
    s = Counter(b for _, text in docs for b in _features(text))
    t = Counter(b for text in target for b in _features(text))
    n, s_all, t_all = resampling.BUCKETS, sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + n) / ((s[b] + 1) * (t_all + n))))
    out = {}
    for i, text in docs:
        found = _features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-score, i) for i, (n, _, score, _) in out.items() if n >= least)
    for rank, (_, i) in enumerate(able[: int(len(able) * share)], 1):
        out[i][3] = rank
    return out


def test_crc32_of_short_and_long_ranges():
    data = np.random.default_rng(3).integers(0, 256, 5000, np.uint8)
    start = np.array([0, 5, 5, 9, 100, 4999, 7, 0])
    end = np.array([0, 5, 6, 300, 4100, 5000, 263, 257])
    assert resampling.crc32_of_ranges(data, start, end).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(start, end)]


@pytest.mark.parametrize("longest", [1, 3])
def test_features_of_word_runs(longest):
    texts = ["One two, TWO three", "", "é Ü1 x", "...", "a"]
    part = next(words.slices(pa.array(texts)))
    found = resampling.features(part, longest)
    for i, text in enumerate(texts):
        assert Counter(found.bucket[found.doc == i].tolist()) == Counter(_features(text, longest))


def test_draw_equals_plain_version(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{sf_dir('sf0.01')}/benchmark.parquet").select("text")
    expected = _plain([tuple(r) for r in docs.collect()], [r.text for r in target.collect()], 0.1, 20)
    found = resampling.resample(docs.repartition(7), target, 0.1).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected
    assert max(r["rank"] or 0 for r in found) > 50


def test_ranks_with_ties_and_hot_scores(spark):
    rows = [(i, 5 if i % 3 else i % 1000, i % 7 > 0) for i in range(6000)] + [(None, 5, True)] * 50 + [(77, 5, None)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, ok boolean").repartition(11)
    found = resampling.draw(scored, 0.9, scored.ok).collect()
    able = sorted((-r.score, r.doc_id if r.doc_id is not None else 1 << 63) for r in found if r.ok)
    drawn = sorted((r["rank"], -r.score, r.doc_id if r.doc_id is not None else 1 << 63) for r in found if r["rank"])
    assert len(found) == len(rows) and [x[0] for x in drawn] == list(range(1, int(len(able) * 0.9) + 1))
    assert [x[1:] for x in drawn] == able[: len(drawn)]


def test_odd_rows(spark):
    rows = [(1, "a b c", 3), (1, "a b c", 3), (None, None, None), (2, "", 1), (3, "word " * 400_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score int")
    target = spark.createDataFrame([(None,), ("a b",)], "text string")
    found = resampling.resample(docs, target, 1.0, least_words=3).collect()
    assert sorted((r.doc_id or 0, r.n_features, r["rank"] is None) for r in found) == [(0, 0, True), (1, 3, False), (1, 3, False), (2, 0, True), (3, 400_000, False)]
    assert resampling.resample(docs.limit(0), target.limit(0), 0.1).collect() == []
