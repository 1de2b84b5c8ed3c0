"""The classifier on held-out labels, its linear-time score against all pairs, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tickwise.llm import quality


def test_linear_time_score_equals_all_pairs():
    draw = np.random.default_rng(1)
    table, feature, value = draw.normal(size=(9, 4)), np.array([1, 3, 4, 7, 2, 8]), draw.normal(size=6)
    doc = np.array([0, 0, 0, 0, 1, 1])
    for d, raw in enumerate(quality._sums(table, doc, feature, value, 2)[0]):
        own = np.flatnonzero(doc == d)
        pairs = sum(table[feature[i], 1:] @ table[feature[j], 1:] * value[i] * value[j] for i in own for j in own if i < j)
        assert np.isclose(raw, table[feature[own], 0] @ value[own] + pairs)


def test_held_out_labels(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit(docs, labels.where(~held), "quality")
    found = quality.score(docs, model).join(labels.where(held), "doc_id").select("score", "quality").toPandas()
    good, bad = found.score[found.quality == 1], found.score[found.quality == 0]
    assert len(bad) > 50
    assert (good.to_numpy()[:, None] > bad.to_numpy()).mean() > 0.98
    assert (good >= quality.ACCEPT).mean() > 0.98 and (bad < quality.ACCEPT).mean() > 0.9


def test_odd_rows_and_metadata(spark):
    rows = [(1, "good text here", "a"), (1, "good text here", "a"), (None, None, None), (2, "", ""), (3, "!!! $$$", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (3, 0), (None, 1), (2, None)], "doc_id long, q int")
    model = quality.fit(docs, labels, "q", metadata=["score"])
    found = quality.score(docs, model).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert quality.score(docs.limit(0), model).collect() == []
    assert {r.score for r in quality.score(docs, quality.fit(docs, labels.limit(0), "q")).collect()} == {0.5}
