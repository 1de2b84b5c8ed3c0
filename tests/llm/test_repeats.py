"""Removal of repeated passages against a plain dictionary of windows."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from tickwise.llm import repeats
from tickwise.llm.repeats import remove_repeats


def expected(rows):
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen, out = set(), {}
    for i in order:
        gone = [False] * len(texts[i])
        for s in range(len(texts[i]) - 19):
            window = tuple(texts[i][s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        out[rows[i][0]] = (len(gone), sum(gone), " ".join(w for w, g in zip(texts[i], gone) if not g))
    return out


def test_equals_brute_force(spark):
    draw = random.Random(5)
    vocabulary = [f"é{i}" if i % 7 == 0 else f"W{i}" for i in range(300)]
    passages = [[draw.choice(vocabulary) for _ in range(n)] for n in (19, 20, 21, 40, 90, 400)]
    texts = [None, "", "  \n ", "one two", "a " * 100, "a " * 100, " ".join(passages[5]), " ".join(passages[5])]
    for _ in range(120):
        text = []
        for _ in range(draw.randrange(1, 6)):
            text += draw.choice(passages) if draw.random() < 0.6 else [draw.choice(vocabulary) for _ in range(draw.randrange(60))]
        if text and draw.random() < 0.5:
            text[draw.randrange(len(text))] = "changed"
        texts.append(draw.choice([" ", "\n", " \t"]).join(text))
    draw.shuffle(texts)
    rows = [(i * 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, place string").repartition(4)
    found = remove_repeats(docs)
    assert found.columns == ["doc_id", "text", "place", "n_words", "n_removed"]
    found = {r.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in found.collect()}
    assert found == expected(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, "before " + text), (None, text), (None, None), (3, text + " after")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in found) == [(1, 30, 0), (1, 30, 0), (2, 31, 30), (3, 31, 30), (99, 0, 0), (99, 30, 30)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_memory_does_not_grow_with_the_batch(monkeypatch):
    """Made-up texts of a few megabytes: cutting four times as many takes hardly more memory at once."""
    monkeypatch.setattr(repeats, "SHARE_BYTES", 1 << 19)
    draw = np.random.default_rng(3)
    texts = [" ".join(map(str, draw.integers(0, 10**6, 400))) for _ in range(3000)]
    peaks = []
    for rows in (750, 750, 3000):  # the first run fills what a process keeps
        batch = pa.RecordBatch.from_pydict({"place": np.arange(rows), "copy": np.arange(rows), "text": texts[:rows]})
        tracemalloc.start()
        for _ in repeats._cut(8, 20)(batch):
            pass
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[2] < 1.5 * peaks[1]
