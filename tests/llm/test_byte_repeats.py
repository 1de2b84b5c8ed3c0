"""Removal of repeated byte strings against a plain dictionary of windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tickwise.llm import byte_repeats


def expected(rows, length):
    texts = {(d, t): (t or "").encode() for d, t in rows}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = []
    for d, t in rows:
        text = texts[d, t]
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not gone[i - 1] for i in range(len(text)))
        out.append((d, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length, rows_together", [(400, 4096), (60, 8)])
def test_equals_brute_force(spark, monkeypatch, length, rows_together):
    monkeypatch.setattr(byte_repeats, "GROUP_ROWS", rows_together)
    draw = random.Random(8)
    passages = ["".join(draw.choice("abcdé fg\n") for _ in range(n)) for n in (length - 40, length, length + 1, 700, 2000)]
    rows = [(0, None), (1, ""), (2, "a" * 1000), (None, passages[3]), (None, "x" * 500), (3, "short"), (3, "short")]
    for i in range(60):
        text = ""
        for _ in range(draw.randrange(1, 4)):
            text += draw.choice(passages) if draw.random() < 0.6 else "".join(draw.choice("abcdefgh ") for _ in range(draw.randrange(900)))
        if draw.random() < 0.5:
            at = draw.randrange(len(text) + 1)
            text = text[:at] + "#" + text[at + 1 :]
        rows.append((10 + i, text))
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = byte_repeats.remove_copies(docs, length=length).collect()
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=str) == expected(rows, length)


def test_no_rows(spark):
    assert byte_repeats.remove_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
