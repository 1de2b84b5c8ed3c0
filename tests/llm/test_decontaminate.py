"""Benchmark items planted in made-up documents: whole, edited, and not at all."""

from __future__ import annotations

import random

import numpy as np

from tickwise.llm.decontaminate import GAP, MATCH, MISMATCH, align, leaks


def plain_score(text, item):
    best, above = 0, [0] * (len(text) + 1)
    for w in item:
        row = [0]
        for j, t in enumerate(text):
            row.append(max(0, above[j] + (MATCH if w == t else MISMATCH), above[j + 1] + GAP, row[j] + GAP))
        best, above = max(best, *row), row
    return best


def test_alignment_equals_plain_smith_waterman():
    draw = random.Random(1)
    texts = np.array([[draw.randrange(5) for _ in range(24)] for _ in range(40)])
    items = np.array([[draw.randrange(5) for _ in range(9)] for _ in range(40)])
    items[::3, 6:] = -2
    expected = [plain_score(list(t), [w for w in i if w != -2]) for t, i in zip(texts, items)]
    assert align(texts, items)[0].tolist() == expected


def test_planted_items(spark):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(2000)] + ["the", "of"] * 300
    some = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    items = [some(n) for n in (12, 30, 60, 45)]
    docs, planted = [], set()
    for i in range(200):
        text = some(draw.randrange(0, 300))
        if i % 4 == 0:
            item = i // 4 % 4
            copy = list(items[item])
            for _ in range(len(copy) // 10 if i % 8 else 0):
                copy[draw.randrange(len(copy))] = "edited"
            if i % 3 == 0:
                del copy[5]
            at = draw.randrange(len(text) + 1)
            text[at:at] = copy
            planted.add((i, item))
        docs.append((i, ", ".join(text).upper() if i % 5 == 0 else " ".join(text)))
    docs += [(900, None), (901, "")]
    bench = [(i, " ".join(t)) for i, t in enumerate(items)] + [(10, None), (11, ""), (12, "two words")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(bench, "item_id int, text string")
    found = leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted and len(found) == len(planted)
    assert leaks(docs, bench.limit(0)).count() == 0
    assert leaks(docs.limit(0), bench).count() == 0


def edited(draw, item, vocabulary, rate):
    copy = []
    for word in item:
        kind = draw.random() / rate
        copy += [word] if kind >= 1 else [[], [draw.choice(vocabulary)], [word, draw.choice(vocabulary)]][int(kind * 3)]
    return copy


def test_every_copy_that_reaches_the_score_is_found(spark):
    """Items of common words that leaked into most documents, edited up to every second word."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [[draw.choice(vocabulary) for _ in range(n)] for n in (3, 4, 5, 8, 12, 20, 30)]
    docs = []
    for i in range(420):
        around = [[draw.choice(vocabulary) for _ in range(draw.randrange(12))] for _ in range(2)]
        docs.append(around[0] + edited(draw, items[i % 7], vocabulary, draw.choice([0.1, 0.3, 0.5])) + around[1])
    spread = [[x for word in item for x in (word, "between")] for item in items]
    docs += spread
    expected = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if plain_score(text, item) >= MATCH * len(item) / 2}
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    found = leaks(rows, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.item_id) for r in found} == expected
