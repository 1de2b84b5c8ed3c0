"""The n-gram join against brute force over all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import count_tree, jaccard, tables


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def classes(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc, _), x in zip(rows, label):
        if doc is not None:
            least[x] = min(least.get(x, doc), doc)
    return sorted(((d, len(s), least.get(x)) for (d, _), s, x in zip(rows, sets, label)), key=str)


def made_up_texts():
    """Invented texts: a family of edited copies, exact copies, a shared line, and odd rows."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for length in (3, 5, 30, 120, 700):
        base = [draw.choice(vocabulary) for _ in range(length)]
        for _ in range(14):
            copy = list(base)
            for _ in range(draw.randrange(0, max(1, length // 25) + 1)):
                copy[draw.randrange(length)] = draw.choice(vocabulary)
            rows.append(" ".join(copy))
    line = " ".join(vocabulary[:12])
    rows += [line + " " + " ".join(draw.choice(vocabulary) for _ in range(40)) for _ in range(25)]
    rows += [None, "", " \n\t", "One", "one", "É é", "a b", "x " * 3000, "X " * 3000]
    draw.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)] + [(None, rows[0]), (None, "nobody else"), (6, rows[2]), (6, "again six")]


@pytest.mark.parametrize("limit", [8192, 4])
def test_classes_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", limit)
    monkeypatch.setattr(jaccard, "FAMILY_ROWS", limit)
    rows = made_up_texts()
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, set_id int, key string")
    found = jaccard.similar_documents(docs.repartition(3)).collect()
    assert sorted((tuple(r) for r in found), key=str) == classes(rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.similar_documents(empty).collect() == []


def test_rows_without_id_are_read_once(spark, monkeypatch):
    """The texts that are joined to their sets do not grow with the square of the rows without an id."""
    joined = spark.sparkContext.accumulator(0)
    plain = jaccard.arrow_map

    def counted(df, function, schema):
        def run(batch):
            if "wanted" in batch.schema.names:
                joined.add(batch.num_rows)
            yield from function(batch)

        return plain(df, run, schema)

    monkeypatch.setattr(jaccard, "arrow_map", counted)
    rows = [(None, " ".join(f"{i // 2}w{j}" for j in range(40)) + " end" * (i % 2)) for i in range(60)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 60 and 0 < joined.value <= 120


def test_no_task_holds_all_sets_of_a_common_key(spark, monkeypatch):
    plain = jaccard._shared_keys

    def watched(batches):
        held = list(batches)
        keys = [k for batch in held for k in batch.column("key").to_pylist()]
        if max(Counter(keys).values(), default=0) >= 8:
            raise ValueError("all rows of a common key came to one task")
        yield from plain(iter(held))

    monkeypatch.setattr(jaccard, "_shared_keys", watched)
    monkeypatch.setattr(jaccard, "CROWD", 8, raising=False)
    monkeypatch.setattr(jaccard, "SAMPLE", 1, raising=False)
    rows = made_up_texts()
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((tuple(r) for r in found), key=str) == classes(rows)


def test_low_similarities_are_refused(spark):
    import pytest

    with pytest.raises(ValueError):
        jaccard.similar_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), percent=49)


def test_related_sets_do_not_chain_up():
    """Made-up sets that share a part: pairs above the similarity are found, and hardly any of those well below it."""
    draw = np.random.default_rng(5)
    for size, shared, expected in ((400, 356, 1), (400, 300, 0), (3000, 2670, 1), (3000, 2250, 0)):
        common = draw.integers(0, 1 << 63, shared, np.uint64)
        sets = [np.unique(np.concatenate([common, draw.integers(0, 1 << 63, size - shared, np.uint64)])) for _ in range(30)]
        points, sizes = [count_tree.point(s) for s in sets], np.array([len(s) for s in sets])
        found = sum(len(a) for a, _ in count_tree.candidate_pairs(points, sizes, 80))
        assert round(found / 435, 1) == expected
        odd = [int.from_bytes(p[len(p) // 2 :].tobytes(), "little") for p in points]
        near = sum(count_tree.may_link(odd[i], odd[j], size, size, 80) for i in range(30) for j in range(i))
        assert round(near / 435, 1) == expected


def test_size_classes_never_part_a_possible_link():
    for percent in (50, 80, 99, 100):
        starts = jaccard._size_classes(percent)
        small = np.arange(1, 5000)
        apart = np.searchsorted(starts, small * 100 // percent, "right") - np.searchsorted(starts, small, "right")
        assert apart.max() <= jaccard.CLASSES_APART


def test_rows_are_sorted_out_by_a_map_of_bits(spark):
    ids = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id")).alias("n"))
    wanted = ids.where("n is null or n % 100 = 7")
    near, rest = tables.looked_up(ids, F.col("n"), wanted)
    near, rest = ([r.n for r in part.collect()] for part in (near, rest))
    assert len(near) + len(rest) == 3000
    assert {None, *range(7, 3000, 100)} <= set(near) and len(near) < 40


def test_a_block_compares_every_two_sets_once(monkeypatch):
    """Made-up sets: random ones, near copies, equal ones and one without items; every pair the counts allow is found."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 62, 40, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[: 40 - i % 7], rng.integers(0, 1 << 62, i % 5, dtype=np.uint64)])) for i in range(150)]
    sets += [rng.integers(0, 1 << 62, 33 + i % 30, dtype=np.uint64) for i in range(150)] + [base, base, base[:0]]
    points, sizes = [count_tree.point(s) for s in sets], np.array([len(s) for s in sets])
    bounds, needed = [], count_tree.needed
    monkeypatch.setattr(count_tree, "needed", lambda a, b, percent: bounds.append(len(a)) or needed(a, b, percent))
    tree = [i for i, p in enumerate(points) if len(p) == len(points[0])]
    monkeypatch.setattr(count_tree, "most_apart", lambda a, b, percent: np.full(len(a), 1 << 20))
    found = [tuple(sorted(pair)) for a, b in count_tree.candidate_pairs([points[i] for i in tree], sizes[tree], 80) for pair in zip(a.tolist(), b.tolist())]
    counts = np.stack([points[i] for i in tree])[:, : len(points[0]) // 2].astype(int)
    own = sizes[tree]
    similar = lambda i, j: 100 * min(own[i], own[j]) >= 80 * max(own[i], own[j]) and np.minimum(counts[i], counts[j]).sum() >= needed(own[i], own[j], 80)
    assert sorted(found) == [(i, j) for i in range(len(tree)) for j in range(i + 1, len(tree)) if similar(i, j)]
    bounds.clear()
    list(count_tree.candidate_pairs([count_tree.point(base)] * 200, np.full(200, len(base)), 80))
    assert sum(bounds) < 0.75 * 200**2
