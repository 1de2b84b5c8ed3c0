"""Licence phrases against a plain search, and notices with small changes."""

from __future__ import annotations

import random
import re

from tickwise.llm.licenses import PHRASES, TEMPLATES, Automaton, scan_licenses


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_automaton_gives_matching_statistics():
    draw = random.Random(4)
    texts = [[draw.randrange(3) for _ in range(draw.randrange(1, 12))] for _ in range(8)]
    automaton = Automaton(texts, 3)
    held = {tuple(t[a:b]) for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
    for _ in range(100):
        text = [draw.randrange(4) for _ in range(20)]
        for at, state, size in automaton.read(text):
            best = max((n for n in range(at + 2) if not n or tuple(text[at + 1 - n : at + 1]) in held), default=0)
            assert size == best
            ends = sum(text[: at + 1][-len(t) :] == t for t in texts[:3])
            assert sum(size >= length for _, length in automaton.phrases[state]) == ends


def test_phrases_equal_plain_search(spark):
    draw = random.Random(6)
    vocabulary = ["cc", "by", "all", "rights", "reserved", "general", "public", "license", "the", "É9", "x", "under"]
    texts = [None, "", "CC-BY", "cc by cc by", "All rights reserved.\nall RIGHTS reserved", "general public license"]
    texts += [draw.choice([" ", ", ", "\n"]).join(draw.choice(vocabulary) for _ in range(draw.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = scan_licenses(docs).orderBy("doc_id").collect()
    assert [tuple(r[1:6]) for r in found] == [plain(t) for t in texts]
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)
    assert scan_licenses(docs.limit(0)).collect() == []


def test_notices_may_differ_in_a_word(spark):
    notice = TEMPLATES["bsd"].split()
    notice[9] = "or/and without"
    docs = spark.createDataFrame([(1, "start " + " ".join(notice) + " end"), (2, "use in source and nothing else"), (3, "Released under the MIT License.")], "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == ["bsd", "", "mit"]


def test_phrases_of_one_word(spark):
    docs = spark.createDataFrame([(1, "AGPL"), (2, "under the agpl, agpl version 3"), (3, "no notice"), (4, "gnu agpl agplv3")], "doc_id long, text string")
    found = scan_licenses(docs, {"agpl": "agpl", "gnu agpl": "gnu"}).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [(1, 0, 0, "agpl"), (2, 2, 3, "agpl"), (0, None, None, ""), (2, 0, 1, "agpl,gnu")]


def test_variants_are_told_apart(spark):
    cases = {
        "licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "This is licensed under the GNU General Public License version 2": "gpl,gpl-2.0",
        "licensed under the GNU General Public License, version 3 or later": "gpl,gpl-3.0",
        "licensed under the GNU Lesser General Public License version 3": "gpl,lgpl-3.0",
        "licensed under the GNU Affero General Public License version 3": "agpl-3.0,gpl",
        "licensed under the GNU General Public License version 7": "gpl",
        "Released under the BSD License": "",
        "Released under the MIT License. Licensed under the Apache License, Version 2.0": "apache-2.0,mit",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(cases.values())


def test_chained_spans_equal_plain_search(spark):
    """Notices cut in two by added words: the span runs from the first word to the last, and its cover is the share that stands."""
    draw = random.Random(9)
    for label in ("bsd", "isc", "mit-notice"):
        notice = TEMPLATES[label].split()
        rows = []
        for i in range(12):
            cut, added, lost = draw.randrange(6, len(notice) - 6), draw.randrange(9), draw.randrange(3)
            rows.append((i, " ".join(["x"] * i + notice[:cut] + ["y"] * added + notice[cut + lost :]), i, i + len(notice) - lost + added, (len(notice) - lost) / len(notice)))
        found = scan_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).orderBy("doc_id").collect()
        assert [[(s.label, s.first, s.last) for s in r.spans] for r in found] == [[(label, first, last)] for _, _, first, last, _ in rows]
        assert [round(r.score, 9) for r in found] == [round(r[4], 9) for r in rows]
