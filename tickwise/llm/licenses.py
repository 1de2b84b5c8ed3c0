"""Finding licence notices in documents with a suffix automaton of licence texts.

The automaton accepts every run of words that stands in any template. Reading a
document through it gives, at each word, the longest run ending there that some
template holds (the matching statistics). Long runs of one template that follow each
other closely are chained into a span. A span that covers enough of the template, and all
words that tell it from its variants, gives the document the template's label.

Only words that continue a pair found in a template, or are a whole phrase, reach the
automaton, so almost all of a document is passed over by array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import words

# Phrases that give their label wherever they stand in full.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening or telling sentences of common licences; a copy may differ in some words, but not in those in angle brackets.
TEMPLATES = {
    "agpl-3.0": "licensed under the gnu <affero> general public license version <3>",
    "apache-2.0": "licensed under the <apache> license version <2> 0",
    "apache-2.0-notice": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "boost": "distributed under the <boost> software license version 1 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by <nc>",
    "cc-by-nc-nd": "licensed under cc by <nc> <nd>",
    "cc-by-nc-sa": "licensed under cc by <nc> <sa>",
    "cc-by-nd": "licensed under cc by <nd>",
    "cc-by-sa": "licensed under cc by <sa>",
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "creative-commons": "this work is licensed under a <creative> <commons> attribution",
    "epl": "made available under the terms of the <eclipse> public license",
    "gpl-2.0": "licensed under the gnu general public license version <2>",
    "gpl-3.0": "licensed under the gnu general public license version <3>",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl-2.1": "licensed under the gnu <lesser> general public license version <2> 1",
    "lgpl-3.0": "licensed under the gnu <lesser> general public license version <3>",
    "mit": "released under the <mit> license",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "this source code form is subject to the terms of the <mozilla> public license",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib": "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages",
}
LEAST_RUN = 3
LEAST_COVER = 0.8
GAP_WORDS = 8


class Span(NamedTuple):
    label: str
    first: int
    last: int
    cover: float
    words: int


class Automaton:
    """A generalised suffix automaton over word numbers, with the templates that hold each state's runs."""

    def __init__(self, texts: list[list[int]], whole: int):
        """The first ``whole`` texts are phrases to be found in full; the others are templates."""
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.end = [-1], [0], [[]]
        self.sizes = [len(t) for t in texts]
        self.whole = whole
        for number, text in enumerate(texts):
            state = 0
            for at, word in enumerate(text):
                state = self._extend(state, word)
                up = state
                while up > 0:
                    self.end[up].append((number, at + 1))
                    up = self.link[up]
        # Phrases that end wherever a state's run does, with the length the run needs.
        self.phrases = [sorted({(n, self.sizes[n]) for n, at in ends if n < whole and at == self.sizes[n]}) for ends in self.end]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = [(n, size) for n, size in self.phrases[state] if size <= self.length[state] and size > self.length[self.link[state]]]
            self.phrases[state] = own + self.phrases[self.link[state]]

    def _state(self, next_: dict[int, int], length: int, link: int, end: list) -> int:
        self.next.append(next_)
        self.length.append(length)
        self.link.append(link)
        self.end.append(end)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` whose longest run is one longer than that of ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.length[state] + 1, self.link[target], list(self.end[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._state({}, self.length[state] + 1, 0, [])
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def read(self, text: list[int]) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: (position, state, length of the longest run that ends there)."""
        state = size = 0
        for at, word in enumerate(text):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            yield at, state, size


class Scanner:
    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str]):
        texts = [*phrases, *templates.values()]
        self.labels = [*phrases.values(), *templates]
        found = [words.words(part, words.NOT_LETTERS, words.LOWER) for part in words.slices(pa.array(texts, pa.large_string()), 1 << 40)][0]
        self.names, numbers = np.unique(found.hash, return_inverse=True)
        split = np.searchsorted(found.doc, np.arange(len(texts) + 1))
        runs = [numbers[a:b].tolist() for a, b in zip(split[:-1], split[1:])]
        self.automaton = Automaton(runs, len(phrases))
        self.deciding = [{i for i, word in enumerate(text.split()) if word.startswith("<")} for text in texts]
        self.pairs = np.unique([a * len(self.names) + b for run in runs for a, b in zip(run, run[1:])])
        self.alone = np.zeros(len(self.names), bool)
        self.alone[[run[0] for run in runs[: len(phrases)] if len(run) == 1]] = True

    def runs(self, found: words.Words) -> Iterator[tuple[int, int, list[int]]]:
        """(document, place of the first word, word numbers) of each stretch whose neighbours all stand together in a template, and of phrases of one word."""
        at = np.minimum(np.searchsorted(self.names, found.hash), len(self.names) - 1)
        known = self.names[at] == found.hash
        pair = at[:-1] * len(self.names) + at[1:]
        joined = known[:-1] & known[1:] & (found.doc[:-1] == found.doc[1:]) & np.isin(pair, self.pairs)
        edge = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        for first, last in edge.reshape(-1, 2).tolist():
            yield int(found.doc[first]), first, at[first : last + 1].tolist()
        apart = known & self.alone[at]
        apart[:-1] &= ~joined
        apart[1:] &= ~joined
        for place in np.flatnonzero(apart).tolist():
            yield int(found.doc[place]), place, [int(at[place])]

    def scan(self, found: words.Words) -> tuple[dict[int, list[int]], dict[int, set[str]], dict[int, list[Span]]]:
        """By document: starts of whole phrases, their labels, and spans that cover a template."""
        starts: dict[int, list[int]] = {}
        labels: dict[int, set[str]] = {}
        matches: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        automaton = self.automaton
        for doc, first, run in self.runs(found):
            steps = list(automaton.read(run))
            for at, state, size in steps:
                for phrase, length in automaton.phrases[state]:
                    if size >= length:
                        starts.setdefault(doc, []).append(first + at + 1 - length)
                        labels.setdefault(doc, set()).add(self.labels[phrase])
                longest = at + 1 == len(steps) or steps[at + 1][2] <= size
                if longest and size >= LEAST_RUN:
                    for template, end in automaton.end[state]:
                        if template >= automaton.whole:
                            matches.setdefault((doc, template), []).append((first + at + 1 - size, first + at + 1, end))
        spans: dict[int, list[Span]] = {}
        for (doc, template), own in matches.items():
            spans.setdefault(doc, []).extend(self._chain(template, own))
        return starts, labels, {doc: self._apart(some) for doc, some in spans.items() if some}

    @staticmethod
    def _apart(spans: list[Span]) -> list[Span]:
        """Of spans that overlap, the one that covers most words of its template stays: a variant's notice also holds most of the plain one's."""
        kept: list[Span] = []
        for span in sorted(spans, key=lambda s: (-s.words, -s.cover, s.label)):
            if all(span.last <= k.first or span.first >= k.last for k in kept):
                kept.append(span)
        return kept

    def _chain(self, template: int, matches: list[tuple[int, int, int]]) -> Iterator[Span]:
        """Runs in the order of both texts, with small gaps, as spans."""
        size, chains = self.automaton.sizes[template], []
        for first, last, end in sorted(set(matches)):
            begin = end - (last - first)
            for chain in chains:
                if 0 <= first - chain[1] <= GAP_WORDS and 0 <= begin - chain[2] <= GAP_WORDS:
                    chain[1:] = [last, end, chain[3] | set(range(begin, end))]
                    break
            else:
                chains.append([first, last, end, set(range(begin, end))])
        for first, last, _, covered in chains:
            if len(covered) >= LEAST_COVER * size and self.deciding[template] <= covered:
                yield Span(self.labels[template], first, last, len(covered) / size, len(covered))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices of every whole text.

    Words are runs of letters and digits, with A-Z lower-cased. Returns (id,
    n_words, n_base, first_word, last_word, base_labels, labels, score, spans):
    places of whole phrases, the smallest and largest start of one (words from 0,
    NULL without one), labels as sorted lists joined by commas, and the template
    spans. ``score`` is the largest share of a template or phrase that is covered, 0 for
    a document without any. NULL reads as empty text. Every row keeps its row.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates)
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                found = words.words(texts, words.NOT_LETTERS, words.LOWER)
                count = len(texts.starts) - 1
                begin = np.searchsorted(found.doc, np.arange(count + 1)).tolist()
                starts, base, spans = scanner.scan(found)
                out = []
                for doc in range(count):
                    own, some, notices = starts.get(doc, []), base.get(doc, set()), spans.get(doc, [])
                    out.append({
                        "n_words": begin[doc + 1] - begin[doc], "n_base": len(own),
                        "first_word": min(own) - begin[doc] if own else None, "last_word": max(own) - begin[doc] if own else None,
                        "base_labels": ",".join(sorted(some)), "labels": ",".join(sorted(some | {s.label for s in notices})),
                        "score": max([1.0] * bool(own) + [s.cover for s in notices], default=0.0),
                        "spans": [{"label": s.label, "first": s.first - begin[doc], "last": s.last - begin[doc]} for s in sorted(notices, key=lambda s: s[1:])],
                    })
                table = pa.array(out, pa.struct([(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")] + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())])))]))
                yield pa.RecordBatch.from_arrays([batch.column("id")[texts.rows], *table.flatten()], names=["id", *(f.name for f in table.type)])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label:string,first:long,last:long>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
