"""Language of a text, by the order of its most frequent letter sequences.

A profile lists the commonest sequences of one to three letters of a language, the most
frequent first; a word's edges count as a blank. A document's own list is held against
each profile: every sequence adds how many places it stands from its place there, or the
profile's length if it is missing. The language with the smallest sum wins.

Equally frequent sequences share the middle of the places they take up, so the order of
the alphabet never decides. Texts are counted whole, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm import words
from tickwise.llm.tables import arrow_map, bounds, extended
from tickwise.workers import kept

PROFILE = 400
MOST_LANGUAGES = 1000
UNKNOWN = "und"
_BLANK = 32
_BITS = 21  # a code point; three of them fit 63 bits


class Counts(NamedTuple):
    """Letter sequences of some documents, sorted by document and sequence, with how often each occurs."""

    doc: np.ndarray
    gram: np.ndarray
    n: np.ndarray


def _letters() -> np.ndarray:
    """For each code point the letter in lower case, or a blank."""
    lower = [c.lower() if c.isalpha() else " " for c in map(chr, range(0x110000))]
    return np.array([ord(c[0]) for c in lower], np.uint32)


def gram_counts(texts: list[str]) -> Counts:
    """Count the sequences of one to three letters of each text.

    The letters of a batch are numbered, so that a sequence and its document fit one
    number to sort by; a batch with too many different letters is halved.
    """
    if not texts:
        return Counts(*np.zeros((3, 0), np.int64))
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
    codes = kept("letters", 0, _letters)[codes]
    letter = codes != _BLANK
    keep = letter.copy()
    keep[:-1] |= letter[1:]  # one blank before each word
    keep[-1] = True
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    doc = np.append(doc, len(texts) - 1)[keep].astype(np.uint64)
    codes, letter = codes[keep], letter[keep]
    alphabet, place = np.unique(codes, return_inverse=True)
    bits = int(len(alphabet)).bit_length()
    if 3 * bits + len(texts).bit_length() > 64 and len(texts) > 1:
        half = len(texts) // 2
        left, right = gram_counts(texts[:half]), gram_counts(texts[half:])
        return Counts(*map(np.concatenate, ([left.doc, right.doc + half], [left.gram, right.gram], [left.n, right.n])))
    one, b = place.astype(np.uint64) + np.uint64(1), np.uint64(bits)
    base = doc << np.uint64(3 * bits) if len(texts) > 1 else np.zeros(len(doc), np.uint64)
    two = one[:-1] << b | one[1:]
    inner = letter[1:-1]
    keys = np.concatenate([
        (base | one)[letter],
        np.where(letter[1:], base[1:], base[:-1])[letter[1:] | letter[:-1]] | two[letter[1:] | letter[:-1]],
        (base[1:-1] | two[:-1] << b | one[2:])[inner],
    ])
    if 3 * bits + len(texts).bit_length() <= 32:
        keys = keys.astype(np.uint32)  # sorts faster
    keys.sort()
    runs = bounds(keys)
    keys = keys[runs[:-1]].astype(np.uint64)
    written = np.append(0, alphabet).astype(np.uint64)
    mask = np.uint64((1 << bits) - 1)
    gram = written[keys >> (b + b) & mask] << np.uint64(2 * _BITS) | written[keys >> b & mask] << np.uint64(_BITS) | written[keys & mask]
    docs = keys >> np.uint64(3 * bits) if len(texts) > 1 else np.zeros(len(keys))
    return Counts(docs.astype(np.int64), gram.astype(np.int64), np.diff(runs))


def ranked(counts: Counts, length: int = PROFILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's ``length`` commonest sequences and their places: (document, sequence, place from 0).

    Equally frequent ones have the same place, the middle of theirs; all those that begin within ``length`` stay.
    """
    order = np.lexsort((-counts.n, counts.doc))
    doc, gram, n = counts.doc[order], counts.gram[order], counts.n[order]
    ties = bounds(doc, n)
    first = np.searchsorted(doc, doc[ties[:-1]])
    start = ties[:-1] - first
    place = np.repeat(start + (np.diff(ties) - 1) / 2, np.diff(ties))
    keep = np.repeat(start < length, np.diff(ties))
    return doc[keep], gram[keep], place[keep]


class Profiles(NamedTuple):
    """For each language its sequences, sorted, and their places."""

    languages: list[str]
    grams: list[np.ndarray]
    places: list[np.ndarray]


def fit(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", length: int = PROFILE) -> Profiles:
    """Learn a profile of every language from all texts labelled with it.

    Rows without a text or a label add nothing. Sequences are summed up in each task
    and then by Spark; only ``length`` rows for each language reach the driver, and more
    than ``MOST_LANGUAGES`` different labels raise an error.
    """
    labelled = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for part in words.slices(batch.column("text")):
            counts = gram_counts(batch.column("text")[part.rows].to_pylist())
            langs = batch.column("lang")[part.rows].dictionary_encode()
            lang = langs.indices.to_numpy()[counts.doc]
            order = np.lexsort((counts.gram, lang))
            runs = bounds(lang[order], counts.gram[order])
            first = order[runs[:-1]]
            n = np.add.reduceat(counts.n[order], runs[:-1]) if len(first) else counts.n
            yield {"lang": langs.dictionary.take(pa.array(lang[first])), "gram": counts.gram[first], "n": n}

    sums = arrow_map(labelled, run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = sums.withColumn("best", best).where(F.col("best") <= length).drop("best").limit(MOST_LANGUAGES * length + 1).toPandas()
    found = Profiles([], [], [])
    for lang, own in rows.sort_values(["n", "gram"], ascending=[False, True]).groupby("lang"):
        _, gram, place = ranked(Counts(np.zeros(len(own), np.int64), own["gram"].to_numpy(), own["n"].to_numpy()), length)
        order = np.argsort(gram)
        found.languages.append(lang)
        found.grams.append(gram[order])
        found.places.append(place[order])
    if len(found.languages) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different labels in {lang_column}")
    return found


def distances(counts: Counts, documents: int, profiles: Profiles, length: int = PROFILE) -> np.ndarray:
    """Mean distance of each document (rows) from each language (columns), from 0 to 1; 1 for documents without letters."""
    doc, gram, place = ranked(counts, length)
    total = np.maximum(np.bincount(doc, minlength=documents), 1)
    out = np.ones((documents, len(profiles.languages)))
    for i, (known, places) in enumerate(zip(profiles.grams, profiles.places)):
        at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
        off = np.where(known[at] == gram, np.minimum(np.abs(places[at] - place), length), length)
        out[:, i] = np.bincount(doc, off, minlength=documents) / (length * total)
    out[np.bincount(doc, minlength=documents) == 0] = 1
    return out


def predict(docs: DataFrame, profiles: Profiles, text_column: str = "text", length: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred``, the nearest language, and ``score``, one minus its distance.

    NULL texts and texts without a letter get ``und`` and 0, and so do all texts when no
    language was learned. Equally near languages: the first by name. Input columns
    with these names are replaced.
    """
    names = pa.array([*profiles.languages, UNKNOWN], pa.string())

    def run(batch: pa.RecordBatch) -> Iterator[tuple[slice, dict]]:
        for part in words.slices(batch.column("text")):
            texts = batch.column("text")[part.rows].fill_null("").to_pylist()
            counts = gram_counts(texts)
            off = np.column_stack([distances(counts, len(texts), profiles, length), np.ones(len(texts))])
            best = off.argmin(axis=1)
            best[np.bincount(counts.doc, minlength=len(texts)) == 0] = len(profiles.languages)
            yield part.rows, {"lang_pred": names.take(pa.array(best)), "score": 1 - off[np.arange(len(texts)), best]}

    return extended(docs, {"text": text_column}, run, "lang_pred string, score double")
