"""A quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Every document is a short list of active features: its distinct words hashed into
buckets, one bin for each statistic of its structure (such as the share of capitals or
of repeated words), and one bucket for each metadata column, if any is given. The
model holds a weight and a small vector for each feature; the interaction of two
features is the product of their vectors. All interactions of a document are summed in
time linear in its features: half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import words
from tickwise.llm.tables import extended

WORD_BUCKETS = 1 << 13
BINS = 16
RANK = 6
TRAIN_ROWS = 8_000
ACCEPT = 0.7

_KINDS = np.zeros((5, 256), bool)
_KINDS[0, ord("A") : ord("Z") + 1] = True
_KINDS[1, ord("0") : ord("9") + 1] = True
_KINDS[2, [*b".,;:'\"?()-"]] = True
_KINDS[3, [*b"!#$%&*+/<=>@[\\]^_`{|}~"]] = True
_KINDS[4, [9, 10, 11, 12, 13]] = True
STATISTICS = 10


class Model(NamedTuple):
    bias: float
    table: np.ndarray  # a row for each feature: weight, then its vector
    metadata: tuple[str, ...]


def _statistics(texts: words.Texts, found: words.Words) -> np.ndarray:
    """Structure statistics of each text, each from 0 to 1."""
    count = len(texts.starts) - 1
    sizes = np.maximum(np.diff(texts.starts), 1)
    n = np.bincount(found.doc, minlength=count)
    columns = []
    for kind in _KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[texts.data], dtype=np.int64)])
        columns.append(np.diff(sums[texts.starts]) / sizes)
    again = np.zeros(len(found.doc), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.doc[1:] == found.doc[:-1])
    signs = _KINDS[3][texts.data[found.end - 1]] if len(found.end) else again
    of_words = lambda mask: np.bincount(found.doc, mask, count) / np.maximum(n, 1)
    columns += [of_words(again), of_words(signs), of_words((found.end - found.start) / 40), np.log1p(n) / 14, np.log1p(sizes) / 18]
    return np.clip(np.stack(columns, axis=1), 0, 1)


def _features(texts: words.Texts, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Active features as (document, feature, value), sorted by document."""
    found = words.words(texts, table=words.LOWER)
    count = len(texts.starts) - 1
    pairs = np.unique(found.doc * WORD_BUCKETS + (found.hash % np.uint64(WORD_BUCKETS)).astype(np.int64))
    doc, bucket = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    value = 1 / np.sqrt(np.bincount(doc, minlength=count))[doc]
    # Shares lie close to 0, so their bins are finer there.
    bins = np.minimum(np.sqrt(_statistics(texts, found)) * BINS, BINS - 1).astype(np.int64)
    structure = WORD_BUCKETS + np.arange(STATISTICS) * BINS + bins
    known = np.concatenate([structure, extra], axis=1)
    doc = np.concatenate([doc, np.repeat(np.arange(count), known.shape[1])])
    order = np.argsort(doc, kind="stable")
    return doc[order], np.concatenate([bucket, known.ravel()])[order], np.concatenate([value, np.ones(known.size)])[order]


def _metadata(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """One feature for each metadata column: its value, NULL included, hashed into buckets of its own."""
    out = np.zeros((batch.num_rows, len(names)), np.int64)
    for i, name in enumerate(names):
        values = [f"{v}" for v in batch.column(f"m{i}").to_pylist()]
        codes = {v: int(words.runs(np.frombuffer(v.encode() or b"\0", np.uint8).astype(np.uint64), max(1, len(v.encode())))[0] % np.uint64(256)) for v in set(values)}
        out[:, i] = WORD_BUCKETS + STATISTICS * BINS + 256 * i + np.array([codes[v] for v in values])
    return out


def _sums(table: np.ndarray, doc: np.ndarray, feature: np.ndarray, value: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document: the raw score without the bias, and the weighted sum of vectors. ``doc`` is sorted and has no gaps."""
    own = table[feature] * value[:, None]
    at = np.searchsorted(doc, np.arange(count))
    total = np.add.reduceat(own, at)
    squares = np.add.reduceat((own[:, 1:] ** 2).sum(1), at)
    return total[:, 0] + ((total[:, 1:] ** 2).sum(1) - squares) / 2, total[:, 1:]


def fit(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text", metadata: Sequence[str] = (), train_rows: int = TRAIN_ROWS, epochs: int = 12, seed: int = 7) -> Model:
    """Learn from labelled documents (1 good, 0 not).

    At most ``train_rows`` labelled ids are used, chosen by the hash of the id,
    half of them of either label where there are enough; each then weighs as much
    as its label is common. Rows with a NULL id or label are left out, and the labels
    of a repeated id are averaged. Without any label the model scores 0.5.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("_id")).agg(
        (F.avg(F.col(label_column).cast("double")) >= 0.5).cast("int").alias("_label")
    )
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    size = WORD_BUCKETS + STATISTICS * BINS + 256 * len(metadata)
    model = Model(0.0, np.zeros((size, 1 + RANK)), tuple(metadata))
    if not counts:
        return model
    order = F.xxhash64(F.col("_id"), F.lit(seed))
    sample = known.where("_label = 0").orderBy(order).limit(train_rows // 2).unionByName(known.where("_label = 1").orderBy(order).limit(train_rows // 2))
    inputs = docs.select(F.col(id_column).alias("_own"), F.col(text_column).alias("_text"), *(F.col(c).cast("string").alias(f"m{i}") for i, c in enumerate(metadata)))
    chosen = inputs.join(F.broadcast(sample), F.col("_own") == F.col("_id")).drop("_own")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extra = _metadata(batch, metadata)
            for texts in words.slices(batch.column("_text")):
                count = len(texts.starts) - 1
                doc, feature, value = _features(texts, extra[texts.rows])
                at = np.searchsorted(doc, np.arange(count + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("_id")[texts.rows].cast(pa.string()), "label": batch.column("_label")[texts.rows],
                    "feature": pa.ListArray.from_arrays(at, pa.array(feature.astype(np.int32))), "value": pa.ListArray.from_arrays(at, pa.array(value.astype(np.float32))),
                })

    rows = chosen.mapInArrow(features, "id string, label int, feature array<int>, value array<float>").dropDuplicates(["id"]).toArrow().sort_by("id").combine_chunks()
    if not rows.num_rows:
        return model
    label = rows["label"].to_numpy()
    total = sum(counts.values())
    used = np.bincount(label, minlength=2)
    weight = np.array([counts.get(x, 0) / total * len(label) / max(used[x], 1) for x in (0, 1)])[label]
    feature, value = (rows[c].combine_chunks() for c in ("feature", "value"))
    feature, value = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (feature, value))
    del rows
    model = _learn(model, feature.offsets.to_numpy(), feature.values.to_numpy(), value.values.to_numpy().astype(float), label, weight, epochs, seed)
    del feature, value, label
    pa.default_memory_pool().release_unused()  # else the session's process keeps the room of the training rows
    return model


def _learn(model: Model, at: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray, weight: np.ndarray, epochs: int, seed: int, rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Logistic loss, in small batches with a step size for each parameter (AdaGrad)."""
    draw = np.random.default_rng(seed)
    table = np.concatenate([np.zeros((len(model.table), 1)), draw.normal(0, 0.01, (len(model.table), RANK))], axis=1)
    prior = (np.sum(weight * label) + 1) / (np.sum(weight) + 2)
    bias, seen, bias_seen = float(np.log(prior / (1 - prior))), np.full(table.shape, 1e-6), 1e-6
    for _ in range(epochs):
        order = draw.permutation(len(label))
        for first in range(0, len(order), 64):
            rows = order[first : first + 64]
            length = at[rows + 1] - at[rows]
            ends = np.cumsum(length)
            items = np.arange(ends[-1]) + np.repeat(at[rows] - ends + length, length)
            doc, f, x = np.repeat(np.arange(len(rows)), length), feature[items], value[items]
            raw, vectors = _sums(table, doc, f, x, len(rows))
            error = (1 / (1 + np.exp(-np.clip(raw + bias, -30, 30))) - label[rows]) * weight[rows]
            pull = (error[doc] * x)[:, None]
            slope = np.concatenate([pull, pull * (vectors[doc] - table[f][:, 1:] * x[:, None])], axis=1)
            distinct, where = np.unique(f, return_inverse=True)
            change = np.stack([np.bincount(where, column, len(distinct)) for column in slope.T], axis=1) + decay * table[distinct]
            seen[distinct] += change**2
            table[distinct] -= rate * change / np.sqrt(seen[distinct])
            bias_seen += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_seen)
    return Model(bias, table, model.metadata)


def score(docs: DataFrame, model: Model, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the chance, 0 to 1, that each whole text is good; an input column of that name is replaced.

    NULL reads as empty text. Every row keeps its row, and equal texts (and metadata) get equal scores.
    """

    def run(batch: pa.RecordBatch) -> Iterator[tuple[slice, dict]]:
        extra = _metadata(batch, model.metadata)
        for texts in words.slices(batch.column("text")):
            raw, _ = _sums(model.table, *_features(texts, extra[texts.rows]), len(texts.starts) - 1)
            yield texts.rows, {score_column: 1 / (1 + np.exp(-np.clip(raw + model.bias, -30, 30)))}

    inputs = {"text": text_column, **{f"m{i}": F.col(c).cast("string") for i, c in enumerate(model.metadata)}}
    return extended(docs, inputs, run, f"`{score_column}` double")
