"""The stages of the corpus pipeline: what each one keeps, and columns whose names clash with those of a stage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf_dir
from tickwise.llm import decontaminate, quality, repeats

CLASHES = ["_id", "_row", "_score", "_once", "_own", "n_words", "n_removed", "others", "row", "key", "place", "copy", "score", "a.b"]


def _docs(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    return docs.select("*", *(F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHES))


def _labels(spark, name, columns):
    return spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").select(*columns)


def _kept(spark, stage, docs):
    """The texts that a stage keeps, by id, after a check that all other columns came through."""
    found = stage(spark, docs, sf_dir("sf0.001"))
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHES)
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def test_good_documents_stay(spark):
    docs = _docs(spark)
    model = quality.fit(docs, _labels(spark, "labels", ["doc_id", "quality"]), "quality")
    good = {r.doc_id: r.text for r in quality.score(docs.select("doc_id", "text"), model).where(F.col("score") >= quality.ACCEPT).collect()}
    assert _kept(spark, corpus_pipeline.good_documents, docs) == good and 0 < len(good) < docs.count()


def test_texts_lose_repeated_passages(spark):
    docs = _docs(spark)
    found = {r.doc_id: r.text for r in repeats.remove_repeats(docs.select("doc_id", "text")).where("n_words > n_removed or n_words = 0").collect()}
    assert _kept(spark, corpus_pipeline.without_repeats, docs) == found
    sized = corpus_pipeline.without_repeats(spark, docs.select("doc_id", "text", F.lit(0).alias("n_chars")), "")
    assert all(r.n_chars == len(r.text) for r in sized.collect())


def test_benchmark_documents_go(spark):
    docs = _docs(spark)
    leaks = {r.doc_id for r in decontaminate.leaks(docs, _labels(spark, "benchmark", ["item_id", "text"])).collect()}
    kept = _kept(spark, corpus_pipeline.without_benchmark, docs)
    assert leaks and set(kept) == {r.doc_id for r in docs.select("doc_id").collect()} - leaks


def test_token_ids_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _docs(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = corpus_pipeline.token_ids(spark, docs, "").collect()
    assert {r.doc_id: r.ids for r in found} == {d: library.encode(t) for d, t in texts.items()}


def test_one_of_each_keeps_other_columns(spark):
    docs = _docs(spark)
    kept = _kept(spark, corpus_pipeline.one_of_each, docs.unionByName(docs))
    assert 0 < len(kept) < docs.count()


def test_one_document_of_each_class_stays(spark):
    """Made-up tables with missing and repeated ids."""
    base = [f"w{i}" for i in range(60)]
    copies = [" ".join([*base, f"end{i}"]) for i in range(6)]
    other = [" ".join(f"{x}{i}" for i in range(60)) for x in "abc"]
    rows = [(None, copies[0]), (None, copies[1]), (None, copies[1]), (None, other[0]), (7, other[1]), (7, other[1] + " end"), (7, other[2]), (9, other[2] + " end"), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    of = lambda start: [d for d, t in found if t and t.startswith(start)]
    assert (of("w0"), of("a0"), of("b0"), of("c0")) == ([None], [None], [7], [7])
    assert (None, None) in found and (8, "") in found and len(found) == 6


def test_only_doubtful_documents_are_joined(spark, monkeypatch):
    """Made-up texts, two of them equal: the others are kept without being joined to their classes."""
    parts = []
    plain = corpus_pipeline.looked_up
    monkeypatch.setattr(corpus_pipeline, "looked_up", lambda *args: parts.append(plain(*args)) or parts[-1])
    rows = [(i, " ".join(f"{max(i, 1)}w{j}" for j in range(30))) for i in range(200)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(2, 200)]
    assert 1 <= parts[0][0].count() <= 3
