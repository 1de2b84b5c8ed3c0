"""Preparing a training corpus from a table of documents, stage by stage.

Each stage takes what the one before it kept, as a stored table, and returns what it
keeps: good documents, one of each group of near copies, texts without repeated passages,
documents without benchmark items, and finally their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, jaccard, pieces, quality, repeats
from tickwise.llm.ordering import LAST
from tickwise.llm.queries import PIECE_MODEL, tokenizer
from tickwise.llm.tables import looked_up, stored
from tickwise.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, where their names meet none that a stage adds."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("c"), *others).alias("others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows that a stage kept, with the columns of ``docs``."""
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"others.c{i}").alias(c) for i, c in enumerate(docs.columns)))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality"]), "quality")
    return _unpacked(quality.score(_packed(docs), model).where(F.col("score") >= quality.ACCEPT), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies.

    Rows with equal ids, or without one, are told apart by the hashes of their
    texts, and of equal rows one stays.
    """
    key = F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("place"), F.xxhash64("text").alias("copy"))
    rows = _packed(docs).withColumn("key", key)
    classes = stored(jaccard.similar_documents(rows.select("key", "text"), id_column="key"), "near-copies")
    # Only rows that may have to go are shuffled: those of a key that is not the first of its class, or that stands twice.
    known = classes.groupBy("key").agg(F.count("*").alias("n"), F.max(F.expr("key = component_id")).alias("first"))
    doubtful, single = looked_up(rows, F.col("key"), known.where("n > 1 or not first").select("key"))
    once = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    firsts = doubtful.join(known.where("first").select("key"), "key", "left_semi").withColumn("once", once).where("once = 1")
    return _unpacked(single.unionByName(firsts.drop("once")), docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that also start earlier, and their length if there is a column for it; documents left without a word go."""
    kept = _unpacked(repeats.remove_repeats(_packed(docs)).where("n_words > n_removed or n_words = 0"), docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.leaks(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"])).select("doc_id").distinct()
    return docs.join(found, docs.doc_id.eqNullSafe(found.doc_id), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode(docs, tokenizer(PIECE_MODEL)).select("doc_id", "ids", F.size("ids").alias("n_pieces"))


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated-passages", without_repeats),
    ("benchmark", without_benchmark),
    ("token-ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
