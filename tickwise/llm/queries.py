"""The operators applied to whole tables: documents, pages, benchmark and labels of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import alignment, byte_repeats, decontaminate, fingerprints, jaccard, languages, licenses, pieces, quality, repeats, resampling, token_files, urls
from tickwise.session import new_run_dir
from tickwise.sources.tables import read_table

URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, Jaccard similarity of 0.8 or more."""
    return jaccard.similar_documents(_documents(spark, data_dir))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their URL: rules first, then the purity of their path template."""
    return urls.judge(read_table(spark, data_dir, "pages", ["page_id", "url"]), URL_RULES)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether decoding them gives the text back."""
    model = tokenizer(PIECE_MODEL)
    found = pieces.decode(pieces.encode(_documents(spark, data_dir), model), model)
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("exact"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return decontaminate.leaks(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary token files, read back: where each document's ids start, how many they are, and their checksum."""
    folder = new_run_dir(spark, "token-files")
    files = token_files.write_token_files(_documents(spark, data_dir), folder, tokenizer(BYTE_TOKENIZER))
    return token_files.read_token_files(spark, folder, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that also start earlier."""
    found = repeats.remove_repeats(_documents(spark, data_dir))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels of three quarters of the ids."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where(~held_out), "quality")
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = languages.fit(docs.where(~held_out))
    return languages.predict(docs.select("doc_id", "text"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, and how alike they are."""
    return fingerprints.edit_stability(_documents(spark, data_dir))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn so that their words follow those of the benchmark."""
    found = resampling.resample(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark", ["item_id", "text"]), share=0.1)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def copied_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any string of 400 bytes that occurs twice."""
    found = byte_repeats.remove_copies(_documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in all documents, and how common their links are in the corpus."""
    return alignment.align(_documents(spark, data_dir), tokenizer(BYTE_TOKENIZER), tokenizer(PIECE_MODEL))[0]
