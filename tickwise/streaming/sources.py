"""Streaming readers of the stored tables and of landed quote files.

A table ``<folder>/<name>.parquet`` is usually a folder of Parquet files; the
stream reads it and picks up files added to it by later micro-batches. When
the table is a single local file, the stream reads its parent folder
restricted to that file name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.sources import tables


def _is_local_file(path: str) -> bool:
    if "://" in path and not path.startswith("file:"):
        return False
    return os.path.isfile(path[len("file:") :] if path.startswith("file:") else path)


def table_stream(spark: SparkSession, data_dir: str, name: str, columns: list[str], max_files: int | None = None) -> DataFrame:
    path = tables.table_path(data_dir, name)
    schema = spark.read.parquet(path).select(*columns).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/")).select(*columns)
    return reader.parquet(path).select(*columns)


def tick_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "tick_history", tables.TICK_HISTORY)


def tick_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "tick_messages", tables.TICK_MESSAGES)


def landed_quote_lines(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Lines of quote files as they land: ``file_name``, ``block`` (where its part of the file starts), ``line``.

    Large files are read in several parts. Line breaks are ``\\n``; a carriage
    return before it stays in the line. The file name is the last path part.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Paths are URL-encoded, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return reader.text(landing_dir).select(
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def numbered_lines(batch: DataFrame) -> DataFrame:
    """The lines of one micro-batch with ``line_no``, counted from 1 in each file.

    A block is read in order by one task, so a line's place in it is its row
    number less that of the block's first row; the lines of the file's earlier
    blocks come on top. Only one row for each block is shuffled for that.
    """
    rows = batch.withColumn("_row", F.monotonically_increasing_id())
    blocks = rows.groupBy("file_name", "block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + F.lit(1)).alias("_shift"))
    return rows.join(offsets, ["file_name", "block"]).select("file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")
