"""Readers of the stored tables, each projected to the columns jobs use.

Every reader selects its columns explicitly so that Parquet column pruning
applies, and takes the folder that holds the tables as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICK_MESSAGES = ["partition", "offset", "broker_time", "msg_key", "value"]
TICK_HISTORY = ["seq", "symbol", "exchange", "security_type", "price", "event_time", "ingest_time"]
FEED_LINES = ["file_name", "line_no", "line"]
INSTRUMENTS = ["symbol", "exchange", "security_type", "name", "currency", "lot_size", "listed_on"]
WATCH_ENTRIES = ["entry_id", "list_name", "symbol", "added_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported tick topic: one row per exported record, copies included."""
    return read_table(spark, data_dir, "tick_messages", TICK_MESSAGES)


def sized_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported topic whose messages carry the trade size as a sixth field."""
    return read_table(spark, data_dir, "sized_messages", TICK_MESSAGES)


def tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks of the older ingest system, reloaded rows included."""
    return read_table(spark, data_dir, "tick_history", TICK_HISTORY)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor quote files, one row per text line."""
    return read_table(spark, data_dir, "feed_lines", FEED_LINES)


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument reference data, one row per listed symbol."""
    return read_table(spark, data_dir, "instruments", INSTRUMENTS)


def watch_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist entries, one row per entry."""
    return read_table(spark, data_dir, "watch_entries", WATCH_ENTRIES)
