"""Jobs over vendor quote files: wide rows, the five tick fields, publishing.

A quote file is comma-separated text with a header line. Nothing is quoted,
so a comma inside a quoted company name splits the field and shifts the rest
of the line. Every step is a projection or a filter over ``feed_lines``; the
only shuffle is the ordering of messages for publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import settings
from tickwise.functions import ticks as T
from tickwise.operators import bars as B
from tickwise.operators import ema as E
from tickwise.operators import messages as M
from tickwise.operators import signals as S
from tickwise.session import new_run_dir
from tickwise.sources import results, tables

RAW_TICK = ["symbol", "security_type", "price", "time", "date"]
POSITIONS = [
    settings.FEED_SYMBOL_POS,
    settings.FEED_SECURITY_TYPE_POS,
    settings.FEED_PRICE_POS,
    settings.FEED_TIME_POS,
    settings.FEED_DATE_POS,
]


def wide_rows(lines: DataFrame) -> DataFrame:
    """Every data line (line 1 of each file is its header) split at every comma."""
    data = lines.filter(F.col("line_no") != F.lit(1))
    return data.select("file_name", "line_no", T.split_fields(F.col("line")).alias("fields"))


def project(wide: DataFrame) -> DataFrame:
    """The five tick fields by position, still as text; NULL past a line's end."""
    return wide.select(
        "file_name", "line_no", *(T.field(F.col("fields"), p).alias(n) for p, n in zip(POSITIONS, RAW_TICK))
    )


def has_time(raw: DataFrame) -> DataFrame:
    """Rows whose time holds a character other than white space; price and date unchecked."""
    return raw.filter(~T.is_blank(F.col("time")))


def encode(raw: DataFrame) -> DataFrame:
    """Join the five fields with commas, NULL written as empty text."""
    return raw.select(
        "file_name",
        "line_no",
        F.concat_ws(",", *(F.coalesce(F.col(c), F.lit("")) for c in RAW_TICK)).alias("value"),
    )


def feed_messages(lines: DataFrame) -> DataFrame:
    """Tick messages of quote files: header skipped, lines without a trade time dropped."""
    return encode(has_time(project(wide_rows(lines))))


def short_lines(lines: DataFrame, min_fields: int = settings.FEED_MIN_FIELDS) -> DataFrame:
    """Data lines with too few fields to carry the trade date."""
    data = lines.filter(F.col("line_no") != F.lit(1))
    n = F.size(T.split_fields(F.col("line")))
    return data.select("file_name", "line_no", n.cast("int").alias("n_fields"), "line").filter(
        F.col("n_fields") < F.lit(min_fields)
    )


def publish_messages(messages: DataFrame, location: str) -> DataFrame:
    """Write messages in file and line order to the topic folder and read them back.

    Range partitioning on (file_name, line_no) keeps the output ordered and
    balanced even when one file holds most of the lines.
    """
    ordered = messages.orderBy("file_name", "line_no")
    ordered.write.mode("append").parquet(location)
    return messages.sparkSession.read.parquet(location).select("file_name", "line_no", "value")


def scan_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_rows(tables.feed_lines(spark, data_dir))


def project_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(wide_rows(tables.feed_lines(spark, data_dir)))


def drop_blank_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return has_time(project(wide_rows(tables.feed_lines(spark, data_dir))))


def feed_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short data lines, written to a quarantine folder."""
    path = new_run_dir(spark, "feed_line_rejects") + "/rejects"
    return results.write_and_read(short_lines(tables.feed_lines(spark, data_dir)), path)


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote files cut to tick messages and published to the topic folder."""
    topic = new_run_dir(spark, "feed_publish") + "/topic"
    return publish_messages(feed_messages(tables.feed_lines(spark, data_dir)), topic)


SIGNAL_COLUMNS = [
    "symbol",
    "window_start",
    "window_end",
    "price",
    "event_time",
    "ema_fast",
    "ema_slow",
    "signal",
    "file_name",
    "line_no",
]


# Arrival order of quote-file ticks with the same event time: by file, then line.
FEED_ORDER = ["event_time", "file_name", "line_no"]


def decoded_feed(messages: DataFrame) -> DataFrame:
    """Typed ticks of feed messages, which carry no broker time."""
    return M.decode(messages.withColumn("broker_time", F.lit(None).cast("timestamp")), keep=["file_name", "line_no"])


def feed_bars(ticks: DataFrame) -> DataFrame:
    """Closing bars of decoded feed messages."""
    return B.close_bars(ticks, FEED_ORDER, ["price"], check_valid=True)


def feed_signals(messages: DataFrame, watched: DataFrame) -> DataFrame:
    """Watched crossover signals from feed messages, arrival order being (file_name, line_no)."""
    bars = feed_bars(S.keep_watched(decoded_feed(messages), watched))
    sig = S.only_crossings(S.classify(E.with_crossover_emas(bars)))
    return sig.select(*SIGNAL_COLUMNS)


def signals_from_feed(spark: SparkSession, data_dir: str, list_name: str = settings.DEFAULT_WATCHLIST) -> DataFrame:
    """Quote files to watched crossover signals: publish, decode, validate, close, average, classify."""
    topic = new_run_dir(spark, "signals_from_feed") + "/topic"
    published = publish_messages(feed_messages(tables.feed_lines(spark, data_dir)), topic)
    watched = S.watchlist_symbols(tables.watch_entries(spark, data_dir), list_name)
    return feed_signals(published, watched)
