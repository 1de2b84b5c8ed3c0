"""Jobs over the exported tick topic: decoding, quarantine, profiles, bars and signals."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import settings
from tickwise.functions import ticks as T
from tickwise.functions.timecols import window_end, window_start
from tickwise.operators import bars as B
from tickwise.operators import ema as E
from tickwise.operators import messages as M
from tickwise.operators import signals as S
from tickwise.operators import stats
from tickwise.session import new_run_dir
from tickwise.sources import results, tables

INGEST_STATUS = "status"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the topic, one per (partition, offset)."""
    return M.distinct_records(tables.tick_messages(spark, data_dir))


def _decoded(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct records decoded, all columns or only those named.

    Copies go after decoding, so the message text is not shuffled, and fields that are not asked for are
    neither decoded nor shuffled.
    """
    if not columns:
        return M.decode(tables.tick_messages(spark, data_dir)).distinct()
    return M.decode(tables.tick_messages(spark, data_dir), keep=M.RECORD_KEY).select(*M.RECORD_KEY, *columns).distinct()


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.keep_valid(_decoded(spark, data_dir))


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with the number of exported copies."""
    return M.count_copies(tables.tick_messages(spark, data_dir))


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded into a typed tick, bad fields as NULL."""
    return _decoded(spark, data_dir)


def valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ticks with a known event time after the epoch."""
    return _valid(spark, data_dir)


def tick_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's price field as text and as a number."""
    f = M.with_fields(tables.tick_messages(spark, data_dir))
    text = T.field(F.col("_f"), 2)
    return f.select("partition", "offset", text.alias("price_text"), T.price_from_text(text).alias("price")).distinct()


def tick_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's time and date fields and the UTC event time they name."""
    f = M.with_fields(tables.tick_messages(spark, data_dir))
    t, d = T.field(F.col("_f"), 3), T.field(F.col("_f"), 4)
    return f.select(
        "partition",
        "offset",
        t.alias("time_text"),
        d.alias("date_text"),
        T.event_time_from_text(t, d).alias("event_time"),
    ).distinct()


def tick_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's symbol and the exchange code of its suffix."""
    f = M.with_fields(tables.tick_messages(spark, data_dir))
    sym = T.field(F.col("_f"), 0)
    return f.select("partition", "offset", sym.alias("symbol"), T.exchange_from_symbol(sym).alias("exchange")).distinct()


def tick_ingest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded record stamped with the clock time of this run."""
    keys = tables.tick_messages(spark, data_dir).select(*M.RECORD_KEY).distinct()
    return keys.withColumn("decoded_at", F.current_timestamp())


def quarantine_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable records with their first reason, written to a quarantine table."""
    path = new_run_dir(spark, "quarantine_ticks") + "/quarantine"
    return results.write_and_read(M.quarantine(_records(spark, data_dir)), path)


def tick_quality_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, valid, priced and reason counts per symbol text."""
    return M.quality_by_symbol(tables.tick_messages(spark, data_dir), copies=True)


def exchange_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, valid and priced ticks per decoded exchange code."""
    return stats.exchange_counts(_decoded(spark, data_dir, "exchange", "event_time", "price"))


def symbol_tick_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols with most valid ticks."""
    return stats.top_symbols(_decoded(spark, data_dir, "symbol", "event_time"), 10)


def symbol_tick_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols carrying at least 1% of the valid ticks."""
    return stats.heavy_hitters(_decoded(spark, data_dir, "symbol", "event_time"), 0.01)


def distinct_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: valid ticks and an estimate of distinct symbols."""
    return stats.distinct_symbols_per_day(_decoded(spark, data_dir, "symbol", "event_time"))


def tick_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: quantiles of broker time minus event time, to choose a watermark delay."""
    return stats.delay_quantiles(_decoded(spark, data_dir, "event_time", "ingest_time"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, keyed, distinct symbols, time span and max offset."""
    return stats.partition_profile(tables.tick_messages(spark, data_dir))


def retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values published as two or more separate records."""
    return stats.repeated_values(_records(spark, data_dir))


# --- ingest ----------------------------------------------------------------


# Offsets per folder of the ingest table: reruns look up stored keys only in the
# folders of the topic partitions and offset blocks that a load touches.
OFFSET_BLOCK = 1 << 24
INGEST_PARTITIONING = [INGEST_STATUS, "partition", "offset_block"]
INGEST_SCHEMA = (
    "partition int, offset bigint, value string, symbol string, exchange string, security_type string, price double, "
    "event_time timestamp, ingest_time timestamp, reason string, status string, offset_block bigint"
)


def _touched_folders(records: DataFrame) -> Column | None:
    """A partition filter naming the (topic partition, offset block) folders a load touches.

    The list is one row per topic partition and block, a few per partition.
    """
    blocks = records.select("partition", (F.col("offset") / F.lit(OFFSET_BLOCK)).cast("bigint").alias("b")).distinct()
    by_partition: dict[int, list[int]] = {}
    for row in blocks.collect():
        by_partition.setdefault(row.partition, []).append(row.b)
    if not by_partition:
        return None
    conditions = [
        (F.col("partition") == F.lit(p)) & F.col("offset_block").isin(sorted(bs)) for p, bs in by_partition.items()
    ]
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def ingest_records(records: DataFrame, table_path: str) -> None:
    """Decode records into the tick table and the quarantine, both in one write.

    A record is kept as a tick when its event time is known and after the
    epoch (its price may be NULL); every other record is quarantined with its
    original value and first reason. The table is partitioned by ``status``
    (``tick`` or ``quarantine``), topic partition and offset block, so each
    record is decoded once and lands in exactly one of the two. Records whose
    ``(partition, offset)`` is already stored are skipped, so running again
    on the same input changes nothing; the lookup reads only the folders of
    the blocks this load touches, not the whole table.
    """
    spark = records.sparkSession
    valid = T.is_valid_event_time(F.col("event_time"))
    status = F.when(valid, F.lit("tick")).otherwise(F.lit("quarantine"))
    decoded = (
        M.decode_with_reason(records)
        .withColumn(INGEST_STATUS, status)
        # Only quarantined records keep their original text; kept ticks do not need it.
        .withColumn("value", F.when(status == F.lit("quarantine"), F.col("value")))
        .withColumn("offset_block", (F.col("offset") / F.lit(OFFSET_BLOCK)).cast("bigint"))
    )
    try:
        stored = spark.read.parquet(table_path)
    except AnalysisException:
        stored = None
    if stored is not None:
        touched = _touched_folders(records)
        if touched is None:
            return
        near = stored.filter(touched).select(*M.RECORD_KEY)
        decoded = decoded.join(near, M.RECORD_KEY, "left_anti")
    # One task writes a folder, or several where it is large, so files follow the data's size.
    decoded = decoded.hint("rebalance", *INGEST_PARTITIONING)
    decoded.write.mode("append").partitionBy(*INGEST_PARTITIONING).parquet(table_path)


def read_tick_table(spark: SparkSession, table_path: str) -> DataFrame:
    stored = results.read_sink(spark, table_path, INGEST_SCHEMA)
    return stored.filter(F.col(INGEST_STATUS) == F.lit("tick")).select(*M.TICK_COLUMNS)


def read_quarantine_table(spark: SparkSession, table_path: str) -> DataFrame:
    stored = results.read_sink(spark, table_path, INGEST_SCHEMA)
    return stored.filter(F.col(INGEST_STATUS) == F.lit("quarantine")).select(*M.RECORD_KEY, "value", "reason")


def messages_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a typed tick table and a quarantine; return the kept ticks."""
    path = new_run_dir(spark, "messages_to_ticks") + "/ingest"
    ingest_records(_records(spark, data_dir), path)
    return read_tick_table(spark, path)


# --- bars and signals ------------------------------------------------------

TOPIC_ORDER = ["event_time", "ingest_time", "partition", "offset"]
BAR_COLUMNS = ["symbol", "window_start", "window_end", "price", "event_time"]
SIGNAL_COLUMNS = [*BAR_COLUMNS, "ema_fast", "ema_slow", "signal", "latency_ms", "alert"]


def topic_bars(messages: DataFrame) -> DataFrame:
    """Closing bars of the topic: per symbol and window the priced valid tick with
    the latest event time, ties to the later arrival (ingest time, partition, offset).

    Exported copies are identical rows and cannot change a maximum, so the
    messages are decoded and closed without a de-duplication shuffle.
    """
    decoded = M.decode(messages, keep=M.RECORD_KEY)
    return B.close_bars(decoded, TOPIC_ORDER, ["price", "ingest_time"], check_valid=True)


def bars_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic reduced to closing bars and written to a bar table."""
    path = new_run_dir(spark, "bars_batch") + "/bars"
    bars = topic_bars(tables.tick_messages(spark, data_dir)).select(*BAR_COLUMNS)
    return results.write_and_read(bars, path)


def bars_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing bars with traded volume and volume-weighted price, written to a bar table.

    Copies of a record would count its size again, so they are removed, after
    decoding, when rows are narrow.
    """
    sized = tables.sized_messages(spark, data_dir).withColumn("size", T.size_from_text(T.field(T.split_fields("value"), 5)))
    ticks = M.decode(sized, keep=[*M.RECORD_KEY, "size"]).drop("exchange", "security_type").distinct()
    usable = T.is_valid_event_time(F.col("event_time")) & T.is_priced(F.col("price"))
    start = window_start("event_time", settings.WINDOW_MINUTES, settings.WINDOW_OFFSET_MINUTES)
    closed = ticks.groupBy("symbol", start.alias("window_start")).agg(
        F.max(F.when(usable, F.struct(*TOPIC_ORDER, "price"))).alias("_c"),
        F.coalesce(F.sum(F.when(usable, F.col("size"))), F.lit(0)).cast("bigint").alias("volume"),
        F.sum(F.when(usable, F.col("price") * F.col("size"))).alias("_value"),
    )
    bars = closed.filter(F.col("_c").isNotNull()).select(
        "symbol",
        "window_start",
        window_end(F.col("window_start"), settings.WINDOW_MINUTES).alias("window_end"),
        F.col("_c.price").alias("price"),
        "volume",
        F.when(F.col("volume") > F.lit(0), F.col("_value") / F.col("volume")).alias("vwap"),
    )
    return results.write_and_read(bars, new_run_dir(spark, "bars_vwap") + "/bars")


def watched_signals(
    messages: DataFrame,
    watched: DataFrame,
    fast: int = settings.FAST_SPAN,
    slow: int = settings.SLOW_SPAN,
) -> DataFrame:
    """Crossover signals of watched symbols, with latency to now and the alert line.

    Symbols are independent, so the watchlist is applied to the decoded ticks
    (a broadcast semi-join on a table of checked size) before closing.
    """
    decoded = M.decode(messages, keep=M.RECORD_KEY)
    bars = B.close_bars(S.keep_watched(decoded, watched), TOPIC_ORDER, ["price", "ingest_time"], check_valid=True)
    sig = S.only_crossings(S.classify(E.with_crossover_emas(bars, fast, slow)))
    sig = sig.withColumn("latency_ms", S.latency_ms(F.current_timestamp(), F.col("ingest_time")))
    return S.with_alert(sig).select(*SIGNAL_COLUMNS)


def signals_batch(spark: SparkSession, data_dir: str, list_name: str = settings.DEFAULT_WATCHLIST) -> DataFrame:
    """The whole job on a finished topic: watched crossover signals and alert lines.

    The signals are written to a table and their alert lines to a text sink
    beside it; the returned rows are the table's content.
    """
    run = new_run_dir(spark, "signals_batch")
    watched = S.watchlist_symbols(tables.watch_entries(spark, data_dir), list_name)
    signals = results.write_and_read(watched_signals(tables.tick_messages(spark, data_dir), watched), f"{run}/signals")
    signals.select("alert").write.mode("errorifexists").text(f"{run}/alerts")
    return signals
