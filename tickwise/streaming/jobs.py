"""Streaming jobs. Each runs its query until no input remains and returns the sink's content.

Every query writes to an exactly-once sink with a checkpoint in its run
folder: the Parquet file sink (its commit log lists the files of finished
micro-batches) or ``foreachBatch`` writing one folder per batch id, which a
replayed batch overwrites with the same rows. A stopped query restarted on
the same checkpoint continues where it left off, neither repeating nor
losing output. Runs use ``availableNow``: process all input present at the
start, in as many micro-batches as the source limits allow, then stop. A
continuously running deployment starts the same queries with a processing-
time trigger instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import settings
from tickwise.functions.bits import has_bit, part, position
from tickwise.functions.ticks import is_priced, is_valid_event_time
from tickwise.functions.timecols import tumbling_window
from tickwise.operators import messages as M
from tickwise.operators import signals as S
from tickwise.plans.feed import feed_messages
from tickwise.session import new_run_dir, use_rocksdb_state
from tickwise.sources import tables
from tickwise.sources.results import read_latest, read_sink
from tickwise.streaming import sources
from tickwise.streaming.crossover import stream_crossover as crossover_stream

BAR_COLUMNS = ["symbol", "window_start", "window_end", "price", "event_time", "ingest_time", "seq"]


# --- running queries ---------------------------------------------------------


def run_to_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> None:
    """Run ``df`` with the Parquet file sink until all present input is processed."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def run_for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Run ``df`` through ``fn(batch, batch_id)`` until all present input is processed."""
    (
        df.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


# --- building blocks ----------------------------------------------------------


def watermarked(valid_ticks: DataFrame, delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Valid ticks under an event-time watermark trailing the newest one by ``delay_seconds``.

    The validity filter sits below the watermark so that only valid ticks,
    priced or not, move it; nothing else may be filtered before closing.
    """
    return valid_ticks.withWatermark("event_time", f"{delay_seconds} seconds")


def stream_close(
    ticks: DataFrame,
    order: Sequence[str],
    carry: Sequence[str],
    minutes: int = settings.WINDOW_MINUTES,
    offset_minutes: int = settings.WINDOW_OFFSET_MINUTES,
) -> DataFrame:
    """Closing bars of a watermarked tick stream, each emitted once when its window closes.

    The priced test is inside the aggregate, not a filter, so that unpriced
    ticks still advance the watermark.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    w = tumbling_window("event_time", minutes, offset_minutes)
    closed = ticks.groupBy("symbol", w.alias("_w")).agg(
        F.max(F.when(is_priced(F.col("price")), F.struct(*fields))).alias("_c")
    )
    return closed.filter(F.col("_c").isNotNull()).select(
        "symbol",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *(F.col(f"_c.{c}").alias(c) for c in fields),
    )


def history_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = sources.tick_history_stream(spark, data_dir)
    valid = watermarked(ticks.filter(is_valid_event_time(F.col("event_time"))))
    return stream_close(valid, ["event_time", "ingest_time", "seq"], ["price"]).select(*BAR_COLUMNS)


def new_records(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The distinct records of a micro-batch that no earlier one stored under ``path``.

    Nothing is forgotten with time: a record counts as known only if its key is
    stored. The lookup reads one range of offsets for each topic partition in the
    batch. Folders of this and later batches are left out, so a replayed batch
    finds what it found before.
    """
    spark = batch.sparkSession
    keys = T.StructType([*(batch.schema[c] for c in M.RECORD_KEY), T.StructField("batch_id", T.LongType())])
    stored = read_sink(spark, path, keys).filter(F.col("batch_id") < F.lit(batch_id))
    ranges = batch.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    near = F.lit(False)
    for r in ranges:
        near = near | ((F.col("partition") == F.lit(r.partition)) & F.col("offset").between(r.low, r.high))
    return batch.distinct().join(stored.filter(near).select(*M.RECORD_KEY), M.RECORD_KEY, "left_anti")


def store_new_records(path: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step: write the new records of a batch, shaped, to a folder of its own."""

    def store(batch: DataFrame, batch_id: int) -> None:
        shape(new_records(batch, batch_id, path)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return store


# --- jobs over the stored history --------------------------------------------


def stream_window_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing bars emitted from the tick history read as a stream."""
    run = new_run_dir(spark, "stream_window_close")
    bars = history_bar_stream(spark, data_dir)
    run_to_parquet(bars, f"{run}/bars", f"{run}/checkpoint")
    return read_sink(spark, f"{run}/bars", bars.schema)


def stream_bars_sink(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Closed bars appended once each to a bar table; rerunning on ``run`` resumes from its checkpoint."""
    run = run or new_run_dir(spark, "stream_bars_sink")
    bars = history_bar_stream(spark, data_dir)
    run_to_parquet(bars, f"{run}/bars", f"{run}/checkpoint")
    return read_sink(spark, f"{run}/bars", bars.schema)


def history_signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_rocksdb_state(spark)
    return crossover_stream(history_bar_stream(spark, data_dir))


def stream_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long and Short signals from per-symbol EMA state stepped on each emitted bar."""
    run = new_run_dir(spark, "stream_crossover")
    signals = history_signal_stream(spark, data_dir)
    run_to_parquet(signals, f"{run}/signals", f"{run}/checkpoint")
    out = read_sink(spark, f"{run}/signals", signals.schema)
    return out.select("symbol", "window_start", "price", "ema_fast", "ema_slow", "signal")


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("longs", T.LongType()),
        T.StructField("shorts", T.LongType()),
        T.StructField("last_signal_start", T.TimestampType()),
    ]
)


def count_signals_into(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step adding a batch's signals to running counts per symbol.

    Batch ``b`` reads count version ``b`` and writes version ``b + 1``; a
    replayed batch rewrites the same version with the same rows.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_sink(spark, f"{path}/v={batch_id}", COUNT_SCHEMA)
        increment = batch.groupBy("symbol").agg(
            F.count_if(F.col("signal") == F.lit(settings.LONG)).alias("_l"),
            F.count_if(F.col("signal") == F.lit(settings.SHORT)).alias("_s"),
            F.max("window_start").alias("_last"),
        )
        merged = previous.join(increment, "symbol", "full_outer").select(
            "symbol",
            (F.coalesce(F.col("longs"), F.lit(0)) + F.coalesce(F.col("_l"), F.lit(0))).cast("bigint").alias("longs"),
            (F.coalesce(F.col("shorts"), F.lit(0)) + F.coalesce(F.col("_s"), F.lit(0))).cast("bigint").alias("shorts"),
            F.greatest(F.col("last_signal_start"), F.col("_last")).alias("last_signal_start"),
        )
        merged.write.mode("overwrite").parquet(f"{path}/v={batch_id + 1}")

    return add


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_latest(spark, path, COUNT_SCHEMA)


def stream_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running Long and Short counts per symbol, published after every micro-batch."""
    run = new_run_dir(spark, "stream_signal_counts")
    signals = history_signal_stream(spark, data_dir)
    run_for_each_batch(signals, count_signals_into(f"{run}/counts"), f"{run}/checkpoint")
    return latest_counts(spark, f"{run}/counts")


# --- jobs over the tick topic ------------------------------------------------


def stream_source(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The topic read as a stream from the earliest offset, one row per record; rerunning on ``run`` resumes."""
    run = run or new_run_dir(spark, "stream_source")
    messages = sources.tick_messages_stream(spark, data_dir)
    run_for_each_batch(messages, store_new_records(f"{run}/records", lambda new: new), f"{run}/checkpoint")
    return read_sink(spark, f"{run}/records", messages.schema).select(*messages.columns)


def with_status(records: DataFrame) -> DataFrame:
    """Decoded records with ``status`` (tick or quarantine) and ``reason``."""
    status = F.when(is_valid_event_time(F.col("event_time")), F.lit("tick")).otherwise(F.lit("quarantine"))
    # Only quarantined records keep their original text; kept ticks do not need it.
    return M.decode_with_reason(records).withColumn("status", status).withColumn(
        "value", F.when(status == F.lit("quarantine"), F.col("value"))
    )


def stream_ingest_ticks(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The topic ingested continuously into one table of ticks and quarantined records; returns the ticks.

    Rerunning on ``run`` resumes from its checkpoint.
    """
    run = run or new_run_dir(spark, "stream_ingest_ticks")
    messages = sources.tick_messages_stream(spark, data_dir)
    run_for_each_batch(messages, store_new_records(f"{run}/ingest", with_status), f"{run}/checkpoint")
    stored = read_sink(spark, f"{run}/ingest", with_status(messages).schema)
    return stored.filter(F.col("status") == F.lit("tick")).select(*M.TICK_COLUMNS)


def count_quality_into(run: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step adding a batch's new records to quality counts per symbol.

    Batch ``b`` reads count version ``b`` and writes version ``b + 1``; the keys of
    counted records are stored beside the counts, after them, so a replayed batch
    counts the same records again from the same version.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        new = new_records(batch, batch_id, f"{run}/keys").persist()
        counts = M.quality_by_symbol(new)
        previous = read_sink(batch.sparkSession, f"{run}/quality/v={batch_id}", counts.schema)
        sums = [F.sum(c).alias(c) for c in counts.columns if c != "symbol"]
        previous.unionByName(counts).groupBy("symbol").agg(*sums).write.mode("overwrite").parquet(f"{run}/quality/v={batch_id + 1}")
        new.select(*M.RECORD_KEY).write.mode("overwrite").parquet(f"{run}/keys/batch_id={batch_id}")
        new.unpersist()

    return add


def stream_tick_quality(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Per-symbol data-quality counts over the topic, republished after every micro-batch; rerunning on ``run`` resumes."""
    run = run or new_run_dir(spark, "stream_tick_quality")
    messages = sources.tick_messages_stream(spark, data_dir)
    run_for_each_batch(messages, count_quality_into(run), f"{run}/checkpoint")
    return read_latest(spark, f"{run}/quality", M.quality_by_symbol(messages).schema)


def topic_bar_stream(messages: DataFrame) -> DataFrame:
    """Closing bars of a stream of messages; every symbol's valid ticks move the watermark."""
    # Selected before the validity test, which has every column that it is given decoded.
    ticks = M.decode(messages, keep=M.RECORD_KEY).select(*M.RECORD_KEY, "symbol", "price", "event_time", "ingest_time")
    valid = watermarked(M.keep_valid(ticks))
    bars = stream_close(valid, ["event_time", "ingest_time", "partition", "offset"], ["price"])
    return bars.select("symbol", "window_start", "window_end", "price", "event_time", "ingest_time")


def topic_signal_stream(spark: SparkSession, data_dir: str, list_name: str = settings.DEFAULT_WATCHLIST) -> DataFrame:
    """Watched crossover signals of the topic stream, with latency and alert line.

    Every symbol's ticks move the watermark and step its averages; the
    watchlist is applied after the stateful step so that it cannot hold any
    window open.
    """
    use_rocksdb_state(spark)
    signals = crossover_stream(topic_bar_stream(sources.tick_messages_stream(spark, data_dir)))
    watched = S.watchlist_symbols(tables.watch_entries(spark, data_dir), list_name)
    return S.keep_watched(signals, watched)


SIGNAL_COLUMNS = [
    "symbol",
    "window_start",
    "window_end",
    "price",
    "event_time",
    "ema_fast",
    "ema_slow",
    "signal",
    "latency_ms",
    "alert",
]


def write_signals_into(run: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step: stamp latency, write the signal rows and their alert lines.

    Each batch goes to its own ``batch_id=<n>`` folder, so a replayed batch
    replaces its own output and nothing else.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("latency_ms", S.latency_ms(F.current_timestamp(), F.col("ingest_time")))
        rows = S.with_alert(stamped).select(*SIGNAL_COLUMNS).persist()
        try:
            rows.write.mode("overwrite").parquet(f"{run}/signals/batch_id={batch_id}")
            rows.select("alert").write.mode("overwrite").text(f"{run}/alerts/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return write


def run_signals_stream(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    signals = topic_signal_stream(spark, data_dir)
    run_for_each_batch(signals, write_signals_into(run), f"{run}/checkpoint")
    schema = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("ema_fast", T.DoubleType()),
            T.StructField("ema_slow", T.DoubleType()),
            T.StructField("signal", T.StringType()),
            T.StructField("latency_ms", T.LongType()),
            T.StructField("alert", T.StringType()),
        ]
    )
    return read_sink(spark, f"{run}/signals", schema).select(*SIGNAL_COLUMNS)


def signals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job as a stream: topic in, watched signals and alert lines out."""
    return run_signals_stream(spark, data_dir, new_run_dir(spark, "signals_stream"))


def signal_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert lines the signal stream appended, one per watched signal."""
    out = run_signals_stream(spark, data_dir, new_run_dir(spark, "signal_sink"))
    return out.select("symbol", "window_start", "signal", "price", "alert")


# --- quote files ----------------------------------------------------------------


def publish_landed_files(spark: SparkSession, landing_dir: str, topic_dir: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Turn each quote file landing in ``landing_dir`` into tick messages, once.

    The file source records processed files in the checkpoint, so a restart
    neither repeats nor skips a file, and a replayed micro-batch replaces its
    own folder. Returns the published messages.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        feed_messages(sources.numbered_lines(batch)).write.mode("overwrite").parquet(f"{topic_dir}/batch_id={batch_id}")

    run_for_each_batch(sources.landed_quote_lines(spark, landing_dir, max_files), publish, checkpoint)
    return read_sink(spark, topic_dir, "file_name string, line_no bigint, value string").drop("batch_id")


# --- late data ---------------------------------------------------------------

def late_ticks_into(run: str, delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step writing a batch's late ticks to a side table.

    A windowed aggregation drops a tick when its window ends at or before the
    watermark that counts for its micro-batch: the latest event time up to the
    micro-batch two before it, less the delay. Each batch stores its own latest
    event time, watermark and number of rows, so a restart goes on from there.
    Late ticks keep all their columns, with ``window_end`` and ``watermark`` added.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        marks = read_sink(batch.sparkSession, f"{run}/marks", MARK_SCHEMA).filter(F.col("batch_id") <= F.lit(batch_id - 2))
        latest = marks.agg(F.max("latest")).first()[0]
        watermark = F.lit(latest - dt.timedelta(seconds=delay_seconds) if latest else None).cast("timestamp")
        window = tumbling_window("event_time", settings.WINDOW_MINUTES, settings.WINDOW_OFFSET_MINUTES)
        ticks = batch.filter(is_valid_event_time(F.col("event_time"))).withColumn("window_end", window["end"]).withColumn("watermark", watermark)
        ticks.filter(F.col("window_end") <= F.col("watermark")).write.mode("overwrite").parquet(f"{run}/late/batch_id={batch_id}")
        valid_time = F.when(is_valid_event_time(F.col("event_time")), F.col("event_time"))
        batch.agg(F.max(valid_time).alias("latest"), F.count(F.lit(1)).alias("input_rows")).withColumn("watermark", watermark).write.mode(
            "overwrite"
        ).parquet(f"{run}/marks/batch_id={batch_id}")

    return write


MARK_SCHEMA = T.StructType(
    [
        T.StructField("latest", T.TimestampType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def late_data_report(spark: SparkSession, ticks: DataFrame, run: str) -> DataFrame:
    """Per micro-batch of a tick stream: the watermark, the input rows and the ticks that came too late for their window.

    The late ticks themselves are in ``<run>/late``, one folder for each micro-batch.
    """
    run_for_each_batch(ticks, late_ticks_into(run), f"{run}/checkpoint")
    late_schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("batch_id", T.LongType())])
    late = read_sink(spark, f"{run}/late", late_schema).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return read_sink(spark, f"{run}/marks", MARK_SCHEMA).join(late, "batch_id", "left").select(
        "batch_id", "watermark", "input_rows", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_dropped_late")
    )


LATE_TICK_SCHEMA = (
    "partition int, offset bigint, symbol string, price double, event_time timestamp, ingest_time timestamp, "
    "window_end timestamp, watermark timestamp"
)


OFFSET_SCHEMA = "partition int, part bigint, bits binary, batch_id bigint"


def new_offsets(records: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The records of a micro-batch whose offsets no earlier one stored under ``path``, with ``part``.

    As ``new_records``, but known offsets are kept as maps of bits, one for each run of 32,768 offsets
    of a topic partition. So a long stream does not read every earlier key again for each micro-batch.
    ``records`` are distinct, with ``part``, and persisted by the caller: they are read once for the range of
    their offsets and once more for the result.
    """
    low, high = records.agg(F.min("part"), F.max("part")).first()
    stored = read_sink(records.sparkSession, path, OFFSET_SCHEMA).filter((F.col("batch_id") < F.lit(batch_id)) & F.col("part").between(low, high))
    known = stored.groupBy("partition", "part").agg(F.bitmap_or_agg("bits").alias("bits"))
    new, known = records.alias("r"), known.alias("k")
    same = (F.col("r.partition") == F.col("k.partition")) & (F.col("r.part") == F.col("k.part")) & has_bit(F.col("k.bits"), F.col("r.offset"))
    return new.join(known, same, "left_anti")


def offset_maps(records: DataFrame) -> DataFrame:
    keys = records.select(*M.RECORD_KEY, "part").na.drop().repartition("partition", "part")
    return keys.groupBy("partition", "part").agg(F.bitmap_construct_agg(position(F.col("offset"))).alias("bits"))


def topic_late_ticks(messages: DataFrame, run: str) -> DataFrame:
    """The ticks of a topic stream that come too late for their window, one row for each record.

    They are appended to a side table in ``run`` while the stream runs, where they can be
    counted and merged later; rerunning on ``run`` resumes. A record that was exported
    again counts once, with the micro-batch that first brought it.
    """
    write = late_ticks_into(run)

    def sort_out(batch: DataFrame, batch_id: int) -> None:
        # Decoded once, where the files are read; a record that is no valid tick leaves its offset only.
        told_apart = batch.withColumn("content", F.xxhash64("msg_key", "value"))
        ticks = M.decode(told_apart, keep=[*M.RECORD_KEY, "content"]).select(*M.RECORD_KEY, "content", "symbol", "price", "event_time", "ingest_time")
        # Kept on disk, so that finding the range of known offsets does not read the batch a second time, and
        # dealt as the maps are, so that a join with many of them does not shuffle it a second time.
        dealt = ticks.withColumn("part", part(F.col("offset"))).repartition("partition", "part")
        records = dealt.distinct().persist(StorageLevel.DISK_ONLY)
        try:
            new = new_offsets(records, batch_id, f"{run}/offsets").drop("content").persist()
            try:
                write(M.keep_valid(new.drop("part")), batch_id)
                offset_maps(new).write.mode("overwrite").parquet(f"{run}/offsets/batch_id={batch_id}")
            finally:
                new.unpersist()
        finally:
            records.unpersist()

    run_for_each_batch(messages, sort_out, f"{run}/checkpoint")
    return read_sink(messages.sparkSession, f"{run}/late", LATE_TICK_SCHEMA).drop("batch_id")


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-tick counts per micro-batch of the tick-history bar stream."""
    run = new_run_dir(spark, "stream_late_data")
    return late_data_report(spark, sources.tick_history_stream(spark, data_dir), run)
