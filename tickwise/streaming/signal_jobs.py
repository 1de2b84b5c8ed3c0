"""Running the signal stream: for good, from stored averages, under two rule sets, for many watchlists.

Like the jobs in ``jobs``, each one here that returns rows runs until no input remains. All take
``run``, the folder of an earlier run, to go on where that stopped. ``start_signals`` instead
starts a query that keeps running, on Kafka or on the folder that stands in for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise import settings
from tickwise.functions.ticks import is_priced
from tickwise.functions.timecols import tumbling_window, window_end
from tickwise.operators import messages as M
from tickwise.operators import signals as S
from tickwise.plans import history
from tickwise.session import new_run_dir, use_rocksdb_state
from tickwise.sources import tables
from tickwise.sources.results import read_sink
from tickwise.sources.topic import read_topic_stream
from tickwise.streaming import sources
from tickwise.streaming.crossover import stream_crossover, stream_two_rules
from tickwise.streaming.jobs import run_for_each_batch, run_to_parquet, topic_bar_stream, watermarked, write_signals_into

CUT_OVER = dt.datetime(2026, 3, 4, 0, 1, tzinfo=dt.timezone.utc)
SIGNAL_COLUMNS = ["symbol", "window_start", "window_end", "price", "event_time", "ema_fast", "ema_slow", "signal"]


def start_signals(
    spark: SparkSession,
    topic: str,
    entries: DataFrame,
    run: str,
    kafka_options: dict | None = None,
    every: str = "10 seconds",
    list_name: str = settings.DEFAULT_WATCHLIST,
) -> StreamingQuery:
    """Start the signal job and leave it running; it resumes from ``run`` if that has a checkpoint.

    Signals and alert lines are appended to ``<run>/signals`` and ``<run>/alerts``. ``topic`` is a folder of
    messages, or unused when ``kafka_options`` name servers and a topic. Stop it with the query's ``stop``.
    """
    use_rocksdb_state(spark)
    signals = stream_crossover(topic_bar_stream(read_topic_stream(spark, topic, kafka_options)))
    watched = S.keep_watched(signals, S.watchlist_symbols(entries, list_name))
    writer = watched.writeStream.foreachBatch(write_signals_into(run)).option("checkpointLocation", f"{run}/checkpoint")
    return writer.outputMode("append").trigger(processingTime=every).start()


def signals_warm_start(spark: SparkSession, data_dir: str, run: str | None = None, cut_over: dt.datetime = CUT_OVER) -> DataFrame:
    """Watched signals of the topic stream from ``cut_over`` on, with averages taken from the stored history up to then.

    A symbol that the history knows does not start from zero, so its first bar gives no false ``Long``.
    """
    run = run or new_run_dir(spark, "signals_warm_start")
    use_rocksdb_state(spark)
    stored = history.ema_as_of(spark, data_dir, cut_over)
    bars = topic_bar_stream(sources.tick_messages_stream(spark, data_dir)).filter(F.col("window_start") >= F.lit(cut_over))
    # Every column of a bar is converted for Python symbol by symbol, so only those that cannot be worked out later go there.
    signals = stream_crossover(bars.select("symbol", "window_start", "price", "event_time"), start=stored)
    signals = signals.withColumn("window_end", window_end(F.col("window_start"), settings.WINDOW_MINUTES))
    watched = S.keep_watched(signals, S.watchlist_symbols(tables.watch_entries(spark, data_dir))).select(*SIGNAL_COLUMNS)
    run_to_parquet(watched, f"{run}/signals", f"{run}/checkpoint")
    return read_sink(spark, f"{run}/signals", watched.schema)


def bars_by_two_rules(messages: DataFrame) -> DataFrame:
    """Closing bars of a message stream with ``price``, the close by event time, and ``original_price``, the last tick to arrive."""
    ticks = watermarked(M.keep_valid(M.decode(messages, keep=M.RECORD_KEY)))
    arrival = ["ingest_time", "partition", "offset"]
    priced = lambda *order: F.max(F.when(is_priced(F.col("price")), F.struct(*order, "price")))
    window = tumbling_window("event_time", settings.WINDOW_MINUTES, settings.WINDOW_OFFSET_MINUTES)
    closed = ticks.groupBy("symbol", window.alias("_w")).agg(priced("event_time", *arrival).alias("_new"), priced(*arrival).alias("_original"))
    return closed.filter(F.col("_new").isNotNull()).select(
        "symbol", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), F.col("_new.price").alias("price"), F.col("_original.price").alias("original_price")
    )


def signals_migration_check(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Every signal that the topic stream gives by the original rules, by the new ones, or by both."""
    run = run or new_run_dir(spark, "signals_migration_check")
    use_rocksdb_state(spark)
    found = stream_two_rules(bars_by_two_rules(sources.tick_messages_stream(spark, data_dir)))
    found = found.select("symbol", "window_start", "original_signal", F.col("original_price").cast("float").alias("original_price"), "signal", "price")
    run_to_parquet(found, f"{run}/signals", f"{run}/checkpoint")
    return read_sink(spark, f"{run}/signals", found.schema)


ALERT_SCHEMA = "list_name string, symbol string, window_start timestamp, window_end timestamp, price double, signal string"


def alerts_into(run: str, entries: Callable[[], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step: one alert for each signal and watchlist that had the symbol by the window's end.

    ``entries`` is called for every micro-batch, so entries added while the stream runs count from then on.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        since = entries().groupBy("list_name", "symbol").agg(F.min("added_at").alias("since"))
        alerts = batch.join(S.broadcast_if_small(since), "symbol").filter(F.col("window_end") >= F.col("since"))
        alerts.select("list_name", "symbol", "window_start", "window_end", "price", "signal").write.mode("overwrite").parquet(f"{run}/alerts/batch_id={batch_id}")

    return write


def list_alerts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Every watchlist's signals from the topic stream, for each symbol from the time it was added to that list."""
    run = run or new_run_dir(spark, "list_alerts")
    use_rocksdb_state(spark)
    signals = stream_crossover(topic_bar_stream(sources.tick_messages_stream(spark, data_dir)))
    run_for_each_batch(signals, alerts_into(run, lambda: tables.watch_entries(spark, data_dir)), f"{run}/checkpoint")
    return read_sink(spark, f"{run}/alerts", ALERT_SCHEMA).drop("batch_id")


def saved_averages(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The averages of each symbol as a signal stream's checkpoint holds them; running queries are not disturbed."""
    found = spark.read.format("statestore").option("operatorId", 0).option("stateVarName", "ema").load(checkpoint)
    return found.select(F.col("key.symbol").alias("symbol"), "value.ema_fast", "value.ema_slow")


def signal_state_report(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The averages that the topic's signal stream holds for each symbol after its latest emitted bar."""
    run = run or new_run_dir(spark, "signal_state_report")
    use_rocksdb_state(spark)
    signals = stream_crossover(topic_bar_stream(sources.tick_messages_stream(spark, data_dir)))
    run_to_parquet(signals, f"{run}/signals", f"{run}/checkpoint")
    return saved_averages(spark, f"{run}/checkpoint")
