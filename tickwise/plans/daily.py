"""The signal job as a daily run over what the topic received since the last one.

A run reads one UTC day of records by their append time. It carries three things over to
the next run, each a small table of its own: the closing ticks of windows that are still
open, one row for each symbol with its averages and latest signal, and the watermark, which
trails the newest valid tick received so far by five seconds. A window is emitted by the
first run whose watermark passes its end; ticks that come for it later are dropped.

Everything a run writes goes to folders named by its day, the row of the run log last. A
run that fails is therefore repeated whole, and one that has its row in the log is never
done again. Running on the same folder later takes in the days that came since.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import settings
from tickwise.functions.ticks import is_priced, is_valid_event_time
from tickwise.functions.timecols import millis_between, utc_date, window_end, window_start
from tickwise.operators import ema as E
from tickwise.operators import messages as M
from tickwise.operators import signals as S
from tickwise.plans.topic import BAR_COLUMNS, TOPIC_ORDER
from tickwise.session import new_run_dir
from tickwise.sources import results, tables

SIGNAL_SCHEMA = "symbol string, window_start timestamp, window_end timestamp, price double, event_time timestamp, ema_fast double, ema_slow double, signal string"
OPEN_SCHEMA = "symbol string, window_start timestamp, closing struct<event_time: timestamp, ingest_time: timestamp, partition: int, offset: bigint, price: double>"
STANDING_SCHEMA = (
    "symbol string, window_start timestamp, price double, ema_fast double, ema_slow double, "
    "last_signal string, signal_start timestamp, signal_price double"
)
LOG_SCHEMA = (
    "run_date date, records bigint, valid_ticks bigint, late_ticks bigint, max_delay_ms bigint, mean_delay_ms double, "
    "watermark timestamp, bars bigint, open_bars bigint, signals bigint"
)


def _folder(run: str, table: str, day: dt.date) -> str:
    return f"{run}/{table}/run_date={day}"


def _read(spark: SparkSession, run: str, table: str, day: dt.date | None, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(_folder(run, table, day)) if day else spark.createDataFrame([], schema)


def _read_all(spark: SparkSession, run: str, table: str, days: list[dt.date], schema: str) -> DataFrame:
    """A table's rows of all finished runs with their ``run_date``; a failed run's are left out."""
    parts = [_read(spark, run, table, day, schema).withColumn("run_date", F.lit(day)) for day in days]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], f"{schema}, run_date date"))


def run_log(spark: SparkSession, run: str) -> DataFrame:
    """One row for each finished run."""
    return results.read_sink(spark, f"{run}/log", LOG_SCHEMA)


def closes_by_window(records: DataFrame) -> DataFrame:
    """Per symbol and window of a day's records: the closing tick so far, and figures of its valid ticks.

    The copies of a record go first, as narrow decoded rows. Ticks without a valid time fall
    into one group for each symbol and count as records only.
    """
    ticks = M.decode(records, keep=M.RECORD_KEY).drop("exchange", "security_type").distinct()
    valid = is_valid_event_time(F.col("event_time"))
    delay = F.when(valid, millis_between(F.col("ingest_time"), F.col("event_time")))
    start = F.when(valid, window_start("event_time", settings.WINDOW_MINUTES, settings.WINDOW_OFFSET_MINUTES))
    return ticks.withColumn("_d", delay).groupBy("symbol", start.alias("window_start")).agg(
        F.max(F.when(valid & is_priced(F.col("price")), F.struct(*TOPIC_ORDER, "price"))).alias("closing"),
        F.max(F.when(valid, F.col("event_time"))).alias("latest"),
        F.count(F.lit(1)).alias("records"),
        F.count("_d").alias("valid_ticks"),
        F.max("_d").alias("max_delay"),
        F.sum("_d").alias("sum_delay"),
    )


def _standing(before: DataFrame, stepped: DataFrame) -> DataFrame:
    """Where every symbol stands after a run: its latest bar with both averages, and its latest signal."""
    signalled = F.when(F.col("signal") != F.lit(settings.NONE), F.col("window_start"))
    bar = F.struct("window_start", "price", "ema_fast", "ema_slow")
    new = stepped.groupBy("symbol").agg(
        F.max_by(bar, "window_start").alias("_bar"), F.max_by(F.struct("signal", "window_start", "price"), signalled).alias("_signal")
    )
    pick = lambda fresh, old: F.coalesce(fresh, F.col(old)).alias(old)
    bars = [pick(F.col(f"_bar.{c}"), c) for c in ("window_start", "price", "ema_fast", "ema_slow")]
    signal = [pick(F.col("_signal.signal"), "last_signal"), pick(F.col("_signal.window_start"), "signal_start"), pick(F.col("_signal.price"), "signal_price")]
    return before.join(new, "symbol", "full_outer").select("symbol", *bars, *signal)


def run_day(records: DataFrame, day: dt.date, last: dt.date | None, watched: DataFrame, run: str) -> None:
    """One run: take in a day's records, emit the windows that close, and store what the next run needs.

    ``last`` is the day of the run before, or None.
    """
    spark = records.sparkSession
    closes = results.write_and_read(closes_by_window(records), f"{new_run_dir(spark, 'daily-closes')}")
    before = run_log(spark, run).filter(F.col("run_date") == F.lit(last)).first() if last else None
    old_mark = before.watermark if before else None
    late = F.coalesce(window_end(F.col("window_start"), settings.WINDOW_MINUTES) <= F.lit(old_mark).cast("timestamp"), F.lit(False))
    figures = closes.agg(
        F.sum("records").alias("records"), F.sum("valid_ticks").alias("valid_ticks"), F.coalesce(F.sum(F.when(late, F.col("valid_ticks"))), F.lit(0)).alias("late_ticks"),
        F.max("max_delay").alias("max_delay_ms"), (F.sum("sum_delay") / F.sum("valid_ticks")).alias("mean_delay_ms"),
        (F.max("latest") - F.expr(f"interval {settings.WATERMARK_DELAY_SECONDS} seconds")).alias("watermark"),
    ).first()
    mark = max((m for m in (old_mark, figures.watermark) if m), default=None)

    kept = closes.filter(~late & F.col("closing").isNotNull()).select("symbol", "window_start", "closing")
    merged = _read(spark, run, "open", last, OPEN_SCHEMA).unionByName(kept).groupBy("symbol", "window_start").agg(F.max("closing").alias("closing"))
    merged = results.write_and_read(merged, new_run_dir(spark, "daily-windows"))
    closed = F.coalesce(window_end(F.col("window_start"), settings.WINDOW_MINUTES) <= F.lit(mark).cast("timestamp"), F.lit(False))
    merged.filter(~closed).write.mode("overwrite").parquet(_folder(run, "open", day))

    bars = merged.filter(closed).select("symbol", "window_start", window_end(F.col("window_start"), settings.WINDOW_MINUTES).alias("window_end"), "closing.price", "closing.event_time")
    standing = _read(spark, run, "standing", last, STANDING_SCHEMA)
    starts = standing.select("symbol", F.col("ema_fast").alias("_fast"), F.col("ema_slow").alias("_slow"))
    stepped = S.classify(E.with_crossover_emas(bars.join(starts, "symbol", "left"), init_cols=["_fast", "_slow"])).drop("_fast", "_slow")
    stepped = results.write_and_read(stepped, new_run_dir(spark, "daily-bars"))
    _standing(standing, stepped).write.mode("overwrite").parquet(_folder(run, "standing", day))
    signals = S.keep_watched(S.only_crossings(stepped), watched).select(*BAR_COLUMNS, "ema_fast", "ema_slow", "signal")
    signals.write.mode("overwrite").parquet(_folder(run, "signals", day))

    counts = [stepped.count(), merged.filter(~closed).count(), _read(spark, run, "signals", day, SIGNAL_SCHEMA).count()]
    row = (*(figures[c] for c in ("records", "valid_ticks", "late_ticks", "max_delay_ms", "mean_delay_ms")), mark, *counts)
    fields = T.StructType([f for f in T.StructType.fromDDL(LOG_SCHEMA) if f.name != "run_date"])
    spark.createDataFrame([row], fields).coalesce(1).write.mode("overwrite").parquet(_folder(run, "log", day))


def run_days(spark: SparkSession, data_dir: str, run: str, until: dt.date | None = None, list_name: str = settings.DEFAULT_WATCHLIST) -> list[dt.date]:
    """Run every day of the topic that has no finished run in ``run``, oldest first; return the days of all finished runs.

    Days before the last finished run are over: what arrives for them later has a later append time.
    The filter on the append time reaches the Parquet scan, so a run reads the files of its own day.
    """
    messages = tables.tick_messages(spark, data_dir)
    watched = S.watchlist_symbols(tables.watch_entries(spark, data_dir), list_name)
    done = sorted(r.run_date for r in run_log(spark, run).select("run_date").collect())
    start_of = lambda day: F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86_400))
    fresh = messages.filter(F.col("broker_time") >= start_of(done[-1] + dt.timedelta(days=1))) if done else messages
    if until:
        fresh = fresh.filter(F.col("broker_time") < start_of(until + dt.timedelta(days=1)))
    for day in sorted(r.day for r in fresh.select(utc_date(F.col("broker_time")).alias("day")).distinct().collect()):
        own = (F.col("broker_time") >= start_of(day)) & (F.col("broker_time") < start_of(day + dt.timedelta(days=1)))
        run_day(messages.filter(own), day, done[-1] if done else None, watched, run)
        done.append(day)
    return done


def signals_daily_runs(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Watched signals of the topic, found by one run for each day of records; ``run`` resumes earlier runs."""
    run = run or new_run_dir(spark, "signals_daily_runs")
    return _read_all(spark, run, "signals", run_days(spark, data_dir, run), SIGNAL_SCHEMA).drop("run_date")


def signals_run_log(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """How each daily run went: records, late ticks, arrival delay, watermark, emitted and open bars, signals."""
    run = run or new_run_dir(spark, "signals_run_log")
    run_days(spark, data_dir, run)
    return run_log(spark, run).select(*T.StructType.fromDDL(LOG_SCHEMA).names)


def watchlist_daily_report(spark: SparkSession, data_dir: str, run: str | None = None, list_name: str = settings.DEFAULT_WATCHLIST) -> DataFrame:
    """Where every watched symbol stood after each daily run: last bar, both averages, latest signal."""
    run = run or new_run_dir(spark, "watchlist_daily_report")
    standing = _read_all(spark, run, "standing", run_days(spark, data_dir, run), STANDING_SCHEMA)
    watched = S.watchlist_symbols(tables.watch_entries(spark, data_dir), list_name)
    report = S.keep_watched(standing, watched).select("run_date", *T.StructType.fromDDL(STANDING_SCHEMA).names)
    return results.write_and_read(report, f"{new_run_dir(spark, 'watchlist_daily_report')}/report")
