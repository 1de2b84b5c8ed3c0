"""Jobs that keep stored tables current: EMA state, daily signals, late bars, repairs.

Each job works on tables in its own run folder under ``spark.checkpoint.dir``
and returns the final content of the table it maintains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.ticks import exchange_from_symbol
from tickwise.functions.timecols import utc_date
from tickwise.operators import bars as B
from tickwise.operators import state as ST
from tickwise.session import new_run_dir
from tickwise.sources import results, tables

LOAD_SPLIT = dt.datetime(2026, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)
SIGNAL_COLUMNS = ["symbol", "window_start", "window_end", "price", "event_time", "ema_fast", "ema_slow", "signal"]
SIGNAL_SCHEMA = (
    "symbol string, window_start timestamp, window_end timestamp, price double, event_time timestamp, "
    "ema_fast double, ema_slow double, signal string"
)


def write_daily_bars(history: DataFrame, path: str) -> list[dt.date]:
    """Close the history into a bar table partitioned by UTC day; return its days in order."""
    bars = B.history_close(history).withColumn("day", utc_date(F.col("window_start")))
    days = results.write_and_read(bars, path, ["day"]).select("day").distinct().orderBy("day")
    # One row per trading day: the run calendar.
    return [r.day for r in days.collect()]


def read_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("day") == F.lit(day)).drop("day")


def ema_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each trading day in order, merging every symbol's averages into the state table."""
    run = new_run_dir(spark, "ema_state_upsert")
    days = write_daily_bars(tables.tick_history(spark, data_dir), f"{run}/bars")
    version = 0
    for day in days:
        version = ST.run_day(spark, read_day(spark, f"{run}/bars", day), f"{run}/state", state_version=version)
    return results.read_version(spark, f"{run}/state", ST.STATE_SCHEMA, version)


def signals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's signals from that day's bars and the saved state, appended to a signal table."""
    run = new_run_dir(spark, "signals_incremental")
    days = write_daily_bars(tables.tick_history(spark, data_dir), f"{run}/bars")
    version = 0
    for day in days:
        day_bars = read_day(spark, f"{run}/bars", day)
        version = ST.run_day(spark, day_bars, f"{run}/state", f"{run}/signals", SIGNAL_COLUMNS, version)
    return results.read_sink(spark, f"{run}/signals", SIGNAL_SCHEMA)


def merge_late_bars(new_ticks: DataFrame, path: str) -> None:
    """Close the windows of ``new_ticks`` and merge them into the stored bars.

    The close is the latest tick of its window, so the later of the stored close
    and that of the new ticks is the close of all ticks so far; older ticks are
    not read again. The bar table is partitioned by day and only the days with a
    new tick are read and rewritten (dynamic partition overwrite). The rows to
    write are checkpointed first because the files they were read from get replaced.
    """
    new = B.history_close(new_ticks).withColumn("day", utc_date(F.col("window_start"))).checkpoint(eager=True)
    stored = new.sparkSession.read.schema(new.schema).parquet(path)
    both = stored.join(new.select("day").distinct(), "day", "left_semi").select(*new.columns).unionByName(new)
    latest = F.max(F.struct("event_time", "ingest_time", "seq", "price", "window_end")).alias("_c")
    merged = both.groupBy("symbol", "window_start", "day").agg(latest).select("symbol", "window_start", "day", "_c.*")
    merged = merged.select(*new.columns).checkpoint(eager=True)
    merged.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("day").parquet(path)


def bars_merge_late(spark: SparkSession, data_dir: str, split: dt.datetime = LOAD_SPLIT) -> DataFrame:
    """Bars from an earlier load, then the bars of a later load merged into them."""
    path = new_run_dir(spark, "bars_merge_late") + "/bars"
    history = tables.tick_history(spark, data_dir)
    first = history.filter(F.col("ingest_time") < F.lit(split))
    second = history.filter(F.col("ingest_time") >= F.lit(split))
    bars = B.history_close(first).withColumn("day", utc_date(F.col("window_start")))
    bars.write.partitionBy("day").parquet(path)
    merge_late_bars(second, path)
    return spark.read.schema(bars.schema).parquet(path).select(*B.BAR_COLUMNS)


def exchange_corrections(ticks: DataFrame) -> DataFrame:
    """One row per seq whose stored exchange differs from the one its symbol gives."""
    distinct = ticks.select("seq", "symbol", "exchange").distinct()
    derived = distinct.withColumn("derived", exchange_from_symbol(F.col("symbol")))
    return derived.filter(~F.col("exchange").eqNullSafe(F.col("derived"))).select(
        "seq", "symbol", F.col("exchange").alias("old_exchange"), F.col("derived").alias("exchange")
    )


def apply_exchange_corrections(ticks: DataFrame, corrections: DataFrame) -> DataFrame:
    """The tick table with corrected exchanges; every copy of a seq alike, other columns unchanged."""
    fix = corrections.select("seq", F.col("exchange").alias("_fixed"), F.lit(True).alias("_hit"))
    joined = ticks.join(fix, "seq", "left")
    fixed = F.when(F.col("_hit"), F.col("_fixed")).otherwise(F.col("exchange"))
    return joined.withColumn("exchange", fixed).select(*ticks.columns)


def repair_exchange(ticks: DataFrame, table_path: str, partition_column: str = "ingest_day") -> DataFrame:
    """Derive every stored tick's exchange from its symbol and merge the corrections.

    ``ticks`` reads the tick table at ``table_path``, which is partitioned by ``partition_column``
    (every copy of a seq lies in one partition). Only partitions holding a
    correction are rewritten, by dynamic partition overwrite, after the rows
    to write are checkpointed (the files they come from get replaced). The
    corrections are written beside the table and returned; running again
    finds none.
    """
    corrections = exchange_corrections(ticks).checkpoint(eager=True)
    fixed_seq = corrections.select("seq")
    touched = ticks.join(fixed_seq, "seq", "left_semi").select(partition_column).distinct()
    rows = ticks.join(touched, partition_column, "left_semi")
    repaired = apply_exchange_corrections(rows, corrections).select(*ticks.columns).checkpoint(eager=True)
    (
        repaired.write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(partition_column)
        .parquet(table_path)
    )
    return corrections


def partitioned_tick_table(history: DataFrame, path: str, partition_column: str = "ingest_day") -> DataFrame:
    """Write ticks as a table partitioned by the UTC day they were stored, and return a reader of it."""
    return results.write_and_read(history.withColumn(partition_column, utc_date(F.col("ingest_time"))), path, [partition_column])
