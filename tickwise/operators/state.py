"""Saved per-symbol EMA state and the daily runs that continue from it.

A daily run reads the day's bars and the stored state (one row per symbol),
steps each symbol's averages from its stored pair, classifies the bars,
appends the signals and merges the new state. Bars at or before a symbol's
``last_window_start`` are skipped, so running a day twice changes nothing.
The state table is bounded by the number of symbols; Spark broadcasts it to
the join with the day's bars when its measured size is under the broadcast
threshold and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import settings
from tickwise.operators import ema as E
from tickwise.operators import signals as S
from tickwise.sources import results

STATE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("last_window_start", T.TimestampType()),
        T.StructField("bars", T.LongType()),
        T.StructField("ema_fast", T.DoubleType()),
        T.StructField("ema_slow", T.DoubleType()),
    ]
)
SIGNAL_KEY = ["symbol", "window_start"]


def step_day(
    day_bars: DataFrame,
    state: DataFrame,
    fast: int = settings.FAST_SPAN,
    slow: int = settings.SLOW_SPAN,
) -> DataFrame:
    """Classified bars of one day, stepped from the stored state.

    Adds ``ema_fast``, ``ema_slow``, ``prev_fast``, ``prev_slow``, ``signal`` and
    ``_bars_before`` (bars applied before this run).
    """
    stored = state.select(
        "symbol",
        F.col("last_window_start").alias("_last"),
        F.col("bars").alias("_bars_before"),
        F.col("ema_fast").alias("_init_fast"),
        F.col("ema_slow").alias("_init_slow"),
    )
    joined = day_bars.join(stored, "symbol", "left")
    fresh = joined.filter(F.col("_last").isNull() | (F.col("window_start") > F.col("_last")))
    stepped = E.with_crossover_emas(fresh, fast, slow, init_cols=["_init_fast", "_init_slow"])
    return S.classify(stepped).drop("_last", "_init_fast", "_init_slow")


def next_state(stepped: DataFrame) -> DataFrame:
    """One row per symbol stepped in this run: its state after its last new bar."""
    return stepped.groupBy("symbol").agg(
        F.max("window_start").alias("last_window_start"),
        (F.count(F.lit(1)) + F.coalesce(F.first("_bars_before", ignorenulls=True), F.lit(0))).alias("bars"),
        F.max_by("ema_fast", "window_start").alias("ema_fast"),
        F.max_by("ema_slow", "window_start").alias("ema_slow"),
    )


def run_day(
    spark: SparkSession,
    day_bars: DataFrame,
    state_path: str,
    signals_path: str | None = None,
    signal_columns: list[str] | None = None,
    state_version: int | None = None,
) -> int:
    """Apply one day's bars: append its signals (new keys only) and merge the new state.

    Returns the new state version. ``state_version`` is the current one when
    the caller tracks it; otherwise the newest version is looked up.
    """
    if state_version is None:
        state_version = results.latest_version(spark, state_path, STATE_SCHEMA)
    state = results.read_version(spark, state_path, STATE_SCHEMA, state_version)
    stepped = step_day(day_bars, state).persist()
    try:
        if signals_path is not None:
            sig = S.only_crossings(stepped).select(*(signal_columns or stepped.columns))
            try:
                # Stored signals before the run's first bar cannot repeat; the bound reaches their Parquet scan.
                first = stepped.agg(F.min("window_start")).first()[0]
                stored = spark.read.parquet(signals_path).select(*SIGNAL_KEY).filter(F.col("window_start") >= F.lit(first))
                sig = sig.join(stored, SIGNAL_KEY, "left_anti")
            except AnalysisException:
                pass
            sig.write.mode("append").parquet(signals_path)
        update = next_state(stepped).select(*(f.name for f in STATE_SCHEMA.fields))
        typed = update.select(*(F.col(f.name).cast(f.dataType) for f in STATE_SCHEMA.fields))
        return results.merge_by_key(typed, state_path, ["symbol"], state_version)
    finally:
        stepped.unpersist()
