"""Jobs over the stored tick history: bars, averages, signals and their reports.

Each job takes a session and the folder that holds the tables and returns a
DataFrame. The chain is always the same: valid stored ticks -> closing bars
(one shuffle, after a map-side partial maximum) -> averages (one shuffle of
bars by symbol and an ordered scan) -> classification (a projection).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import settings
from tickwise.functions.timecols import utc_date
from tickwise.operators import bars as B
from tickwise.operators import corrections as C
from tickwise.operators import ema as E
from tickwise.operators import lateness as L
from tickwise.operators import outcomes
from tickwise.operators import signals as S
from tickwise.session import new_run_dir
from tickwise.sources import results, tables

SIGNAL_COLUMNS = ["symbol", "window_start", "window_end", "price", "event_time", "ema_fast", "ema_slow", "signal"]

# Reference point for as-of reports: midday of the middle trading day.
DEFAULT_AS_OF = dt.datetime(2026, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.tick_history(spark, data_dir)


def history_bars(spark: SparkSession, data_dir: str, rule: str = "event_time") -> DataFrame:
    return B.history_close(_history(spark, data_dir), rule)


def classified_history(
    spark: SparkSession,
    data_dir: str,
    rule: str = "event_time",
    fast: int = settings.FAST_SPAN,
    slow: int = settings.SLOW_SPAN,
    precision: str = "double",
) -> DataFrame:
    """Every bar of the history with both averages, the previous pair and its signal."""
    bars = history_bars(spark, data_dir, rule)
    return S.classify(E.with_crossover_emas(bars, fast, slow, precision))


# --- windows and bars --------------------------------------------------------


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid stored tick (one per seq) with its 5-minute window, offset one minute."""
    return B.tumbling_assignments(_history(spark, data_dir))


def window_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """One closing tick per symbol and window: latest event time, then latest arrival."""
    return history_bars(spark, data_dir, "event_time")


def window_close_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """One closing tick per symbol and window: the priced tick that arrived last."""
    return history_bars(spark, data_dir, "arrival")


def close_ordering_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where the event-time close and the arrival close are different ticks."""
    return B.close_ordering_diff(_history(spark, data_dir))


def bars_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing bars at 1, 5, 15 and 60 minutes, each aligned one minute past the hour."""
    return B.resampled_bars(_history(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of windows without a bar between two consecutive bars of a symbol."""
    return B.bar_gaps(history_bars(spark, data_dir))


def bars_per_symbol_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: bars, priced ticks, first and last close."""
    return B.bars_per_symbol_day(_history(spark, data_dir))


# --- averages ---------------------------------------------------------------


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast (38) and slow (100) averages of each symbol's closes, from zero, in double."""
    bars = history_bars(spark, data_dir)
    return E.with_crossover_emas(bars).select("symbol", "window_start", "price", "ema_fast", "ema_slow")


def ema_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same averages with every step rounded to 32-bit floats."""
    bars = history_bars(spark, data_dir)
    out = E.with_crossover_emas(bars, precision="float")
    return out.select("symbol", "window_start", F.col("price").cast("float").alias("price"), "ema_fast", "ema_slow")


def ema_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's averages with the previous bar's pair, zero before the first bar."""
    bars = history_bars(spark, data_dir)
    return E.with_crossover_emas(bars).select(
        "symbol", "window_start", "ema_fast", "ema_slow", "prev_fast", "prev_slow"
    )


def classify_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar classed Long, Short or None."""
    return classified_history(spark, data_dir).select("symbol", "window_start", "ema_fast", "ema_slow", "signal")


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the bars that signal."""
    return S.only_crossings(classified_history(spark, data_dir)).select(
        "symbol", "window_start", "price", "ema_fast", "ema_slow", "signal"
    )


def watchlist_signals(spark: SparkSession, data_dir: str, list_name: str = settings.DEFAULT_WATCHLIST) -> DataFrame:
    """Crossover signals of the symbols on one watchlist.

    Symbols are independent, so the watchlist is applied to the ticks, before
    the close: the shuffle and the averages then cover watched symbols only.
    """
    watched = S.watchlist_symbols(tables.watch_entries(spark, data_dir), list_name)
    ticks = S.keep_watched(_history(spark, data_dir), watched)
    bars = B.history_close(ticks)
    out = S.only_crossings(S.classify(E.with_crossover_emas(bars)))
    return out.select("symbol", "window_start", "price", "ema_fast", "ema_slow", "signal")


def ema_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's state after its last bar, with its last signal."""
    return E.final_ema_state(classified_history(spark, data_dir))


def ema_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each symbol's averages using only bars closed by ``as_of``."""
    bars = history_bars(spark, data_dir).filter(F.col("window_end") <= F.lit(as_of))
    state = E.final_ema_state(S.classify(E.with_crossover_emas(bars)))
    return state.select("symbol", "last_window_start", "bars", "ema_fast", "ema_slow")


def signals_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossover signals from the 32-bit float averages, compared as floats."""
    out = S.only_crossings(classified_history(spark, data_dir, precision="float"))
    return out.select(
        "symbol", "window_start", F.col("price").cast("float").alias("price"), "ema_fast", "ema_slow", "signal"
    )


SWEEP_FAST = (5, 10, 20, 38)
SWEEP_SLOW = (50, 100, 200)


def crossover_span_sweep(spark: SparkSession, data_dir: str, fast_spans=SWEEP_FAST, slow_spans=SWEEP_SLOW) -> DataFrame:
    """Long and Short counts per symbol for every pair of fast and slow spans.

    All spans are stepped in one ordered scan of the bars; each pair's signal
    is a projection and the counts one aggregation, so the bars are shuffled
    once whatever the size of the grid.
    """
    pairs = [(f, s) for f in fast_spans for s in slow_spans]
    for f, s in pairs:
        settings.check_spans(f, s)
    scanned = E.ema_scan(history_bars(spark, data_dir), sorted({*fast_spans, *slow_spans}))
    aggs = []
    for f, s in pairs:
        sig = S.crossover(F.col(f"ema_{f}"), F.col(f"ema_{s}"), F.col(f"prev_{f}"), F.col(f"prev_{s}"))
        aggs.append(F.count_if(sig == F.lit(settings.LONG)).alias(f"l_{f}_{s}"))
        aggs.append(F.count_if(sig == F.lit(settings.SHORT)).alias(f"s_{f}_{s}"))
    counts = scanned.groupBy("symbol").agg(*aggs)
    rows = F.array(
        *(
            F.struct(
                F.lit(f).alias("fast_span"),
                F.lit(s).alias("slow_span"),
                F.col(f"l_{f}_{s}").alias("longs"),
                F.col(f"s_{f}_{s}").alias("shorts"),
            )
            for f, s in pairs
        )
    )
    return counts.select("symbol", F.explode(rows).alias("r")).select(
        F.col("r.fast_span").cast("int").alias("fast_span"),
        F.col("r.slow_span").cast("int").alias("slow_span"),
        "symbol",
        F.col("r.longs").cast("bigint").alias("longs"),
        F.col("r.shorts").cast("bigint").alias("shorts"),
    )


# --- backtests and their reports ---------------------------------------------


def history_signals(spark: SparkSession, data_dir: str, rule: str = "event_time") -> DataFrame:
    """All Long and Short signals of every symbol over the stored history."""
    out = S.only_crossings(classified_history(spark, data_dir, rule))
    return out.select(*SIGNAL_COLUMNS, "ingest_time")


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EMA 38/100 crossover over the whole history, written to a signal table."""
    path = new_run_dir(spark, "backtest_signals") + "/signals"
    return results.write_and_read(history_signals(spark, data_dir).select(*SIGNAL_COLUMNS), path)


def backtest_signals_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest with each window closed by the last tick to arrive."""
    return history_signals(spark, data_dir, "arrival").select(*SIGNAL_COLUMNS)


def backtest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the EMA 38/100 crossover over the stored history: entry and exit
    bars and prices, and the return of each position."""
    return S.trades(history_signals(spark, data_dir).select("symbol", "window_start", "price", "signal"))


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How trading the signals of the stored history would have paid, per symbol."""
    return S.strategy_report(history_signals(spark, data_dir).select("symbol", "window_start", "price", "signal"))


def walk_forward_spans(spark: SparkSession, data_dir: str, fast_spans=SWEEP_FAST, slow_spans=SWEEP_SLOW) -> DataFrame:
    """For each day, the span pair that gained most on the days before, and what it gains on that day.

    A symbol is held long or short during a bar by the averages after its previous
    bar. All pairs are summed per day in one aggregation over the bars; choosing
    among them then runs over one row per day and pair.
    """
    pairs = [(f, s) for f in fast_spans for s in slow_spans]
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("window_start"))
    bars = history_bars(spark, data_dir).select("symbol", "window_start", "price").withColumn("_before", before)
    scanned = E.ema_scan(bars, sorted({*fast_spans, *slow_spans})).withColumn("day", utc_date(F.col("window_start")))
    usable = S.tradable(F.col("price")) & S.tradable(F.col("_before"))
    move = F.when(usable, F.col("price") / F.col("_before") - F.lit(1.0)).otherwise(F.lit(0.0))

    def gain(f: int, s: int) -> Column:
        fast, slow = F.col(f"prev_{f}"), F.col(f"prev_{s}")
        return F.sum(F.when(fast > slow, move).when(fast < slow, -move).otherwise(F.lit(0.0)))

    daily = scanned.groupBy("day").agg(*(gain(f, s).alias(f"g_{f}_{s}") for f, s in pairs))
    rows = F.array(*(F.struct(F.lit(f).alias("fast_span"), F.lit(s).alias("slow_span"), F.col(f"g_{f}_{s}").alias("gain")) for f, s in pairs))
    earlier = Window.partitionBy("fast_span", "slow_span").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    trained = daily.select("day", F.inline(rows)).withColumn("train_gain", F.sum("gain").over(earlier))
    near_best = F.col("train_gain") >= F.max("train_gain").over(Window.partitionBy("day")) - F.lit(1e-9)
    default = (F.col("fast_span") == F.lit(settings.FAST_SPAN)) & (F.col("slow_span") == F.lit(settings.SLOW_SPAN))
    chosen = trained.withColumn("_near", near_best).groupBy("day").agg(
        F.min(F.when(F.col("_near"), F.struct("fast_span", "slow_span", "train_gain", "gain"))).alias("_c"),
        F.max(F.when(default, F.col("gain"))).alias("default_gain"),
    )
    return chosen.filter(F.col("_c").isNotNull()).select(
        "day", "_c.fast_span", "_c.slow_span", "_c.train_gain", F.col("_c.gain").alias("test_gain"), "default_gain"
    )


def signal_outcomes(spark: SparkSession, data_dir: str, horizons=outcomes.HORIZONS) -> DataFrame:
    """What prices did in the minutes and hours after Long and Short bars, next to bars without a signal."""
    returns = outcomes.later_returns(classified_history(spark, data_dir), horizons)
    stored = results.write_and_read(returns, new_run_dir(spark, "signal_outcomes") + "/returns")
    return outcomes.outcome_report(stored)


def signal_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long and Short counts per symbol and UTC day of the signal's window."""
    sig = history_signals(spark, data_dir).withColumn("day", utc_date(F.col("window_start")))
    return sig.groupBy("symbol", "day").agg(
        F.count_if(F.col("signal") == F.lit(settings.LONG)).cast("bigint").alias("longs"),
        F.count_if(F.col("signal") == F.lit(settings.SHORT)).cast("bigint").alias("shorts"),
    )


def signals_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history signal with the instrument's name, currency and listed exchange."""
    ref = tables.instruments(spark, data_dir).select(
        "symbol", "name", "currency", F.col("exchange").alias("listed_exchange")
    )
    sig = history_signals(spark, data_dir).select("symbol", "window_start", "signal", "price")
    return sig.join(S.broadcast_if_small(ref), "symbol", "left")


def _with_latency(sig: DataFrame, delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    emitted = F.col("window_end") + F.make_interval(secs=F.lit(delay_seconds))
    return sig.withColumn("latency_ms", S.latency_ms(emitted, F.col("ingest_time")))


def signal_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history signal: ms from storing its closing tick to the window's close plus 5 s."""
    return _with_latency(history_signals(spark, data_dir)).select("symbol", "window_start", "signal", "latency_ms")


def signal_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, maximum and approximate 50/95/99th percentiles of signal latency."""
    lat = _with_latency(history_signals(spark, data_dir))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 10_000)
    return lat.agg(
        F.count(F.lit(1)).alias("signals"),
        F.max("latency_ms").alias("max_ms"),
        q.alias("q"),
    ).select(
        "signals",
        "max_ms",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p95_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history signal as its alert line."""
    lat = _with_latency(history_signals(spark, data_dir))
    return S.with_alert(lat).select("symbol", "window_start", "alert")


# --- lateness ------------------------------------------------------------------

WATERMARK_DELAYS = (1, 5, 30, 60, 300, 900)


def _windowed_valid_ticks(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    history = _history(spark, data_dir).select("seq", "symbol", "event_time", "ingest_time", *more)
    return B.with_window(B.distinct_ticks(B.valid_ticks(history)))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ticks a 5-second watermark would drop when replayed in arrival order."""
    return L.late_ticks(_windowed_valid_ticks(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str, delays=WATERMARK_DELAYS) -> DataFrame:
    """Late-tick counts in arrival order for several watermark delays."""
    return L.late_counts(_windowed_valid_ticks(spark, data_dir), delays)


def signal_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late ticks change in the signals that a live job published without them.

    The live job's bars, its signals (version 1 of a signal table) and its
    averages after every hundredth bar are stored. The corrections start from
    those averages and are merged into version 2, where withdrawn signals are gone.
    """
    run = new_run_dir(spark, "signal_corrections")
    judged = L.with_lateness(_windowed_valid_ticks(spark, data_dir, "price"))
    closes = B.close_bars(judged, C.CLOSE_ORDER, ["price"], keys=("symbol", "late"))
    closes = results.write_and_read(closes, f"{run}/closes")
    live = S.classify(E.with_crossover_emas(closes.filter(~F.col("late")).drop("late")))
    bars = results.write_and_read(live.withColumn("day", utc_date(F.col("window_start"))), f"{run}/bars", ["day"])
    signals = S.only_crossings(bars).select("symbol", "window_start", "signal", "price")
    published = results.write_and_read(signals, f"{run}/signals/v=1")
    averages = results.write_and_read(C.saved_averages(bars), f"{run}/averages")
    changed = results.write_and_read(C.changed_bars(bars, closes.filter("late")), f"{run}/changed")
    restarts = results.write_and_read(C.restart_points(changed, averages), f"{run}/restarts")
    changes = results.write_and_read(C.corrections(bars, published, changed, restarts), f"{run}/changes")
    S.apply_signal_changes(published, changes).write.parquet(f"{run}/signals/v=2")
    return changes
