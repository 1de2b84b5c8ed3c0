"""Crossover classification, watchlists, latency and alert text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import settings
from tickwise.functions.numtext import with_float_text
from tickwise.functions.timecols import millis_between

# Largest dimension table we are willing to broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def crossover(fast: Column, slow: Column, prev_fast: Column, prev_slow: Column) -> Column:
    """``Long`` when the fast average rises above the slow one, ``Short`` when it
    falls below, else ``None``. Reaching equality is no signal; leaving it is one."""
    return (
        F.when((fast > slow) & (prev_fast <= prev_slow), F.lit(settings.LONG))
        .when((fast < slow) & (prev_fast >= prev_slow), F.lit(settings.SHORT))
        .otherwise(F.lit(settings.NONE))
    )


def classify(bars_with_emas: DataFrame) -> DataFrame:
    """Add ``signal`` from ``ema_fast``, ``ema_slow``, ``prev_fast`` and ``prev_slow``."""
    return bars_with_emas.withColumn(
        "signal", crossover(F.col("ema_fast"), F.col("ema_slow"), F.col("prev_fast"), F.col("prev_slow"))
    )


def only_crossings(classified: DataFrame) -> DataFrame:
    """Bars that signal. Bars classed None still advanced the averages."""
    return classified.filter(F.col("signal") != F.lit(settings.NONE))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the join is
    left to Spark, which then shuffles both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def watchlist_symbols(entries: DataFrame, list_name: str = settings.DEFAULT_WATCHLIST) -> DataFrame:
    """Distinct symbols of one watchlist; list name and symbol compared exactly."""
    return entries.filter(F.col("list_name") == F.lit(list_name)).select("symbol").distinct()


def keep_watched(df: DataFrame, watched: DataFrame) -> DataFrame:
    """Rows whose symbol is on the watchlist; repeated entries add no rows."""
    return df.join(broadcast_if_small(watched), "symbol", "left_semi")


def latency_ms(emitted_at: Column, ingest_time: Column) -> Column:
    """Milliseconds from storing the closing tick until the signal, rounded down."""
    return millis_between(emitted_at, ingest_time)


def with_alert(signals: DataFrame, latency: str = "latency_ms", out: str = "alert") -> DataFrame:
    """Add the alert line ``SYMBOL: <s> HAS SIGNAL <signal> AT PRICE <p> TOOK <ms> MILLISECONDS.``

    The price is written as a 32-bit float prints (``26.44``, ``12.0``, ``1.0E-4``).
    """
    with_text = with_float_text(signals, F.col("price"), "_price_text")
    line = F.concat(
        F.lit("SYMBOL: "),
        F.col("symbol"),
        F.lit(" HAS SIGNAL "),
        F.col("signal"),
        F.lit(" AT PRICE "),
        F.col("_price_text"),
        F.lit(" TOOK "),
        F.col(latency).cast("string"),
        F.lit(" MILLISECONDS."),
    )
    return with_text.withColumn(out, line).drop("_price_text")


def trades(signals: DataFrame) -> DataFrame:
    """Trades of the crossover strategy: each signal opens a position at its close
    price, long for ``Long`` and short for ``Short``, which the symbol's next
    signal closes at that signal's close price.

    ``return_pct`` is the gain of the position in percent of the entry price
    (sign flipped for short positions), NULL while the position is open or when
    the entry price is zero. Signals of one symbol alternate, so every trade is
    closed by the opposite signal. Signals are few per symbol; the window over
    each symbol's signals is small.
    """
    w = Window.partitionBy("symbol").orderBy("window_start")
    side = F.when(F.col("signal") == F.lit(settings.LONG), F.lit(1.0)).otherwise(F.lit(-1.0))
    paired = signals.select(
        "symbol",
        F.col("signal").alias("side"),
        F.col("window_start").alias("entry_window_start"),
        F.col("price").alias("entry_price"),
        F.lead("window_start").over(w).alias("exit_window_start"),
        F.lead("price").over(w).alias("exit_price"),
        side.alias("_dir"),
    )
    gain = (F.col("exit_price") - F.col("entry_price")) / F.col("entry_price") * F.lit(100.0) * F.col("_dir")
    return paired.withColumn(
        "return_pct", F.when(F.col("entry_price") != F.lit(0.0), gain)
    ).drop("_dir")


def tradable(price: Column) -> Column:
    """A price that a return can be computed from: finite and above zero."""
    return F.coalesce((price > F.lit(0.0)) & (price < F.lit(float("inf"))), F.lit(False))


def strategy_report(signals: DataFrame) -> DataFrame:
    """Per symbol: closed trades, winning ones, the sum of their returns in percent and the worst drawdown.

    Every trade stakes the same amount, so returns add up. The drawdown is how far
    the running sum, starting at 0, falls below its highest value until then.
    Trades with a price that is not finite and above zero are left out.
    """
    closed = trades(signals).filter(tradable(F.col("entry_price")) & tradable(F.col("exit_price")))
    so_far = Window.partitionBy("symbol").orderBy("entry_window_start").rowsBetween(Window.unboundedPreceding, 0)
    summed = closed.withColumn("_sum", F.sum("return_pct").over(so_far))
    fallen = summed.withColumn("_fall", F.greatest(F.max("_sum").over(so_far), F.lit(0.0)) - F.col("_sum"))
    return fallen.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("return_pct") > F.lit(0.0)).alias("wins"),
        F.sum("return_pct").alias("return_pct"),
        F.max("_fall").alias("worst_drawdown_pct"),
    )


def signal_changes(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Signals that ``corrected`` adds to, withdraws from or changes in ``published``, one row per symbol and window."""
    pair = F.struct("signal", "price")
    rows = published.select("symbol", "window_start", pair.alias("_old"), F.lit(None).alias("_new")).unionByName(
        corrected.select("symbol", "window_start", F.lit(None).alias("_old"), pair.alias("_new"))
    )
    both = rows.groupBy("symbol", "window_start").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    change = F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("withdrawn")).otherwise(F.lit("changed"))
    return both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        "symbol",
        "window_start",
        change.alias("change"),
        F.col("_old.signal").alias("old_signal"),
        F.col("_old.price").alias("old_price"),
        F.col("_new.signal").alias("signal"),
        F.col("_new.price").alias("price"),
    )


def apply_signal_changes(published: DataFrame, changes: DataFrame) -> DataFrame:
    """The published signals (symbol, window_start, signal, price) after the changes; withdrawn ones are gone."""
    p, c = published.alias("p"), changes.alias("c")
    same = F.col("p.symbol").eqNullSafe(F.col("c.symbol")) & (F.col("p.window_start") == F.col("c.window_start"))
    columns = ["symbol", "window_start", "signal", "price"]
    return p.join(c, same, "left_anti").select(*columns).unionByName(
        changes.filter(F.col("change") != F.lit("withdrawn")).select(*columns)
    )
