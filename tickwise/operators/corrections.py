"""Correcting published signals after late ticks, from each symbol's first changed bar on.

A moving average depends on every bar before it, so a late tick may change all
later signals of its symbol, but none before it. Averages saved every so many
bars let a correction start shortly before the first changed bar instead of at
the beginning of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import settings
from tickwise.functions.timecols import utc_date
from tickwise.operators import ema as E
from tickwise.operators import signals as S

# About one saved pair for each trading day of a busy symbol.
SAVE_EVERY = 100
CLOSE_ORDER = ["event_time", "ingest_time", "seq"]


def saved_averages(classified: DataFrame, every: int = SAVE_EVERY) -> DataFrame:
    """Both averages after every ``every``-th bar of a symbol: symbol, saved_at, ema_fast, ema_slow."""
    place = F.row_number().over(Window.partitionBy("symbol").orderBy("window_start"))
    numbered = classified.select("symbol", F.col("window_start").alias("saved_at"), "ema_fast", "ema_slow", place.alias("_n"))
    return numbered.filter(F.col("_n") % F.lit(every) == F.lit(0)).drop("_n")


def changed_bars(bars: DataFrame, late_bars: DataFrame) -> DataFrame:
    """The late bars that are new or close later than the stored bar of their window."""
    stored, late = bars.alias("b"), late_bars.alias("l")
    same = F.col("b.symbol").eqNullSafe(F.col("l.symbol")) & (F.col("b.window_start") == F.col("l.window_start"))
    not_before = F.struct(*(F.col(f"b.{c}") for c in CLOSE_ORDER)) >= F.struct(*(F.col(f"l.{c}") for c in CLOSE_ORDER))
    return late.join(stored, same & not_before, "left_anti")


def restart_points(changed: DataFrame, averages: DataFrame) -> DataFrame:
    """Per symbol with a changed bar, the last averages saved before the first of them; NULL when there are none."""
    first = changed.groupBy("symbol").agg(F.min("window_start").alias("_first")).alias("f")
    saved = averages.alias("s")
    before = F.col("s.symbol").eqNullSafe(F.col("f.symbol")) & (F.col("s.saved_at") < F.col("f._first"))
    pair = F.struct("s.saved_at", "s.ema_fast", "s.ema_slow")
    last = first.join(saved, before, "left").groupBy("f.symbol").agg(F.max(F.when(F.col("s.saved_at").isNotNull(), pair)).alias("_s"))
    return last.select("symbol", "_s.saved_at", F.col("_s.ema_fast").alias("_fast"), F.col("_s.ema_slow").alias("_slow"))


def after_restart(rows: DataFrame, restarts: DataFrame) -> DataFrame:
    """Rows (symbol, window_start, ...) of restarted symbols after their restart point, with its averages."""
    r, s = restarts.alias("r"), rows.alias("t")
    later = F.col("r.saved_at").isNull() | (F.col("t.window_start") > F.col("r.saved_at"))
    joined = s.join(r, F.col("t.symbol").eqNullSafe(F.col("r.symbol")) & later)
    return joined.select("t.*", "r._fast", "r._slow")


def days_to_read(bars: DataFrame, restarts: DataFrame) -> DataFrame:
    """Bars partitioned by ``day``, without the days before all restart points; those folders are not read."""
    found = restarts.agg(F.count_if(F.col("saved_at").isNull()).alias("from_start"), utc_date(F.min("saved_at")).alias("day")).first()
    return bars if found.from_start or found.day is None else bars.filter(F.col("day") >= F.lit(found.day))


def corrections(
    bars: DataFrame,
    published: DataFrame,
    changed: DataFrame,
    restarts: DataFrame,
    fast: int = settings.FAST_SPAN,
    slow: int = settings.SLOW_SPAN,
) -> DataFrame:
    """What the changed bars add to, withdraw from or change in the published signals.

    ``bars`` are the stored bars, partitioned by ``day``; ``restarts`` comes from
    ``restart_points`` and should be a stored table, as it is read several times.
    """
    columns = ["symbol", "window_start", "price", *CLOSE_ORDER]
    both = days_to_read(bars, restarts).select(*columns).unionByName(changed.select(*columns))
    close = F.max(F.struct(*CLOSE_ORDER, "price", "_fast", "_slow")).alias("_c")
    merged = after_restart(both, restarts).groupBy("symbol", "window_start").agg(close)
    tail = merged.select("symbol", "window_start", "_c.price", "_c._fast", "_c._slow")
    corrected = S.only_crossings(S.classify(E.with_crossover_emas(tail, fast, slow, init_cols=["_fast", "_slow"])))
    return S.signal_changes(after_restart(published, restarts), corrected)
