"""Event-time windows and closing bars.

A bar is one closing tick per symbol and tumbling window: the priced tick
that comes last under an ordering the caller names. Windows without a priced
tick give no bar and empty windows are never filled in, so a symbol's bar
sequence steps once per window that traded.

Scale: the close is a plain ``groupBy(symbol, window).agg(max(struct))``.
Spark computes a partial maximum in every map task before the shuffle, so
the shuffle carries at most one row per symbol, window and input split, and
a symbol that carries a third of all ticks costs no more than any other.
Exact repeated rows cannot change a maximum, so no de-duplication shuffle is
needed before closing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import settings
from tickwise.functions.ticks import after_epoch, is_priced, is_valid_event_time
from tickwise.functions.timecols import MICROS_PER_MINUTE, utc_date, window_end, window_start

BAR_COLUMNS = ["symbol", "window_start", "window_end", "price", "event_time", "ingest_time", "seq"]


def valid_ticks(ticks: DataFrame, event_time: str = "event_time") -> DataFrame:
    """Ticks whose event time is known and strictly after the epoch."""
    return ticks.filter(after_epoch(F.col(event_time)))


def with_window(
    ticks: DataFrame,
    minutes: int = settings.WINDOW_MINUTES,
    offset_minutes: int = settings.WINDOW_OFFSET_MINUTES,
    event_time: str = "event_time",
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of each tick's tumbling window."""
    return ticks.withColumn("window_start", window_start(event_time, minutes, offset_minutes)).withColumn(
        "window_end", window_end(F.col("window_start"), minutes)
    )


def close_bars(
    ticks: DataFrame,
    order_by: Sequence[str],
    carry: Sequence[str],
    keys: Sequence[str] = ("symbol",),
    minutes: int = settings.WINDOW_MINUTES,
    offset_minutes: int = settings.WINDOW_OFFSET_MINUTES,
    prefiltered: bool = False,
    check_valid: bool = False,
) -> DataFrame:
    """One closing tick per key and window: the priced tick that is largest in ``order_by``.

    ``ticks`` must already be valid (see ``valid_ticks``) unless
    ``check_valid`` is set; then the validity and price tests run inside the
    aggregate. That suits ticks decoded from text in the same plan: a filter
    would be pushed below the decoding projection and evaluate the decoded
    event time again. The result has the keys, ``window_start``,
    ``window_end``, the ``order_by`` columns and the ``carry`` columns of the
    closing tick. The order columns must identify a tick (for example end in
    a sequence number) so the close is deterministic.
    """
    fields = list(dict.fromkeys([*order_by, *carry]))
    tick = F.struct(*fields)
    start = window_start("event_time", minutes, offset_minutes)
    if check_valid:
        usable = is_valid_event_time(F.col("event_time")) & is_priced(F.col("price"))
        windowed = ticks.withColumn("_ws", start)
        closed = windowed.groupBy(*keys, "_ws").agg(F.max(F.when(usable, tick)).alias("_c"))
        closed = closed.filter(F.col("_c").isNotNull())
    else:
        priced = ticks if prefiltered else ticks.filter(is_priced(F.col("price")))
        closed = priced.withColumn("_ws", start).groupBy(*keys, "_ws").agg(F.max(tick).alias("_c"))
    return closed.select(
        *keys,
        F.col("_ws").alias("window_start"),
        window_end(F.col("_ws"), minutes).alias("window_end"),
        *(F.col(f"_c.{c}").alias(c) for c in fields),
    )


def history_close(history: DataFrame, rule: str = "event_time", **window) -> DataFrame:
    """Closing bars of stored ticks.

    ``rule="event_time"``: the priced tick with the latest event time, ties
    to the later arrival (ingest time, then seq). ``rule="arrival"``: the
    priced tick that arrived last (ingest time, then seq), whatever its event
    time; this is what a stream that keeps the last tick it received reports.
    """
    if rule == "event_time":
        order = ["event_time", "ingest_time", "seq"]
    elif rule == "arrival":
        order = ["ingest_time", "seq"]
    else:
        raise ValueError(f"unknown close rule {rule!r}")
    bars = close_bars(valid_ticks(history), order, ["price", "event_time", "ingest_time", "seq"], **window)
    return bars.select(*BAR_COLUMNS)


def resampled_bars(history: DataFrame, sizes: Sequence[int] = (1, 5, 15, 60), offset_minutes: int = 1) -> DataFrame:
    """Closing bars at several window sizes in one job.

    Windows are whole minutes, so every larger window consists of 1-minute ones:
    the ticks are closed once per minute, and each size is rolled up from those
    bars, whose shuffle Spark reuses.
    """
    order = ["event_time", "ingest_time", "seq"]
    ticks = valid_ticks(history).filter(is_priced(F.col("price")))
    minute = close_bars(ticks, order, ["price"], minutes=1, offset_minutes=offset_minutes, prefiltered=True)
    minute = minute.select("symbol", *order, "price")
    parts = []
    for m in sizes:
        bars = close_bars(minute, order, ["price"], minutes=m, offset_minutes=offset_minutes, prefiltered=True)
        parts.append(
            bars.select(
                F.lit(m).cast("int").alias("window_minutes"),
                "symbol",
                "window_start",
                "window_end",
                "price",
                "event_time",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_ticks(history: DataFrame) -> DataFrame:
    """One row per seq: reloaded copies of a stored tick collapse to one.

    Copies of a tick are identical rows, so whole-row ``distinct`` removes
    them as a hash aggregate with a partial distinct before the shuffle.
    """
    return history.distinct()


def tumbling_assignments(history: DataFrame, **window) -> DataFrame:
    """Every valid stored tick (one per seq) with its window bounds."""
    ticks = valid_ticks(history.select("seq", "symbol", "event_time"))
    return with_window(distinct_ticks(ticks), **window).select(
        "seq", "symbol", "event_time", "window_start", "window_end"
    )


def bar_gaps(bars: DataFrame, minutes: int = settings.WINDOW_MINUTES) -> DataFrame:
    """Pairs of consecutive bars of a symbol more than one window apart."""
    w = Window.partitionBy("symbol").orderBy("window_start")
    step = minutes * MICROS_PER_MINUTE
    prev = bars.select("symbol", "window_start").withColumn("prev_window_start", F.lag("window_start").over(w))
    gap = F.unix_micros(F.col("window_start")) - F.unix_micros(F.col("prev_window_start"))
    return prev.filter(gap > F.lit(step)).select(
        "symbol",
        "prev_window_start",
        "window_start",
        (gap / F.lit(step) - F.lit(1)).cast("bigint").alias("missing_windows"),
    )


def bars_per_symbol_day(history: DataFrame) -> DataFrame:
    """Per symbol and UTC day of window start: bars, priced ticks, first and last close.

    Ticks are shuffled once, by symbol and window: reloaded copies meet there and
    the bars are closed and counted there. The daily roll-up then runs over bars.
    """
    ticks = valid_ticks(history).filter(is_priced(F.col("price")))
    start = window_start("event_time", settings.WINDOW_MINUTES, settings.WINDOW_OFFSET_MINUTES)
    windowed = ticks.select("seq", "symbol", "price", "event_time", "ingest_time", start.alias("window_start"))
    bars = distinct_ticks(windowed.repartition("symbol", "window_start")).groupBy("symbol", "window_start").agg(
        F.max(F.struct("event_time", "ingest_time", "seq", "price")).alias("_c"),
        F.count(F.lit(1)).alias("_n"),
    )
    bars = bars.select("symbol", "window_start", F.col("_c.price").alias("price"), "_n").withColumn(
        "day", utc_date(F.col("window_start"))
    )
    return bars.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum("_n").cast("bigint").alias("priced_ticks"),
        F.min_by("price", "window_start").alias("first_close"),
        F.max_by("price", "window_start").alias("last_close"),
    )


def close_ordering_diff(history: DataFrame) -> DataFrame:
    """Bars whose event-time close and arrival close are different ticks, both found in one aggregation."""
    ticks = valid_ticks(history).filter(is_priced(F.col("price")))
    start = window_start("event_time", settings.WINDOW_MINUTES, settings.WINDOW_OFFSET_MINUTES)
    closed = ticks.groupBy("symbol", start.alias("window_start")).agg(
        F.max(F.struct("event_time", "ingest_time", "seq", "price")).alias("_e"),
        F.max(F.struct("ingest_time", "seq", "price")).alias("_a"),
    )
    return closed.filter(F.col("_e.seq") != F.col("_a.seq")).select(
        "symbol",
        "window_start",
        F.col("_e.seq").alias("event_seq"),
        F.col("_e.price").alias("event_price"),
        F.col("_a.seq").alias("arrival_seq"),
        F.col("_a.price").alias("arrival_price"),
    )
