"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def tumbling_window(ts: Column | str, minutes: int, offset_minutes: int) -> Column:
    """Spark's tumbling ``window`` struct (start, end), shifted by an offset.

    Windows are ``[start, start + minutes)`` with starts at whole minutes where
    ``minutes since the epoch - offset`` is a multiple of ``minutes``. Spark's
    window function is understood by the streaming watermark, so batch and
    streaming jobs share this one expression.
    """
    if minutes <= 0:
        raise ValueError("window size must be positive")
    shift = offset_minutes % minutes
    start = f"{shift} minutes" if shift else None
    col = F.col(ts) if isinstance(ts, str) else ts
    if start is None:
        return F.window(col, f"{minutes} minutes")
    return F.window(col, f"{minutes} minutes", startTime=start)


def window_start(ts: Column | str, minutes: int, offset_minutes: int) -> Column:
    """Start of the tumbling window holding ``ts``, by integer arithmetic on epoch microseconds.

    Same windows as ``tumbling_window``. Batch jobs use this form: ``window()``
    makes Spark add a not-NULL filter on the time column, which Catalyst then
    pushes below a projection that computes the time and evaluates it twice.
    """
    if minutes <= 0:
        raise ValueError("window size must be positive")
    col = F.col(ts) if isinstance(ts, str) else ts
    size = minutes * MICROS_PER_MINUTE
    shift = (offset_minutes % minutes) * MICROS_PER_MINUTE
    us = F.unix_micros(col)
    return F.timestamp_micros(us - F.pmod(us - F.lit(shift), F.lit(size)))


def window_end(start: Column, minutes: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(minutes * MICROS_PER_MINUTE))


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("bigint")


def utc_time_text(ts: Column) -> Column:
    """``HH:mm:ss.SSS`` of a timestamp in UTC."""
    ms = F.unix_millis(ts)
    of_day = F.pmod(ms, F.lit(86_400_000))
    text = F.format_string(
        "%02d:%02d:%02d.%03d",
        (of_day / 3_600_000).cast("int"),
        (F.pmod(of_day, F.lit(3_600_000)) / 60_000).cast("int"),
        (F.pmod(of_day, F.lit(60_000)) / 1000).cast("int"),
        F.pmod(of_day, F.lit(1000)).cast("int"),
    )
    return F.when(ts.isNotNull(), text)


def utc_date_text(ts: Column) -> Column:
    """``dd-MM-yyyy`` of a timestamp in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(86_400_000)).cast("int"))
    return F.date_format(day, "dd-MM-yyyy")
