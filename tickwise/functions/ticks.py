"""Decoding tick message text into typed columns.

A tick message is ``symbol,security_type,price,time,date`` with the time as
``HH:mm:ss.SSS`` and the date as ``dd-MM-yyyy``, in UTC. Decoding never fails:
a field that cannot be read becomes NULL, and the caller decides what a NULL
means. Every function here returns a Column, so decoding stays inside Spark's
generated code and is pushed through Catalyst like any other projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s and Python's str.isspace() agree on for ASCII:
# space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\x0c\r"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anchored with \z so a trailing line break fails.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A time after ':' and '.' became '-': HH-mm-ss-SSS with hour 00-23.
TIME_PATTERN = r"^([01][0-9]|2[0-3])-[0-5][0-9]-[0-5][0-9]-[0-9]{3}\z"
DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
TIMESTAMP_FORMAT = "dd-MM-yyyy-HH-mm-ss-SSSX"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

_INF = float("inf")


def split_fields(text: Column | str) -> Column:
    """Split at every comma, keeping empty and trailing fields; no quoting."""
    return F.split(F.col(text) if isinstance(text, str) else text, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Zero-based field of a split line; NULL past the end, never an error."""
    return F.get(fields, F.lit(position))


def finite_or_null(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(_INF)), x)


def price_from_text(text: Column) -> Column:
    """A decimal number with white space around it ignored; NULL unless finite.

    Empty text, words such as ``abc`` or ``n/a``, ``NaN`` and ``Infinity`` all
    give NULL, as do numbers too large for a double.
    """
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    value = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return finite_or_null(value)


def size_from_text(text: Column) -> Column:
    """A trade size: one to nine digits above zero, with white space around them ignored; else NULL."""
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    size = F.when(trimmed.rlike(r"^[0-9]{1,9}\z"), trimmed.try_cast("bigint"))
    return F.when(size > F.lit(0), size)


def is_blank(text: Column) -> Column:
    """NULL, empty, or only white space."""
    return text.isNull() | (F.btrim(text, F.lit(WHITESPACE)) == F.lit(""))


def event_time_from_text(time_text: Column, date_text: Column) -> Column:
    """UTC event time from ``HH:mm:ss.SSS`` and ``dd-MM-yyyy`` text.

    ':' and '.' in the time both act as '-', so ``09-01-00-000`` is accepted too.
    The time must have exactly three fraction digits and an hour of 00-23, and
    the date must be a real calendar day; otherwise the result is NULL. The
    session time zone plays no part.
    """
    t = F.translate(time_text, ":.", "--")
    ok = t.rlike(TIME_PATTERN) & date_text.rlike(DATE_PATTERN)
    # The trailing 'Z' pins the text to UTC, so the session time zone has no effect;
    # the parser rejects days that do not exist, such as 31-02.
    text = F.concat(date_text, F.lit("-"), t, F.lit("Z"))
    return F.when(ok, F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def exchange_from_symbol(symbol: Column) -> Column:
    """Exchange code: the text between the first '.' and the next '.' or the end.

    NULL when the symbol has no '.', ``UNKNOWN`` when that text is empty.
    Case and spaces are kept: ``ABC.FR `` gives ``FR ``.
    """
    part = F.split_part(symbol, F.lit("."), F.lit(2))
    return F.when(F.instr(symbol, ".") > 0, F.when(part == F.lit(""), F.lit("UNKNOWN")).otherwise(part))


def after_epoch(event_time: Column) -> Column:
    """Filter condition: strictly after 1970-01-01 00:00:00 UTC (NULL fails).

    A plain comparison with a literal, so Parquet scans can skip row groups
    with it, and the event time is referenced once.
    """
    return event_time > F.lit(EPOCH)


def is_valid_event_time(event_time: Column) -> Column:
    """True when the event time is known and strictly after the epoch, else False (never NULL)."""
    return F.coalesce(after_epoch(event_time), F.lit(False))


def is_priced(price: Column) -> Column:
    """A usable close price: not NULL and not NaN. Zero and negatives count."""
    return price.isNotNull() & ~F.isnan(price)
