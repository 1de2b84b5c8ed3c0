"""Tick messages from the topic: de-duplication, decoding, validation, quarantine.

The topic is exported at least once, so a record can appear several times
with the same ``(partition, offset)``; such rows are copies of one record. A
producer retry is a different record (same value, new offset) and stays.

Decoding is a projection of column expressions (``functions.ticks``): the
value is split once and every field is read from that array, so decoding is
one pass inside whole-stage code generation with no Python involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import ticks as T

RECORD_KEY = ["partition", "offset"]
TICK_COLUMNS = ["partition", "offset", "symbol", "exchange", "security_type", "price", "event_time", "ingest_time"]

# Quarantine reasons, in the order they are tested; the first that applies wins.
REASONS = ["too_few_fields", "blank_time", "blank_date", "bad_event_time", "bad_price"]
MESSAGE_FIELDS = 5


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``: exported copies collapse to one.

    Copies of a record are identical rows, so whole-row ``distinct`` removes
    them; unlike keeping the first value per key it runs as a hash aggregate
    (string buffers would force a sort-based one), with a partial distinct in
    every task before the shuffle.
    """
    return messages.distinct()


def count_copies(messages: DataFrame) -> DataFrame:
    """One row per record with ``copies``, the number of exported rows of it."""
    columns = ["partition", "offset", "broker_time", "msg_key", "value"]
    return messages.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def with_fields(messages: DataFrame) -> DataFrame:
    """Add ``_f``, the value split at every comma with empty fields kept."""
    return messages.withColumn("_f", T.split_fields(F.col("value")))


def _f(i: int) -> Column:
    """Field ``i`` of the message, counted from 1."""
    return T.field(F.col("_f"), i - 1)


def decode(messages: DataFrame, keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Typed ticks from message text. Bad fields become NULL; decoding never fails.

    Output: the ``keep`` columns (default ``partition``, ``offset``), then
    ``symbol``, ``exchange``, ``security_type``, ``price``, ``event_time`` and
    ``ingest_time`` (the broker's append time). With ``strict=True`` a record
    with fewer than five fields or an unreadable, non-empty price fails the
    job instead, naming the value.
    """
    keep = list(RECORD_KEY if keep is None else keep)
    fields = with_fields(messages)
    price = T.price_from_text(_f(3))
    if strict:
        short = F.coalesce(F.size(F.col("_f")), F.lit(0)) < F.lit(MESSAGE_FIELDS)
        unreadable = (_f(3) != F.lit("")) & price.isNull()
        bad = F.concat(F.lit("undecodable tick message: "), F.coalesce(F.col("value"), F.lit("NULL")))
        price = F.when(short | unreadable, F.raise_error(bad).cast("double")).otherwise(price)
    return fields.select(
        *keep,
        _f(1).alias("symbol"),
        T.exchange_from_symbol(_f(1)).alias("exchange"),
        _f(2).alias("security_type"),
        price.alias("price"),
        T.event_time_from_text(_f(4), _f(5)).alias("event_time"),
        F.col("broker_time").alias("ingest_time"),
    )


def decoded_once(decoded: DataFrame) -> DataFrame:
    """The same rows, passed through a one-row generator so later filters stay above the decoding.

    Catalyst pushes a filter on decoded columns below the decoding projection
    (and below a de-duplication of the records), where it decodes every
    record once more. A filter cannot move below a generator, so each record
    is decoded once; on 5.9M records this took a third off a filtering job.
    """
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def keep_valid(decoded: DataFrame) -> DataFrame:
    """Ticks whose event time is known and after the epoch; nothing else is checked."""
    return decoded_once(decoded).filter(T.after_epoch(F.col("event_time")))


def reason(fields: Column, event_time: Column, price: Column) -> Column:
    """The first quarantine reason of a record, NULL when it is usable."""
    n = F.coalesce(F.size(fields), F.lit(0))
    return (
        F.when(n < F.lit(MESSAGE_FIELDS), F.lit("too_few_fields"))
        .when(T.is_blank(T.field(fields, 3)), F.lit("blank_time"))
        .when(T.is_blank(T.field(fields, 4)), F.lit("blank_date"))
        .when(~T.is_valid_event_time(event_time), F.lit("bad_event_time"))
        .when((T.field(fields, 2) != F.lit("")) & price.isNull(), F.lit("bad_price"))
    )


def decode_with_reason(records: DataFrame) -> DataFrame:
    """Decoded ticks plus ``value`` and ``reason`` (NULL for a usable record)."""
    fields = with_fields(records)
    decoded = fields.select(
        *RECORD_KEY,
        "value",
        "_f",
        _f(1).alias("symbol"),
        T.exchange_from_symbol(_f(1)).alias("exchange"),
        _f(2).alias("security_type"),
        T.price_from_text(_f(3)).alias("price"),
        T.event_time_from_text(_f(4), _f(5)).alias("event_time"),
        F.col("broker_time").alias("ingest_time"),
    )
    return decoded.withColumn("reason", reason(F.col("_f"), F.col("event_time"), F.col("price"))).drop("_f")


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be used, with the first reason that applies."""
    with_reason = decoded_once(decode_with_reason(records))
    return with_reason.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "value", "reason")


def quality_by_symbol(records: DataFrame, copies: bool = False) -> DataFrame:
    """Per symbol text: records, valid and priced ticks, and each quarantine reason.

    With ``copies`` the input may hold exported copies, which are removed as narrow rows.
    """
    valid = T.is_valid_event_time(F.col("event_time"))
    d = decode_with_reason(records).select(*RECORD_KEY, "symbol", valid.alias("valid"), F.col("price").isNotNull().alias("priced"), "reason")
    return (d.distinct() if copies else d).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("valid").alias("valid"),
        F.count_if(F.col("valid") & F.col("priced")).alias("priced"),
        *(F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REASONS),
    )
