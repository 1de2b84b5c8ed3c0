"""Profiles and estimates over the tick topic and the signals.

Every report is one or two aggregations with map-side partial aggregation,
so a hot symbol, partition or day is reduced inside each task before any
shuffle. Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, HLL sketches) with error bounds chosen
to meet the stated tolerance.

The tick reports take decoded ticks and count only the valid ones inside
their aggregates. A validity filter would be pushed below the decoding
projection and parse every event time twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.ticks import is_valid_event_time
from tickwise.functions.timecols import millis_between, utc_date


def exchange_counts(decoded: DataFrame) -> DataFrame:
    """Records, valid ticks and priced valid ticks per decoded exchange (NULL is a group)."""
    valid = is_valid_event_time(F.col("event_time"))
    return decoded.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & F.col("price").isNotNull()).alias("priced"),
    )


def _valid() -> Column:
    return is_valid_event_time(F.col("event_time"))


def ticks_per_symbol(ticks: DataFrame) -> DataFrame:
    """Valid ticks per symbol text, for symbols with at least one."""
    counts = ticks.groupBy("symbol").agg(F.count_if(_valid()).alias("ticks"))
    return counts.filter(F.col("ticks") > F.lit(0))


def top_symbols(ticks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with most valid ticks, ties by symbol; ranked 1..k.

    Spark keeps a per-task top ``k`` before merging, so no sort of all
    symbols happens; the final numbering runs over the ``k`` rows only.
    """
    order = [F.col("ticks").desc(), F.col("symbol").asc()]
    top = ticks_per_symbol(ticks).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "symbol", "ticks")


def heavy_hitters(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all valid ticks, with their counts.

    Counts per symbol are exact (a partial count per task, then one shuffle of
    one row per symbol and task). The total is a scalar subquery that sums the
    counts, whose shuffle Spark reuses, so the ticks are read once.
    """
    counts = ticks_per_symbol(ticks)
    total = counts.select(F.sum("ticks")).scalar()
    return counts.filter(F.col("ticks") >= total * F.lit(share)).select(
        "symbol", F.col("ticks").alias("ticks_est")
    )


def distinct_symbols_per_day(ticks: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per UTC day of event time: exact tick count and an HLL estimate of distinct symbols.

    The DataSketches HLL sketch with ``2**16`` buckets has a relative standard
    error near 0.4%; its buffer is one compact binary per group, merged
    across tasks, so a day with a third of all ticks costs the same.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(_valid(), F.col("symbol")), lg_config_k))
    per_day = (
        ticks.withColumn("day", F.when(_valid(), utc_date(F.col("event_time"))))
        .groupBy("day")
        .agg(F.count_if(_valid()).alias("ticks"), estimate.cast("bigint").alias("symbols_est"))
    )
    # Keep days with valid ticks. Filtering on the aggregate's own output keeps
    # Catalyst from pushing the test below the decoding (a filter on the
    # grouping key would be pushed down to the scan and decode every row twice).
    return per_day.filter(F.col("ticks") > F.lit(0))


def delay_quantiles(ticks: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Per UTC day of event time: arrival delay (ingest minus event time) quantiles in ms.

    ``percentile_approx`` keeps the rank error within ``1 / accuracy`` of the
    day's count; 5,000 stays well inside a tolerance of 0.001.
    """
    delay = F.when(_valid(), millis_between(F.col("ingest_time"), F.col("event_time")))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99, 0.999], accuracy)
    per_day = (
        ticks.withColumn("day", F.when(_valid(), utc_date(F.col("event_time"))))
        .groupBy("day")
        .agg(F.count_if(_valid()).alias("ticks"), q.alias("q"))
        .filter(F.col("ticks") > F.lit(0))
    )
    return per_day.select(
        "day",
        "ticks",
        *(F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms", "p999_ms"])),
    )


def partition_profile(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, keyed records, distinct symbols, broker time span, max offset.

    Exported copies count once; they are removed as narrow rows, without the message text.
    """
    symbol = F.split_part(F.col("value"), F.lit(","), F.lit(1))
    records = messages.select("partition", "offset", "broker_time", F.col("msg_key").isNotNull().alias("keyed"), symbol.alias("symbol")).distinct()
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("keyed").alias("keyed"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
        F.max("offset").alias("max_offset"),
    )


def repeated_values(records: DataFrame) -> DataFrame:
    """Values held by two or more distinct records (producer retries)."""
    return (
        records.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("partition").alias("partitions"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .filter(F.col("records") >= 2)
    )
