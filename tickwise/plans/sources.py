"""Jobs that weigh the sources of prices against each other: outages, misprints, differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions import ticks as T
from tickwise.functions.timecols import utc_date
from tickwise.operators import bars as B
from tickwise.operators import ema as E
from tickwise.operators import messages as M
from tickwise.operators import screening
from tickwise.operators import signals as S
from tickwise.plans import feed, topic
from tickwise.session import new_run_dir
from tickwise.sources import results, tables

BAR = ["symbol", "window_start", "window_end", "price"]


def _crossings(bars: DataFrame) -> DataFrame:
    return S.only_crossings(S.classify(E.with_crossover_emas(bars)))


# --- outages -------------------------------------------------------------------


def complete_bars(first: DataFrame, second: DataFrame, first_name: str, second_name: str) -> DataFrame:
    """All bars of ``first``, and those of ``second`` for windows that ``first`` lacks, with their ``source``.

    Both sides come out of their close partitioned by symbol and window, so
    the join moves no bar again.
    """

    def side(bars: DataFrame, name: str, out: str) -> DataFrame:
        return bars.select("symbol", "window_start", F.struct("window_end", "price", F.lit(name).alias("source")).alias(out))

    both = side(first, first_name, "_a").join(side(second, second_name, "_b"), ["symbol", "window_start"], "full_outer")
    return both.select("symbol", "window_start", F.coalesce("_a", "_b").alias("_bar")).select("symbol", "window_start", "_bar.*")


def signals_backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals over the topic's bars, with windows missing there filled from the vendor quote files.

    The complete bars are written to a bar table with their source.
    """
    published = topic.topic_bars(tables.tick_messages(spark, data_dir))
    filed = feed.feed_bars(feed.decoded_feed(feed.feed_messages(tables.feed_lines(spark, data_dir))))
    run = new_run_dir(spark, "signals_backfilled")
    bars = results.write_and_read(complete_bars(published, filed, "topic", "files"), f"{run}/bars")
    return _crossings(bars).select(*BAR, "ema_fast", "ema_slow", "signal", "source")


# --- misprints -----------------------------------------------------------------


def signals_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of the topic without misprinted prices, which are written to a quarantine table.

    Messages are decoded once into a table of priced ticks. The levels, one row
    per symbol and day, are stored too, so Spark knows their size when it
    chooses how to join them.
    """
    run = new_run_dir(spark, "signals_screened")
    messages = tables.tick_messages(spark, data_dir)
    decoded = M.decode(messages).select(*M.RECORD_KEY, "symbol", "price", "event_time", "ingest_time").distinct()
    priced = M.keep_valid(decoded).filter(T.is_priced(F.col("price")))
    ticks = results.write_and_read(priced, f"{run}/ticks")
    levels = results.write_and_read(screening.day_levels(ticks), f"{run}/levels")
    judged = screening.with_misprints(ticks, levels)
    judged.filter("misprint").drop("misprint").write.parquet(f"{run}/quarantine")
    kept = judged.filter(~F.col("misprint"))
    bars = B.close_bars(kept, topic.TOPIC_ORDER, ["price"], prefiltered=True)
    return _crossings(bars.select(*BAR, "event_time")).select(*BAR, "event_time", "ema_fast", "ema_slow", "signal")


# --- differences ---------------------------------------------------------------

SOURCES = ("topic", "history", "file")


def _daily(ticks: DataFrame, source: str, order: list[str]) -> DataFrame:
    """Valid ticks and last price per symbol and day of one source; each task sums up its own rows first."""
    valid = T.is_valid_event_time(F.col("event_time"))
    last = F.max(F.when(valid & T.is_priced(F.col("price")), F.struct(*order, "price")))
    by_day = ticks.groupBy("symbol", utc_date(F.col("event_time")).alias("day"))
    found = by_day.agg(F.count_if(valid).alias("ticks"), last.alias("_last")).filter(F.col("ticks") > F.lit(0))
    return found.select("symbol", "day", F.lit(source).alias("source"), "ticks", F.col("_last.price").alias("close"))


def reconcile(daily: DataFrame) -> DataFrame:
    """One row per symbol and day: each source's ticks and close, and how far the closes lie apart in percent.

    ``daily`` holds one row per symbol, day and source. The spread needs two
    closes at least, and none that is not finite and above zero.
    """

    def of(source: str, column: str):
        return F.max(F.when(F.col("source") == F.lit(source), F.col(column)))

    unusable = F.col("close").isNotNull() & ~S.tradable(F.col("close"))
    lowest, highest = F.min("close"), F.max("close")
    comparable = (F.count("close") >= F.lit(2)) & (F.count_if(unusable) == F.lit(0))
    return daily.groupBy("symbol", "day").agg(
        *(F.coalesce(of(s, "ticks"), F.lit(0)).cast("bigint").alias(f"{s}_ticks") for s in SOURCES),
        *(of(s, "close").alias(f"{s}_close") for s in SOURCES),
        F.when(comparable, (highest - lowest) / lowest * F.lit(100.0)).alias("spread_pct"),
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, stored history and vendor files side by side: ticks and last price per symbol and day."""
    topic_ticks = M.decode(tables.tick_messages(spark, data_dir)).drop("exchange", "security_type").distinct()
    stored = tables.tick_history(spark, data_dir).select("seq", "symbol", "price", "event_time", "ingest_time")
    filed = feed.decoded_feed(feed.feed_messages(tables.feed_lines(spark, data_dir)))
    daily = _daily(topic_ticks, "topic", topic.TOPIC_ORDER)
    daily = daily.unionByName(_daily(B.distinct_ticks(stored), "history", ["event_time", "ingest_time", "seq"]))
    return reconcile(daily.unionByName(_daily(filed, "file", feed.FEED_ORDER)))
