"""Watchlists and instrument reference data matched against traded symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.signals import broadcast_if_small


def resolve_watchlists(entries: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct (list_name, symbol) pairs with entry counts, first entry time and
    whether the symbol is listed; every comparison is exact."""
    pairs = entries.groupBy("list_name", "symbol").agg(
        F.count(F.lit(1)).alias("entries"), F.min("added_at").alias("first_added")
    )
    listed = instruments.select("symbol").distinct().withColumn("_listed", F.lit(True))
    return pairs.join(broadcast_if_small(listed), "symbol", "left").select(
        "list_name", "symbol", "entries", "first_added", F.coalesce(F.col("_listed"), F.lit(False)).alias("known")
    )


def coverage(instruments: DataFrame, valid_ticks: DataFrame) -> DataFrame:
    """Listed and traded symbols side by side: ticks and first and last event per symbol.

    Ticks are aggregated per symbol first (partial counts before the shuffle),
    so the outer join matches two tables of one row per symbol each.
    """
    traded = valid_ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    listed = instruments.select("symbol").distinct().withColumn("listed", F.lit(True))
    joined = listed.join(traded, "symbol", "full_outer")
    return joined.select(
        "symbol",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("ticks"), F.lit(0)).cast("bigint").alias("ticks"),
        "first_event",
        "last_event",
    )
