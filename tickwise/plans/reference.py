"""Jobs over watchlists and instrument reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import bars as B
from tickwise.operators import reference_data as R
from tickwise.sources import tables


def watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct watched symbols per list, flagged when unknown to the instrument table."""
    return R.resolve_watchlists(tables.watch_entries(spark, data_dir), tables.instruments(spark, data_dir))


def instrument_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks per listed symbol, and symbols traded without being listed."""
    history = tables.tick_history(spark, data_dir).select("seq", "symbol", "event_time")
    valid = B.distinct_ticks(B.valid_ticks(history))
    return R.coverage(tables.instruments(spark, data_dir), valid)
