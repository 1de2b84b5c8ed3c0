"""Telling misprinted prices from real ones by each symbol's price level of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import utc_date

# A price further than this factor from its symbol's level is a misprint.
LEVEL_FACTOR = 2.0


def day_levels(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC day, the median of its prices above zero (of an even number, the lower middle one).

    Ticks are counted per price first, so a symbol with most of the day's ticks
    brings one row for each of its prices to the step that orders them.
    """
    day = utc_date(F.col("event_time")).alias("day")
    counts = ticks.filter(F.col("price") > F.lit(0.0)).groupBy("symbol", day, "price").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("symbol", "day")
    up_to = F.sum("_n").over(group.orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    # The total comes from its own aggregation, so that no window has to hold a whole group.
    totals = counts.groupBy("symbol", "day").agg(F.sum("_n").alias("_total"))
    ranked = counts.withColumn("_up_to", up_to).join(totals, ["symbol", "day"])
    return ranked.filter(F.col("_up_to") * F.lit(2) >= F.col("_total")).groupBy("symbol", "day").agg(F.min("price").alias("level"))


def with_misprints(ticks: DataFrame, levels: DataFrame, factor: float = LEVEL_FACTOR) -> DataFrame:
    """Add ``level`` and ``misprint``: a price of zero or less, or more than ``factor`` times above or below the level.

    A day on which a symbol has no price above zero has no level, and all its prices are misprints.
    """
    price, level = F.col("price"), F.col("level")
    off = (price <= F.lit(0.0)) | (price < level / F.lit(factor)) | (price > level * F.lit(factor))
    dated = ticks.withColumn("day", utc_date(F.col("event_time")))
    return dated.join(levels, ["symbol", "day"], "left").withColumn("misprint", off).drop("day")
