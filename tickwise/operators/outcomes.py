"""What prices did after a signal, and exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import MICROS_PER_MINUTE
from tickwise.operators.signals import tradable

HORIZONS = (5, 30, 60, 240)

# Ranks that the estimate before an exact median may be off by: one in this many rows of a group.
ESTIMATE_ACCURACY = 20_000


def later_returns(classified: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Each bar's return in percent to the symbol's last bar within each horizon (minutes), with the bar's signal.

    A bar without a later bar inside the horizon, or with a close on either side
    that is not finite and above zero, gives no row. All horizons are frames over
    one sort of the bars.
    """
    by_time = Window.partitionBy("symbol").orderBy("_t")
    later = F.array(
        *(
            F.struct(
                F.lit(h).cast("int").alias("horizon_min"),
                F.last("price").over(by_time.rangeBetween(1, h * MICROS_PER_MINUTE)).alias("later_price"),
            )
            for h in horizons
        )
    )
    bars = classified.select("symbol", "signal", "price", F.unix_micros("window_start").alias("_t"))
    rows = bars.select("signal", "price", later.alias("_later")).select("signal", "price", F.inline("_later"))
    usable = rows.filter(tradable(F.col("price")) & tradable(F.col("later_price")))
    return usable.select(
        "signal",
        "horizon_min",
        (F.col("later_price") > F.col("price")).alias("rising"),
        ((F.col("later_price") / F.col("price") - F.lit(1.0)) * F.lit(100.0)).alias("return_pct"),
    )


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, accuracy: int = ESTIMATE_ACCURACY) -> DataFrame:
    """The exact median of ``value`` per group as ``median``; of an even number, the mean of the middle two.

    Groups may be of any size, but few: their estimates are broadcast. An estimate,
    whose error in ranks is bounded, names two values around the median. Rows below
    them are only counted, rows above them left out, and only the few between are
    ordered. ``rows`` is read twice, so it should be a stored table. ``value``
    must be neither NULL nor NaN; keys are not NULL.
    """
    keys = list(keys)
    margin = 2.0 / accuracy
    around = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    estimates = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), around.alias("_q"))
    near = rows.join(F.broadcast(estimates), keys).filter(F.col(value) <= F.col("_q")[1])
    lowest = F.lit(float("-inf"))
    counted = near.groupBy(*keys, "_n", F.when(F.col(value) < F.col("_q")[0], lowest).otherwise(F.col(value)).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    up_to = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("_up_to", up_to)

    def at_rank(rank):
        return F.min(F.when(F.col("_up_to") >= rank, F.col("_v")))

    half = F.col("_n") / F.lit(2)
    middle = ranked.groupBy(*keys).agg(at_rank(F.ceil(half)).alias("_low"), at_rank(F.floor(half) + F.lit(1)).alias("_high"))
    return middle.select(*keys, ((F.col("_low") + F.col("_high")) / F.lit(2.0)).alias("median"))


def outcome_report(returns: DataFrame) -> DataFrame:
    """Per signal class and horizon: bars, how many rose, and the median return. ``returns`` is a stored table."""
    keys = ["signal", "horizon_min"]
    counts = returns.groupBy(*keys).agg(F.count(F.lit(1)).alias("bars"), F.count_if("rising").alias("rising"))
    medians = exact_medians(returns, keys, "return_pct").withColumnRenamed("median", "median_return_pct")
    return counts.join(medians, keys)
