"""Which stored ticks a watermark would drop, replaying them in arrival order.

A tick's watermark is the latest event time among all ticks that arrived
before it, minus a delay; the tick is late when its window ended at or
before that watermark. The running maximum over arrival order is a prefix
scan over the whole table, which a window without ``partitionBy`` would run
in a single task. We run it as a distributed scan instead:

1. range-partition the ticks by arrival order (``ingest_time``, ``seq``),
   which balances the partitions whatever the skew of symbols or times, and
   checkpoint them so that partition numbers are stable;
2. one ``mapInPandas`` pass keeps a running maximum inside each partition;
3. the maximum of each partition (one row per partition) gives, through a
   cumulative maximum over that small table, the maximum of everything in
   earlier partitions, which a broadcast join adds to each row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import settings
from tickwise.session import checkpoint_base
from tickwise.workers import ship_by_value

ship_by_value(__name__)

_MIN = np.iinfo(np.int64).min


def _local_prior_max(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exclusive running maximum of ``_v`` along each partition; ``_local`` is NULL at the start."""
    best = _MIN
    for pdf in batches:
        v = pdf["_v"].to_numpy(dtype=np.int64)
        running = np.maximum.accumulate(np.concatenate(([best], v)))
        prior = running[:-1]
        best = int(running[-1])
        pdf["_local"] = pd.array(np.where(prior == _MIN, None, prior), dtype="Int64")
        yield pdf


def with_prior_max(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    out: str = "prior_max",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the maximum of timestamp column ``value`` over all rows strictly
    earlier in ``order`` (which must be unique per row); NULL for the first row."""
    spark = df.sparkSession
    checkpoint_base(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_v", F.unix_micros(F.col(value)))
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    schema = T.StructType([*ranged.schema.fields, T.StructField("_local", T.LongType())])
    scanned = ranged.mapInPandas(_local_prior_max, schema)
    per_part = ranged.groupBy("_pid").agg(F.max("_v").alias("_pmax"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the size is bounded by the partition count.
    before = per_part.select("_pid", F.max("_pmax").over(earlier).alias("_before"))
    joined = scanned.join(F.broadcast(before), "_pid", "left")
    prior = F.greatest(F.col("_local"), F.col("_before"))
    return joined.withColumn(out, F.timestamp_micros(prior)).drop("_v", "_pid", "_local", "_before")


def with_lateness(valid_ticks: DataFrame, delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Add ``late``: whether a watermark of ``delay_seconds`` drops the tick, replayed by (ingest_time, seq)."""
    scanned = with_prior_max(valid_ticks, "event_time", ["ingest_time", "seq"])
    late = F.col("window_end") <= F.col("prior_max") - F.make_interval(secs=F.lit(delay_seconds))
    return scanned.select(*valid_ticks.columns, F.coalesce(late, F.lit(False)).alias("late"))


def late_ticks(valid_ticks: DataFrame, delay_seconds: int = settings.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Ticks a watermark of ``delay_seconds`` would drop, replayed by (ingest_time, seq).

    ``valid_ticks`` holds one row per seq with ``window_end``.
    """
    scanned = with_prior_max(valid_ticks, "event_time", ["ingest_time", "seq"])
    watermark = F.col("prior_max") - F.make_interval(secs=F.lit(delay_seconds))
    return (
        scanned.withColumn("watermark", watermark)
        .filter(F.col("window_end") <= F.col("watermark"))
        .select("seq", "symbol", "event_time", "ingest_time", "window_end", "watermark")
    )


def late_counts(valid_ticks: DataFrame, delays_seconds: Sequence[int]) -> DataFrame:
    """For each delay: valid ticks, late ticks and their share, from one scan."""
    scanned = with_prior_max(valid_ticks, "event_time", ["ingest_time", "seq"])
    slack = F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("window_end"))
    counts = scanned.agg(
        F.count(F.lit(1)).alias("valid_ticks"),
        *(F.count_if(slack >= F.lit(d * 1_000_000)).alias(f"late_{d}") for d in delays_seconds),
    )
    rows = F.array(*(F.struct(F.lit(d).alias("d"), F.col(f"late_{d}").alias("n")) for d in delays_seconds))
    return counts.select("valid_ticks", F.explode(rows).alias("r")).select(
        F.col("r.d").cast("int").alias("delay_s"),
        "valid_ticks",
        F.col("r.n").cast("bigint").alias("late_ticks"),
        (F.col("r.n") / F.col("valid_ticks")).alias("late_share"),
    )
