"""Replaying stored history into the tick topic.

Typed ticks are written back as five-field messages whose decoding gives the
same symbol, security type, finite price and event time. Everything is a
projection in the JVM; the only shuffle is the ordering before publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.numtext import with_plain_decimal_text
from tickwise.functions.timecols import utc_date_text, utc_time_text
from tickwise.operators import bars as B
from tickwise.session import new_run_dir
from tickwise.sources import tables, topic


def encode(ticks: DataFrame) -> DataFrame:
    """Five-field messages of typed ticks (a projection; row order is kept).

    ``symbol,security_type,price,HH:mm:ss.SSS,dd-MM-yyyy`` in UTC. The price is
    the shortest plain decimal that reads back to the stored double; NULL
    fields, a NaN price and a NULL event time become empty text. Also returns
    ``symbol`` for keying.
    """
    with_price = with_plain_decimal_text(ticks, F.col("price"), "_price")
    value = F.concat_ws(
        ",",
        F.coalesce(F.col("symbol"), F.lit("")),
        F.coalesce(F.col("security_type"), F.lit("")),
        F.coalesce(F.col("_price"), F.lit("")),
        F.coalesce(utc_time_text(F.col("event_time")), F.lit("")),
        F.coalesce(utc_date_text(F.col("event_time")), F.lit("")),
    )
    return with_price.select("seq", value.alias("value"), "symbol")


def distinct_history(history: DataFrame) -> DataFrame:
    return B.distinct_ticks(history.select("seq", "symbol", "security_type", "price", "event_time"))


def encode_history(history: DataFrame) -> DataFrame:
    """One message per seq of the stored history."""
    return encode(distinct_history(history))


def encode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ticks rendered as tick messages, one per seq."""
    return encode_history(tables.tick_history(spark, data_dir)).select("seq", "value")


def publish_keyed(history: DataFrame, location: str) -> None:
    """Publish the history as messages keyed by symbol, each symbol's messages in seq order.

    Range partitioning on (symbol, seq) writes every file as one ordered run
    of keys, so a symbol's messages read back in seq order, and a symbol with
    a third of all messages is still spread over several writers. The ticks
    are sorted before encoding, so the sampling pass of the range partitioner
    reads typed columns and the text is built once, after the sort.
    """
    ordered = distinct_history(history).orderBy("symbol", "seq")
    messages = encode(ordered).select("seq", F.col("symbol").alias("msg_key"), "value")
    topic.publish(messages, location)


def publish_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode history, publish it keyed by symbol, and read the whole topic back."""
    location = new_run_dir(spark, "publish_roundtrip") + "/topic"
    publish_keyed(tables.tick_history(spark, data_dir), location)
    return spark.read.parquet(location).select("seq", "value", "msg_key")
