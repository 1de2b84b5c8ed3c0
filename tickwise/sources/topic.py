"""The tick topic as a source and a sink.

On a cluster the topic is Kafka: ``read_topic``/``read_topic_stream`` use the
``kafka`` source with ``startingOffsets=earliest`` and map ``partition``,
``offset``, ``timestamp`` (as ``broker_time``), ``key`` and ``value`` to the
message schema. Where no Kafka connector is deployed, a folder of Parquet
files with the same columns stands in for the topic: ``publish`` appends
messages to it and the readers read it back, as a batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, location: str, kafka_options: dict | None = None) -> DataFrame:
    """All records of the topic from the earliest offset, as a batch."""
    if kafka_options:
        opts = {"startingOffsets": "earliest", **kafka_options}
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    return spark.read.schema(MESSAGE_SCHEMA).parquet(location)


def read_topic_stream(
    spark: SparkSession,
    location: str,
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as an unbounded stream from the earliest offset."""
    if kafka_options:
        opts = {"startingOffsets": "earliest", **kafka_options}
        return _from_kafka(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def publish(messages: DataFrame, location: str, kafka_options: dict | None = None) -> None:
    """Append messages (``msg_key`` and ``value``, plus any extra columns) to the topic.

    With Kafka, ``msg_key`` becomes the record key, so one symbol's messages
    stay in one partition and keep their order.
    """
    if kafka_options:
        out = messages.select(F.col("msg_key").alias("key"), F.col("value"))
        out.write.format("kafka").options(**kafka_options).save()
    else:
        messages.write.mode("append").parquet(location)
