"""Result tables: folders of Parquet files under the run folder of a job.

``write_and_read`` writes a result once and returns a DataFrame over what was
written, so a job's answer is the table's content and not a second
evaluation of its plan. ``merge_by_key`` keeps a keyed table current: rows of
the update replace stored rows with the same key and new keys are added. A
merge writes a new version folder ``v=<n>`` and never rewrites files in
place, so a failed merge leaves the previous version readable; a deployment
with a table format that supports MERGE INTO would use that instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COLUMN = "v"


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return a reader of it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # A partitioned write of no rows leaves no file to read a schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_sink(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What was written to ``path`` so far; no rows when nothing was."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType([*schema.fields, T.StructField(VERSION_COLUMN, T.IntegerType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Number of the newest version at ``path``; 0 when the table does not exist yet."""
    all_versions = _read_versions(spark, path, schema)
    if all_versions is None:
        return 0
    found = all_versions.select(F.max(VERSION_COLUMN)).first()[0]
    return int(found or 0)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of a versioned table; an empty table if there is none."""
    version = latest_version(spark, path, schema)
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{VERSION_COLUMN}={version}")


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int) -> DataFrame:
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{VERSION_COLUMN}={version}")


def merge_by_key(update: DataFrame, path: str, keys: Sequence[str], version: int | None = None) -> int:
    """Upsert ``update`` into the versioned table at ``path`` by ``keys``; return the new version.

    Stored rows whose key is in ``update`` are replaced and the others kept.
    ``update`` must hold each key at most once. ``version`` is the current
    version when the caller knows it (0 for a new table); otherwise it is
    looked up.
    """
    spark = update.sparkSession
    schema = update.schema
    if version is None:
        version = latest_version(spark, path, schema)
    current = read_version(spark, path, schema, version)
    kept = current.join(update.select(*keys), list(keys), "left_anti")
    target = f"{path}/{VERSION_COLUMN}={version + 1}"
    # A failed merge leaves a folder without rows, which is no version; the next try takes its place.
    kept.unionByName(update).write.mode("overwrite").parquet(target)
    return version + 1
