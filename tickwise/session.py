"""Session settings the jobs rely on, and where jobs keep the files they write.

Jobs that write tables, sinks or stream checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. The library reads that
setting and never invents a machine-local folder: on a cluster a local path
would not survive the loss of an executor or the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RUNS_FOLDER = "tickwise-runs"

# The RocksDB state store keeps streaming state off the JVM heap and is needed
# for transformWithStateInPandas.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BATCH_BYTES = "8m"


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; fail when it is unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: tickwise writes its tables, "
            "sinks and stream checkpoints there"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job: ``<checkpoint dir>/tickwise-runs/<job>-<id>``."""
    return f"{checkpoint_base(spark)}/{RUNS_FOLDER}/{job}-{uuid.uuid4().hex[:12]}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose one.

    Changelog checkpointing is switched on too, unless set: each micro-batch
    then uploads only the changed keys instead of a state snapshot.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, None) in (None, ""):
        spark.conf.set(changelog, "true")


def use_small_batches(spark: SparkSession) -> None:
    """Send rows to Python about ``BATCH_BYTES`` at a time unless the session already chose a limit.

    Spark counts 10,000 rows to a batch by default, which are tens of megabytes of text.
    Each task holds a batch several times, in the executor and in its Python worker.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not spark.conf.get(key, None):
        spark.conf.set(key, BATCH_BYTES)
