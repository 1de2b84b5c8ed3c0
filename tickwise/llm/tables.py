"""Shared steps of the operators: stored intermediate tables, sorted groups inside tasks, and bounded tiles of groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.bits import has_bit, part, position
from tickwise.session import new_run_dir, use_small_batches
from tickwise.sources.results import write_and_read
from tickwise.workers import ship_by_value

ship_by_value(__name__)

MAP_BITS = 1 << 25


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared run folder once, and read it from there.

    Later steps then survive the loss of executors without repeating the work,
    and several of them can use the table.
    """
    return write_and_read(df, new_run_dir(df.sparkSession, job))


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tiles(df: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Add a column ``tile`` so that rows of one (group, tile) fit a task and every two members of a group meet in a tile.

    Groups of up to ``limit`` rows keep tile 0. A larger group is dealt into
    chunks by the hash of ``member``; a tile holds two chunks, so no task ever
    holds much more than ``2 * limit`` rows however large the group is.
    """
    large = (
        df.groupBy(group).count().where(F.col("count") > limit)
        .select(F.col(group).alias("_group"), F.ceil(F.col("count") / limit).cast("int").alias("_chunks"))
    )
    chunk = F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_chunks") - 1),
        lambda other: F.least(chunk, other) * F.col("_chunks") + F.greatest(chunk, other),
    )
    return (
        df.join(large, F.col(group) == F.col("_group"), "left")
        .withColumn("tile", F.explode(F.when(F.col("_chunks").isNull(), F.array(F.lit(0))).otherwise(pairs)))
        .drop("_group", "_chunks")
    )


def grouped(df: DataFrame, keys: list[str | Column], then: list[str | Column] = ()) -> DataFrame:
    """Bring rows of a key together in one task, sorted by key."""
    return df.repartition(partitions(df), *keys).sortWithinPartitions(*keys, *then)


def looked_up(df: DataFrame, key: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose key may be in ``wanted``, a table of that key alone, and the rows whose key is not.

    Every wanted key sets one bit of a map of fixed size, which goes to all tasks. So wide rows
    are sorted out where they are read, and only the first part needs an exact join.
    """
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(MAP_BITS))
    bits = wanted.select(place(F.col(f"`{wanted.columns[0]}`")).alias("_place")).withColumn("_part", part(F.col("_place")))
    bits = bits.repartition(partitions(df), "_part").groupBy("_part").agg(F.bitmap_construct_agg(position(F.col("_place"))).alias("_bits"))
    rows = df.withColumn("_place", place(key))
    found = (part(F.col("_place")) == F.col("_part")) & has_bit(F.col("_bits"), F.col("_place"))
    return tuple(rows.join(F.broadcast(bits), found, how).drop("_place") for how in ("left_semi", "left_anti"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Re-cut sorted batches so that no group of equal ``keys`` is divided between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            if held:
                change[0] |= values[0] != held[-1].column(key)[-1].as_py()
        cuts = np.flatnonzero(change)
        if len(cuts) and (cuts[-1] or held):
            last = int(cuts[-1])
            done = [*held, batch.slice(0, last)] if last else held
            held = [batch.slice(last)]
            yield pa.Table.from_batches(done)
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def bounds(*keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the end of the last."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    change = np.ones(len(keys[0]), bool)
    change[1:] = False
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(change), len(keys[0]))


def arrow_map(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Map each Arrow batch to tables of columns; columns are NumPy or Arrow arrays in the order of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield as_batch(columns)

    use_small_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def extended(df: DataFrame, inputs: dict[str, str | Column], function: Callable[[pa.RecordBatch], Iterator[tuple[slice, dict]]], added: str) -> DataFrame:
    """``df`` with the columns ``added`` (a schema), computed from ``inputs`` an Arrow batch at a time.

    ``function`` gives the new columns for one slice of rows after the other. Columns of
    ``df`` can have any names; those that ``added`` has too are replaced. An input given by
    the name of a column that stays is read from its row, so that texts are sent once.
    """
    new = T.StructType.fromDDL(added)
    columns = [c for c in df.columns if c not in new.names]
    names = list(inputs)
    own = {name: columns.index(c) for name, c in inputs.items() if isinstance(c, str) and c in columns}
    sent = [(F.col(c) if isinstance(c, str) else c).alias(f"input_{name}") for name, c in inputs.items() if name not in own]
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), *sent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            given = {name: row.field(own[name]) if name in own else batch.column(f"input_{name}") for name in names}
            for part, values in function(pa.RecordBatch.from_pydict(given)):
                yield as_batch({"row": row[part], **values})

    use_small_batches(df.sparkSession)
    found = rows.mapInArrow(run, T.StructType([rows.schema["row"], *new.fields]))
    return found.select(*(F.col(f"row.`{c}`") for c in columns), *(F.col(c) for c in new.names))


def as_batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v) for k, v in columns.items()})
