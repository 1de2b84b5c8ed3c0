"""Columns computed by Arrow batch: where their inputs come from."""

from __future__ import annotations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tickwise.llm import words
from tickwise.llm.tables import arrow_map, extended


def _joined(batch):
    yield slice(0, batch.num_rows), {"out": [f"{a}{b}" for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())]}


def test_inputs_that_stay_are_sent_once(spark):
    docs = spark.createDataFrame([(1, "x", "old"), (2, None, "older")], "doc_id long, text string, out string")
    found = extended(docs, {"a": "text", "b": "out"}, _joined, "out string")
    assert found.columns == ["doc_id", "text", "out"]
    assert sorted(map(tuple, found.collect())) == [(1, "x", "xold"), (2, None, "Noneolder")]
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "input_b" in plan and "input_a" not in plan
    assert [r.out for r in extended(docs, {"a": F.upper("text"), "b": "doc_id"}, _joined, "out string").orderBy("doc_id").collect()] == ["X1", "None2"]


def test_tasks_of_a_process_share_the_powers_of_the_hash_base():
    """Every task gets new copies of the library's functions; these must not each keep tables of their own."""
    data = np.frombuffer(b"some text " * 100, np.uint8)
    hashes = lambda f: f.__globals__["_powers"](len(data))[0]
    first, second = (cloudpickle.loads(cloudpickle.dumps(words.prefix_hashes)) for _ in range(2))
    assert first is not second and (first(data) == second(data)).all()
    assert hashes(first) is hashes(second)
    long = np.resize(data, words.SLICE_BYTES + 5000)
    assert (words.prefix_hashes(long)[: len(data) + 1] == first(data)).all()


def test_batches_of_text_are_bounded_in_bytes(spark):
    """Long texts reach Python a few megabytes at a time, a longer one alone; a limit that the session has already stays."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    sizes = lambda batch: iter([{"rows": [batch.num_rows], "bytes": [batch.nbytes]}])
    docs = spark.range(0, 3000, 1, 1).select(F.when(F.col("id") == 7, F.repeat(F.lit("x"), 12 << 20)).otherwise(F.repeat(F.lit("y"), 10_000)).alias("text"))
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        found = arrow_map(docs, sizes, "rows long, bytes long").collect()
        assert sum(r.rows for r in found) == 3000
        assert sorted(r.bytes for r in found)[-2] < 10 << 20 and max(r.bytes for r in found) < 22 << 20
        spark.conf.set(key, "1m")
        assert len(arrow_map(docs, sizes, "rows long, bytes long").collect()) > 25
        assert spark.conf.get(key) == "1m"
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)
