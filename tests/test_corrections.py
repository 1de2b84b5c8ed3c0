"""Corrections that start from saved averages against a full recomputation."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickwise.functions.timecols import utc_date
from tickwise.operators import corrections as C
from tickwise.operators import ema as E
from tickwise.operators import signals as S

START = dt.datetime(2026, 3, 2, 8, 1, tzinfo=dt.timezone.utc)
BARS = "symbol string, window_start timestamp, price double, event_time timestamp, ingest_time timestamp, seq bigint"
COLUMNS = ["symbol", "window_start", "signal", "price"]


def bar(symbol: str | None, i: int, price: float, second: int = 0) -> tuple:
    start = START + dt.timedelta(minutes=5 * i)
    traded = start + dt.timedelta(seconds=second)
    return symbol, start, price, traded, traded, i


def signals(bars):
    return S.only_crossings(S.classify(E.with_crossover_emas(bars, 3, 8))).select(*COLUMNS)


@pytest.mark.parametrize("every", [1, 7, 1000])
def test_corrections_equal_a_full_recomputation(spark, tmp_path, every):
    names = ["A", "B", None]
    stored = [bar(s, i, 50 + 9 * math.sin(i / (4 + k))) for k, s in enumerate(names) for i in range(600) if i % 50 != 9]
    # Late closes: a window that had none, a later tick, and an earlier one, which changes nothing.
    late = [bar("A", 459, 90.0), bar("A", 470, 20.0, 30), bar(None, 300, 80.0, 30), bar("B", 200, 1.0, -30)]
    old, new = spark.createDataFrame(stored, BARS), spark.createDataFrame(late, BARS)
    bars = S.classify(E.with_crossover_emas(old, 3, 8)).withColumn("day", utc_date(F.col("window_start")))
    changed = C.changed_bars(bars, new)
    assert {(r.symbol, r.seq) for r in changed.collect()} == {("A", 459), ("A", 470), (None, 300)}

    restarts = C.restart_points(changed, C.saved_averages(bars, every)).checkpoint()
    assert {r.symbol for r in restarts.collect()} == {"A", None}
    found = C.corrections(bars, signals(old), changed, restarts, 3, 8)

    replaced = {(r[0], r[1]) for r in late if r[0] != "B"}
    complete = [r for r in stored if (r[0], r[1]) not in replaced] + [r for r in late if r[0] != "B"]
    expected = S.signal_changes(signals(old), signals(spark.createDataFrame(complete, BARS)))
    rows = {tuple(r) for r in expected.collect()}
    assert rows and {tuple(r) for r in found.collect()} == rows
    if every == 7:
        assert C.days_to_read(bars, restarts).agg(F.min("window_start")).first()[0] > old.agg(F.min("window_start")).first()[0]


def test_nothing_late_changes_nothing(spark):
    old = spark.createDataFrame([bar("A", i, 10.0 + i) for i in range(5)], BARS)
    bars = S.classify(E.with_crossover_emas(old, 3, 8)).withColumn("day", utc_date(F.col("window_start")))
    changed = C.changed_bars(bars, old)
    restarts = C.restart_points(changed, C.saved_averages(bars, 2))
    assert C.corrections(bars, signals(old), changed, restarts, 3, 8).count() == 0
