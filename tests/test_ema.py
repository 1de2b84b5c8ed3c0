"""Moving averages from zero, the crossover rule, precision and the ordered scan."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise import settings
from tickwise.operators import ema as E
from tickwise.operators import signals as S

BASE = dt.datetime(2021, 11, 8, 9, 1, tzinfo=dt.timezone.utc)


def _bars(spark, series: dict[str, list[float]]):
    rows = []
    for symbol, closes in series.items():
        for n, p in enumerate(closes):
            rows.append((symbol, BASE + dt.timedelta(minutes=5 * n), float(p)))
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "symbol string, window_start timestamp, price double")


def _classified(spark, series, precision="double"):
    out = S.classify(E.with_crossover_emas(_bars(spark, series), precision=precision))
    got = {}
    for r in out.collect():
        n = int((r.window_start - BASE.replace(tzinfo=None)).total_seconds() // 300) + 1 if r.window_start.tzinfo is None else None
        got.setdefault(r.symbol, {})[n] = r
    return got


def test_values_from_zero(spark):
    got = _classified(spark, {"A": [10, 20, 30], "B": [0, 0, 10], "C": [-5], "D": [100] + [1] * 49 + [100]})
    assert round(got["A"][1].ema_fast, 6) == 0.512821 and round(got["A"][1].ema_slow, 6) == 0.198020
    assert round(got["A"][3].ema_fast, 6) == 2.973078 and round(got["A"][3].ema_slow, 6) == 1.172512
    assert [got["A"][n].signal for n in (1, 2, 3)] == ["Long", "None", "None"]
    assert [got["B"][n].signal for n in (1, 2, 3)] == ["None", "None", "Long"]
    assert got["C"][1].signal == "Short"
    d = got["D"]
    assert round(d[45].ema_fast, 6) == 1.407187 and round(d[46].ema_slow, 6) == 1.398507
    assert [n for n in sorted(d) if d[n].signal != "None"] == [1, 46, 51]
    assert [d[n].signal for n in (1, 46, 51)] == ["Long", "Short", "Long"]


def test_exact_recurrence_matches_python(spark):
    rng = np.random.default_rng(3)
    series = {f"S{i}": list(np.round(rng.uniform(1, 100, rng.integers(1, 400)), 2)) for i in range(30)}
    # Tiny Arrow batches force symbols to straddle batch boundaries.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = _classified(spark, series)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    a, b = 2 / (1 + 38), 2 / (1 + 100)
    for symbol, closes in series.items():
        f = s = 0.0
        for n, p in enumerate(closes, start=1):
            pf, ps = f, s
            f = p * a + f * (1 - a)
            s = p * b + s * (1 - b)
            row = got[symbol][n]
            assert (row.ema_fast, row.ema_slow, row.prev_fast, row.prev_slow) == (f, s, pf, ps)


def test_float32_drift_creates_crossings(spark):
    got64 = _classified(spark, {"A": [10] * 5000})["A"]
    got32 = _classified(spark, {"A": [10] * 5000}, precision="float")["A"]
    assert [n for n in sorted(got64) if got64[n].signal != "None"] == [1]
    assert 641 in [n for n in sorted(got32) if got32[n].signal != "None"]


@pytest.mark.parametrize(
    "prev_fast,prev_slow,fast,slow,expected",
    [
        (1, 2, 1, 2, "None"), (1, 2, 2, 2, "None"), (1, 2, 3, 2, "Long"),
        (2, 2, 1, 2, "Short"), (2, 2, 2, 2, "None"), (2, 2, 3, 2, "Long"),
        (3, 2, 1, 2, "Short"), (3, 2, 2, 2, "None"), (3, 2, 3, 2, "None"),
    ],
)
def test_crossover_rule(spark, prev_fast, prev_slow, fast, slow, expected):
    df = spark.createDataFrame([(float(prev_fast), float(prev_slow), float(fast), float(slow))], "pf double, ps double, f double, s double")
    got = df.select(S.crossover(F.col("f"), F.col("s"), F.col("pf"), F.col("ps")).alias("x")).first().x
    assert got == expected


def test_span_checks():
    with pytest.raises(ValueError):
        settings.check_spans(100, 38)
    with pytest.raises(ValueError):
        settings.check_spans(0, 5)
    settings.check_spans(5, 200)


def test_stored_state_continues(spark):
    closes = [10.0, 12.0, 11.0, 15.0, 9.0, 14.0]
    whole = _classified(spark, {"A": closes})["A"]
    first = _bars(spark, {"A": closes}).filter(F.col("window_start") < F.lit(BASE + dt.timedelta(minutes=15)))
    rest = _bars(spark, {"A": closes}).filter(F.col("window_start") >= F.lit(BASE + dt.timedelta(minutes=15)))
    head = E.with_crossover_emas(first).orderBy("window_start").collect()[-1]
    seeded = rest.withColumn("f0", F.lit(head.ema_fast)).withColumn("s0", F.lit(head.ema_slow))
    tail = E.with_crossover_emas(seeded, init_cols=["f0", "s0"]).orderBy("window_start").collect()
    assert [(r.ema_fast, r.ema_slow) for r in tail] == [(whole[n].ema_fast, whole[n].ema_slow) for n in (4, 5, 6)]
