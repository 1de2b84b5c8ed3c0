"""Filling outages, screening misprints, comparing sources, and exact medians."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match, data_root, duck
from tickwise.operators import outcomes, screening
from tickwise.plans import history, history_sql, sources, sources_sql

W = ["symbol", "window_start"]
JOBS = [
    (sources.signals_backfilled, sources_sql.SIGNALS_BACKFILLED_SQL, W),
    (sources.signals_screened, sources_sql.SIGNALS_SCREENED_SQL, W),
    (sources.source_reconciliation, sources_sql.SOURCE_RECONCILIATION_SQL, ["symbol", "day"]),
    (history.signal_outcomes, history_sql.SIGNAL_OUTCOMES_SQL, ["signal", "horizon_min"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, scale, job, sql, key):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = job(spark, folder)
    expected = duck(scale).sql(sql).df()
    assert len(expected) > 0
    assert_frames_match(df, expected[df.columns], key, float_tol=1e-9)


def at(minute: int, day: int = 2) -> dt.datetime:
    return dt.datetime(2026, 3, day, 9, minute, tzinfo=dt.timezone.utc)


def test_half_and_double_the_level_are_kept(spark):
    prices = [10.0, 10.0, 10.0, 5.0, 4.99, 20.0, 20.01, 0.0, -10.0]
    rows = [("A.X", at(i), p) for i, p in enumerate(prices)] + [("A.X", at(0, 3), 100.0), ("B.X", at(0), -1.0)]
    ticks = spark.createDataFrame(rows, "symbol string, event_time timestamp, price double")
    levels = screening.day_levels(ticks)
    assert {(r.symbol, r.day.day): r.level for r in levels.collect()} == {("A.X", 2): 10.0, ("A.X", 3): 100.0}
    judged = screening.with_misprints(ticks, levels)
    assert sorted(r.price for r in judged.filter("misprint").collect()) == [-10.0, -1.0, 0.0, 4.99, 20.01]
    assert judged.count() == len(rows)


def test_level_of_an_even_number_is_the_lower_middle_price(spark):
    ticks = spark.createDataFrame([("A", at(i), p) for i, p in enumerate([4.0, 1.0, 3.0, 2.0])], "symbol string, event_time timestamp, price double")
    assert screening.day_levels(ticks).first().level == 2.0


def test_a_source_alone_gives_its_own_bars(spark):
    schema = "symbol string, window_start timestamp, window_end timestamp, price double"
    bars = spark.createDataFrame([("A", at(1), at(6), 1.0), ("A", at(6), at(11), 2.0)], schema)
    late = spark.createDataFrame([("A", at(6), at(11), 9.0), ("A", at(11), at(16), 3.0)], schema)
    none = bars.limit(0)

    def prices(first, second):
        return [(r.price, r.source) for r in sources.complete_bars(first, second, "a", "b").orderBy("window_start").collect()]

    assert prices(bars, none) == [(1.0, "a"), (2.0, "a")]
    assert prices(none, bars) == [(1.0, "b"), (2.0, "b")]
    assert prices(bars, late) == [(1.0, "a"), (2.0, "a"), (3.0, "b")]


def test_medians_are_exact_at_every_size(spark):
    # A low accuracy makes the estimate miss, so the ranks between its two values decide.
    sizes = [1, 2, 3, 4, 5, 10, 99, 100, 1001, 20_000]
    rows = spark.range(max(sizes)).select(F.explode(F.array(*map(F.lit, sizes))).alias("k"), "id").filter("id < k")
    spread = ((F.col("id") * F.lit(7919)) % F.lit(10_007)).cast("double")
    rows = rows.withColumn("x", F.when(F.col("id") % 3 == 0, F.lit(0.0)).otherwise(spread - F.lit(3000.0)))
    expected: dict[int, list[float]] = {}
    for r in rows.collect():
        expected.setdefault(r.k, []).append(r.x)
    for accuracy in (50, 20_000):
        found = {r.k: r.median for r in outcomes.exact_medians(rows, ["k"], "x", accuracy).collect()}
        assert found == {k: statistics.median(v) for k, v in expected.items()}
