"""Profiles and estimates on small built rows, against exact counts computed in Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tickwise.operators import stats

UTC = dt.timezone.utc
DAY0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=UTC)


def _valid_ticks(spark, n=6000, seed=4):
    rng = random.Random(seed)
    rows = []
    # A made-up skewed symbol mix: one symbol carries about a third of the ticks;
    # symbol texts differ only by case or a trailing space, and one is empty.
    names = ["HOT.FR"] * 30 + [f"S{i}.NL" for i in range(60)] + ["s1.nl", "S1.NL ", ""]
    for i in range(n):
        sym = rng.choice(names)
        event = DAY0 + dt.timedelta(days=rng.randrange(3), seconds=rng.randrange(30000))
        delay = rng.choice([-50, 0, 120, 500, 900, 6000, 15 * 60 * 1000])
        rows.append((i % 7, i, sym, event, event + dt.timedelta(milliseconds=delay)))
    # Invalid ticks (no event time, or the epoch itself) must not count anywhere.
    invalid = [(0, n + j, "HOT.FR", None if j % 2 else dt.datetime(1970, 1, 1, tzinfo=UTC), DAY0) for j in range(400)]
    df = spark.createDataFrame(
        rows + invalid, "partition int, offset bigint, symbol string, event_time timestamp, ingest_time timestamp"
    )
    return df, rows


def test_top_symbols_and_heavy_hitters_are_exact(spark):
    df, rows = _valid_ticks(spark)
    counts = Counter(r[2] for r in rows)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    top = [(r.rank, r.symbol, r.ticks) for r in stats.top_symbols(df, 10).orderBy("rank").collect()]
    assert top == [(i + 1, s, c) for i, (s, c) in enumerate(ranked[:10])]
    heavy = {r.symbol: r.ticks_est for r in stats.heavy_hitters(df, 0.01).collect()}
    assert heavy == {s: c for s, c in counts.items() if c >= 0.01 * len(rows)}


def test_distinct_symbols_and_delay_quantiles(spark):
    df, rows = _valid_ticks(spark)
    by_day: dict[dt.date, list] = {}
    for r in rows:
        by_day.setdefault(r[3].date(), []).append(r)
    got = {r.day: r for r in stats.distinct_symbols_per_day(df).collect()}
    assert set(got) == set(by_day)
    for day, day_rows in by_day.items():
        exact = len({r[2] for r in day_rows})
        assert got[day].ticks == len(day_rows)
        assert abs(got[day].symbols_est - exact) <= round(0.02 * exact)
    quant = {r.day: r for r in stats.delay_quantiles(df).collect()}
    for day, day_rows in by_day.items():
        delays = sorted(int((r[4] - r[3]).total_seconds() * 1000) for r in day_rows)
        n = len(delays)
        for q, est in ((0.5, quant[day].p50_ms), (0.9, quant[day].p90_ms), (0.99, quant[day].p99_ms)):
            first = delays.index(est) + 1
            last = n - delays[::-1].index(est)
            assert first - 0.001 * n <= q * n <= last + 0.001 * n


def test_partition_profile_and_repeats(spark):
    rows = [
        (0, 0, DAY0, None, "A.FR,E,1,09:00:00.000,02-03-2026"),
        (0, 1, DAY0 + dt.timedelta(seconds=1), "B.FR", "B.FR,E,1,09:00:00.000,02-03-2026"),
        (1, 0, DAY0 + dt.timedelta(seconds=2), None, "A.FR,E,1,09:00:00.000,02-03-2026"),
        (1, 1, DAY0 + dt.timedelta(seconds=3), None, None),
        (1, 2, DAY0 + dt.timedelta(seconds=4), None, ",E,1,09:00:00.000,02-03-2026"),
    ]
    df = spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, msg_key string, value string")
    prof = {r.partition: r for r in stats.partition_profile(df).collect()}
    assert (prof[0].records, prof[0].keyed, prof[0].symbols, prof[0].max_offset) == (2, 1, 2, 1)
    assert (prof[1].records, prof[1].keyed, prof[1].symbols, prof[1].max_offset) == (3, 0, 2, 2)
    rep = stats.repeated_values(df).collect()
    assert [(r.value, r.records, r.partitions) for r in rep] == [("A.FR,E,1,09:00:00.000,02-03-2026", 2, 2)]
