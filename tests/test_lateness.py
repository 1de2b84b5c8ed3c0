"""The distributed arrival-order scan against a sequential replay."""

from __future__ import annotations

import datetime as dt
import random

from tickwise.operators import bars as B
from tickwise.operators import lateness as L

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, 8, 0, tzinfo=UTC)


def _ticks(spark, n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    # Made-up ticks: arrival times, delays and symbols are random.
    for seq in range(n):
        ingest = BASE + dt.timedelta(milliseconds=rng.randrange(0, 4 * 3600 * 1000))
        # Most ticks arrive shortly after their event time; some are minutes or hours late,
        # and a block shares one ingest time (a bulk load).
        delay = rng.choice([0.2, 0.5, 1, 3, 7, 40, 400, 4000]) * 1000
        if seq % 97 == 0:
            ingest = BASE + dt.timedelta(hours=1)
        event = ingest - dt.timedelta(milliseconds=delay)
        rows.append((seq, f"S{rng.randrange(5)}", event, ingest))
    return spark.createDataFrame(rows, "seq bigint, symbol string, event_time timestamp, ingest_time timestamp")


def _replay(rows, delay_s):
    best = None
    late = {}
    for r in sorted(rows, key=lambda r: (r.ingest_time, r.seq)):
        if best is not None and r.window_end <= best - dt.timedelta(seconds=delay_s):
            late[r.seq] = best - dt.timedelta(seconds=delay_s)
        best = r.event_time if best is None else max(best, r.event_time)
    return late


def test_late_ticks_match_replay(spark):
    ticks = B.with_window(_ticks(spark))
    expected = _replay(ticks.collect(), 5)
    got = {r.seq: r.watermark for r in L.late_ticks(ticks).collect()}
    assert expected and got == expected


def test_late_counts_match_replay(spark):
    ticks = B.with_window(_ticks(spark, seed=5))
    rows = ticks.collect()
    delays = [1, 5, 30, 300, 900]
    got = {r.delay_s: r.late_ticks for r in L.late_counts(ticks, delays).collect()}
    assert got == {d: len(_replay(rows, d)) for d in delays}
    assert [got[d] for d in delays] == sorted((got[d] for d in delays), reverse=True)


def test_prior_max_across_many_partitions(spark):
    ticks = _ticks(spark, n=500, seed=3)
    out = L.with_prior_max(ticks, "event_time", ["ingest_time", "seq"], partitions=13).collect()
    best = None
    for r in sorted(out, key=lambda r: (r.ingest_time, r.seq)):
        assert r.prior_max == best
        best = r.event_time if best is None else max(best, r.event_time)
