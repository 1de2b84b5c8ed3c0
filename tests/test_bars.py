"""Window edges and the two close rules on one symbol's ticks."""

from __future__ import annotations

import datetime as dt

from tickwise.operators import bars as B

UTC = dt.timezone.utc


def t(h, m, s=0, ms=0):
    return dt.datetime(2021, 11, 8, h, m, s, ms * 1000, tzinfo=UTC)


# seq, event_time, price: made-up ticks of one symbol; seq is also arrival order.
TICKS = [
    (1, t(9, 0, 59, 999), 9.0),
    (2, t(9, 1), 10.0),
    (3, t(9, 5, 59, 999), 12.0),
    (4, t(9, 3), 11.0),
    (5, t(9, 6), 20.0),
    (6, t(9, 6), 21.0),
    (7, t(9, 7), None),
    (8, t(9, 12), None),
    (9, t(9, 31), 30.0),
    (10, dt.datetime(1970, 1, 1, tzinfo=UTC), 5.0),
    (11, None, 6.0),
    (12, t(9, 8), float("nan")),
]


def _history(spark, copies=1):
    rows = []
    for seq, ts, price in TICKS:
        ingest = (ts or t(9, 0)) if seq != 4 else t(9, 5, 59, 999) + dt.timedelta(milliseconds=1)
        for _ in range(copies):
            rows.append((seq, "ALCUR.FR", "FR", "E", price, ts, ingest))
    schema = (
        "seq bigint, symbol string, exchange string, security_type string, price double, "
        "event_time timestamp, ingest_time timestamp"
    )
    return spark.createDataFrame(rows, schema)


def _closes(df):
    return {r.window_start.replace(tzinfo=None).strftime("%H:%M"): (r.seq, r.price) for r in df.collect()}


def test_event_time_close(spark):
    got = _closes(B.history_close(_history(spark)))
    assert got == {"08:56": (1, 9.0), "09:01": (3, 12.0), "09:06": (6, 21.0), "09:31": (9, 30.0)}


def test_arrival_close(spark):
    got = _closes(B.history_close(_history(spark), "arrival"))
    assert got["09:01"] == (4, 11.0)
    assert got["09:06"] == (6, 21.0)


def test_exact_copies_change_nothing(spark):
    assert _closes(B.history_close(_history(spark, copies=3))) == _closes(B.history_close(_history(spark)))


def test_window_bounds(spark):
    rows = {r.seq: r for r in B.tumbling_assignments(_history(spark, copies=2)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 12]
    assert rows[1].window_start.strftime("%H:%M") == "08:56"
    assert rows[2].window_start.strftime("%H:%M") == "09:01"
    assert rows[5].window_end.strftime("%H:%M") == "09:11"


def test_gaps(spark):
    gaps = B.bar_gaps(B.history_close(_history(spark))).collect()
    assert [(g.prev_window_start.strftime("%H:%M"), g.missing_windows) for g in gaps] == [("09:06", 4)]


def test_resampled_sizes(spark):
    bars = B.resampled_bars(_history(spark)).collect()
    starts = {(b.window_minutes, b.window_start.strftime("%H:%M")) for b in bars}
    assert (60, "08:01") in starts and (60, "09:01") in starts
    assert (15, "09:01") in starts and (15, "09:31") in starts
    assert (1, "09:00") in starts and (1, "09:05") in starts


def test_ticks_are_scanned_once(spark):
    from tests.conftest import sf_dir
    from tickwise.plans import history

    for job in (history.bars_resampled, history.close_ordering_diff):
        df = job(spark, sf_dir("sf0.001"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan") == 1, job.__name__
