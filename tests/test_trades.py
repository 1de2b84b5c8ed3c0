"""Trades from alternating signals, on built rows."""

from __future__ import annotations

import datetime as dt

from tickwise.operators.signals import trades

T0 = dt.datetime(2026, 3, 2, 9, 1, tzinfo=dt.timezone.utc)


def test_each_signal_opens_a_trade_closed_by_the_next(spark):
    # Made-up signals: A goes long at 10, short at 12, long again at 9 (still open);
    # B has a zero entry price; C has a single open position.
    rows = [
        ("A", T0, 10.0, "Long"),
        ("A", T0 + dt.timedelta(minutes=5), 12.0, "Short"),
        ("A", T0 + dt.timedelta(minutes=30), 9.0, "Long"),
        ("B", T0, 0.0, "Short"),
        ("B", T0 + dt.timedelta(minutes=5), 1.0, "Long"),
        ("C", T0, 5.0, "Long"),
    ]
    df = spark.createDataFrame(rows, "symbol string, window_start timestamp, price double, signal string")
    got = {(r.symbol, r.entry_price): r for r in trades(df).collect()}
    assert got[("A", 10.0)].exit_price == 12.0 and abs(got[("A", 10.0)].return_pct - 20.0) < 1e-12
    assert got[("A", 12.0)].exit_price == 9.0 and abs(got[("A", 12.0)].return_pct - 25.0) < 1e-12
    assert got[("A", 9.0)].exit_price is None and got[("A", 9.0)].return_pct is None
    assert got[("B", 0.0)].return_pct is None and got[("B", 0.0)].exit_price == 1.0
    assert got[("C", 5.0)].side == "Long" and got[("C", 5.0)].exit_window_start is None
