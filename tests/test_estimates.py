"""Jobs whose results are estimates or depend on the clock, checked against exact computations."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tests.conftest import data_root, duck, sf_dir
from tests.test_numtext import _java_float_text
from tickwise.plans import history, history_sql, topic, topic_sql
from tickwise.streaming import jobs as streams

SCALES = ["sf0.01", "odd"]


def _folder(scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_symbols_within_two_percent(spark, scale):
    got = {r.day: r for r in topic.distinct_symbols_approx(spark, _folder(scale)).collect()}
    exact = duck(scale).sql(
        "SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS ticks, count(DISTINCT symbol) AS symbols "
        f"FROM ({topic_sql.VALID_TICKS_SQL}) GROUP BY day"
    ).fetchall()
    assert len(got) == len(exact)
    for day, ticks, symbols in exact:
        assert got[day].ticks == ticks
        assert abs(got[day].symbols_est - symbols) <= round(0.02 * symbols)


def _rank_ok(values, estimate, q, tolerance):
    values = np.sort(np.asarray(values))
    n = len(values)
    lo = np.searchsorted(values, estimate, side="left") + 1
    hi = np.searchsorted(values, estimate, side="right")
    target = q * n
    return estimate in values and (lo - tolerance * n <= target <= hi + tolerance * n)


@pytest.mark.parametrize("scale", SCALES)
def test_delay_quantiles_rank_error(spark, scale):
    got = {r.day: r for r in topic.tick_delay_quantiles(spark, _folder(scale)).collect()}
    rows = duck(scale).sql(
        f"SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, "
        f"CAST(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000) AS BIGINT) AS d FROM ({topic_sql.VALID_TICKS_SQL})"
    ).fetchall()
    by_day: dict[dt.date, list[int]] = {}
    for day, d in rows:
        by_day.setdefault(day, []).append(d)
    assert set(got) == set(by_day)
    for day, delays in by_day.items():
        r = got[day]
        assert r.ticks == len(delays)
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms), (0.999, r.p999_ms)):
            assert _rank_ok(delays, est, q, 0.001), (day, q, est)


@pytest.mark.parametrize("scale", SCALES)
def test_latency_quantiles_rank_error(spark, scale):
    r = history.signal_latency_quantiles(spark, _folder(scale)).first()
    lat = [x[0] for x in duck(scale).sql(f"SELECT latency_ms FROM ({history_sql.SIGNAL_LATENCY_SQL})").fetchall()]
    assert r.signals == len(lat) and r.max_ms == max(lat)
    for q, est in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
        assert _rank_ok(lat, est, q, 0.01)


def test_alert_text_lines(spark):
    got = {(r.symbol, r.window_start): r.alert for r in history.alert_text(spark, sf_dir("sf0.01")).collect()}
    lat = {(r.symbol, r.window_start): r for r in history.signal_latency(spark, sf_dir("sf0.01")).collect()}
    sig = {(r.symbol, r.window_start): r for r in history.crossover_signals(spark, sf_dir("sf0.01")).collect()}
    assert set(got) == set(lat) == set(sig)
    for key, alert in got.items():
        price = _java_float_text(sig[key].price)
        expected = f"SYMBOL: {key[0]} HAS SIGNAL {sig[key].signal} AT PRICE {price} TOOK {lat[key].latency_ms} MILLISECONDS."
        assert alert == expected


def test_ingest_stamp_is_one_clock_value(spark):
    before = dt.datetime.now()
    df = topic.tick_ingest_stamp(spark, sf_dir("sf0.001"))
    stamps = {r.decoded_at for r in df.select("decoded_at").distinct().collect()}
    after = dt.datetime.now()
    assert len(stamps) == 1
    stamp = stamps.pop()
    assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)


CORE = ["symbol", "window_start", "window_end", "price", "event_time", "ema_fast", "ema_slow", "signal"]


@pytest.mark.parametrize("job", [topic.signals_batch, streams.signals_stream, streams.signal_sink])
def test_watched_signals_and_alerts(spark, job):
    folder = sf_dir("sf0.01")
    out = job(spark, folder).collect()
    pdf = duck("sf0.01").sql(topic_sql.WATCHED_TOPIC_SIGNALS_SQL).df()
    pdf["window_start"] = pdf["window_start"].dt.tz_convert("UTC").dt.tz_localize(None)
    expected = {(r.symbol, r.window_start.to_pydatetime()): r for r in pdf.itertuples()}
    assert out, "the core watchlist signals at this scale"
    if job is topic.signals_batch:
        assert {(r.symbol, r.window_start) for r in out} == set(expected)
    for r in out:
        want = expected[(r.symbol, r.window_start)]
        assert (r.signal, r.price) == (want.signal, want.price)
        if "ema_fast" in r:
            assert (r.ema_fast, r.ema_slow) == (want.ema_fast, want.ema_slow)
        if "latency_ms" in r:
            assert r.latency_ms > 0
            assert r.alert.endswith(f" TOOK {r.latency_ms} MILLISECONDS.")
        price = _java_float_text(r.price)
        assert r.alert.startswith(f"SYMBOL: {r.symbol} HAS SIGNAL {r.signal} AT PRICE {price} TOOK ")
