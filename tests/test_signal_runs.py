"""Signal jobs that go on where an earlier run stopped: daily runs, warm starts, running queries, watchlists that change."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tickwise.functions.timecols import utc_date
from tickwise.plans import daily
from tickwise.session import new_run_dir
from tickwise.streaming import jobs, signal_jobs

COLUMNS = ["symbol", "window_start", "price", "ema_fast", "ema_slow", "signal"]


def _rows(df, columns=COLUMNS):
    return sorted(map(tuple, df.select(*columns).collect()))


def _topic(spark):
    return spark.read.parquet(os.path.join(sf_dir("sf0.001"), "tick_messages.parquet"))


def _days(messages):
    return sorted(r[0] for r in messages.select(utc_date(F.col("broker_time"))).distinct().collect())


def test_daily_runs_resume_and_repeat_nothing(spark):
    whole = daily.signals_daily_runs(spark, sf_dir("sf0.001"))
    run, days = new_run_dir(spark, "daily-test"), _days(_topic(spark))
    assert daily.run_days(spark, sf_dir("sf0.001"), run, until=days[1]) == days[:2]
    log = daily.run_log(spark, run).collect()
    # A run that failed after its first tables leaves no row in the log and is done again.
    spark.createDataFrame([], daily.OPEN_SCHEMA).write.parquet(f"{run}/open/run_date={days[2]}")
    assert _rows(daily.signals_daily_runs(spark, sf_dir("sf0.001"), run)) == _rows(whole)
    again = daily.run_log(spark, run).collect()
    assert len(again) == len(days) and set(log) <= set(again)
    assert daily.run_days(spark, sf_dir("sf0.001"), run) == days


def test_daily_runs_equal_the_stream_resumed_each_day(spark):
    """The stream gets one day of records at a time, as a daily run does, and drops the same late ticks."""
    folder, run = new_run_dir(spark, "deliveries"), new_run_dir(spark, "daily-stream")
    messages = _topic(spark)
    spark.read.parquet(os.path.join(sf_dir("sf0.001"), "watch_entries.parquet")).write.parquet(f"{folder}/watch_entries.parquet")
    for day in _days(messages):
        messages.filter(utc_date(F.col("broker_time")) == F.lit(day)).coalesce(1).write.mode("append").parquet(f"{folder}/tick_messages.parquet")
        found = jobs.run_signals_stream(spark, folder, run)
    assert _rows(found) == _rows(daily.signals_daily_runs(spark, sf_dir("sf0.001")))


def _bars(spark, folder, rows):
    """Made-up bars of one symbol, appended to a folder that a stream reads."""
    at = lambda i: dt.datetime(2026, 3, 2, 8, 1) + dt.timedelta(minutes=5 * i)
    schema = "symbol string, window_start timestamp, price double"
    spark.createDataFrame([("A", at(i), p) for i, p in rows], schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def test_stored_averages_count_only_at_the_first_start(spark):
    from tickwise.session import use_rocksdb_state
    from tickwise.streaming.crossover import stream_crossover

    use_rocksdb_state(spark)
    folder, run = new_run_dir(spark, "bars"), new_run_dir(spark, "warm")
    start = spark.createDataFrame([("A", 5.0, 6.0), ("B", 1.0, 1.0)], "symbol string, ema_fast double, ema_slow double")
    for rows in ([(0, 5.5), (1, 5.0)], [(2, 90.0), (3, 0.5)]):
        signals = stream_crossover(_bars(spark, folder, rows), start=start)
        jobs.run_to_parquet(signals, f"{run}/out", f"{run}/checkpoint")
    fast, slow, expected = 5.0, 6.0, []
    for price in (5.5, 5.0, 90.0, 0.5):
        before = fast, slow
        fast, slow = price * (2 / 39) + fast * (1 - 2 / 39), price * (2 / 101) + slow * (1 - 2 / 101)
        if (fast > slow) != (before[0] > before[1]):
            expected.append((price, fast, slow))
    assert [tuple(r) for r in spark.read.parquet(f"{run}/out").orderBy("window_start").select("price", "ema_fast", "ema_slow").collect()] == expected
    averages = {r.symbol: (r.ema_fast, r.ema_slow) for r in signal_jobs.saved_averages(spark, f"{run}/checkpoint").collect()}
    assert averages == {"A": (fast, slow), "B": (1.0, 1.0)}


def test_running_query_takes_in_new_records_and_resumes(spark):
    topic, run = new_run_dir(spark, "topic"), new_run_dir(spark, "running")
    entries = spark.createDataFrame([("core", "A.FR")], "list_name string, symbol string")
    # Made-up messages; the second delivery closes the window of the first, the third that of the second.
    values = ["A.FR,E,10.0,09:02:00.000,02-03-2026", "A.FR,E,11.0,09:12:00.000,02-03-2026", "A.FR,E,0.0,09:22:00.000,02-03-2026"]
    for offset, value in enumerate(values):
        row = [(0, offset, dt.datetime(2026, 3, 2, 9, 30), None, value)]
        spark.createDataFrame(row, "partition int, offset bigint, broker_time timestamp, msg_key string, value string").coalesce(1).write.mode("append").parquet(topic)
        if offset != 1:
            query = signal_jobs.start_signals(spark, topic, entries, run, every="1 second")
        query.processAllAvailable()
        if offset == 1:
            for _ in range(60):  # the signal comes with a micro-batch of its own
                if any(p.get("sink") for p in query.recentProgress) and os.path.isdir(f"{run}/signals") and spark.read.parquet(f"{run}/signals").count():
                    break
                time.sleep(1)
            assert query.isActive
        if offset != 0:
            query.stop()
    assert [(r.symbol, r.signal, r.price) for r in spark.read.parquet(f"{run}/signals").collect()] == [("A.FR", "Long", 10.0)]


def test_alerts_take_up_entries_added_meanwhile(spark):
    run, at = new_run_dir(spark, "alerts"), lambda h: dt.datetime(2026, 3, 2, h)
    signal = spark.createDataFrame([("A", at(9), at(10), 1.0, "Long")], "symbol string, window_start timestamp, window_end timestamp, price double, signal string")
    lists = [[("core", "A", at(10)), ("core", "A", at(12))], [("core", "A", at(11)), ("Core", "A", at(8)), ("late", "A", at(11))]]
    write = signal_jobs.alerts_into(run, lambda: spark.createDataFrame(lists.pop(0), "list_name string, symbol string, added_at timestamp"))
    write(signal, 0)
    write(signal, 1)
    found = spark.read.schema(f"{signal_jobs.ALERT_SCHEMA}, batch_id int").parquet(f"{run}/alerts")
    assert sorted((r.batch_id, r.list_name) for r in found.collect()) == [(0, "core"), (1, "Core")]


def test_warm_start_sends_python_only_the_columns_it_needs(spark, monkeypatch):
    sent, crossover = [], signal_jobs.stream_crossover
    monkeypatch.setattr(signal_jobs, "stream_crossover", lambda bars, start: sent.extend(bars.columns) or crossover(bars, start=start))
    found = signal_jobs.signals_warm_start(spark, sf_dir("sf0.01")).collect()
    assert sent == ["symbol", "window_start", "price", "event_time"]
    assert found and all(r.window_end - r.window_start == dt.timedelta(minutes=5) and r.window_start <= r.event_time < r.window_end for r in found)
