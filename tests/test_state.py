"""Reruns of table-maintaining jobs change nothing."""

from __future__ import annotations


from tests.conftest import sf_dir
from tickwise.operators import messages as M
from tickwise.operators import state as ST
from tickwise.plans import maintenance as MT
from tickwise.plans import topic as TP
from tickwise.session import new_run_dir
from tickwise.sources import results, tables


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def test_rerunning_a_day_leaves_state_unchanged(spark):
    run = new_run_dir(spark, "state-rerun")
    days = MT.write_daily_bars(tables.tick_history(spark, sf_dir("sf0.001")), f"{run}/bars")
    version = 0
    for day in days[:2]:
        version = ST.run_day(spark, MT.read_day(spark, f"{run}/bars", day), f"{run}/state", f"{run}/signals", state_version=version)
    state = _rows(results.read_version(spark, f"{run}/state", ST.STATE_SCHEMA, version), ["symbol"])
    signals = spark.read.parquet(f"{run}/signals").count()
    again = ST.run_day(spark, MT.read_day(spark, f"{run}/bars", days[1]), f"{run}/state", f"{run}/signals", state_version=version)
    assert _rows(results.read_version(spark, f"{run}/state", ST.STATE_SCHEMA, again), ["symbol"]) == state
    assert spark.read.parquet(f"{run}/signals").count() == signals


def test_rerunning_ingest_adds_nothing(spark):
    path = new_run_dir(spark, "ingest-rerun") + "/ingest"
    records = M.distinct_records(tables.tick_messages(spark, sf_dir("sf0.001")))
    TP.ingest_records(records, path)
    ticks, quarantined = TP.read_tick_table(spark, path).count(), TP.read_quarantine_table(spark, path).count()
    TP.ingest_records(records, path)
    assert TP.read_tick_table(spark, path).count() == ticks
    assert TP.read_quarantine_table(spark, path).count() == quarantined
    assert ticks + quarantined == records.count()


def test_exchange_backfill_second_run_is_empty(spark):
    ticks = tables.tick_history(spark, sf_dir("sf0.001"))
    corrections = MT.exchange_corrections(ticks)
    assert corrections.count() > 0
    repaired = MT.apply_exchange_corrections(ticks, corrections)
    assert MT.exchange_corrections(repaired).count() == 0
    assert repaired.count() == ticks.count()
    unchanged = repaired.drop("exchange").exceptAll(ticks.drop("exchange")).count()
    assert unchanged == 0


def test_repair_exchange_rewrites_only_touched_days(spark):
    path = new_run_dir(spark, "repair") + "/ticks"
    history = tables.tick_history(spark, sf_dir("sf0.001"))
    MT.partitioned_tick_table(history, path)
    before = spark.read.parquet(path).checkpoint(eager=True)
    corrections = MT.repair_exchange(spark.read.parquet(path), path)
    expected = MT.exchange_corrections(history)
    assert sorted(map(tuple, corrections.collect())) == sorted(map(tuple, expected.collect()))
    after = spark.read.parquet(path)
    assert after.count() == before.count()
    assert MT.exchange_corrections(after).count() == 0
    assert after.drop("exchange").exceptAll(before.drop("exchange")).count() == 0
    assert MT.repair_exchange(spark.read.parquet(path), path).count() == 0


def test_merge_by_key_replaces_and_adds(spark):
    path = new_run_dir(spark, "merge") + "/t"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    v1 = results.merge_by_key(first, path, ["k"])
    v2 = results.merge_by_key(spark.createDataFrame([("b", 5), ("c", 3)], "k string, v int"), path, ["k"], v1)
    got = results.read_version(spark, path, first.schema, v2).orderBy("k").collect()
    assert [(r.k, r.v) for r in got] == [("a", 1), ("b", 5), ("c", 3)]
    assert results.latest_version(spark, path, first.schema) == v2 == 2


def test_merge_after_a_failed_one(spark):
    path = new_run_dir(spark, "merge-retry")
    rows = lambda *r: spark.createDataFrame(list(r), "k int, x int")
    assert results.merge_by_key(rows((1, 1), (2, 2)), path, ["k"]) == 1
    rows().write.parquet(f"{path}/v=2")
    assert results.merge_by_key(rows((2, 3)), path, ["k"]) == 2
    assert _rows(results.read_latest(spark, path, rows().schema), ["k"]) == [(1, 1), (2, 3)]


def test_jobs_on_empty_tables(spark):
    """Each job that keeps a table gives no rows when its input has none."""
    folder = new_run_dir(spark, "empty")
    for name in ("tick_messages", "tick_history"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    for job in (TP.messages_to_ticks, MT.ema_state_upsert, MT.signals_incremental, MT.bars_merge_late):
        assert job(spark, folder).collect() == [], job.__name__
    path = new_run_dir(spark, "empty-repair")
    assert MT.repair_exchange(MT.partitioned_tick_table(tables.tick_history(spark, folder), path), path).count() == 0
