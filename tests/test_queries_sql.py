"""Each job against the SQL that states its result, on the smallest tables and the odd ones."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_frames_match, data_root, duck
from tickwise.plans import daily, daily_sql, feed, feed_sql, history, history_sql, maintenance, maintenance_sql
from tickwise.plans import reference, reference_sql, replay, replay_sql, topic, topic_sql
from tickwise.streaming import jobs as streams
from tickwise.streaming import jobs_sql as streams_sql
from tickwise.streaming import signal_jobs, signal_jobs_sql

W = ["symbol", "window_start"]
PO = ["partition", "offset"]
FL = ["file_name", "line_no"]

JOBS = [
    (history.tumbling_windows, history_sql.TUMBLING_WINDOWS_SQL, ["seq"]),
    (history.window_close, history_sql.WINDOW_CLOSE_SQL, W),
    (history.window_close_arrival, history_sql.WINDOW_CLOSE_ARRIVAL_SQL, W),
    (history.close_ordering_diff, history_sql.CLOSE_ORDERING_DIFF_SQL, W),
    (history.bar_gaps, history_sql.BAR_GAPS_SQL, W),
    (history.bars_per_symbol_day, history_sql.BARS_PER_SYMBOL_DAY_SQL, ["symbol", "day"]),
    (history.ema, history_sql.EMA_SQL, W),
    (history.ema_previous, history_sql.EMA_PREVIOUS_SQL, W),
    (history.classify_crossover, history_sql.CLASSIFY_CROSSOVER_SQL, W),
    (history.crossover_signals, history_sql.CROSSOVER_SIGNALS_SQL, W),
    (history.watchlist_signals, history_sql.WATCHLIST_SIGNALS_SQL, W),
    (history.ema_latest, history_sql.EMA_LATEST_SQL, ["symbol"]),
    (history.ema_as_of, history_sql.EMA_AS_OF_SQL, ["symbol"]),
    (history.backtest_signals, history_sql.BACKTEST_SIGNALS_SQL, W),
    (history.backtest_signals_arrival, history_sql.BACKTEST_SIGNALS_ARRIVAL_SQL, W),
    (history.signal_counts_daily, history_sql.SIGNAL_COUNTS_DAILY_SQL, ["symbol", "day"]),
    (history.backtest_trades, history_sql.BACKTEST_TRADES_SQL, ["symbol", "entry_window_start"]),
    (history.signals_enriched, history_sql.SIGNALS_ENRICHED_SQL, W),
    (history.signal_latency, history_sql.SIGNAL_LATENCY_SQL, W),
    (history.late_tick_report, history_sql.LATE_TICK_REPORT_SQL, ["seq"]),
    (history.ema_float32, history_sql.EMA_FLOAT32_SQL, W),
    (history.signals_float32, history_sql.SIGNALS_FLOAT32_SQL, W),
    (history.crossover_span_sweep, history_sql.CROSSOVER_SPAN_SWEEP_SQL, ["fast_span", "slow_span", "symbol"]),
    (history.bars_resampled, history_sql.BARS_RESAMPLED_SQL, ["window_minutes", "symbol", "window_start"]),
    (topic.symbol_tick_heavy_hitters, topic_sql.SYMBOL_TICK_HEAVY_HITTERS_SQL, ["symbol"]),
    (feed.signals_from_feed, feed_sql.SIGNALS_FROM_FEED_SQL, W),
    (history.watermark_delay_sweep, history_sql.WATERMARK_DELAY_SWEEP_SQL, ["delay_s"]),
    (maintenance.ema_state_upsert, maintenance_sql.EMA_STATE_UPSERT_SQL, ["symbol"]),
    (maintenance.signals_incremental, maintenance_sql.SIGNALS_INCREMENTAL_SQL, W),
    (maintenance.bars_merge_late, maintenance_sql.BARS_MERGE_LATE_SQL, W),
    (replay.encode_ticks, replay_sql.ENCODE_TICKS_SQL, ["seq"]),
    (replay.publish_roundtrip, replay_sql.PUBLISH_ROUNDTRIP_SQL, ["seq"]),
    (reference.watchlist_symbols, reference_sql.WATCHLIST_SYMBOLS_SQL, ["list_name", "symbol"]),
    (reference.instrument_coverage, reference_sql.INSTRUMENT_COVERAGE_SQL, ["symbol"]),
    (topic.dedupe_messages, topic_sql.DEDUPE_MESSAGES_SQL, PO),
    (topic.decode_ticks, topic_sql.DECODE_TICKS_SQL, PO),
    (topic.valid_ticks, topic_sql.VALID_TICKS_SQL, PO),
    (topic.tick_price, topic_sql.TICK_PRICE_SQL, PO),
    (topic.tick_event_time, topic_sql.TICK_EVENT_TIME_SQL, PO),
    (topic.tick_exchange, topic_sql.TICK_EXCHANGE_SQL, PO),
    (topic.quarantine_ticks, topic_sql.QUARANTINE_TICKS_SQL, PO),
    (topic.tick_quality_by_symbol, topic_sql.TICK_QUALITY_BY_SYMBOL_SQL, ["symbol"]),
    (topic.exchange_tick_counts, topic_sql.EXCHANGE_TICK_COUNTS_SQL, ["exchange"]),
    (topic.symbol_tick_topk, topic_sql.SYMBOL_TICK_TOPK_SQL, ["rank"]),
    (topic.partition_skew, topic_sql.PARTITION_SKEW_SQL, ["partition"]),
    (topic.retry_duplicates, topic_sql.RETRY_DUPLICATES_SQL, ["value"]),
    (topic.messages_to_ticks, topic_sql.MESSAGES_TO_TICKS_SQL, PO),
    (topic.bars_batch, topic_sql.BARS_BATCH_SQL, W),
    (feed.scan_wide_csv, feed_sql.SCAN_WIDE_CSV_SQL, FL),
    (feed.project_ticks, feed_sql.PROJECT_TICKS_SQL, FL),
    (feed.drop_blank_time, feed_sql.DROP_BLANK_TIME_SQL, FL),
    (feed.feed_line_rejects, feed_sql.FEED_LINE_REJECTS_SQL, FL),
    (feed.feed_publish, feed_sql.FEED_PUBLISH_SQL, FL),
    (streams.stream_window_close, streams_sql.STREAM_WINDOW_CLOSE_SQL, W),
    (streams.stream_crossover, streams_sql.STREAM_CROSSOVER_SQL, W),
    (streams.stream_signal_counts, streams_sql.STREAM_SIGNAL_COUNTS_SQL, ["symbol"]),
    (streams.stream_source, streams_sql.STREAM_SOURCE_SQL, PO),
    (streams.stream_ingest_ticks, streams_sql.STREAM_INGEST_TICKS_SQL, PO),
    (streams.stream_tick_quality, streams_sql.STREAM_TICK_QUALITY_SQL, ["symbol"]),
    (daily.signals_daily_runs, daily_sql.SIGNALS_DAILY_RUNS_SQL, W),
    (daily.watchlist_daily_report, daily_sql.WATCHLIST_DAILY_REPORT_SQL, ["run_date", "symbol"]),
    (signal_jobs.signals_warm_start, signal_jobs_sql.SIGNALS_WARM_START_SQL, W),
    (signal_jobs.signals_migration_check, signal_jobs_sql.SIGNALS_MIGRATION_CHECK_SQL, W),
    (signal_jobs.list_alerts, signal_jobs_sql.LIST_ALERTS_SQL, ["list_name", *W]),
    (signal_jobs.signal_state_report, signal_jobs_sql.SIGNAL_STATE_REPORT_SQL, ["symbol"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, scale, job, sql, key):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = job(spark, folder)
    expected = duck(scale).sql(sql).df()
    assert_frames_match(df, expected[df.columns], key)


# Sums of doubles depend on the order of their terms in the last digits.
SUMS = [
    (daily.signals_run_log, daily_sql.SIGNALS_RUN_LOG_SQL, ["run_date"]),
    (history.strategy_report, history_sql.STRATEGY_REPORT_SQL, ["symbol"]),
    (history.walk_forward_spans, history_sql.WALK_FORWARD_SPANS_SQL, ["day"]),
    (history.signal_corrections, history_sql.SIGNAL_CORRECTIONS_SQL, W),
    (topic.bars_vwap, topic_sql.BARS_VWAP_SQL, W),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", SUMS, ids=[j[0].__name__ for j in SUMS])
def test_sums_match_sql(spark, scale, job, sql, key):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = job(spark, folder)
    expected = duck(scale).sql(sql).df()
    assert_frames_match(df, expected[df.columns], key, float_tol=1e-9)
