"""Reference SQL (DuckDB dialect) for the reference-data jobs, used by the tests."""

WATCHLIST_SYMBOLS_SQL = """
SELECT w.list_name, w.symbol, count(*) AS entries, min(w.added_at) AS first_added,
       bool_or(i.symbol IS NOT NULL) AS known
FROM watch_entries w LEFT JOIN (SELECT DISTINCT symbol FROM instruments) i ON i.symbol = w.symbol
GROUP BY w.list_name, w.symbol"""

INSTRUMENT_COVERAGE_SQL = """
WITH ticks AS (
  SELECT DISTINCT seq, symbol, event_time FROM tick_history
  WHERE event_time IS NOT NULL AND epoch_us(event_time) > 0
),
traded AS (
  SELECT symbol, count(*) AS ticks, min(event_time) AS first_event, max(event_time) AS last_event
  FROM ticks GROUP BY symbol
),
listed AS (SELECT DISTINCT symbol FROM instruments)
SELECT coalesce(l.symbol, t.symbol) AS symbol, l.symbol IS NOT NULL AS listed,
       coalesce(t.ticks, 0) AS ticks, t.first_event, t.last_event
FROM listed l FULL OUTER JOIN traded t ON t.symbol = l.symbol"""
