"""Reference SQL (DuckDB dialect) for the daily runs, used by the tests.

A tick counts unless its window ended at or before the watermark after an earlier day, and a
window belongs to the first day whose watermark passes its end.
"""

from tickwise.plans.history_sql import CLASSIFIED_BARS
from tickwise.plans.topic_sql import DECODED_RECORDS, VALID

_DAYS = f"""
ticks AS (
  SELECT d.*, CAST(timezone('UTC', ingest_time) AS DATE) AS day,
         to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 60) AS window_start
  FROM decoded d WHERE {VALID}
),
marks AS (
  SELECT r.day, max(max(t.latest)) OVER (ORDER BY r.day) - INTERVAL 5 SECOND AS watermark, max(r.records) AS records
  FROM (SELECT CAST(timezone('UTC', broker_time) AS DATE) AS day, count(*) AS records FROM records GROUP BY 1) r
  LEFT JOIN (SELECT day, max(event_time) AS latest FROM ticks GROUP BY day) t USING (day) GROUP BY r.day
),
spans AS (SELECT *, lag(watermark) OVER (ORDER BY day) AS before FROM marks),
placed AS (
  SELECT t.*, s.before, window_start + INTERVAL 5 MINUTE AS window_end,
         coalesce(window_start + INTERVAL 5 MINUTE <= s.before, false) AS late
  FROM ticks t JOIN spans s USING (day)
),
bars AS (
  SELECT symbol, window_start, window_end, price, event_time FROM placed
  WHERE NOT late AND price IS NOT NULL AND window_end <= (SELECT max(watermark) FROM marks)
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start
                             ORDER BY event_time DESC, ingest_time DESC, partition DESC, "offset" DESC) = 1
)"""

_CORE = "symbol IN (SELECT symbol FROM watch_entries WHERE list_name = 'core')"
_CLASSIFIED = f"{DECODED_RECORDS},{_DAYS},{CLASSIFIED_BARS}"

SIGNALS_DAILY_RUNS_SQL = f"""{_CLASSIFIED}
SELECT symbol, window_start, window_end, price, event_time, ema_fast, ema_slow, signal
FROM classified WHERE signal <> 'None' AND {_CORE}"""

SIGNALS_RUN_LOG_SQL = f"""{_CLASSIFIED}
SELECT s.day AS run_date, s.records, count(p.day) AS valid_ticks, count(*) FILTER (WHERE p.late) AS late_ticks,
       max(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000))::BIGINT AS max_delay_ms,
       avg(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000)) AS mean_delay_ms, s.watermark,
       (SELECT count(*) FROM bars b WHERE b.window_end <= s.watermark AND (s.before IS NULL OR b.window_end > s.before)) AS bars,
       (SELECT count(DISTINCT (o.symbol, o.window_start)) FROM placed o
        WHERE o.day <= s.day AND NOT o.late AND o.price IS NOT NULL AND o.window_end > s.watermark) AS open_bars,
       (SELECT count(*) FROM classified c WHERE signal <> 'None' AND {_CORE}
        AND c.window_end <= s.watermark AND (s.before IS NULL OR c.window_end > s.before)) AS signals
FROM spans s LEFT JOIN placed p USING (day) GROUP BY s.day, s.records, s.watermark, s.before"""

WATCHLIST_DAILY_REPORT_SQL = f"""{_CLASSIFIED}
SELECT s.day AS run_date, symbol, max(window_start) AS window_start, arg_max(price, window_start) AS price,
       arg_max(ema_fast, window_start) AS ema_fast, arg_max(ema_slow, window_start) AS ema_slow,
       arg_max(signal, window_start) FILTER (WHERE signal <> 'None') AS last_signal,
       max(window_start) FILTER (WHERE signal <> 'None') AS signal_start,
       arg_max(price, window_start) FILTER (WHERE signal <> 'None') AS signal_price
FROM spans s JOIN classified c ON c.window_end <= s.watermark WHERE {_CORE} GROUP BY s.day, symbol"""
