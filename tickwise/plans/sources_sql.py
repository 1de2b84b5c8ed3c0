"""Reference SQL (DuckDB dialect) for the jobs that compare sources, used by the tests."""

from tickwise.plans.feed_sql import DECODED_FEED
from tickwise.plans.history_sql import CLASSIFIED_BARS
from tickwise.plans.topic_sql import DECODED_RECORDS, VALID

_WINDOW = "to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 60) AS window_start"
_TOPIC_LATEST = 'event_time DESC, ingest_time DESC, partition DESC, "offset" DESC'

# The topic's tables are renamed, because those of the quote files bear the same names.
_TOPIC = DECODED_RECORDS.replace("decoded", "topic_decoded").replace("fields", "topic_fields")

SIGNALS_BACKFILLED_SQL = (
    _TOPIC
    + ","
    + DECODED_FEED
    + f""",
topic_bars AS (
  SELECT symbol, {_WINDOW}, price FROM topic_decoded WHERE {VALID} AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY {_TOPIC_LATEST}) = 1
),
file_bars AS (
  SELECT symbol, {_WINDOW}, price FROM decoded WHERE {VALID} AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start
                             ORDER BY event_time DESC, file_name DESC, line_no DESC) = 1
),
bars AS (
  SELECT *, 'topic' AS source FROM topic_bars
  UNION ALL
  SELECT *, 'files' FROM file_bars f WHERE NOT EXISTS (
    SELECT 1 FROM topic_bars t WHERE t.symbol = f.symbol AND t.window_start = f.window_start)
),"""
    + CLASSIFIED_BARS
    + """
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, price, ema_fast, ema_slow, signal, source
FROM classified WHERE signal <> 'None'"""
)

SIGNALS_SCREENED_SQL = (
    DECODED_RECORDS
    + f""",
priced AS (
  SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day FROM decoded WHERE {VALID} AND price IS NOT NULL
),
levels AS (
  SELECT symbol, day, quantile_disc(price, 0.5) AS level FROM priced WHERE price > 0 GROUP BY symbol, day
),
bars AS (
  SELECT symbol, {_WINDOW}, price, event_time FROM priced JOIN levels USING (symbol, day)
  WHERE price > 0 AND price >= level / 2 AND price <= level * 2
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY {_TOPIC_LATEST}) = 1
),"""
    + CLASSIFIED_BARS
    + """
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, price, event_time, ema_fast, ema_slow, signal
FROM classified WHERE signal <> 'None'"""
)

SOURCE_RECONCILIATION_SQL = (
    _TOPIC
    + ","
    + DECODED_FEED
    + f""",
stored AS (SELECT DISTINCT seq, symbol, price, event_time, ingest_time FROM tick_history),
ticks AS (
  SELECT 't' AS source, symbol, event_time, price,
         row_number() OVER (ORDER BY event_time, ingest_time, partition, "offset") AS place
  FROM topic_decoded WHERE {VALID}
  UNION ALL
  SELECT 'h', symbol, event_time, CASE WHEN NOT isnan(price) THEN price END,
         row_number() OVER (ORDER BY event_time, ingest_time, seq)
  FROM stored WHERE {VALID}
  UNION ALL
  SELECT 'f', symbol, event_time, price, row_number() OVER (ORDER BY event_time, file_name, line_no)
  FROM decoded WHERE {VALID}
),
sides AS (
  SELECT symbol, CAST(timezone('UTC', event_time) AS DATE) AS day,
         count(*) FILTER (WHERE source = 't') AS topic_ticks,
         count(*) FILTER (WHERE source = 'h') AS history_ticks,
         count(*) FILTER (WHERE source = 'f') AS file_ticks,
         arg_max(price, place) FILTER (WHERE source = 't' AND price IS NOT NULL) AS topic_close,
         arg_max(price, place) FILTER (WHERE source = 'h' AND price IS NOT NULL) AS history_close,
         arg_max(price, place) FILTER (WHERE source = 'f' AND price IS NOT NULL) AS file_close
  FROM ticks GROUP BY ALL
),
closes AS (
  SELECT *, list_filter([topic_close, history_close, file_close], lambda x: x IS NOT NULL) AS c FROM sides
)
SELECT * EXCLUDE (c),
       CASE WHEN len(c) >= 2 AND list_min(c) > 0 AND isfinite(list_max(c))
            THEN (list_max(c) - list_min(c)) / list_min(c) * 100 END AS spread_pct
FROM closes"""
)
