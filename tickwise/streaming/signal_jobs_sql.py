"""Reference SQL (DuckDB dialect) for the signal streams over the tick topic, used by the tests.

With all records present at the start nothing is late, and windows that end after the
newest valid event time less 5 seconds stay open.
"""

from tickwise.plans.history_sql import CLASSIFIED_BARS, EMA_AS_OF_SQL, FLOAT_CLASSIFIED_BARS
from tickwise.plans.topic_sql import DECODED_RECORDS, VALID

_NEWEST = 'event_time DESC, ingest_time DESC, partition DESC, "offset" DESC'
_LAST_TO_ARRIVE = 'ingest_time DESC, partition DESC, "offset" DESC'


def _bars(order: str = _NEWEST, name: str = "bars") -> str:
    """Closed windows of the topic with the price of their first tick in ``order``."""
    return f"""
{name} AS (
  SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, price, event_time FROM (
    SELECT *, to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 60) AS window_start
    FROM decoded WHERE {VALID} AND price IS NOT NULL
  )
  WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM decoded WHERE {VALID})
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY {order}) = 1
)"""


_CLASSIFIED = f"{DECODED_RECORDS},{_bars()},{CLASSIFIED_BARS}"
_CUT_OVER = "TIMESTAMPTZ '2026-03-04 00:01:00+00'"

# The averages begin with those of the history instead of zero.
SIGNALS_WARM_START_SQL = f"""{DECODED_RECORDS},{_bars(name="all_bars")},
bars AS (SELECT * FROM all_bars WHERE window_start >= {_CUT_OVER}),
stored AS ({EMA_AS_OF_SQL.replace("TIMESTAMPTZ '2026-03-04 12:00:00+00'", _CUT_OVER)}),
{CLASSIFIED_BARS.replace(
    "SELECT DISTINCT symbol, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM numbered",
    "SELECT DISTINCT n.symbol, 0::BIGINT, coalesce(h.ema_fast, 0), coalesce(h.ema_slow, 0), 0::DOUBLE, 0::DOUBLE FROM numbered n LEFT JOIN stored h ON h.symbol = n.symbol",
)}
SELECT symbol, window_start, window_end, price, event_time, ema_fast, ema_slow, signal FROM classified
WHERE signal <> 'None' AND symbol IN (SELECT symbol FROM watch_entries WHERE list_name = 'core')"""

LIST_ALERTS_SQL = f"""{_CLASSIFIED}
SELECT list_name, symbol, window_start, window_end, price, signal
FROM classified JOIN (SELECT list_name, symbol, min(added_at) AS since FROM watch_entries GROUP BY ALL) USING (symbol)
WHERE signal <> 'None' AND window_end >= since"""

SIGNAL_STATE_REPORT_SQL = f"""{_CLASSIFIED}
SELECT symbol, arg_max(ema_fast, window_start) AS ema_fast, arg_max(ema_slow, window_start) AS ema_slow
FROM classified GROUP BY symbol"""

_ORIGINAL_SQL = f"{DECODED_RECORDS},{_bars(_LAST_TO_ARRIVE)},{FLOAT_CLASSIFIED_BARS} SELECT * FROM classified WHERE signal <> 'None'"

SIGNALS_MIGRATION_CHECK_SQL = f"""
SELECT coalesce(n.symbol, o.symbol) AS symbol, coalesce(n.window_start, o.window_start) AS window_start,
       o.signal AS original_signal, o.price::FLOAT AS original_price, n.signal, n.price
FROM ({_CLASSIFIED} SELECT * FROM classified WHERE signal <> 'None') n
FULL JOIN ({_ORIGINAL_SQL}) o ON o.symbol = n.symbol AND o.window_start = n.window_start"""
