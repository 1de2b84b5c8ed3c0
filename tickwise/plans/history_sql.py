"""Reference SQL (DuckDB dialect) for the history jobs, used by the tests.

Each constant states what one job returns over the table ``tick_history``
(and ``watch_entries`` / ``instruments`` where named), independently of the
Spark plan: the moving averages are a recursive CTE stepping one bar per
iteration in the stated form. Timestamps are compared in UTC.
"""

import re

_TICKS = """
ticks AS (
  SELECT DISTINCT seq, symbol, price, event_time, ingest_time
  FROM tick_history
  WHERE event_time IS NOT NULL AND epoch_us(event_time) > 0
),
priced AS (
  SELECT *, to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 60) AS window_start
  FROM ticks WHERE price IS NOT NULL AND NOT isnan(price)
)"""


def _bars(order: str) -> str:
    return f"""
bars AS (
  SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
         price, event_time, ingest_time, seq
  FROM priced
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY {order}) = 1
)"""


_EVENT_ORDER = "event_time DESC, ingest_time DESC, seq DESC"
_ARRIVAL_ORDER = "ingest_time DESC, seq DESC"


def _ema(fast: int = 38, slow: int = 100) -> str:
    return f"""
numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS n FROM bars
),
steps(symbol, n, f, s, pf, ps) AS (
  SELECT DISTINCT symbol, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM numbered
  UNION ALL
  SELECT b.symbol, b.n,
         b.price * (2::DOUBLE / (1 + {fast})::DOUBLE) + r.f * (1::DOUBLE - 2::DOUBLE / (1 + {fast})::DOUBLE),
         b.price * (2::DOUBLE / (1 + {slow})::DOUBLE) + r.s * (1::DOUBLE - 2::DOUBLE / (1 + {slow})::DOUBLE),
         r.f, r.s
  FROM steps r JOIN numbered b ON b.symbol = r.symbol AND b.n = r.n + 1
),
classified AS (
  SELECT b.*, r.f AS ema_fast, r.s AS ema_slow, r.pf AS prev_fast, r.ps AS prev_slow,
         CASE WHEN r.f > r.s AND r.pf <= r.ps THEN 'Long'
              WHEN r.f < r.s AND r.pf >= r.ps THEN 'Short' ELSE 'None' END AS signal
  FROM numbered b JOIN steps r ON r.symbol = b.symbol AND r.n = b.n
)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts)


# Averages and signal class of every row of a table ``bars``, as table ``classified``.
CLASSIFIED_BARS = _ema()

EVENT_BARS = _with(_TICKS, _bars(_EVENT_ORDER))
ARRIVAL_BARS = _with(_TICKS, _bars(_ARRIVAL_ORDER))
EVENT_CLASSIFIED = _with(_TICKS, _bars(_EVENT_ORDER), _ema())

TUMBLING_WINDOWS_SQL = (
    _with(_TICKS)
    + """
SELECT seq, symbol, event_time,
       to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 60) AS window_start,
       to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 360) AS window_end
FROM ticks"""
)

WINDOW_CLOSE_SQL = EVENT_BARS + "\nSELECT * FROM bars"

WINDOW_CLOSE_ARRIVAL_SQL = ARRIVAL_BARS + "\nSELECT * FROM bars"

EMA_SQL = EVENT_CLASSIFIED + "\nSELECT symbol, window_start, price, ema_fast, ema_slow FROM classified"

EMA_PREVIOUS_SQL = (
    EVENT_CLASSIFIED + "\nSELECT symbol, window_start, ema_fast, ema_slow, prev_fast, prev_slow FROM classified"
)

CLASSIFY_CROSSOVER_SQL = EVENT_CLASSIFIED + "\nSELECT symbol, window_start, ema_fast, ema_slow, signal FROM classified"

CROSSOVER_SIGNALS_SQL = (
    EVENT_CLASSIFIED
    + "\nSELECT symbol, window_start, price, ema_fast, ema_slow, signal FROM classified WHERE signal <> 'None'"
)

WATCHLIST_SIGNALS_SQL = (
    EVENT_CLASSIFIED
    + """
SELECT symbol, window_start, price, ema_fast, ema_slow, signal FROM classified
WHERE signal <> 'None' AND symbol IN (SELECT symbol FROM watch_entries WHERE list_name = 'core')"""
)

BACKTEST_SIGNALS_SQL = (
    EVENT_CLASSIFIED
    + """
SELECT symbol, window_start, window_end, price, event_time, ema_fast, ema_slow, signal
FROM classified WHERE signal <> 'None'"""
)

BACKTEST_SIGNALS_ARRIVAL_SQL = (
    _with(_TICKS, _bars(_ARRIVAL_ORDER), _ema())
    + """
SELECT symbol, window_start, window_end, price, event_time, ema_fast, ema_slow, signal
FROM classified WHERE signal <> 'None'"""
)

EMA_LATEST_SQL = (
    EVENT_CLASSIFIED
    + """
SELECT symbol, max(window_start) AS last_window_start, count(*) AS bars,
       arg_max(ema_fast, window_start) AS ema_fast, arg_max(ema_slow, window_start) AS ema_slow,
       arg_max(signal, window_start) FILTER (WHERE signal <> 'None') AS last_signal
FROM classified GROUP BY symbol"""
)

EMA_AS_OF_SQL = (
    _with(
        _TICKS,
        _bars(_EVENT_ORDER).replace("bars AS (", "all_bars AS ("),
        "\nbars AS (SELECT * FROM all_bars WHERE window_end <= TIMESTAMPTZ '2026-03-04 12:00:00+00')",
        _ema(),
    )
    + """
SELECT symbol, max(window_start) AS last_window_start, count(*) AS bars,
       arg_max(ema_fast, window_start) AS ema_fast, arg_max(ema_slow, window_start) AS ema_slow
FROM classified GROUP BY symbol"""
)

SIGNAL_COUNTS_DAILY_SQL = (
    EVENT_CLASSIFIED
    + """
SELECT symbol, CAST(timezone('UTC', window_start) AS DATE) AS day,
       count(*) FILTER (WHERE signal = 'Long') AS longs,
       count(*) FILTER (WHERE signal = 'Short') AS shorts
FROM classified WHERE signal <> 'None' GROUP BY ALL"""
)

SIGNALS_ENRICHED_SQL = (
    EVENT_CLASSIFIED
    + """
SELECT c.symbol, c.window_start, c.signal, c.price, i.name, i.currency, i.exchange AS listed_exchange
FROM classified c LEFT JOIN instruments i ON i.symbol = c.symbol
WHERE c.signal <> 'None'"""
)

SIGNAL_LATENCY_SQL = (
    EVENT_CLASSIFIED
    + """
SELECT symbol, window_start, signal,
       CAST(floor((epoch_us(window_end + INTERVAL 5 SECOND) - epoch_us(ingest_time)) / 1000) AS BIGINT) AS latency_ms
FROM classified WHERE signal <> 'None'"""
)

CLOSE_ORDERING_DIFF_SQL = (
    _with(
        _TICKS,
        _bars(_EVENT_ORDER).replace("bars AS (", "ev AS ("),
        _bars(_ARRIVAL_ORDER).replace("bars AS (", "ar AS ("),
    )
    + """
SELECT ev.symbol, ev.window_start, ev.seq AS event_seq, ev.price AS event_price,
       ar.seq AS arrival_seq, ar.price AS arrival_price
FROM ev JOIN ar USING (symbol, window_start) WHERE ev.seq <> ar.seq"""
)

BAR_GAPS_SQL = (
    _with(
        _TICKS,
        _bars(_EVENT_ORDER),
        """
gaps AS (
  SELECT symbol, lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_window_start,
         window_start
  FROM bars
)""",
    )
    + """
SELECT symbol, prev_window_start, window_start,
       CAST((epoch_us(window_start) - epoch_us(prev_window_start)) // 300000000 - 1 AS BIGINT) AS missing_windows
FROM gaps WHERE epoch_us(window_start) - epoch_us(prev_window_start) > 300000000"""
)

BARS_PER_SYMBOL_DAY_SQL = (
    _with(
        _TICKS,
        _bars(_EVENT_ORDER),
        """
counts AS (SELECT symbol, window_start, count(*) AS n FROM priced GROUP BY ALL)""",
    )
    + """
SELECT b.symbol, CAST(timezone('UTC', b.window_start) AS DATE) AS day, count(*) AS bars,
       sum(c.n)::BIGINT AS priced_ticks,
       arg_min(b.price, b.window_start) AS first_close, arg_max(b.price, b.window_start) AS last_close
FROM bars b JOIN counts c USING (symbol, window_start) GROUP BY ALL"""
)

_LATE = (
    _with(_TICKS)
    + """,
scanned AS (
  SELECT seq, symbol, event_time, ingest_time,
         to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 360) AS window_end,
         max(event_time) OVER (ORDER BY ingest_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prior_max
  FROM ticks
)"""
)

LATE_TICK_REPORT_SQL = (
    _LATE
    + """
SELECT seq, symbol, event_time, ingest_time, window_end, prior_max - INTERVAL 5 SECOND AS watermark
FROM scanned WHERE window_end <= prior_max - INTERVAL 5 SECOND"""
)

WATERMARK_DELAY_SWEEP_SQL = (
    _LATE
    + """
SELECT CAST(d AS INTEGER) AS delay_s, count(*) AS valid_ticks,
       count(*) FILTER (WHERE window_end <= prior_max - to_seconds(d)) AS late_ticks,
       (count(*) FILTER (WHERE window_end <= prior_max - to_seconds(d)))::DOUBLE / count(*) AS late_share
FROM scanned, (VALUES (1), (5), (30), (60), (300), (900)) AS delays(d)
GROUP BY d"""
)

BARS_MERGE_LATE_SQL = WINDOW_CLOSE_SQL

EMA_STATE_UPSERT_SQL = (
    EVENT_CLASSIFIED
    + """
SELECT symbol, max(window_start) AS last_window_start, count(*) AS bars,
       arg_max(ema_fast, window_start) AS ema_fast, arg_max(ema_slow, window_start) AS ema_slow
FROM classified GROUP BY symbol"""
)

SIGNALS_INCREMENTAL_SQL = BACKTEST_SIGNALS_SQL

HISTORY_EXCHANGE_BACKFILL_SQL = """
WITH d AS (
  SELECT DISTINCT ON (seq) seq, symbol, exchange AS old_exchange,
    CASE WHEN strpos(symbol, '.') = 0 THEN NULL
         WHEN split_part(symbol, '.', 2) = '' THEN 'UNKNOWN'
         ELSE split_part(symbol, '.', 2) END AS exchange
  FROM tick_history
)
SELECT seq, symbol, old_exchange, exchange FROM d WHERE old_exchange IS DISTINCT FROM exchange"""


def _ema_float32() -> str:
    w = "(2::FLOAT / (1 + {n})::FLOAT)"
    fast, slow = w.format(n=38), w.format(n=100)
    return f"""
numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS n FROM bars
),
steps(symbol, n, f, s, pf, ps) AS (
  SELECT DISTINCT symbol, 0::BIGINT, 0::FLOAT, 0::FLOAT, 0::FLOAT, 0::FLOAT FROM numbered
  UNION ALL
  SELECT b.symbol, b.n,
         (b.price::FLOAT * {fast})::FLOAT + (r.f * (1::FLOAT - {fast})::FLOAT)::FLOAT,
         (b.price::FLOAT * {slow})::FLOAT + (r.s * (1::FLOAT - {slow})::FLOAT)::FLOAT,
         r.f, r.s
  FROM steps r JOIN numbered b ON b.symbol = r.symbol AND b.n = r.n + 1
),
classified AS (
  SELECT b.*, r.f AS ema_fast, r.s AS ema_slow,
         CASE WHEN r.f > r.s AND r.pf <= r.ps THEN 'Long'
              WHEN r.f < r.s AND r.pf >= r.ps THEN 'Short' ELSE 'None' END AS signal
  FROM numbered b JOIN steps r ON r.symbol = b.symbol AND r.n = b.n
)"""


# The same as ``CLASSIFIED_BARS`` in 32-bit floats.
FLOAT_CLASSIFIED_BARS = _ema_float32()

EMA_FLOAT32_SQL = (
    _with(_TICKS, _bars(_EVENT_ORDER), _ema_float32())
    + "\nSELECT symbol, window_start, price::FLOAT AS price, ema_fast, ema_slow FROM classified"
)

SIGNALS_FLOAT32_SQL = (
    _with(_TICKS, _bars(_EVENT_ORDER), _ema_float32())
    + """
SELECT symbol, window_start, price::FLOAT AS price, ema_fast, ema_slow, signal FROM classified
WHERE signal <> 'None'"""
)

_SPAN_STEPS = _with(
    _TICKS,
    _bars(_EVENT_ORDER),
    """
numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS n FROM bars
),
pairs AS (
  SELECT f.span AS fast_span, s.span AS slow_span
  FROM (VALUES (5), (10), (20), (38)) f(span), (VALUES (50), (100), (200)) s(span)
),
steps(fast_span, slow_span, symbol, n, f, s, pf, ps) AS (
  SELECT p.fast_span, p.slow_span, b.symbol, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
  FROM pairs p, (SELECT DISTINCT symbol FROM numbered) b
  UNION ALL
  SELECT r.fast_span, r.slow_span, b.symbol, b.n,
     b.price * (2::DOUBLE / (1 + r.fast_span)::DOUBLE) + r.f * (1::DOUBLE - 2::DOUBLE / (1 + r.fast_span)::DOUBLE),
     b.price * (2::DOUBLE / (1 + r.slow_span)::DOUBLE) + r.s * (1::DOUBLE - 2::DOUBLE / (1 + r.slow_span)::DOUBLE),
     r.f, r.s
  FROM steps r JOIN numbered b ON b.symbol = r.symbol AND b.n = r.n + 1
)""",
)

CROSSOVER_SPAN_SWEEP_SQL = (
    _SPAN_STEPS
    + """
SELECT CAST(fast_span AS INTEGER) AS fast_span, CAST(slow_span AS INTEGER) AS slow_span, symbol,
       count(*) FILTER (WHERE f > s AND pf <= ps) AS longs,
       count(*) FILTER (WHERE f < s AND pf >= ps) AS shorts
FROM steps WHERE n > 0 GROUP BY ALL"""
)

BARS_RESAMPLED_SQL = (
    _with(_TICKS)
    + """
SELECT CAST(m AS INTEGER) AS window_minutes, symbol, window_start, window_start + to_minutes(CAST(m AS INTEGER)) AS window_end,
       price, event_time
FROM (
  SELECT t.*, m,
         to_timestamp(((epoch_us(event_time) - (1 % m) * 60000000) // (m * 60000000)) * m * 60 + (1 % m) * 60)
           AS window_start
  FROM ticks t, (VALUES (1::BIGINT), (5::BIGINT), (15::BIGINT), (60::BIGINT)) AS sizes(m)
  WHERE price IS NOT NULL AND NOT isnan(price)
)
QUALIFY row_number() OVER (PARTITION BY m, symbol, window_start
                           ORDER BY event_time DESC, ingest_time DESC, seq DESC) = 1"""
)

BACKTEST_TRADES_SQL = (
    EVENT_CLASSIFIED
    + """
SELECT symbol, signal AS side, window_start AS entry_window_start, price AS entry_price,
       lead(window_start) OVER w AS exit_window_start, lead(price) OVER w AS exit_price,
       CASE WHEN price <> 0 THEN (lead(price) OVER w - price) / price * 100.0
                                 * CASE WHEN signal = 'Long' THEN 1.0 ELSE -1.0 END END AS return_pct
FROM classified WHERE signal <> 'None'
WINDOW w AS (PARTITION BY symbol ORDER BY window_start)"""
)

STRATEGY_REPORT_SQL = (
    EVENT_CLASSIFIED
    + """,
pairs AS (
  SELECT symbol, window_start, signal, price, lead(price) OVER (PARTITION BY symbol ORDER BY window_start) AS exit_price
  FROM classified WHERE signal <> 'None'
),
gains AS (
  SELECT *, (exit_price / price - 1) * CASE WHEN signal = 'Long' THEN 100 ELSE -100 END AS gain
  FROM pairs WHERE price > 0 AND isfinite(price) AND exit_price > 0 AND isfinite(exit_price)
),
sums AS (SELECT *, sum(gain) OVER (PARTITION BY symbol ORDER BY window_start) AS total FROM gains),
falls AS (SELECT *, greatest(0, max(total) OVER (PARTITION BY symbol ORDER BY window_start)) - total AS fall FROM sums)
SELECT symbol, count(*) AS trades, count(*) FILTER (WHERE gain > 0) AS wins, sum(gain) AS return_pct,
       max(fall) AS worst_drawdown_pct
FROM falls GROUP BY symbol"""
)

WALK_FORWARD_SPANS_SQL = (
    _SPAN_STEPS
    + """,
gains AS (
  SELECT r.fast_span, r.slow_span, CAST(timezone('UTC', b.window_start) AS DATE) AS day,
         sum(CASE WHEN r.pf > r.ps THEN 1 WHEN r.pf < r.ps THEN -1 ELSE 0 END
             * CASE WHEN b.price > 0 AND isfinite(b.price) AND p.price > 0 AND isfinite(p.price)
                    THEN b.price / p.price - 1 ELSE 0 END) AS gain
  FROM steps r JOIN numbered b ON b.symbol = r.symbol AND b.n = r.n
  LEFT JOIN numbered p ON p.symbol = r.symbol AND p.n = r.n - 1
  GROUP BY ALL
),
trained AS (
  SELECT *, sum(gain) OVER (PARTITION BY fast_span, slow_span ORDER BY day
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS train_gain
  FROM gains
),
best AS (SELECT day, max(train_gain) AS top FROM trained GROUP BY day)
SELECT t.day, CAST(t.fast_span AS INTEGER) AS fast_span, CAST(t.slow_span AS INTEGER) AS slow_span,
       t.train_gain, t.gain AS test_gain, d.gain AS default_gain
FROM trained t JOIN best USING (day) JOIN gains d ON d.day = t.day AND d.fast_span = 38 AND d.slow_span = 100
WHERE t.train_gain >= top - 1e-9
QUALIFY row_number() OVER (PARTITION BY t.day ORDER BY t.fast_span, t.slow_span) = 1"""
)


def _live(part: str) -> str:
    """The same steps over the ticks that were not late, under names of their own."""
    return re.sub(r"\b(priced|bars|numbered|steps|classified)\b", r"live_\1", part)


SIGNAL_CORRECTIONS_SQL = (
    _LATE
    + """,
live_priced AS (
  SELECT * FROM priced
  WHERE seq NOT IN (SELECT seq FROM scanned WHERE window_end <= prior_max - INTERVAL 5 SECOND)
),"""
    + ",".join([_bars(_EVENT_ORDER), _ema(), _live(_bars(_EVENT_ORDER)), _live(_ema())])
    + """
SELECT coalesce(n.symbol, o.symbol) AS symbol, coalesce(n.window_start, o.window_start) AS window_start,
       CASE WHEN o.signal IS NULL THEN 'added' WHEN n.signal IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       o.signal AS old_signal, o.price AS old_price, n.signal, n.price
FROM (SELECT * FROM live_classified WHERE signal <> 'None') o
FULL JOIN (SELECT * FROM classified WHERE signal <> 'None') n ON o.symbol = n.symbol AND o.window_start = n.window_start
WHERE o.signal IS DISTINCT FROM n.signal OR o.price IS DISTINCT FROM n.price"""
)

SIGNAL_OUTCOMES_SQL = (
    EVENT_CLASSIFIED
    + """,
later AS (
  SELECT b.signal, h.horizon_min, b.price, arg_max(l.price, l.window_start) AS later_price
  FROM classified b CROSS JOIN (SELECT unnest([5, 30, 60, 240])::INTEGER AS horizon_min) h
  JOIN classified l ON l.symbol = b.symbol AND l.window_start > b.window_start
                   AND l.window_start <= b.window_start + to_minutes(h.horizon_min)
  GROUP BY b.symbol, b.window_start, b.signal, h.horizon_min, b.price
)
SELECT signal, horizon_min, count(*) AS bars, count(*) FILTER (WHERE later_price > price) AS rising,
       median((later_price / price - 1) * 100) AS median_return_pct
FROM later WHERE price > 0 AND isfinite(price) AND later_price > 0 AND isfinite(later_price)
GROUP BY signal, horizon_min"""
)
