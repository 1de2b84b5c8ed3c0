"""Reference SQL (DuckDB dialect) for the quote-file jobs, used by the tests."""

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_WIDE = "WITH RECURSIVE wide AS (SELECT file_name, line_no, string_split(line, ',') AS fields FROM feed_lines WHERE line_no <> 1)"

_PROJECTED = (
    _WIDE
    + """,
projected AS (
  SELECT file_name, line_no, fields[1] AS symbol, fields[2] AS security_type, fields[22] AS price,
         fields[24] AS time, fields[27] AS date
  FROM wide
)"""
)

SCAN_WIDE_CSV_SQL = _WIDE + "\nSELECT * FROM wide"

PROJECT_TICKS_SQL = _PROJECTED + "\nSELECT * FROM projected"

DROP_BLANK_TIME_SQL = _PROJECTED + f"\nSELECT * FROM projected WHERE time IS NOT NULL AND trim(time, {_WS}) <> ''"

FEED_LINE_REJECTS_SQL = """
SELECT file_name, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, line
FROM feed_lines WHERE line_no <> 1 AND len(string_split(line, ',')) < 27"""

FEED_PUBLISH_SQL = (
    _PROJECTED
    + f"""
SELECT file_name, line_no,
       concat_ws(',', coalesce(symbol, ''), coalesce(security_type, ''), coalesce(price, ''),
                 coalesce(time, ''), coalesce(date, '')) AS value
FROM projected WHERE time IS NOT NULL AND trim(time, {_WS}) <> ''"""
)

_DECODED = f"""
messages AS (
  SELECT file_name, line_no, string_split(concat_ws(',', coalesce(symbol, ''), coalesce(security_type, ''),
         coalesce(price, ''), coalesce(time, ''), coalesce(date, '')), ',') AS f
  FROM projected WHERE time IS NOT NULL AND trim(time, {_WS}) <> ''
),
decoded AS (
  SELECT file_name, line_no, f[1] AS symbol,
    CASE WHEN regexp_full_match(trim(f[3], {_WS}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(f[3], {_WS}) AS DOUBLE))
         THEN TRY_CAST(trim(f[3], {_WS}) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(replace(replace(f[4], ':', '-'), '.', '-'),
                                '([01][0-9]|2[0-3])-[0-5][0-9]-[0-5][0-9]-[0-9]{{3}}')
          AND regexp_full_match(f[5], '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
         THEN timezone('UTC', try_strptime(f[5] || '-' || replace(replace(f[4], ':', '-'), '.', '-'),
                                           '%d-%m-%Y-%H-%M-%S-%g')) END AS event_time
  FROM messages
)"""

# For other modules: the decoded ticks of the quote files as tables to put after WITH RECURSIVE.
DECODED_FEED = _PROJECTED.removeprefix("WITH RECURSIVE ") + "," + _DECODED

SIGNALS_FROM_FEED_SQL = (
    _PROJECTED
    + ","
    + _DECODED
    + """,
bars AS (
  SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, price, event_time, file_name, line_no
  FROM (SELECT *, to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 60) AS window_start
        FROM decoded WHERE event_time IS NOT NULL AND epoch_us(event_time) > 0 AND price IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY event_time DESC, file_name DESC, line_no DESC) = 1
),
numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS n FROM bars
),
steps(symbol, n, f, s, pf, ps) AS (
  SELECT DISTINCT symbol, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM numbered
  UNION ALL
  SELECT b.symbol, b.n,
         b.price * (2::DOUBLE / 39::DOUBLE) + r.f * (1::DOUBLE - 2::DOUBLE / 39::DOUBLE),
         b.price * (2::DOUBLE / 101::DOUBLE) + r.s * (1::DOUBLE - 2::DOUBLE / 101::DOUBLE),
         r.f, r.s
  FROM steps r JOIN numbered b ON b.symbol = r.symbol AND b.n = r.n + 1
)
SELECT b.symbol, b.window_start, b.window_end, b.price, b.event_time, r.f AS ema_fast, r.s AS ema_slow,
       CASE WHEN r.f > r.s AND r.pf <= r.ps THEN 'Long' ELSE 'Short' END AS signal, b.file_name, b.line_no
FROM numbered b JOIN steps r ON r.symbol = b.symbol AND r.n = b.n
WHERE ((r.f > r.s AND r.pf <= r.ps) OR (r.f < r.s AND r.pf >= r.ps))
  AND b.symbol IN (SELECT symbol FROM watch_entries WHERE list_name = 'core')"""
)
