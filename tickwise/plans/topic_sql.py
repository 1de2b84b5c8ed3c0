"""Reference SQL (DuckDB dialect) for the topic jobs, used by the tests.

The decoding rules are restated here with DuckDB's own string, regular
expression and date functions over the table ``tick_messages``.
"""

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_RECORDS = """
records AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", broker_time, msg_key, value
  FROM tick_messages
),
fields AS (
  SELECT *, string_split(value, ',') AS f FROM records
),
decoded AS (
  SELECT partition, "offset", value, f,
    f[1] AS symbol,
    CASE WHEN strpos(f[1], '.') = 0 THEN NULL
         WHEN split_part(f[1], '.', 2) = '' THEN 'UNKNOWN'
         ELSE split_part(f[1], '.', 2) END AS exchange,
    f[2] AS security_type,
    CASE WHEN regexp_full_match(trim(f[3], {ws}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(f[3], {ws}) AS DOUBLE))
         THEN TRY_CAST(trim(f[3], {ws}) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(replace(replace(f[4], ':', '-'), '.', '-'),
                                '([01][0-9]|2[0-3])-[0-5][0-9]-[0-5][0-9]-[0-9]{{3}}')
          AND regexp_full_match(f[5], '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
         THEN timezone('UTC', try_strptime(f[5] || '-' || replace(replace(f[4], ':', '-'), '.', '-'),
                                           '%d-%m-%Y-%H-%M-%S-%g')) END AS event_time,
    broker_time AS ingest_time
  FROM fields
),
reasons AS (
  SELECT *,
    CASE WHEN coalesce(len(f), 0) < 5 THEN 'too_few_fields'
         WHEN f[4] IS NULL OR trim(f[4], {ws}) = '' THEN 'blank_time'
         WHEN f[5] IS NULL OR trim(f[5], {ws}) = '' THEN 'blank_date'
         WHEN event_time IS NULL OR epoch_us(event_time) <= 0 THEN 'bad_event_time'
         WHEN f[3] <> '' AND price IS NULL THEN 'bad_price' END AS reason
  FROM decoded
)""".format(ws=_WS)

_WITH = "WITH " + _RECORDS
_TICKS = 'partition, "offset", symbol, exchange, security_type, price, event_time, ingest_time'
_VALID = "event_time IS NOT NULL AND epoch_us(event_time) > 0"

# For other modules: the decoded records to add further tables to, and the test of a valid tick.
DECODED_RECORDS = "WITH RECURSIVE " + _RECORDS
VALID = _VALID

DEDUPE_MESSAGES_SQL = """
SELECT partition, "offset", any_value(broker_time) AS broker_time, any_value(msg_key) AS msg_key,
       any_value(value) AS value, count(*) AS copies
FROM tick_messages GROUP BY partition, "offset"
"""

DECODE_TICKS_SQL = _WITH + f"\nSELECT {_TICKS} FROM decoded"

VALID_TICKS_SQL = _WITH + f"\nSELECT {_TICKS} FROM decoded WHERE {_VALID}"

MESSAGES_TO_TICKS_SQL = VALID_TICKS_SQL

TICK_PRICE_SQL = _WITH + '\nSELECT partition, "offset", f[3] AS price_text, price FROM decoded'

TICK_EVENT_TIME_SQL = (
    _WITH + '\nSELECT partition, "offset", f[4] AS time_text, f[5] AS date_text, event_time FROM decoded'
)

TICK_EXCHANGE_SQL = _WITH + '\nSELECT partition, "offset", symbol, exchange FROM decoded'

QUARANTINE_TICKS_SQL = _WITH + '\nSELECT partition, "offset", value, reason FROM reasons WHERE reason IS NOT NULL'

TICK_QUALITY_BY_SYMBOL_SQL = (
    _WITH
    + f"""
SELECT symbol, count(*) AS records,
       count(*) FILTER (WHERE {_VALID}) AS valid,
       count(*) FILTER (WHERE {_VALID} AND price IS NOT NULL) AS priced,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'blank_time') AS blank_time,
       count(*) FILTER (WHERE reason = 'blank_date') AS blank_date,
       count(*) FILTER (WHERE reason = 'bad_event_time') AS bad_event_time,
       count(*) FILTER (WHERE reason = 'bad_price') AS bad_price
FROM reasons GROUP BY symbol"""
)

EXCHANGE_TICK_COUNTS_SQL = (
    _WITH
    + f"""
SELECT exchange, count(*) AS records, count(*) FILTER (WHERE {_VALID}) AS valid,
       count(*) FILTER (WHERE {_VALID} AND price IS NOT NULL) AS priced
FROM decoded GROUP BY exchange"""
)

SYMBOL_TICK_TOPK_SQL = (
    _WITH
    + f"""
SELECT CAST(row_number() OVER (ORDER BY ticks DESC, symbol) AS INTEGER) AS rank, symbol, ticks FROM (
  SELECT symbol, count(*) AS ticks FROM decoded WHERE {_VALID} GROUP BY symbol
) ORDER BY ticks DESC, symbol LIMIT 10"""
)

PARTITION_SKEW_SQL = (
    _WITH
    + """
SELECT partition, count(*) AS records, count(msg_key) AS keyed,
       count(DISTINCT split_part(value, ',', 1)) AS symbols,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time,
       max("offset") AS max_offset
FROM records GROUP BY partition"""
)

RETRY_DUPLICATES_SQL = (
    _WITH
    + """
SELECT value, count(*) AS records, count(DISTINCT partition) AS partitions,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM records GROUP BY value HAVING count(*) >= 2"""
)

BARS_BATCH_SQL = (
    _WITH
    + f"""
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, price, event_time FROM (
  SELECT *, to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 60) AS window_start
  FROM decoded WHERE {_VALID} AND price IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY symbol, window_start
                           ORDER BY event_time DESC, ingest_time DESC, partition DESC, "offset" DESC) = 1"""
)

BARS_VWAP_SQL = (
    _WITH.replace("tick_messages", "sized_messages")
    + f""",
priced AS (
  SELECT *, to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 60) AS window_start,
         CASE WHEN regexp_full_match(trim(f[6], {_WS}), '[0-9]{{1,9}}') THEN nullif(trim(f[6], {_WS})::BIGINT, 0) END AS size
  FROM decoded WHERE {_VALID} AND price IS NOT NULL
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       arg_max(price, (event_time, ingest_time, partition, "offset")) AS price,
       coalesce(sum(size), 0)::BIGINT AS volume, sum(price * size) / sum(size) AS vwap
FROM priced GROUP BY symbol, window_start"""
)

SYMBOL_TICK_HEAVY_HITTERS_SQL = (
    _WITH
    + f"""
SELECT symbol, count(*) AS ticks_est FROM decoded WHERE {_VALID} GROUP BY symbol
HAVING count(*) >= 0.01 * (SELECT count(*) FROM decoded WHERE {_VALID})"""
)

WATCHED_TOPIC_SIGNALS_SQL = (
    "WITH RECURSIVE "
    + _RECORDS
    + f""",
bars AS (
  SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, price, event_time FROM (
    SELECT *, to_timestamp(((epoch_us(event_time) - 60000000) // 300000000) * 300 + 60) AS window_start
    FROM decoded WHERE {_VALID} AND price IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start
                             ORDER BY event_time DESC, ingest_time DESC, partition DESC, "offset" DESC) = 1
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
       CASE WHEN r.f > r.s AND r.pf <= r.ps THEN 'Long' ELSE 'Short' END AS signal
FROM numbered b JOIN steps r ON r.symbol = b.symbol AND r.n = b.n
WHERE ((r.f > r.s AND r.pf <= r.ps) OR (r.f < r.s AND r.pf >= r.ps))
  AND b.symbol IN (SELECT symbol FROM watch_entries WHERE list_name = 'core')"""
)
