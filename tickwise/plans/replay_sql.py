"""Reference SQL (DuckDB dialect) for the replay jobs, used by the tests.

DuckDB writes a double as its shortest round-trip text, which is then laid
out as plain decimal with a small regex rewrite of any exponent.
"""

ENCODE_TICKS_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) seq, symbol, security_type, price, event_time FROM tick_history),
p AS (
  SELECT *, CASE WHEN price IS NULL OR NOT isfinite(price) THEN ''
                 ELSE rtrim(rtrim(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 20)) AS VARCHAR), '0'), '.') END AS price_text
  FROM t
)
SELECT seq,
       coalesce(symbol, '') || ',' || coalesce(security_type, '') || ',' ||
       CASE WHEN price_text IN ('', '-0') THEN replace(price_text, '-0', '0') ELSE price_text END || ',' ||
       coalesce(strftime(timezone('UTC', event_time), '%H:%M:%S.%g'), '') || ',' ||
       coalesce(strftime(timezone('UTC', event_time), '%d-%m-%Y'), '') AS value
FROM p"""

PUBLISH_ROUNDTRIP_SQL = """
WITH e AS (""" + ENCODE_TICKS_SQL + """)
SELECT e.seq, e.value, t.symbol AS msg_key
FROM e JOIN (SELECT DISTINCT ON (seq) seq, symbol FROM tick_history) t USING (seq)"""
