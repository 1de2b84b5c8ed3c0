"""Reference SQL (DuckDB dialect) for the streaming jobs, used by the tests.

With all input present at the start, a stream's final output is the batch
result restricted to windows that the final watermark has closed: those
ending at or before the newest valid event time minus 5 seconds.
"""

from tickwise.plans import history_sql, topic_sql

_FINAL_WATERMARK = """(SELECT max(event_time) - INTERVAL 5 SECOND FROM tick_history
                       WHERE event_time IS NOT NULL AND epoch_us(event_time) > 0)"""

STREAM_WINDOW_CLOSE_SQL = f"SELECT * FROM ({history_sql.WINDOW_CLOSE_SQL}) WHERE window_end <= {_FINAL_WATERMARK}"

STREAM_BARS_SINK_SQL = STREAM_WINDOW_CLOSE_SQL

STREAM_CROSSOVER_SQL = (
    history_sql.EVENT_CLASSIFIED
    + f"""
SELECT symbol, window_start, price, ema_fast, ema_slow, signal FROM classified
WHERE signal <> 'None' AND window_end <= {_FINAL_WATERMARK}"""
)

STREAM_SIGNAL_COUNTS_SQL = (
    history_sql.EVENT_CLASSIFIED
    + f"""
SELECT symbol, count(*) FILTER (WHERE signal = 'Long') AS longs, count(*) FILTER (WHERE signal = 'Short') AS shorts,
       max(window_start) AS last_signal_start
FROM classified WHERE signal <> 'None' AND window_end <= {_FINAL_WATERMARK} GROUP BY symbol"""
)

STREAM_SOURCE_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", broker_time, msg_key, value FROM tick_messages"""

STREAM_INGEST_TICKS_SQL = topic_sql.VALID_TICKS_SQL

STREAM_TICK_QUALITY_SQL = topic_sql.TICK_QUALITY_BY_SYMBOL_SQL
