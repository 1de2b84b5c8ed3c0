"""Reference SQL (DuckDB dialect) for the maintenance jobs: each equals a one-pass result."""

from tickwise.plans.history_sql import (
    BARS_MERGE_LATE_SQL,
    EMA_STATE_UPSERT_SQL,
    HISTORY_EXCHANGE_BACKFILL_SQL,
    SIGNALS_INCREMENTAL_SQL,
)

__all__ = [
    "BARS_MERGE_LATE_SQL",
    "EMA_STATE_UPSERT_SQL",
    "HISTORY_EXCHANGE_BACKFILL_SQL",
    "SIGNALS_INCREMENTAL_SQL",
]
