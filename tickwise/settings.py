"""Defaults of the signal job. Every operator takes these as parameters."""

# Bars: 5-minute event-time windows starting one minute past each 5-minute mark
# (:01, :06, :11, ...).
WINDOW_MINUTES = 5
WINDOW_OFFSET_MINUTES = 1

# Exponential moving average spans of the crossover strategy.
FAST_SPAN = 38
SLOW_SPAN = 100

# Streaming: how far the event-time watermark trails the newest valid tick.
WATERMARK_DELAY_SECONDS = 5

# The default watchlist name in the watch_entries table.
DEFAULT_WATCHLIST = "core"

# Signal spellings.
LONG = "Long"
SHORT = "Short"
NONE = "None"

# Wide quote rows: zero-based positions of the five tick fields.
FEED_SYMBOL_POS = 0
FEED_SECURITY_TYPE_POS = 1
FEED_PRICE_POS = 21
FEED_TIME_POS = 23
FEED_DATE_POS = 26
# A quote line needs this many fields to carry the trade date.
FEED_MIN_FIELDS = FEED_DATE_POS + 1


def check_spans(fast: int, slow: int) -> None:
    """Reject span pairs the crossover rule cannot use, before any job starts."""
    if not (isinstance(fast, int) and isinstance(slow, int)):
        raise ValueError(f"spans must be integers, got {fast!r} and {slow!r}")
    if not 1 <= fast < slow:
        raise ValueError(f"need 1 <= fast < slow, got fast={fast} slow={slow}")
