"""Exponential moving averages of bar closes, per symbol, from zero.

For a span ``n`` the weight is ``a = 2 / (1 + n)`` and each bar steps
``e = close * a + e_prev * (1 - a)`` with ``e_prev = 0`` before a symbol's
first bar. There is no warm-up, gap filling or daily reset: one bar is one
step however long ago the previous bar was.

This recurrence is the one piece no built-in Spark expression states: a
window frame cannot feed a row's result into the next row, and the closed
form with ``(1-a)^-k`` overflows a double after some thousand bars. We
therefore run it as an ordered scan: bars are hash-partitioned by symbol and
sorted by (symbol, window_start) inside each partition, and ``mapInPandas``
walks each partition once in Arrow batches, carrying only the current
symbol's averages across batch boundaries. No group is ever collected:
memory per task is one Arrow batch, whatever the number of bars a symbol
has, and a symbol has at most one bar per window (288 a day) whatever its
tick volume. Each step is evaluated exactly in the stated form, in double or
in 32-bit float arithmetic, so results match a sequential evaluation bit for
bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import settings
from tickwise.workers import ship_by_value

ship_by_value(__name__)


def ema_weight(span: int) -> float:
    return 2.0 / (1.0 + span)


def _start(inits, i, m, zero):
    """Starting averages of a symbol whose first row here is ``i``: stored values or zero."""
    if inits is None:
        return [zero] * m
    out = []
    for j in range(m):
        v = inits[j][i]
        out.append(zero if v != v else type(zero)(v))
    return out


def _scan_double(keys, prices, spans, out, prev, carry, inits=None):
    """Step every span along rows sorted by key. ``carry`` is (key, [e...]) or None."""
    weights = [ema_weight(s) for s in spans]
    keeps = [1.0 - w for w in weights]
    m = len(spans)
    cur_key, state = carry if carry is not None else (None, None)
    for i in range(len(keys)):
        k = keys[i]
        if state is None or k != cur_key:
            cur_key = k
            state = _start(inits, i, m, 0.0)
        p = float(prices[i])
        for j in range(m):
            e = state[j]
            prev[j][i] = e
            e = p * weights[j] + e * keeps[j]
            state[j] = e
            out[j][i] = e
    return (cur_key, state) if state is not None else carry


def _scan_float32(keys, prices, spans, out, prev, carry, inits=None):
    f32 = np.float32
    weights = [f32(2.0) / f32(1 + s) for s in spans]
    keeps = [f32(1.0) - w for w in weights]
    m = len(spans)
    zero = f32(0.0)
    cur_key, state = carry if carry is not None else (None, None)
    for i in range(len(keys)):
        k = keys[i]
        if state is None or k != cur_key:
            cur_key = k
            state = _start(inits, i, m, zero)
        p = f32(prices[i])
        for j in range(m):
            e = state[j]
            prev[j][i] = e
            e = f32(f32(p * weights[j]) + f32(e * keeps[j]))
            state[j] = e
            out[j][i] = e
    return (cur_key, state) if state is not None else carry


def _make_scanner(spans: Sequence[int], precision: str, key: str, price: str, init_cols=None):
    spans = list(spans)
    dtype = np.float64 if precision == "double" else np.float32
    step = _scan_double if precision == "double" else _scan_float32

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            n = len(pdf)
            keys = pdf[key].to_numpy(dtype=object)
            prices = pdf[price].to_numpy(dtype=np.float64)
            out = [np.empty(n, dtype=dtype) for _ in spans]
            prev = [np.empty(n, dtype=dtype) for _ in spans]
            inits = None
            if init_cols:
                inits = [pdf[c].to_numpy(dtype=np.float64, na_value=np.nan) for c in init_cols]
            carry = step(keys, prices, spans, out, prev, carry, inits)
            for j, s in enumerate(spans):
                pdf[f"ema_{s}"] = out[j]
                pdf[f"prev_{s}"] = prev[j]
            yield pdf

    return scan


def ema_scan(
    bars: DataFrame,
    spans: Sequence[int],
    precision: str = "double",
    key: str = "symbol",
    order: str = "window_start",
    price: str = "price",
    init_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``ema_<span>`` and ``prev_<span>`` (the value before this bar) for each span.

    ``init_cols`` (one per span) name columns holding a symbol's stored
    averages, read from its first row; NULL there means a new symbol that
    starts from zero. This lets a run continue from a saved state.

    ``precision`` is ``"double"`` or ``"float"``; with ``"float"`` the close is
    rounded to a 32-bit float and every operation is rounded to 32 bits, and
    the new columns are FLOAT.
    """
    if precision not in ("double", "float"):
        raise ValueError("precision must be 'double' or 'float'")
    spans = list(dict.fromkeys(int(s) for s in spans))
    if not spans or min(spans) < 1:
        raise ValueError("spans must be positive integers")
    out_type = T.DoubleType() if precision == "double" else T.FloatType()
    fields = list(bars.schema.fields)
    for s in spans:
        fields += [T.StructField(f"ema_{s}", out_type), T.StructField(f"prev_{s}", out_type)]
    ordered = bars.repartition(key).sortWithinPartitions(key, order)
    if init_cols is not None and len(init_cols) != len(spans):
        raise ValueError("give one starting column per span")
    scanner = _make_scanner(spans, precision, key, price, list(init_cols) if init_cols else None)
    return ordered.mapInPandas(scanner, T.StructType(fields))


def with_crossover_emas(
    bars: DataFrame,
    fast: int = settings.FAST_SPAN,
    slow: int = settings.SLOW_SPAN,
    precision: str = "double",
    init_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``ema_fast``, ``ema_slow`` and the previous bar's pair ``prev_fast``, ``prev_slow``."""
    settings.check_spans(fast, slow)
    scanned = ema_scan(bars, [fast, slow], precision, init_cols=init_cols)
    return (
        scanned.withColumnRenamed(f"ema_{fast}", "ema_fast")
        .withColumnRenamed(f"ema_{slow}", "ema_slow")
        .withColumnRenamed(f"prev_{fast}", "prev_fast")
        .withColumnRenamed(f"prev_{slow}", "prev_slow")
    )


def final_ema_state(classified: DataFrame) -> DataFrame:
    """Each symbol's state after its last bar: what a continuing run needs.

    ``classified`` holds one row per bar with ``ema_fast``, ``ema_slow`` and
    ``signal``. The result has ``last_window_start``, ``bars``, the averages
    at the last bar and ``last_signal``, the latest Long or Short (NULL if none).
    """
    signalled = F.when(F.col("signal") != F.lit(settings.NONE), F.col("window_start"))
    return classified.groupBy("symbol").agg(
        F.max("window_start").alias("last_window_start"),
        F.count(F.lit(1)).alias("bars"),
        F.max_by("ema_fast", "window_start").alias("ema_fast"),
        F.max_by("ema_slow", "window_start").alias("ema_slow"),
        F.max_by("signal", signalled).alias("last_signal"),
    )
