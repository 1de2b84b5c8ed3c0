"""Per-symbol EMA state across micro-batches: the streaming crossover detector.

Closed bars reach a ``transformWithStateInPandas`` processor keyed by
symbol. Its value state holds the symbol's last fast and slow averages
(zero before its first bar). In each micro-batch the processor sorts the
symbol's new bars by window start, steps both averages with the same kernel
as the batch jobs, classifies each bar and emits the Long and Short bars.
State lives in the RocksDB state store and is checkpointed with the query,
so a restart continues from the stored averages. State never expires: a
symbol's state is two doubles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tickwise import settings
from tickwise.operators.ema import _scan_double, _scan_float32
from tickwise.workers import ship_by_value

ship_by_value(__name__)

EMA_STATE = T.StructType([T.StructField("ema_fast", T.DoubleType()), T.StructField("ema_slow", T.DoubleType())])

TWO_RULES_STATE = T.StructType([T.StructField(f"{rules}_{span}", T.DoubleType()) for rules in ("original", "new") for span in ("fast", "slow")])


def _in_order(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """A symbol's new bars of a micro-batch by window start."""
    return pd.concat(list(rows), ignore_index=True).sort_values("window_start", kind="stable", ignore_index=True)


def _signals(now: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
    """``Long``, ``Short`` or None for each bar, from the (fast, slow) averages after and before it."""
    long_ = (now[0] > now[1]) & (before[0] <= before[1])
    short = (now[0] < now[1]) & (before[0] >= before[1])
    return np.where(long_, settings.LONG, np.where(short, settings.SHORT, None))


class CrossoverProcessor(StatefulProcessor):
    """Steps a symbol's fast and slow averages over its bars and emits crossings."""

    def __init__(self, fast: int, slow: int, columns: list[str]):
        self.fast = fast
        self.slow = slow
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("ema", EMA_STATE)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        """Start a symbol from stored averages instead of zero."""
        self.state.update((float(initialState["ema_fast"].iloc[0]), float(initialState["ema_slow"].iloc[0])))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = _in_order(rows)
        if pdf.empty:
            return
        symbol = key[0]
        stored = self.state.get()
        carry = (symbol, [float(stored[0]), float(stored[1])]) if stored is not None else None
        n = len(pdf)
        out = [np.empty(n), np.empty(n)]
        prev = [np.empty(n), np.empty(n)]
        keys = np.full(n, symbol, dtype=object)
        carry = _scan_double(keys, pdf["price"].to_numpy(dtype=np.float64), [self.fast, self.slow], out, prev, carry)
        self.state.update((carry[1][0], carry[1][1]))
        signal = _signals(out, prev)
        hit = pd.notna(signal)
        if not hit.any():
            return
        out_df = pdf.loc[hit].copy()
        out_df["ema_fast"] = out[0][hit]
        out_df["ema_slow"] = out[1][hit]
        out_df["signal"] = signal[hit]
        yield out_df[self.columns]

    def close(self) -> None:
        pass


class TwoRulesProcessor(StatefulProcessor):
    """Steps the averages of two rule sets over the same windows and emits the bars where either signals.

    The original rules take ``original_price``, the last tick to arrive, and 32-bit floats; the
    new ones take ``price`` and doubles.
    """

    def __init__(self, fast: int, slow: int):
        self.spans = [fast, slow]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("averages", TWO_RULES_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = _in_order(rows)
        if pdf.empty:
            return
        stored = self.state.get()
        symbols, found, after = np.full(len(pdf), key[0], dtype=object), {}, []
        for column, scan, kind, at in (("original_price", _scan_float32, np.float32, 0), ("price", _scan_double, np.float64, 2)):
            now, before = ([np.empty(len(pdf), kind) for _ in self.spans] for _ in range(2))
            carry = (key[0], [kind(x) for x in stored[at : at + 2]]) if stored is not None else None
            carry = scan(symbols, pdf[column].to_numpy(dtype=np.float64), self.spans, now, before, carry)
            found[column] = _signals(now, before)
            after += [float(x) for x in carry[1]]
        self.state.update(tuple(after))
        out = pdf[["symbol", "window_start", "window_end"]].copy()
        for prefix in ("original_", ""):
            signal = found[f"{prefix}price"]
            out[f"{prefix}signal"] = signal
            out[f"{prefix}price"] = pdf[f"{prefix}price"].where(pd.notna(signal))
        yield out[pd.notna(out["signal"]) | pd.notna(out["original_signal"])]

    def close(self) -> None:
        pass


def stream_two_rules(bars: DataFrame, fast: int = settings.FAST_SPAN, slow: int = settings.SLOW_SPAN) -> DataFrame:
    """Bars of a stream that signal by the original or by the new rules; the columns of the silent rule set are NULL."""
    settings.check_spans(fast, slow)
    schema = "symbol string, window_start timestamp, window_end timestamp, original_signal string, original_price double, signal string, price double"
    return bars.groupBy("symbol").transformWithStateInPandas(TwoRulesProcessor(fast, slow), schema, "Append", "None")


def stream_crossover(bars: DataFrame, fast: int = settings.FAST_SPAN, slow: int = settings.SLOW_SPAN, start: DataFrame | None = None) -> DataFrame:
    """Long and Short bars of a stream of closed bars, with ``ema_fast``, ``ema_slow``, ``signal``.

    ``start`` holds averages to begin with (``symbol``, ``ema_fast``, ``ema_slow``, one row for
    each symbol); other symbols begin at zero. It is read when the query first starts, and
    a restart goes on from the query's own state.

    Needs the RocksDB state store (see ``tickwise.session.use_rocksdb_state``).
    """
    settings.check_spans(fast, slow)
    fields = [*bars.schema.fields, *EMA_STATE.fields, T.StructField("signal", T.StringType())]
    schema = T.StructType(fields)
    processor = CrossoverProcessor(fast, slow, [f.name for f in fields])
    stored = start.select("symbol", "ema_fast", "ema_slow").groupBy("symbol") if start is not None else None
    return bars.groupBy("symbol").transformWithStateInPandas(processor, schema, "Append", "None", stored)
