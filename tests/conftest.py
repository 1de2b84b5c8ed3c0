"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR. The
session time zone is UTC unless TICKWISE_SESSION_TZ names another; results
must not depend on it.
"""

from __future__ import annotations

import os
import tempfile

import pytest

TABLES = ["tick_messages", "sized_messages", "tick_history", "feed_lines", "instruments", "watch_entries"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tickwise-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tickwise-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", os.environ.get("TICKWISE_SESSION_TZ", "UTC"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(sf: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir(sf), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf, key):
    import pandas as pd

    out = pdf.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    for c in out.columns:
        if out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and type(sample.iloc[0]).__name__ == "date":
                out[c] = pd.to_datetime(out[c])
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    return out.sort_values(list(key)).reset_index(drop=True)


def _plain(x):
    import numpy as np
    import pandas as pd

    if isinstance(x, np.ndarray):
        return [_plain(v) for v in x.tolist()]
    if isinstance(x, (list, tuple)):
        return [_plain(v) for v in x]
    if x is None or (not isinstance(x, (str, bytes)) and pd.isna(x)):
        return None
    return x


def spark_pdf(df):
    rows = df.collect()
    import pandas as pd

    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_frames_match(actual_df, expected_pdf, key, float_tol: float = 0.0):
    """Compare a Spark result with a pandas frame row for row, ordered by ``key``."""
    import numpy as np
    import pandas as pd

    actual = spark_pdf(actual_df)
    assert list(actual.columns) == list(expected_pdf.columns), (list(actual.columns), list(expected_pdf.columns))
    assert len(actual) == len(expected_pdf), (len(actual), len(expected_pdf))
    if len(actual) == 0:
        return
    a = _normalise(actual, key)
    e = _normalise(expected_pdf, key)
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(ev) or pd.api.types.is_float_dtype(av):
            av = av.astype("float64").to_numpy()
            ev = ev.astype("float64").to_numpy()
            both_nan = np.isnan(av) & np.isnan(ev)
            if float_tol:
                ok = both_nan | np.isclose(av, ev, rtol=float_tol, atol=float_tol)
            else:
                ok = both_nan | (av == ev)
            assert ok.all(), f"column {c}: {np.flatnonzero(~ok)[:5]} {av[~ok][:5]} vs {ev[~ok][:5]}"
        else:
            left = [_plain(x) for x in av.astype(object).tolist()]
            right = [_plain(x) for x in ev.astype(object).tolist()]
            if left != right:
                bad = [i for i, (x, y) in enumerate(zip(left, right)) if x != y][:5]
                raise AssertionError(f"column {c} differs at {bad}: {[left[i] for i in bad]} vs {[right[i] for i in bad]}")
