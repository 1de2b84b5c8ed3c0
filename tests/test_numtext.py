"""Shortest round-trip number text in JVM expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickwise.functions.numtext import with_float_text, with_plain_decimal_text


def _java_float_text(x: float) -> str:
    f = np.float32(x)
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    digits, _, exp = np.format_float_scientific(f, unique=True, trim="-").partition("e")
    sign = "-" if digits.startswith("-") else ""
    mant = digits.lstrip("-").replace(".", "")
    e = int(exp)
    if 1e-3 <= abs(float(f)) < 1e7:
        if e >= 0:
            whole = (mant + "0" * (e + 1))[: e + 1]
            frac = mant[e + 1 :] or "0"
        else:
            whole, frac = "0", "0" * (-e - 1) + mant
        return f"{sign}{whole}.{frac}"
    return f"{sign}{mant[0]}.{mant[1:] or '0'}E{e}"


def test_float_and_plain_text(spark):
    rng = np.random.default_rng(2)
    values = list(np.round(rng.uniform(0, 2000, 3000), 2)) + list(rng.lognormal(0, 8, 3000)) + [
        26.44, 12.0, 1e-4, 1.5e7, 9999999.0, 0.001, 0.00099, 1200.0, 0.0, -3.1, 0.1, 2e23,
    ]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    out = with_plain_decimal_text(with_float_text(df, F.col("x"), "f"), F.col("x"), "p").collect()
    for r in out:
        assert r.f == _java_float_text(r.x), r
        assert float(r.p) == r.x and "e" not in r.p.lower(), r
        shortest = repr(r.x).lower().split("e")[0].replace("-", "").replace(".", "").strip("0")
        assert len(r.p.replace("-", "").replace(".", "").strip("0")) == len(shortest), r


def test_non_finite_and_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    out = with_plain_decimal_text(with_float_text(df, F.col("x"), "f"), F.col("x"), "p").collect()
    assert [(r.f, r.p) for r in out] == [(None, None), ("NaN", None), ("Infinity", None)]
