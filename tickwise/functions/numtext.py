"""Writing numbers as the shortest decimal text that reads back to the same value.

Alerts print a price the way a 32-bit float prints (``26.44``, ``12.0``,
``1.0E-4``), and replayed tick messages print a double as plain decimal text
(``26.44``, ``0.0001``, ``1200``). Both need the fewest significant digits
that round back to the value. We find them with JVM expressions only: try
1, 2, ... significant digits in scientific notation and keep the first that
casts back to the same value, then lay the digits out.

The work is split over several projections (``with_float_text`` and
``with_plain_decimal_text`` add one column to a DataFrame) so that each
intermediate is computed once and the generated code stays small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Significant digits that always suffice to round-trip a value.
FLOAT_DIGITS = 9
DOUBLE_DIGITS = 17


def _even_neighbour(text: Column) -> Column:
    """The same scientific text with an odd last mantissa digit lowered by one."""
    parts = r"^(-?[0-9.]*)([0-9])(e.*)$"
    last = F.regexp_extract(text, parts, 2).cast("int")
    lowered = F.concat(
        F.regexp_extract(text, parts, 1), (last - F.lit(1)).cast("string"), F.regexp_extract(text, parts, 3)
    )
    return F.when(last % 2 == 1, lowered).otherwise(text)


def _shortest_scientific(x: Column, spark_type: str, max_digits: int) -> Column:
    """Scientific text (``2.644e+01``) with the fewest digits that reads back to ``x``.

    Java's formatter rounds halves up; when ``x`` lies exactly halfway between
    two shortest candidates (a 32-bit float such as 3968818.25), the one with
    an even last digit is taken, as shortest-representation printing does.
    """
    as_double = x.cast("double")
    candidates = []
    for k in range(1, max_digits + 1):
        text = F.format_string(f"%.{k - 1}e", as_double)
        chosen = text
        if spark_type == "float":
            longer = F.format_string(f"%.{k}e", as_double)
            halfway = F.regexp_extract(longer, r"([0-9])e", 1) == F.lit("5")
            exact = longer.try_cast("double") == as_double
            chosen = F.when(halfway & exact, _even_neighbour(text)).otherwise(text)
        candidates.append(F.when(text.try_cast(spark_type) == x, chosen))
    return F.coalesce(*candidates)


def _plain(digits: Column, exponent: Column, min_fraction: bool) -> Column:
    """Digits ``d1 d2 ...`` times 10^exponent, where d1 is the units digit at exponent 0."""
    n = F.length(digits)
    int_len = exponent + F.lit(1)
    int_part = F.rpad(F.substr(digits, F.lit(1), int_len), int_len, F.lit("0"))
    frac = F.when(n > int_len, F.substr(digits, int_len + F.lit(1))).otherwise(F.lit(""))
    if min_fraction:
        frac = F.when(frac == F.lit(""), F.lit("0")).otherwise(frac)
    big = F.when(frac == F.lit(""), int_part).otherwise(F.concat(int_part, F.lit("."), frac))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - F.lit(1)), digits)
    return F.when(exponent >= 0, big).otherwise(small)


def _with_parts(df: DataFrame, value: Column, spark_type: str, max_digits: int, tag: str) -> DataFrame:
    """Add ``{tag}_v`` (the value), ``{tag}_sign``, ``{tag}_digits``, ``{tag}_exp``."""
    sci = f"{tag}_sci"
    df = df.withColumn(f"{tag}_v", value.cast(spark_type))
    df = df.withColumn(sci, _shortest_scientific(F.col(f"{tag}_v"), spark_type, max_digits))
    raw = F.regexp_replace(F.regexp_extract(F.col(sci), r"^-?([0-9.]+)e", 1), r"\.", "")
    stripped = F.regexp_replace(raw, "0+$", "")
    return (
        df.withColumn(f"{tag}_sign", F.when(F.col(sci).startswith("-"), F.lit("-")).otherwise(F.lit("")))
        .withColumn(f"{tag}_digits", F.when(stripped == F.lit(""), F.lit("0")).otherwise(stripped))
        .withColumn(f"{tag}_exp", F.regexp_extract(F.col(sci), r"e([+-][0-9]+)$", 1).try_cast("int"))
        .drop(sci)
    )


def with_float_text(df: DataFrame, value: Column, out: str) -> DataFrame:
    """Add column ``out``: ``value`` rounded to a 32-bit float, written as Java writes a float.

    Shortest round-trip digits with at least one digit after the point; below
    1e-3 or from 1e7 on in magnitude as ``d.dddE<exp>`` (``1.0E-4``).
    """
    tag = "_ft" + uuid.uuid4().hex[:6]
    df = _with_parts(df, value, "float", FLOAT_DIGITS, tag)
    f, sign, digits, exponent = (F.col(f"{tag}_{s}") for s in ("v", "sign", "digits", "exp"))
    mantissa_frac = F.substr(digits, F.lit(2))
    scientific = F.concat(
        F.substr(digits, F.lit(1), F.lit(1)),
        F.lit("."),
        F.when(mantissa_frac == F.lit(""), F.lit("0")).otherwise(mantissa_frac),
        F.lit("E"),
        exponent.cast("string"),
    )
    body = (
        F.when(digits == F.lit("0"), F.lit("0.0"))
        .when((exponent >= -3) & (exponent < 7), _plain(digits, exponent, True))
        .otherwise(scientific)
    )
    text = (
        F.when(f.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(f), F.lit("NaN"))
        .when(f == F.lit(float("inf")), F.lit("Infinity"))
        .when(f == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(F.concat(sign, body))
    )
    return df.withColumn(out, text).drop(*(f"{tag}_{s}" for s in ("v", "sign", "digits", "exp")))


def with_plain_decimal_text(df: DataFrame, value: Column, out: str) -> DataFrame:
    """Add column ``out``: a double as plain decimal text with the fewest digits
    that read back to it, no exponent and no trailing point (``26.44``,
    ``0.0001``, ``1200``, ``0``). NULL for NULL and non-finite values."""
    tag = "_pd" + uuid.uuid4().hex[:6]
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    df = _with_parts(df, F.when(finite, value), "double", DOUBLE_DIGITS, tag)
    sign, digits, exponent = (F.col(f"{tag}_{s}") for s in ("sign", "digits", "exp"))
    body = F.when(digits == F.lit("0"), F.lit("0")).otherwise(
        F.concat(sign, _plain(digits, exponent, False))
    )
    text = F.when(F.col(f"{tag}_v").isNotNull(), body)
    return df.withColumn(out, text).drop(*(f"{tag}_{s}" for s in ("v", "sign", "digits", "exp")))
