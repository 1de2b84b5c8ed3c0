"""Dealing a table into ranges of ids, for work that follows the order of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import partitions

RANGE_ERROR = 0.001
LAST = (1 << 63) - 1  # the place of a NULL id


def id_ranges(df: DataFrame, place: Column, partitions_each: int = 1) -> tuple[Column, int]:
    """A column numbering ranges of ascending ``place`` with about equally many rows, and the number of ranges.

    There is a range for every ``partitions_each`` shuffle partitions. Their limits, one number for
    each, are all that comes to the driver; they are fixed values in the plan,
    so a task that is run again gets the same rows.
    """
    n = -(-partitions(df) // partitions_each)
    limits = df.select(place.alias("place")).approxQuantile("place", [i / n for i in range(1, n)], RANGE_ERROR) if n > 1 else []
    limits = sorted({min(int(x), LAST - 1) for x in limits})
    above = F.filter(F.array(*map(F.lit, limits)).cast("array<long>"), lambda limit: limit < place)
    return F.size(above), len(limits) + 1
