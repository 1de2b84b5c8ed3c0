"""Maps of bits, as Spark's ``bitmap_construct_agg`` makes them: 4096 bytes for the numbers from 0 to 32767."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_BITS = 15


def part(number: Column) -> Column:
    """Which map a whole number belongs to."""
    return F.shiftright(number.cast("long"), PART_BITS)


def position(number: Column) -> Column:
    """The number's place in its map."""
    return number.cast("long").bitwiseAND(F.lit((1 << PART_BITS) - 1))


def has_bit(bits: Column, number: Column) -> Column:
    """Whether the bit of a number is set in its map."""
    at = position(number)
    byte = F.conv(F.hex(F.substring(bits, (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1
