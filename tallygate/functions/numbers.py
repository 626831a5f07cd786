"""Range checks that replace invalid numbers with null instead of failing the batch."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

INT_MAX = 2**31 - 1


def in_range_or_null(value: Column, low: float, high: float) -> Column:
    """Return the value if it is between `low` and `high` inclusive, otherwise null."""
    return when(value.between(low, high), value)


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null so that they don't propagate through sums."""
    return when(F.abs(value) <= sys.float_info.max, value)


def size_or_null(value: Column) -> Column:
    """Cast a size to a 32-bit integer, returning null if it is negative or overflows."""
    return in_range_or_null(value, 0, INT_MAX).cast("int")


def sum_or_null(col_name: str) -> Column:
    """Return the exact sum of a bigint column, or null if the sum overflows 64 bits."""
    return F.sum(col(col_name).cast("decimal(20,0)")).try_cast("bigint")
