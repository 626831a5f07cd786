"""Filters and defaults for missing values."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, supports predicate pushdown."""
    return reduce(and_, map(isnotnull, col_names))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return null_to_zero(F.sum(value))
