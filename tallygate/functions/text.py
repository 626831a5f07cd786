"""Identifier cleaning. Retained values are never trimmed, and only UUIDs are lowercased."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, regexp_like, trim, when

# A UUID as 8-4-4-4-12 hex digits. Uses `\z` because `$` would accept a trailing newline.
_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def uuid_or_null(text: Column | str) -> Column:
    """Normalize a UUID to lowercase, returning null for any other string."""
    return when(regexp_like(text, lit(_UUID_PATTERN)), lower(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def blank_to_null(text: Column) -> Column:
    """Replace empty or space-only strings with null. Tabs don't count as spaces."""
    return when(trim(text) != "", text)


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty. Never returns null."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def is_one_of(col_name: str, *values: str) -> Column:
    """Check whether a string column equals one of `values`. Never returns null."""
    return col(col_name).isNotNull() & col(col_name).isin(*values)
