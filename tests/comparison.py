"""Compare Spark results with expected rows, such as the output of a DuckDB query."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# JSON string columns, compared ignoring whitespace and key order.
JSON_COLUMNS = ("payload", "findings", "tags")


def run_sql(data_dir: str | Path, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps, regardless of the process time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns))]
    rows.sort(key=_nulls_first_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with a relative tolerance for floating-point sums."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert row.keys() == expected_row.keys(), row.keys() ^ expected_row.keys()
        diff = {
            name: value
            for name, value in row.items()
            if not _values_match(value, expected_row[name])
        }
        assert not diff, f"got {diff} for {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-12)
    return actual == expected


def _sort_rows(rows: list[dict]) -> list[dict]:
    def non_float_sort_key(row: dict) -> tuple:
        cells = (row[name] for name in sorted(row))
        return _nulls_first_key(
            [None if isinstance(cell, float) else cell for cell in cells]
        )

    canonical = (
        {name: _canonicalize(name, value) for name, value in row.items()}
        for row in rows
    )
    return sorted(canonical, key=non_float_sort_key)


def _nulls_first_key(value) -> tuple:
    """Return a nulls-first sort key for a nullable value or a list of nullable values."""
    if isinstance(value, list | tuple):
        return True, [_nulls_first_key(element) for element in value]
    return value is not None, value


def _canonicalize(name: str, value):
    if name not in JSON_COLUMNS or not isinstance(value, str):
        return value
    try:
        return json.dumps(json.loads(value), sort_keys=True)
    except json.JSONDecodeError:
        return value
