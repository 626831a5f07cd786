"""Predefined queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds the tables that `sources.dataset.Dataset` describes, and is never written to. A
plan that runs a job does so on a copy of the table, in a new folder under `spark.checkpoint.dir`.
`sql/` holds the equivalent DuckDB SQL for plans with exact results; the tests compare the two.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_plans_with_sql() -> list[str]:
    """Return the names of the plans that have an equivalent SQL statement."""
    sql_files = (files(__name__) / "sql").iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in sql_files if file.is_file()
    )


def get_equivalent_sql(name: str) -> str:
    """Return a plan's self-contained SQL statement. The connection's time zone must be UTC."""
    return expand_sql(
        (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a parenthesized subquery."""
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{get_equivalent_sql(match[1])})", sql
    )
