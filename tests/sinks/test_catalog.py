"""Built-in formats don't support `MERGE`, so Spark only resolves it and DuckDB executes it."""

import duckdb
import pytest
from pyspark.errors import UnsupportedOperationException

from tallygate.model.tables import TOOL_CALLS
from tallygate.operators.time_spans import TimeSpans
from tallygate.sinks.catalog import CatalogTable, build_merge_statement, build_changeset
from tests.builders import make_arrow_table, at, make_call_row, make_df
from tests.comparison import assert_same_rows

UNCHANGED_ROWS = [
    make_call_row("kept"),
    make_call_row("deleted", occurred_at=at(days=-9)),
]
DELETES = [
    make_call_row("updated", tenant_id=None),
    make_call_row("deleted", occurred_at=at(days=1)),
]
INSERTS = [
    make_call_row("updated", tenant_id=None, outcome="timeout"),
    make_call_row("added"),
]


def test_merge_applies_updates_deletes_and_inserts_idempotently(spark):
    deletes_df, inserts_df = (
        make_df(spark, TOOL_CALLS, rows) for rows in (DELETES, INSERTS)
    )
    changes_df = build_changeset(deletes_df, inserts_df, TOOL_CALLS)
    statement = build_merge_statement(
        "calls", TOOL_CALLS, TimeSpans.of(changes_df, TOOL_CALLS.time)
    )
    with duckdb.connect() as conn:
        conn.sql("CREATE MACRO timestamp_micros(n) AS make_timestamptz(n)")
        conn.from_arrow(make_arrow_table(TOOL_CALLS, UNCHANGED_ROWS + DELETES)).create(
            "calls"
        )
        conn.from_arrow(changes_df.toArrow()).create("edits")
        for _ in range(2):
            conn.sql(statement.format(edits="edits"))
            assert_same_rows(
                conn.table("calls").to_arrow_table().to_pylist(),
                UNCHANGED_ROWS + INSERTS,
            )


def test_spark_resolves_merge_but_rejects_parquet_target(spark):
    spark.sql(f"CREATE TABLE plain_calls ({TOOL_CALLS.ddl}) USING parquet")
    deletes_df, inserts_df = (
        make_df(spark, TOOL_CALLS, rows) for rows in (DELETES, INSERTS)
    )
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO TABLE"):
        CatalogTable(spark, "plain_calls", TOOL_CALLS).replace_rows(
            deletes_df, inserts_df
        )
