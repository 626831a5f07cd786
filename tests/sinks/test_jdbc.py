from __future__ import annotations

from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError

from tallygate.jobs.load import upsert_tool_calls
from tallygate.model.tables import TOOL_CALLS
from tallygate.sinks.jdbc import Database, JdbcTable, embedded_database
from tests.builders import OBSERVATIONS, at, make_call_row, make_df, with_arrival_order
from tests.comparison import values


@pytest.fixture
def table(spark, tmp_path) -> JdbcTable:
    database = embedded_database(spark, f"file://{tmp_path}/derby")
    return JdbcTable(spark, database, "calls", TOOL_CALLS)


def list_table_names(spark, database: Database) -> list[str]:
    query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    tables_df = spark.read.format("jdbc").options(url=database.url, query=query).load()
    return values(tables_df, "tablename")


def test_upsert_merges_calls_across_batches_and_drops_staging_tables(spark, table):
    for observation in (
        make_call_row("g1", occurred_at=at(seconds=4)),
        make_call_row("p1"),
    ):
        upsert_tool_calls(
            make_df(spark, OBSERVATIONS, with_arrival_order([observation])), table
        )
    assert values(table.read(), "event_id", "observed_by") == [("p1", "both")]
    assert list_table_names(spark, table.database) == ["CALLS"]


def test_append_deduplicates_rows_staged_by_task_retry(spark, table):
    table.append(make_df(spark, TOOL_CALLS, [make_call_row(), make_call_row()]))
    assert values(table.read(), "event_id") == ["p1"]


def test_failed_insert_rolls_back_delete(spark, table):
    old_df, new_df = (
        make_df(spark, TOOL_CALLS, [make_call_row(name)]) for name in ("g1", "p1")
    )
    table.append(old_df)
    broken_insert = mock.patch.object(
        table, "_insert_unseen", return_value="not a statement"
    )
    with broken_insert, pytest.raises(Py4JJavaError):
        table.replace_rows(old_df, new_df)
    assert values(table.read(), "event_id") == ["g1"]
    assert list_table_names(spark, table.database) == ["CALLS"]


def test_unrelated_error_is_not_treated_as_missing_table(spark, table):
    with mock.patch.object(JdbcTable, "_write") as mock_write, pytest.raises(
        Py4JJavaError
    ):
        JdbcTable(spark, table.database, "not a name", TOOL_CALLS)
    mock_write.assert_not_called()


def test_embedded_database_rejects_remote_path(spark):
    with pytest.raises(ValueError, match="mounted folder"):
        embedded_database(spark, "hdfs://cluster/shared/derby")


def test_database_repr_omits_credentials():
    # Dummy password for this test.
    database = Database("jdbc:example://host/db?password=opal", {"password": "opal"})
    assert "opal" not in repr(database)
