"""Contract tests shared by all Table implementations."""

from __future__ import annotations

import uuid

import pytest

from tallygate.functions.times import DAY, FIRST_INSTANT, LAST_INSTANT
from tallygate.model.tables import ACTIVITY_EVENTS, TableSchema
from tallygate.operators.time_spans import TimeSpans
from tallygate.sinks.jdbc import Database, embedded_database
from tallygate.sinks.parquet import Partitioning
from tallygate.sinks.table import Table
from tallygate.sinks.target import Target
from tests.builders import START, at, make_df, with_arrival_order
from tests.comparison import assert_same_rows, records, values

LAYOUT = ACTIVITY_EVENTS.narrowed_to("subject", "frameworks")
DELIVERIES = TableSchema.of(
    LAYOUT.key, **LAYOUT.types, msg_time="timestamp", message_id="bigint"
)

UPDATABLE_TABLE_TYPES = ["daily", "hourly", "database", "existing"]


# Simulates a user-created table with a natural key and an extra column unknown to the jobs.
EXISTING_TABLE_DDL = """
    loaded_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP, subject VARCHAR(99), frameworks CLOB,
    event_id VARCHAR(99) NOT NULL, event_time TIMESTAMP NOT NULL, tenant_id VARCHAR(99),
    UNIQUE (event_time, tenant_id, event_id)
"""


def row(event_id: str, subject: str | None = None, **overrides) -> dict:
    defaults = {
        "event_time": START,
        "tenant_id": "t1",
        "event_id": event_id,
        "subject": subject,
    }
    return dict.fromkeys(LAYOUT.columns) | defaults | overrides


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory) -> str:
    return embedded_database(
        spark, str(tmp_path_factory.mktemp("database") / "derby")
    ).url


@pytest.fixture(params=[*UPDATABLE_TABLE_TYPES, "catalog"])
def table(request, spark, tmp_path) -> Table:
    name = f"events_{uuid.uuid4().hex[:8]}"
    location = str(tmp_path)
    if request.param in ("database", "existing"):
        location = request.getfixturevalue("database_url")
    if request.param == "existing":
        Database(location).transact(
            spark, f"CREATE TABLE {name} ({EXISTING_TABLE_DDL})"
        )
    if request.param == "catalog":
        location = "catalog:default"
        spark.sql(f"CREATE TABLE {name} ({LAYOUT.ddl}) USING parquet")
    partitioning = (
        Partitioning.HOURLY if request.param == "hourly" else Partitioning.DAILY
    )
    return Target(spark, location, partitioning).table(name, LAYOUT)


def test_append_new_keeps_first_row_per_exact_key(spark, table, request):
    unique_rows = [
        row("a", "first", frameworks=["x,y", 'q"']),
        row("a", "", event_time=at(microseconds=1), frameworks=[]),
        row("a", "契約", event_time=at(days=-400)),
        row("a", event_time=FIRST_INSTANT + DAY),
        row("a", event_time=LAST_INSTANT - DAY),
        row("a", tenant_id=None),
        row("a", tenant_id=""),
        row("a "),
        row("A"),
    ]
    duplicates = [record | {"subject": "copy"} for record in unique_rows]
    for batch in ([], unique_rows + duplicates, [*duplicates, row("b")]):
        table.append_new(
            make_df(spark, DELIVERIES, reversed(with_arrival_order(batch)))
        )
    actual = records(table.read())
    if request.node.callspec.params["table"] == "existing":
        # Derby's unique constraint ignores trailing spaces, so only one of "a" and "a " is stored.
        unique_rows.remove(row("a ") if row("a ") not in actual else unique_rows[0])
    assert_same_rows(actual, [*unique_rows, row("b")])


def test_read_filters_time_spans_with_microsecond_precision(spark, table):
    times = [at(microseconds=-1), START, at(days=1, microseconds=-1), at(days=1)]
    table.append(make_df(spark, LAYOUT, [row("a", event_time=time) for time in times]))
    assert (
        values(table.read(TimeSpans.between(START, at(days=1))), "event_time")
        == times[1:3]
    )
    assert table.read(TimeSpans()).isEmpty()


@pytest.mark.parametrize("table", UPDATABLE_TABLE_TYPES, indirect=True)
def test_replace_rows_updates_moves_and_inserts_rows(spark, table):
    existing = [
        row("kept"),
        row("updated", "old"),
        row("moved", "old", event_time=at(days=1)),
    ]
    table.append(
        make_df(spark, LAYOUT, [*existing, row("far", event_time=at(days=-1))])
    )
    inserts = [row("updated", "new"), row("moved", "new", event_time=at(days=-1))]
    inserts.append(row("added", event_time=at(days=5)))

    table.replace_rows(
        table.read().filter("subject = 'old'"), make_df(spark, LAYOUT, inserts)
    )

    expected = [row("kept"), row("far", event_time=at(days=-1)), *inserts]
    assert_same_rows(records(table.read()), expected)
