"""Test that streaming views match their equivalent SQL regardless of batching and restarts."""

from __future__ import annotations

from itertools import batched
from operator import itemgetter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallygate.model.tables import ARRIVAL_ORDER
from tallygate.plans import get_equivalent_sql
from tallygate.sinks.jdbc import embedded_database
from tallygate.sinks.parquet import ParquetTable, Partitioning
from tallygate.sinks.target import Target
from tallygate.sources.archive import ArchiveSource
from tallygate.sources.subscription import ACTIVITY_TOPICS, GATEWAY_TOPIC
from tallygate.streaming import activity_views, gateway_views, runner
from tallygate.streaming.positions import monitor_subscription, read_consumer_positions
from tallygate.streaming.runner import ONCE, await_all
from tests.builders import (
    START,
    ArchiveWriter,
    activity,
    at,
    catalogue_event,
    message_rows,
    messages,
    request,
    response,
)
from tests.comparison import assert_same_rows, records, run_sql, values
from tests.faults import crash_in
from tests.odd_tables import write_edge_case_tables

ACTIVITY = ("activity_messages", ACTIVITY_TOPICS)
GATEWAY = ("gateway_messages", GATEWAY_TOPIC)
VIEWS = {
    "stream_activity_rollup": (activity_views.ActivityCounts, *ACTIVITY),
    "stream_user_sessions": (activity_views.UserSessions, *ACTIVITY),
    "stream_model_error_rate": (gateway_views.ModelErrorRates, *GATEWAY),
    "stream_flow_totals": (gateway_views.FlowTotals, *GATEWAY),
    "stream_request_response_join": (gateway_views.RequestResponseJoin, *GATEWAY),
    "stream_current_catalogue": (gateway_views.CurrentCatalogue, *GATEWAY),
}
KEYED_VIEWS = (
    activity_views.UserSessions,
    gateway_views.FlowTotals,
    gateway_views.RequestResponseJoin,
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), size=200, seed=12)


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, str(tmp_path / "tables"), Partitioning.DAILY)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that runs a view on each batch, resuming from the same checkpoint."""
    inbox = ArchiveWriter(tmp_path / "inbox")

    def process_batches(view, *batches: list) -> None:
        for events in batches:
            if events:
                inbox.deliver(*events)
            stream_df = ArchiveSource(inbox.path).stream(spark)
            await_all(view.start(stream_df, str(tmp_path / "progress"), ONCE))

    return process_batches


def request_response_pair(name: str, **time_offset: float) -> list[dict]:
    """Build a request and response that count as one event, with `name` as user and flow ID."""
    shared_fields = {
        "id": f"{name} {time_offset}",
        "time": at(**time_offset),
        "userid": name,
    }
    response_event = response(
        shared_fields["id"], request_event_id=name, agent_context={"flow_id": name}
    )
    return [request(name) | shared_fields, response_event | shared_fields]


@pytest.mark.parametrize("plan", VIEWS)
def test_incremental_view_matches_batch_sql_after_replay(
    spark, target, tmp_path, odd_dir, plan
):
    view_class, table_name, subscription = VIEWS[plan]
    rows = pq.read_table(f"{odd_dir}/{table_name}.parquet").to_pylist()
    inbox = ArchiveWriter(tmp_path / "inbox")
    view = view_class(target, "view")
    # Two large batches, and a small one that touches only a few groups.
    for batch in batched(
        sorted(rows, key=itemgetter(*ARRIVAL_ORDER)), len(rows) // 2 - 15
    ):
        inbox.deliver_rows(list(batch))

    def run_stream() -> None:
        source = ArchiveSource(inbox.path, files_per_batch=1)
        await_all(
            view.start(
                source.stream(spark, subscription), str(tmp_path / "progress"), ONCE
            )
        )

    with crash_in(runner.log, "info", calls_before=1):
        run_stream()
    run_stream()
    assert_same_rows(records(view.read()), run_sql(odd_dir, get_equivalent_sql(plan)))


def test_late_event_merges_two_sessions_in_jdbc_target(spark, tmp_path, feed):
    database = embedded_database(spark, str(tmp_path / "derby"))
    view = activity_views.UserSessions(Target(spark, database.url), "sessions")
    first, middle, last = (
        activity(userid="u1", time=at(minutes=n)) for n in (0, 30, 60)
    )
    feed(view, [first, last], [middle])
    sessions = values(view.result.read(), "session_start", "session_end", "event_count")
    assert sessions == [(START, at(hours=1), 3)]


def test_catalogue_keeps_server_tools_from_latest_snapshot_hour(target, feed):
    view = gateway_views.CurrentCatalogue(target, "tools")
    feed(
        view,
        [catalogue_event("a", "b")],
        [catalogue_event("b", "c", snapshot_at=at(days=1))],
        [catalogue_event("d")],
    )
    assert values(view.result.read(), "tool_name") == ["b", "c"]


def test_sparse_late_events_recompute_only_affected_groups(spark, target):
    view = activity_views.ActivityCounts(target, "counts")
    windows = range(0, 1200, 10)
    history = [
        activity(tenantid=t, time=at(minutes=-5 * n))
        for n in windows
        for t in ("t1", "t2")
    ]
    view.ledger.append(view.extract(messages(spark, *history)))

    late_times = [at(minutes=-5 * n) for n in windows[::3]]
    view.update(
        view.extract(messages(spark, *(activity("late", time=ts) for ts in late_times)))
    )

    recomputed = values(view.read(), "window_start", "tenant_id", "event_count")
    assert (len(late_times), recomputed) == (
        40,
        [(ts, "t1", 2) for ts in sorted(late_times)],
    )


@pytest.mark.parametrize("view_class", KEYED_VIEWS)
def test_keyed_view_reads_constant_row_count_as_history_grows(target, feed, view_class):
    view = view_class(target, "view")
    original_read = ParquetTable.read
    row_counts = []

    def read_and_count(table, spans=None):
        row_counts[-1] += original_read(table, spans).count()
        return original_read(table, spans)

    # History is loaded in bulk, so use each event's timestamp as its processing time.
    with mock.patch.object(F, "current_timestamp", lambda: col("event_time")):
        for today, days in ((0, range(1, 3)), (1, range(3, 21))):
            history = (
                event
                for day in days
                for event in request_response_pair(f"old {day}", days=-day)
            )
            feed(view, [*history, *request_response_pair(f"new {today}", days=today)])
            row_counts.append(0)
            with mock.patch.object(ParquetTable, "read", read_and_count):
                feed(view, request_response_pair(f"new {today}", days=today, minutes=1))
    assert view.read().count() == 22
    assert 0 < row_counts[0] == row_counts[1]


@pytest.mark.parametrize(
    ("view_class", "counter"),
    [(KEYED_VIEWS[0], "event_count"), (KEYED_VIEWS[1], "requests")],
)
def test_crash_between_result_and_ledger_writes_does_not_double_count(
    spark, tmp_path, target, feed, view_class, counter
):
    view = view_class(target, "view")
    feed(view, request_response_pair("a", minutes=50))
    with crash_in(view.ledger, "append"):
        feed(
            view,
            request_response_pair("a", minutes=70)
            + request_response_pair("a", minutes=50),
        )
    feed(view, [])
    assert values(view.read(), counter) == [2]
    with pytest.raises(ValueError, match="checkpoint that it was made with"):
        view.start(
            ArchiveSource(str(tmp_path / "inbox")).stream(spark),
            str(tmp_path / "other"),
        )


def test_consumer_positions_resume_from_checkpoint_and_count_lost_offsets(
    target, tmp_path
):
    inbox = ArchiveWriter(tmp_path / "inbox")
    source = ArchiveSource(inbox.path)
    checkpoint_dir = str(tmp_path / "progress")
    for first_offset in (10, 15):
        inbox.deliver_rows(message_rows([None, None], first_id=first_offset))
        inbox.deliver_rows(message_rows([None], topic="unsubscribed"))
        await_all(
            monitor_subscription(source, GATEWAY_TOPIC, target, checkpoint_dir, ONCE)
        )
    columns = ("first_offset", "next_offset", "records", "lost_records")
    assert values(read_consumer_positions(target, GATEWAY_TOPIC), *columns) == [
        (10, 17, 4, 3)
    ]
