from __future__ import annotations

from unittest import mock

import pytest

from tallygate import cli
from tallygate.model.tables import RESPONSES
from tallygate.sinks.target import Target
from tallygate.sources.dataset import Dataset
from tallygate.sources.kafka import KafkaSource
from tallygate.sources.subscription import Subscription
from tests.builders import (
    ArchiveWriter,
    activity,
    at,
    encode,
    make_df,
    catalogue_event,
    message_rows,
    response,
    tool_call,
    tools,
)
from tests.comparison import values
from tests.faults import list_data_files


@pytest.fixture
def inbox(tmp_path) -> ArchiveWriter:
    return ArchiveWriter(tmp_path / "inbox")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command, expanding ~ to the test's temp directory."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def tables(spark, tmp_path) -> Dataset:
    return Dataset(spark, str(tmp_path / "tables"))


def test_report_reads_ingested_data(spark, inbox, run, tmp_path):
    for topic in ("docs", "search", "docs.v2"):
        inbox.deliver_rows(message_rows([activity(topic, type=topic)], topic))
    run(
        "ingest-activity --source ~/inbox --topics docs,search --once"
        " --target ~/tables --daily --checkpoint ~/progress"
    )
    run("report activity_hourly_rollup --data-dir ~/tables --output ~/report")
    assert values(spark.read.parquet(str(tmp_path / "report")), "event_type") == [
        "docs",
        "search",
    ]


def test_ingest_gateway_writes_only_selected_table_and_rollup(
    spark, inbox, run, tables
):
    inbox.deliver(tool_call("p1"), tool_call("g1"), response())
    run(
        "ingest-gateway --source ~/inbox --only tool_calls --rollup --once"
        " --target ~/tables --checkpoint ~/progress"
    )
    assert values(tables.tool_calls(), "observed_by") == ["both"]
    assert values(
        spark.read.parquet(f"{tables.folder}/tool_call_rollup.parquet"), "calls"
    ) == [1]
    assert not list_data_files(f"{tables.folder}/stored_responses.parquet")


def test_backfills_can_be_compacted_and_rolled_up(spark, inbox, run, tables):
    for event_id in ("r1", "r2"):
        inbox.deliver(response(event_id))
        run("backfill-responses --archive ~/inbox --target ~/tables")
    run(
        "compact stored_responses --target ~/tables --start 2025-03-10 --end 2025-03-11"
    )
    assert values(tables.responses(), "response_event_id") == ["r1", "r2"]
    assert len(list_data_files(tables.folder)) == 1

    for start in ("2025-03-10", "2025-03-10T10:30"):
        run(
            f"refresh-rollup stored_responses --target ~/tables --start {start} --end 2025-03-11"
        )
    rollup_df = spark.read.parquet(f"{tables.folder}/response_rollup.parquet")
    assert values(rollup_df, "requests") == [2]


def test_backfills_response_columns_and_catalogue_from_raw_json(spark, run, tables):
    raw_json = encode(
        response(workflow_declared="chat", tools_offered=tools("a"))
    ).decode()
    old_schema = RESPONSES.narrowed_to("raw_json")
    rows = [
        {"event_time": at(days=day), "tenant_id": "t1", "raw_json": raw_json}
        for day in (0, 1)
    ]
    Target(spark, tables.folder).table("stored_responses", old_schema).append(
        make_df(spark, old_schema, rows)
    )
    for command in ("fill-columns", "replay-catalogue"):
        run(f"{command} --target ~/tables --start 2025-03-10 --end 2025-03-11")
    assert values(tables.responses(), "workflow_declared") == [None, "chat"]
    assert values(tables.catalogue(), "tool_name") == ["a"]


def test_dead_letters_from_both_feeds_are_written_to_one_table(
    spark, inbox, run, tables
):
    inbox.deliver(activity(None))
    run(
        "collect-dead-letters --archive ~/inbox --activity-archive ~/inbox --target ~/tables"
    )
    dead_letters_df = spark.read.parquet(f"{tables.folder}/dead_letters.parquet")
    assert dict(values(dead_letters_df, "feed", "reason")) == {
        "activity": "missing_id",
        "gateway": "unknown_type",
    }


def test_catch_up_merges_new_calls_into_rebuilt_table(inbox, run, tables):
    inbox.deliver(tool_call("p1"))
    run("rebuild-calls --archive ~/inbox --target ~/tables")
    inbox.deliver(tool_call("g1"))
    run("catch-up-calls --archive ~/inbox --target ~/tables")
    assert values(tables.tool_calls(), "observed_by") == ["both"]


def test_follow_writes_view_to_table_with_same_name(spark, inbox, run, tables):
    inbox.deliver(catalogue_event("a"))
    run(
        "follow current_catalogue --source ~/inbox --target ~/tables --checkpoint ~/ck --once"
    )
    view_df = spark.read.parquet(f"{tables.folder}/current_catalogue.parquet")
    assert values(view_df, "tool_name") == ["a"]


def test_supports_key_mapping_table_renaming_and_ledger_compaction(
    spark, inbox, run, tables
):
    target_args = "--target ~/tables --rename activity_counts_ledger=seen"
    for event_id in ("a1", "a2"):
        inbox.deliver(activity(event_id, org="t2"))
    run(
        f"follow activity_counts --source ~/inbox --files-per-batch 1 --once {target_args}"
        " --pattern .* --checkpoint ~/progress --keys tenantid=org,tenantid"
    )
    run(
        f"compact activity_counts_ledger {target_args} --start 2025-03-10 --end 2025-03-11"
    )
    (data_file,) = list_data_files(f"{tables.folder}/seen.parquet")
    assert values(spark.read.parquet(str(data_file)), "tenant_id") == ["t2", "t2"]


def test_reads_kafka_settings_from_options_and_credentials_from_env(run, monkeypatch):
    # Dummy user for this test.
    monkeypatch.setenv("TALLYGATE_DB_USER", "loader")
    with (
        mock.patch.object(KafkaSource, "stream", autospec=True) as mock_stream,
        mock.patch.object(cli.options, "Target") as mock_target,
        mock.patch.object(cli.commands, "ingest"),
    ):
        run(
            "ingest-activity --source kafka://a:1,b:2 --start earliest --pattern audit.*"
            " --kafka-option minPartitions=9 --group mine"
            " --target jdbc:example:db --checkpoint ~/progress"
        )
    source, _, subscription = mock_stream.call_args.args
    assert source == KafkaSource("a:1,b:2", "earliest", {"minPartitions": "9"})
    assert subscription == Subscription("mine", pattern="audit.*")
    assert mock_target.call_args.args[-1] == {"user": "loader"}
