from __future__ import annotations

import logging
from unittest import mock

import pytest
from tallygate.reports.rollups import ACTIVITY_ROLLUP
from tallygate.sources.archive import ArchiveSource
from tallygate.streaming.runner import ONCE, PERIODIC, await_all, start_all, start_sink
from tests.builders import (
    ArchiveWriter,
    activity,
    at,
    encode,
    request,
)
from tests.comparison import values


@pytest.fixture
def inbox(tmp_path) -> ArchiveWriter:
    return ArchiveWriter(tmp_path / "inbox")


@pytest.fixture
def run(spark, inbox, tmp_path):
    """Provide a function that ingests all available messages and returns the input row count."""

    def run_ingestion(start_ingestion, *tables) -> int:
        messages_df = ArchiveSource(inbox.path).stream(spark)
        query = start_ingestion(
            messages_df, *tables, str(tmp_path / "checkpoint"), ONCE
        )
        await_all(query)
        return sum(progress.numInputRows for progress in query.recentProgress)

    return run_ingestion


def test_empty_batches_are_skipped(spark, inbox, tmp_path):
    inbox.deliver(request())
    empty_df = ArchiveSource(inbox.path).stream(spark).filter("message_id < 0")
    writer = mock.Mock()
    await_all(start_sink(empty_df, writer, str(tmp_path / "checkpoint"), ONCE))
    writer.assert_not_called()


def test_start_all_stops_running_queries_on_startup_failure():
    first_query = mock.Mock()
    with pytest.raises(OSError):
        start_all([lambda: first_query, mock.Mock(side_effect=OSError)])
    first_query.stop.assert_called_once()


def test_default_trigger_interval_is_30_seconds():
    assert PERIODIC.options == {"processingTime": "30 seconds"}
