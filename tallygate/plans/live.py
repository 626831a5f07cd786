"""Plans that run a streaming view over an entire archive and return its final state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygate.model.tables import STORED_TABLES
from tallygate.operators.joins import union_by_name
from tallygate.plans.run_folder import RunFolder
from tallygate.reports.census import daily_row_counts
from tallygate.sources.dataset import Dataset
from tallygate.sources.subscription import (
    ACTIVITY_TOPICS,
    JOB_SUBSCRIPTIONS,
    MessageSource,
    Subscription,
)
from tallygate.streaming import activity_views, gateway_views
from tallygate.streaming.ingest import ingest_everything
from tallygate.streaming.positions import monitor_subscription, read_consumer_positions
from tallygate.streaming.runner import ONCE, await_all, start_all
from tallygate.streaming.views import LiveView


def stream_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated activity events per tenant and type in five-minute windows."""
    return _run_streaming_view(
        activity_views.ActivityCounts, _read_activity_stream(spark, data_dir)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity, splitting on inactivity gaps of more than 30 minutes."""
    return _run_streaming_view(
        activity_views.UserSessions, _read_activity_stream(spark, data_dir)
    )


def stream_model_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error rate and latency over a one-hour sliding window."""
    return _run_streaming_view(
        gateway_views.ModelErrorRates, _read_gateway_stream(spark, data_dir)
    )


def stream_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flow with its cumulative cost and latest status."""
    return _run_streaming_view(
        gateway_views.FlowTotals, _read_gateway_stream(spark, data_dir)
    )


def stream_request_response_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its response, flagging requests with no response within ten minutes."""
    return _run_streaming_view(
        gateway_views.RequestResponseJoin, _read_gateway_stream(spark, data_dir)
    )


def stream_current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tools that each proxy server currently offers."""
    return _run_streaming_view(
        gateway_views.CurrentCatalogue, _read_gateway_stream(spark, data_dir)
    )


def live_broker_subscription(
    spark: SparkSession, data_dir: str, broker: MessageSource | None = None
) -> DataFrame:
    """Subscribe both jobs to their topics, and count ingested rows per table, tenant and day.

    The activity job subscribes by topic pattern and the gateway job by topic name. Each of the four
    tables has its own consumer group. Without a `broker`, the archives are read in full instead.
    """
    data = Dataset(spark, data_dir)
    run = RunFolder(spark, "subscriptions")
    sources = broker or data.activity_archive, broker or data.gateway_archive
    await_all(*ingest_everything(*sources, run.target, run.checkpoint, ONCE))
    tables = {name: run.target.stored(name) for name in STORED_TABLES}
    return union_by_name(
        *(
            daily_row_counts(name, table.read(), table.layout)
            for name, table in tables.items()
        )
    )


def consumer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumed and missing offsets per topic partition for each consumer of both jobs."""
    data = Dataset(spark, data_dir)
    run = RunFolder(spark, "positions")

    def start_monitor(subscription: Subscription) -> StreamingQuery:
        archive = (
            data.activity_archive
            if subscription == ACTIVITY_TOPICS
            else data.gateway_archive
        )
        return monitor_subscription(
            archive, subscription, run.target, run.checkpoint, ONCE
        )

    await_all(*start_all(partial(start_monitor, sub) for sub in JOB_SUBSCRIPTIONS))
    return union_by_name(
        *(read_consumer_positions(run.target, sub) for sub in JOB_SUBSCRIPTIONS)
    )


def _read_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).activity_archive.stream(spark, ACTIVITY_TOPICS)


def _read_gateway_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).gateway_archive.stream(spark)


def _run_streaming_view(view_class: type[LiveView], messages: DataFrame) -> DataFrame:
    run = RunFolder(messages.sparkSession, "view")
    view = view_class(run.target, "view")
    await_all(view.start(messages, run.checkpoint, ONCE))
    return view.read()
