"""CLI subcommand handlers. Each maps its parsed arguments to a library call."""

from __future__ import annotations

import logging
from argparse import Namespace

from pyspark.sql import SparkSession

from tallygate.cli import options
from tallygate.jobs import backfill, tool_calls
from tallygate.jobs.migrate import migrate_responses
from tallygate.jobs.refresh import refresh_period
from tallygate.model.tables import QUARANTINE, STORED_TABLES
from tallygate.operators.evolution import union_response_history
from tallygate.plans import all_plans
from tallygate.reports.rollups import (
    ACTIVITY_ROLLUP,
    CALL_ROLLUP,
    RESPONSE_ROLLUP,
    activity_rollup,
    response_rollup,
    tool_call_rollup,
)
from tallygate.sinks.parquet import ParquetTable
from tallygate.sinks.table import Table
from tallygate.sinks.target import Target
from tallygate.sources.archive import ArchiveSource
from tallygate.sources.subscription import ACTIVITY_TOPICS, GATEWAY_TOPIC
from tallygate.streaming import activity_views, gateway_views, ingest
from tallygate.streaming.runner import await_all

log = logging.getLogger(__name__)

# Live view name -> (view class, default subscription).
VIEWS = {
    "activity_counts": (activity_views.ActivityCounts, ACTIVITY_TOPICS),
    "user_sessions": (activity_views.UserSessions, ACTIVITY_TOPICS),
    "model_error_rates": (gateway_views.ModelErrorRates, GATEWAY_TOPIC),
    "flow_totals": (gateway_views.FlowTotals, GATEWAY_TOPIC),
    "request_answers": (gateway_views.RequestResponseJoin, GATEWAY_TOPIC),
    "current_catalogue": (gateway_views.CurrentCatalogue, GATEWAY_TOPIC),
}

# Fact table name -> (hourly rollup name, layout, aggregation function).
ROLLUPS = {
    "stored_activity": ("activity_rollup", ACTIVITY_ROLLUP, activity_rollup),
    "stored_responses": ("response_rollup", RESPONSE_ROLLUP, response_rollup),
    "stored_tool_calls": ("tool_call_rollup", CALL_ROLLUP, tool_call_rollup),
}

# Tables that accumulate files with each batch and may need compaction.
TABLES = {
    **STORED_TABLES,
    **dict.fromkeys(
        ("activity_quarantine", "gateway_quarantine", "dead_letters"), QUARANTINE
    ),
    **{name: layout for name, layout, _ in ROLLUPS.values()},
    **{
        name + suffix: layout
        for name, (view, _) in VIEWS.items()
        for suffix, layout in view.layouts().items()
    },
}


def ingest_activity(spark: SparkSession, args: Namespace) -> None:
    """Stream activity and compliance events into the activity table."""
    target = options.target(spark, args)
    query = ingest.ingest_activity(
        options.source(args).stream(
            spark, options.build_subscription(args, ACTIVITY_TOPICS)
        ),
        table=target.stored("stored_activity"),
        quarantine=target.table("activity_quarantine", QUARANTINE),
        checkpoint=args.checkpoint,
        trigger=options.trigger(args),
        rollup=_get_rollup_table(target, "stored_activity") if args.rollup else None,
        dialect=options.dialect(args),
    )
    await_all(query)


def ingest_gateway(spark: SparkSession, args: Namespace) -> None:
    """Stream the gateway topic into the response, tool-call and catalogue tables."""
    target = options.target(spark, args)
    tables = ingest.GatewayTables.of(
        target,
        response_rollup=(
            _get_rollup_table(target, "stored_responses") if args.rollup else None
        ),
        call_rollup=(
            _get_rollup_table(target, "stored_tool_calls") if args.rollup else None
        ),
    )
    queries = ingest.fan_out(
        spark,
        options.source(args),
        tables,
        args.checkpoint,
        trigger=options.trigger(args),
        subscription=options.build_subscription(args, GATEWAY_TOPIC),
        dialect=options.dialect(args),
        consumers=args.only,
    )
    await_all(*queries)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Stream a live view into a table of the same name."""
    view_class, default_subscription = VIEWS[args.view]
    view = view_class(options.target(spark, args), args.view, options.dialect(args))
    subscription = options.build_subscription(
        args, default_subscription.for_consumer(args.view)
    )
    messages_df = options.source(args).stream(spark, subscription)
    await_all(view.start(messages_df, args.checkpoint, options.trigger(args)))


def backfill_responses(spark: SparkSession, args: Namespace) -> None:
    """Backfill the response table from an archive and show the reconciliation counts."""
    archive_df = options.archive(spark, args)
    target = options.target(spark, args)
    table = target.stored("stored_responses")
    quarantine = target.table("gateway_quarantine", QUARANTINE)
    counts_df = backfill.backfill_responses(
        archive_df, table, quarantine, options.dialect(args)
    )
    counts_df.groupBy().sum().show()


def collect_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Store archived messages that fail validation, with their raw bytes and rejection reason."""
    feed_dfs = options.archive(spark, args), ArchiveSource(args.activity_archive).read(
        spark
    )
    table = options.target(spark, args).table("dead_letters", QUARANTINE)
    backfill.quarantine_messages(*feed_dfs, table, options.dialect(args))


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Add missing columns to a response table in a database or catalog."""
    added_columns = migrate_responses(
        options.target(spark, args).stored("stored_responses")
    )
    log.info("columns added: %s", ", ".join(added_columns) or "none")


def fill_columns(spark: SparkSession, args: Namespace) -> None:
    """Backfill newly added columns on older responses from their raw JSON."""
    table = options.target(spark, args).stored("stored_responses")
    log.info(
        "%d responses filled",
        backfill.backfill_promoted_columns(table, options.build_time_range(args)),
    )


def replay_catalogue(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing catalogue offers from stored responses."""
    target = options.target(spark, args)
    responses_df = target.stored("stored_responses").read(
        options.build_time_range(args)
    )
    history_df = union_response_history(
        legacy=responses_df.limit(0), stored=responses_df
    )
    recovered_df = backfill.replay_catalogue(
        history_df, target.stored("stored_catalogue")
    )
    log.info("%d offers recovered", recovered_df.count())


def rebuild_calls(spark: SparkSession, args: Namespace) -> None:
    """Load a full archive into an empty tool-call table in one batch."""
    table = options.target(spark, args).stored("stored_tool_calls")
    tool_calls.rebuild_calls(options.archive(spark, args), table, options.dialect(args))


def catch_up_calls(spark: SparkSession, args: Namespace) -> None:
    """Merge a backlog into the tool-call table by day, resuming after the last completed day."""
    archive_df = options.archive(spark, args)
    target = options.target(spark, args)
    table = target.stored("stored_tool_calls")
    progress_table = target.table(args.log, tool_calls.CATCH_UP_LOG)
    tool_calls.catch_up_calls(archive_df, table, progress_table, options.dialect(args))


def refresh_rollup(spark: SparkSession, args: Namespace) -> None:
    """Compute or recompute a table's hourly rollup for a time range."""
    target, (_, _, aggregate) = options.target(spark, args), ROLLUPS[args.table]
    rollup_table = _get_rollup_table(target, args.table)
    fact_table = target.stored(args.table)
    refresh_period(rollup_table, fact_table, aggregate, options.build_time_range(args))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that a stream wrote to a Parquet table. Stop the stream first."""
    table = options.target(spark, args).table(args.table, TABLES[args.table])
    if not isinstance(table, ParquetTable):
        raise SystemExit("only Parquet tables need compacting")
    table.compact(options.build_time_range(args))


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of tables."""
    result_df = all_plans()[args.plan](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _get_rollup_table(target: Target, table: str) -> Table:
    name, layout, _ = ROLLUPS[table]
    return target.table(name, layout)
