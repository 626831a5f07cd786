"""Plans that rebuild, backfill and refresh tables in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygate.functions.times import utc_date
from tallygate.jobs import backfill, tool_calls
from tallygate.model.events import PROMOTED_FIELDS
from tallygate.model.tables import CATALOGUE, RESPONSES, TOOL_CALLS
from tallygate.operators import reconcile
from tallygate.operators.evolution import (
    BACKFILLED_HISTORY,
    backfill_from_raw,
    union_response_history,
)
from tallygate.operators.sightings import tool_call_sightings
from tallygate.plans.run_folder import RunFolder
from tallygate.reports.rollups import CALL_ROLLUP, tool_call_rollup
from tallygate.reports.tool_usage import summarize_merge_groups
from tallygate.sources.dataset import Dataset
from tallygate.workspace import materialize, materialized


def rebuild_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tool call table from the full gateway archive in one batch."""
    table = RunFolder(spark, "rebuild").table("tool_calls", TOOL_CALLS)
    tool_calls.rebuild_calls(Dataset(spark, data_dir).gateway_messages(), table)
    return table.read()


def catch_up_tool_calls_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the gateway archive into the call table in daily batches and return per-batch stats."""
    data = Dataset(spark, data_dir)
    run = RunFolder(spark, "catch-up")
    table = run.copy_of(data.tool_calls(), TOOL_CALLS)
    log = run.table("log", tool_calls.CATCH_UP_LOG)
    tool_calls.catch_up_calls(data.gateway_messages(), table, log)
    return log.read().select(
        utc_date(log.layout.time).alias("batch_date"), *log.layout.values
    )


def tool_call_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call table's inserts, updates and deletes from merging the gateway archive."""
    existing, observations = _load_merge_inputs(Dataset(spark, data_dir))
    changes = reconcile.merge_changes(existing, observations)
    return reconcile.change_feed(changes, ["observed_by", "outcome"])


def tool_call_merge_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observations, stored matches and mergeability per call id in the gateway archive."""
    existing, observations = _load_merge_inputs(Dataset(spark, data_dir))
    matches = reconcile.find_partners(existing, observations)
    return summarize_merge_groups(reconcile.pool_members(observations, matches))


def refresh_tool_call_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the gateway archive, refresh the changed hours and return the hourly call rollup."""
    data = Dataset(spark, data_dir)
    run = RunFolder(spark, "refresh")
    table = run.copy_of(data.tool_calls(), TOOL_CALLS)
    rollup = run.table("rollup", CALL_ROLLUP).create(
        tool_call_rollup(data.tool_calls())
    )
    with materialized(tool_call_sightings(data.gateway_messages())) as observations:
        tool_calls.merge_and_refresh(observations, table, rollup)
    failures = (col("calls") - col("ok_calls")).alias("failures")
    measures = ("calls", failures, "mean_duration_ms", "result_bytes")
    return rollup.read().select(*CALL_ROLLUP.key, *measures)


def backfill_response_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the gateway archive into the response table, and report outcomes for all responses."""
    data = Dataset(spark, data_dir)
    run = RunFolder(spark, "backfill")
    table = run.copy_of(data.responses(), RESPONSES)
    return backfill.backfill_responses(data.gateway_messages(), table, run.quarantine())


def backfill_promoted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of both response tables with promoted columns backfilled from raw JSON."""
    data = Dataset(spark, data_dir)
    filled = backfill_from_raw(
        union_response_history(data.legacy_responses(), data.responses())
    )
    table = RunFolder(spark, "promote").copy_of(filled, BACKFILLED_HISTORY)
    promoted_cols = (field.column for field in PROMOTED_FIELDS)
    return table.read().select("origin", *RESPONSES.key, *promoted_cols, "filled_count")


def replay_catalogue_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing gateway catalogue entries from stored responses and return them."""
    data = Dataset(spark, data_dir)
    table = RunFolder(spark, "replay").copy_of(data.catalogue(), CATALOGUE)
    history = union_response_history(data.legacy_responses(), data.responses())
    recovered = backfill.replay_catalogue(history, table)
    return recovered.select("snapshot_at", "tenant_id", "tool_name", "schema_bytes")


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid messages in both archives, with their rejection reasons."""
    data = Dataset(spark, data_dir)
    quarantine = RunFolder(spark, "dead-letters").quarantine()
    backfill.quarantine_messages(
        data.gateway_messages(), data.activity_messages(), quarantine
    )
    return quarantine.read().select("feed", "message_id", "msg_time", "reason")


def _load_merge_inputs(data: Dataset) -> tuple[DataFrame, DataFrame]:
    """Return the stored calls that the gateway archive can affect, and its call observations."""
    observations = materialize(tool_call_sightings(data.gateway_messages()))
    in_merge_window = reconcile.merge_reach(observations).may_contain(TOOL_CALLS.time)
    return data.tool_calls().filter(in_merge_window), observations
