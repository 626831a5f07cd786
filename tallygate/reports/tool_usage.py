"""Reports on tool call usage, observer coverage and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tallygate.functions.measures import is_failed_call, qualified_tool_name
from tallygate.functions.nulls import all_not_null
from tallygate.functions.text import is_non_empty
from tallygate.functions.times import utc_date
from tallygate.model.events import BOTH, GATEWAY, PROXY, UNATTRIBUTED
from tallygate.model.tables import FLOW_KEY, TOOL_CALLS
from tallygate.operators.joins import with_share_of_total
from tallygate.operators.ordered import (
    asof_join,
    with_previous_row,
    with_running_aggregate,
    time_bucket,
)
from tallygate.operators.percentiles import sums_and_percentiles, tally
from tallygate.operators.reconcile import (
    POOL,
    gateway_event,
    is_one_call,
    is_stored,
    provenance,
    proxy_event,
)

# Outcomes indicating that the server did not respond.
OUTAGE_OUTCOMES = ("timeout", "unreachable")


def summarize_unattributed_calls(calls: DataFrame) -> DataFrame:
    """Summarize calls without a valid token, and their share of all calls, per server and tool."""
    is_unattributed = col("tenant_id") == UNATTRIBUTED
    unattributed_time = when(is_unattributed, col("occurred_at"))
    tool_stats = calls.groupBy("server_id", "tool_name").agg(
        count_if(is_unattributed).alias("calls"),
        count_if(is_unattributed & is_failed_call()).alias("failures"),
        F.min(unattributed_time).alias("first_time"),
        F.max(unattributed_time).alias("last_time"),
        (count_if(is_unattributed) / count("*")).alias("unattributed_share"),
    )
    return tool_stats.filter(col("calls") > 0)


def observer_coverage(calls: DataFrame) -> DataFrame:
    """Report call counts by observer, skipped scans and median overhead per tenant and day.

    Overhead is the gateway's round-trip time minus the proxy's duration, for merged calls only.
    """
    observer = col("observed_by")
    counts = {
        "calls": lit(1),
        "both_calls": tally(observer == BOTH),
        "proxy_only": tally(observer == PROXY),
        "gateway_only": tally(observer == GATEWAY),
        "no_result_calls": tally(col("outcome") == "no_result"),
        "scan_skipped_calls": tally(col("scan_skipped")),
        "scan_unknown_calls": tally(isnull("scan_skipped")),
    }
    overhead_ms = col("round_trip_ms").cast("bigint") - col("duration_ms")
    return sums_and_percentiles(
        calls.withColumn("event_date", utc_date("occurred_at")),
        ["tenant_id", "event_date"],
        counts,
        when(observer == BOTH, overhead_ms),
        {"median_overhead_ms": 0.5},
    )


def find_reused_ids(calls: DataFrame) -> DataFrame:
    """Find call IDs with multiple events from the same observer, across all time."""
    id_stats = (
        calls.filter(is_non_empty("tool_call_id"))
        .groupBy(*POOL)
        .agg(
            count_distinct(proxy_event()).alias("proxy_events"),
            count_distinct(gateway_event()).alias("gateway_events"),
            count("*").alias("row_count"),
            F.min("occurred_at").alias("first_time"),
            F.max("occurred_at").alias("last_time"),
        )
    )
    return id_stats.filter(greatest("proxy_events", "gateway_events") > 1)


def summarize_merge_groups(members: DataFrame) -> DataFrame:
    """Report each pending merge group's size, observers and whether it represents a single call."""
    return (
        members.filter(all_not_null("tool_call_id"))
        .groupBy(*POOL)
        .agg(
            count_if(~is_stored()).alias("sightings"),
            count_if(is_stored()).alias("stored_partners"),
            provenance().alias("observed_by"),
            is_one_call().alias("mergeable"),
        )
    )


def find_unmerged_pairs(calls: DataFrame) -> DataFrame:
    """Find proxy rows immediately followed by a gateway row with the same call ID and tool.

    These rows are not merged when the ID is reused or they are more than a day apart, but each
    pair is probably one call counted twice.
    """
    observer = col("observed_by")
    full_name = when(observer == GATEWAY, col("tool_name"))
    full_name = full_name.when(observer == PROXY, qualified_tool_name())
    unmerged = calls.filter(
        is_non_empty("tool_call_id") & full_name.isNotNull()
    ).select(
        *POOL,
        full_name.alias("full_name"),
        "occurred_at",
        (observer == GATEWAY).alias("is_gateway"),
        "event_id",
    )
    order = ("occurred_at", "is_gateway", "event_id")
    pairs = with_previous_row(
        unmerged, (*POOL, "full_name"), order, time_bucket("occurred_at"), order
    )
    return pairs.filter(col("is_gateway") & ~col("previous.is_gateway")).select(
        "tenant_id",
        col("previous.occurred_at").alias("proxy_time"),
        col("previous.event_id").alias("proxy_event_id"),
        "tool_call_id",
        "full_name",
        col("occurred_at").alias("gateway_time"),
        col("event_id").alias("gateway_event_id"),
    )


def transitions(calls: DataFrame) -> DataFrame:
    """Count tool-to-tool transitions within flows. Repeating a tool after a failure is a retry."""
    order = ("occurred_at", "event_id")
    flow_calls = calls.filter(is_non_empty("flow_id")).select(
        *FLOW_KEY, *order, "tool_name", is_failed_call().alias("failed")
    )
    pairs = with_previous_row(
        flow_calls, FLOW_KEY, order, time_bucket("occurred_at"), ["tool_name", "failed"]
    )
    tool_columns = col("previous.tool_name").alias("from_tool"), col("tool_name").alias(
        "to_tool"
    )
    counts = pairs.groupBy("tenant_id", *tool_columns).agg(
        count("*").alias("transitions"),
        count_if("previous.failed").alias("after_failure"),
    )
    return with_share_of_total(
        counts, ["tenant_id", "from_tool"], "transitions", "transition_share"
    )


def detect_outages(calls: DataFrame, min_calls: int = 3) -> DataFrame:
    """Find runs of at least `min_calls` consecutive unanswered calls, numbered in order per server.

    Unanswered calls belong to the same run when they share the same next answered call.
    """
    order = TOOL_CALLS.key
    is_down = col("outcome").isin(*OUTAGE_OUTCOMES)
    timeline = calls.filter(all_not_null("server_id")).select(
        "server_id",
        *order,
        is_down.alias("down"),
        when(~is_down, struct(*order)).alias("recovery"),
    )
    bucket = time_bucket("occurred_at")
    with_recovery = with_running_aggregate(
        timeline, ["server_id"], order, bucket, "recovery", F.min, descending=True
    )
    runs = (
        with_recovery.filter("down")
        .groupBy("server_id", "recovery")
        .agg(
            F.min("occurred_at").alias("first_time"),
            F.max("occurred_at").alias("last_time"),
            count("*").alias("calls"),
            count_distinct("tenant_id").alias("tenants"),
        )
    )
    outages = runs.filter(col("calls") >= min_calls).withColumns(
        {"episode_no": lit(1), "ongoing": isnull("recovery")}
    )
    outage_order = ("first_time", "ongoing", "recovery")
    return with_running_aggregate(
        outages, ["server_id"], outage_order, time_bucket("first_time"), "episode_no"
    ).select(
        "server_id",
        "episode_no",
        "first_time",
        "last_time",
        "calls",
        "tenants",
        col("recovery.occurred_at").alias("recovered_at"),
    )


def usage_by_model(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate tool calls by the model of the latest preceding response in the same step."""
    join_keys = ("tenant_id", "flow_id", "step_id")
    tool_columns = ("server_id", "tool_name")
    attributed = asof_join(
        calls.select(
            *join_keys, *tool_columns, "occurred_at", "outcome", "result_tokens_est"
        ),
        responses.select(
            *join_keys, "event_time", "response_event_id", "vendor", "model"
        ),
        join_keys,
        "occurred_at",
        "event_time",
    )
    call_count = count("*")
    failure_count = count_if(is_failed_call())
    return attributed.groupBy("match.vendor", "match.model", *tool_columns).agg(
        call_count.alias("calls"),
        failure_count.alias("failures"),
        (failure_count / call_count).alias("failure_rate"),
        F.sum("result_tokens_est").alias("result_tokens"),
    )
