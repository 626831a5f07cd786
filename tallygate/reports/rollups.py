"""Time-bucketed rollups of the stored tables, and their output schemas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
)

from tallygate.functions.measures import billed_cost, is_failed_call, is_http_error
from tallygate.functions.nulls import all_not_null, sum_or_zero
from tallygate.functions.numbers import sum_or_null
from tallygate.functions.times import HOUR, floor_timestamp, utc_date
from tallygate.model.events import DIMENSIONS, OUTCOMES, SCORES
from tallygate.model.tables import TableSchema
from tallygate.operators.joins import union_by_name
from tallygate.operators.percentiles import sums_and_percentiles, tally

ACTIVITY_ROLLUP = TableSchema.of(
    ("hour_start", "tenant_id", "event_type", "severity"),
    hour_start="timestamp",
    tenant_id="string",
    event_type="string",
    severity="string",
    event_count="bigint",
    user_count="bigint",
)

RESPONSE_ROLLUP = TableSchema.of(
    ("hour_start", "tenant_id", *DIMENSIONS),
    hour_start="timestamp",
    **dict.fromkeys(("tenant_id", *DIMENSIONS), "string"),
    **dict.fromkeys(
        ("requests", "errors", "prompt_tokens", "completion_tokens"), "bigint"
    ),
    billed_usd="double",
    **{f"mean_clear_{score}": "double" for score in SCORES},
    p50_ms="double",
    p95_ms="double",
)

CALL_ROLLUP = TableSchema.of(
    ("hour_start", "tenant_id", "server_id", "tool_name"),
    hour_start="timestamp",
    tenant_id="string",
    server_id="string",
    tool_name="string",
    calls="bigint",
    **{f"{outcome}_calls": "bigint" for outcome in OUTCOMES},
    mean_duration_ms="double",
    result_bytes="bigint",
    reduced_bytes="bigint",
)


def activity_rollup(events: DataFrame, bucket: timedelta = HOUR) -> DataFrame:
    """Count events and distinct users per time bucket, tenant, event type and severity."""
    return events.groupBy(
        _bucket_start("event_time", bucket), "tenant_id", "event_type", "severity"
    ).agg(
        count("*").alias("event_count"), count_distinct("user_id").alias("user_count")
    )


def response_rollup(
    responses: DataFrame,
    bucket: timedelta = HOUR,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Aggregate requests, errors, tokens, cost, mean scores and exact latency percentiles per bucket."""
    totals = {
        "requests": lit(1),
        "errors": tally(is_http_error()),
        "prompt_tokens": col("prompt_tokens"),
        "completion_tokens": col("completion_tokens"),
        "billed_usd": billed_cost(),
    }
    score_cols = [f"clear_{score}" for score in SCORES]
    score_sums = {name: col(name) for name in score_cols}
    score_counts = {f"{name}_count": tally(all_not_null(name)) for name in score_cols}
    bucketed = responses.select(_bucket_start("event_time", bucket), "*")
    group_cols = [bucketed.columns[0], "tenant_id", *dimensions]
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95}
    aggregated = sums_and_percentiles(
        bucketed,
        group_cols,
        totals | score_sums | score_counts,
        col("end_to_end_ms"),
        percentiles,
    )
    means = (
        try_divide(name, f"{name}_count").alias(f"mean_{name}") for name in score_cols
    )
    return aggregated.select(*group_cols, *totals, *means, *percentiles)


def tool_call_rollup(calls: DataFrame, bucket: timedelta = HOUR) -> DataFrame:
    """Aggregate calls by outcome, mean duration and bytes per time bucket, tenant, server and tool.

    Byte totals that overflow 64 bits become null, so a bad message cannot fail a refresh.
    """
    return calls.groupBy(
        _bucket_start("occurred_at", bucket), "tenant_id", "server_id", "tool_name"
    ).agg(
        count("*").alias("calls"),
        *(
            count_if(col("outcome") == outcome).alias(f"{outcome}_calls")
            for outcome in OUTCOMES
        ),
        avg("duration_ms").alias("mean_duration_ms"),
        sum_or_null("result_bytes").alias("result_bytes"),
        sum_or_null("reduced_bytes").alias("reduced_bytes"),
    )


def tenant_overview(
    responses: DataFrame, calls: DataFrame, catalogue: DataFrame, activity: DataFrame
) -> DataFrame:
    """Summarize all four tables in one row per tenant and day.

    Each table is aggregated separately, then the results are unioned and summed to avoid joins.
    """

    def aggregate_daily(df: DataFrame, time_col: str, **measures: Column) -> DataFrame:
        event_date = utc_date(time_col).alias("event_date")
        by_day = df.filter(all_not_null("tenant_id")).groupBy("tenant_id", event_date)
        return by_day.agg(*(measure.alias(name) for name, measure in measures.items()))

    row_count = count("*")
    user_count = count_distinct("user_id")
    daily_totals = union_by_name(
        aggregate_daily(
            responses, "event_time", requests=row_count, billed_usd=F.sum(billed_cost())
        ),
        aggregate_daily(
            calls,
            "occurred_at",
            tool_calls=row_count,
            tool_failures=count_if(is_failed_call()),
        ),
        aggregate_daily(
            catalogue, "snapshot_at", tools_offered=count_distinct("tool_name")
        ),
        aggregate_daily(
            activity, "event_time", activity_events=row_count, active_users=user_count
        ),
    )
    count_cols = (
        "tool_calls",
        "tool_failures",
        "tools_offered",
        "activity_events",
        "active_users",
    )
    return daily_totals.groupBy("tenant_id", "event_date").agg(
        sum_or_zero("requests").alias("requests"),
        F.sum("billed_usd").alias("billed_usd"),
        *(sum_or_zero(name).alias(name) for name in count_cols),
    )


def _bucket_start(time_col: str, bucket: timedelta) -> Column:
    return floor_timestamp(time_col, bucket).alias(
        "hour_start" if bucket == HOUR else "bucket_start"
    )
