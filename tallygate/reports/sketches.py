"""Approximate aggregations using mergeable sketches, whose size is independent of data volume."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    to_json,
    when,
)

from tallygate.functions.nulls import all_not_null
from tallygate.functions.text import is_non_empty
from tallygate.functions.times import (
    DAY,
    floor_timestamp,
    utc_midnight_literal,
    utc_date,
)
from tallygate.model.tables import TableSchema
from tallygate.operators.joins import union_by_name

USER_SKETCHES = TableSchema.of(
    ("day_start", "tenant_id"),
    day_start="timestamp",
    tenant_id="string",
    users="binary",
)

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Maximum number of partial frequent-item sketches passed to the final merge.
_SKETCH_SHARDS = 64


def daily_user_sketches(activity: DataFrame, responses: DataFrame) -> DataFrame:
    """Build an HLL sketch of users per tenant and day from platform activity and model requests."""
    columns = ["event_time", "tenant_id", "user_id"]
    events = union_by_name(activity.select(columns), responses.select(columns))
    day = floor_timestamp("event_time", DAY).alias("day_start")
    grouped = events.filter(is_non_empty("user_id")).groupBy(day, "tenant_id")
    return grouped.agg(hll_sketch_agg("user_id", _HLL_BITS).alias("users"))


def estimate_distinct_users(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate distinct users per tenant between two UTC dates, inclusive."""
    in_range = sketches.filter(
        col("day_start").between(utc_midnight_literal(start), utc_midnight_literal(end))
    )
    user_count = hll_sketch_estimate(hll_union_agg("users"))
    return in_range.groupBy("tenant_id").agg(user_count.alias("users"))


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users for each day a tenant has activity."""
    day = utc_date("day_start")
    exploded = sketches.withColumn(
        "event_date", explode(sequence(day, date_add(day, 6)))
    )
    daily_users = when(col("event_date") == day, hll_sketch_estimate("users"))
    estimates = exploded.groupBy("tenant_id", "event_date").agg(
        F.max(daily_users).alias("daily_users"),
        hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
    )
    return estimates.filter(all_not_null("daily_users"))


def latency_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per day and model, across all tenants."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    latency = col("end_to_end_ms")
    estimates = percentile_approx(
        latency, list(percentiles.values()), _QUANTILE_ACCURACY
    )
    day = utc_date("event_time").alias("event_date")
    return (
        responses.filter(latency >= 0)
        .groupBy(day, "vendor", "model")
        .agg(
            count("*").alias("requests"),
            *(
                estimates[index].cast("double").alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_tokens(
    responses: DataFrame, calls: DataFrame, share: float = 0.001
) -> DataFrame:
    """Find all auth tokens that account for at least `share` of requests and tool calls.

    Tokens below half of `share` are never returned. A frequent-items sketch tracking 14 / `share`
    items has an error of at most `share` / 4, so a threshold of 0.75 * `share` gives both
    guarantees. Sketches are merged in two stages to keep the final task small at any cluster size.
    """
    token_key = ["tenant_id", "token_id"]
    token_uses = union_by_name(
        responses.select(token_key), calls.select(token_key)
    ).filter(all_not_null("token_id"))
    max_tracked = lit(math.ceil(14 / share))
    top_k = lit(math.ceil(2 / share))
    sketch = call_function(
        "approx_top_k_accumulate", to_json(array(token_key)), max_tracked
    )
    partial_sketches = (
        token_uses.withColumn("shard", spark_partition_id() % _SKETCH_SHARDS)
        .groupBy("shard")
        .agg(sketch.alias("sketch"), count("*").alias("uses"))
    )
    # Group by a constant so empty input yields no rows; merging zero sketches would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("uses").alias("total_uses"),
    )
    candidates = inline_outer(call_function("approx_top_k_estimate", "sketch", top_k))
    key_values = from_json("item", "array<string>")
    return (
        merged.select(candidates, "total_uses")
        .filter(col("count") >= 0.75 * share * col("total_uses"))
        .select(
            *(key_values[index].alias(name) for index, name in enumerate(token_key)),
            col("count").alias("estimated_uses"),
            "total_uses",
        )
    )
