"""Reports on model spend, chargeback and potential savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    trunc,
    try_divide,
    unix_date,
)

from tallygate.functions.measures import (
    BILLING_COLUMNS,
    USD_TOLERANCE,
    WASTE_COLUMNS,
    billed_cost,
    waste,
)
from tallygate.functions.nulls import all_not_null, null_to_zero, sum_or_zero
from tallygate.functions.times import utc_date
from tallygate.model.events import DIMENSIONS, RESPONSE, STANDARD_DIALECT, Dialect
from tallygate.model.tables import RESPONSES
from tallygate.operators.envelopes import may_contain_any
from tallygate.operators.evolution import backfill_from_raw
from tallygate.operators.joins import union_by_name, with_share_of_total
from tallygate.operators.responses import COST_BOUND, validate_responses

# Non-key response columns required by `daily_model_spend`.
MODEL_SPEND_COLUMNS = ("vendor", "model", "total_tokens", *BILLING_COLUMNS)

# Maps each total in the savings report to the source column it sums.
_SAVINGS = {
    "direct_usd": "projected_direct_payload_waste_usd",
    "induced_usd": "induced_output_waste_estimated_usd",
    "genuine_usd": "genuine_post_model_waste_usd",
    "relevance_usd": "projected_reduction_relevance_usd",
    "slm_usd": "projected_reduction_slm_usd",
    "combined_usd": "projected_reduction_combined_usd",
}


def daily_model_spend(responses: DataFrame) -> DataFrame:
    """Aggregate spend per tenant, day and model. Spend is null, not 0, for unpriced traffic."""
    day = utc_date("event_time").alias("event_date")
    return responses.groupBy("tenant_id", day, "vendor", "model").agg(
        count("*").alias("requests"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum(billed_cost()).alias("billed_usd"),
    )


def daily_spend(responses: DataFrame) -> DataFrame:
    """Sum billed cost per tenant and day. Days without responses are omitted."""
    grouped = responses.groupBy("tenant_id", utc_date("event_time").alias("event_date"))
    return grouped.agg(sum_or_zero(billed_cost()).alias("billed_usd"))


def cost_by_model(responses: DataFrame) -> DataFrame:
    """Compare legacy cost (excluding cache charges) with billed cost per model and pricing version.

    The cache-aware total should equal the legacy total plus cache read and cache creation costs.
    `identity_breaks` counts the rows where it doesn't.
    """
    cache_aware_cost = col("cache_aware_total_cost_usd")
    legacy_cost = null_to_zero("total_cost_usd")
    expected = (
        legacy_cost
        + null_to_zero("cache_read_cost_usd")
        + null_to_zero("cache_creation_cost_usd")
    )
    return responses.groupBy("vendor", "model", "model_pricing_version").agg(
        count("*").alias("requests"),
        count(cache_aware_cost).alias("cached_requests"),
        F.sum("total_cost_usd").alias("legacy_usd"),
        F.sum(billed_cost()).alias("billed_usd"),
        F.sum(cache_aware_cost - legacy_cost).alias("gap_usd"),
        count_if(F.abs(cache_aware_cost - expected) >= USD_TOLERANCE).alias(
            "identity_breaks"
        ),
    )


def weekly_savings(responses: DataFrame) -> DataFrame:
    """Sum projected waste and savings per tenant and week for requests with a cost breakdown.

    Rows written before the amount columns were added are backfilled from their raw JSON.
    """
    has_breakdown = all_not_null("reduction_mode")
    candidates = responses.filter(
        has_breakdown | may_contain_any(col("raw_json"), ["reduction_mode"])
    )
    backfilled = backfill_from_raw(
        candidates, RESPONSE.pick(("reduction_mode", *_SAVINGS.values()))
    )
    week = trunc(utc_date("event_time"), "week").alias("week_start")
    weekly = (
        backfilled.filter(has_breakdown)
        .groupBy("tenant_id", week)
        .agg(
            count("*").alias("requests"),
            sum_or_zero("total_cost_usd").alias("cost_usd"),
            *(sum_or_zero(column).alias(alias) for alias, column in _SAVINGS.items()),
        )
    )
    total_waste = col("direct_usd") + col("induced_usd") + col("genuine_usd")
    return weekly.withColumn("waste_share", try_divide(total_waste, "cost_usd"))


def spend_cube(responses: DataFrame) -> DataFrame:
    """Aggregate each tenant's spend by every subset of vendor, model, workflow and application.

    `rolled_up` is a bitmask of the omitted dimensions, from 8 for vendor down to 1. Responses are
    pre-aggregated at the finest grain, so the 16x row expansion applies only to aggregated rows.
    """
    pre_aggregated = responses.groupBy("tenant_id", *DIMENSIONS).agg(
        count("*").alias("requests"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum(billed_cost()).alias("billed_usd"),
    )
    grouping_sets = [["tenant_id"]]
    for dimension in DIMENSIONS:
        grouping_sets += [[*subset, dimension] for subset in grouping_sets]
    measures = ("requests", "total_tokens", "billed_usd")
    cube = pre_aggregated.groupingSets(grouping_sets, "tenant_id", *DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.select("tenant_id", "rolled_up", *DIMENSIONS, *measures)


def owner_chargeback(responses: DataFrame, calls: DataFrame) -> DataFrame:
    """Sum monthly spend and tool calls per token issuer (the authenticated, not claimed, user)."""
    identity_columns = ("tenant_id", "owner_sub", "token_id")
    usage = union_by_name(
        responses.select(
            *identity_columns, "event_time", billed_cost().alias("billed_usd")
        ),
        calls.select(*identity_columns, "occurred_at"),
    )
    month = trunc(utc_date(coalesce("event_time", "occurred_at")), "month")
    owner_totals = usage.groupBy(
        "tenant_id", month.alias("month_start"), "owner_sub"
    ).agg(
        count("event_time").alias("requests"),
        count("occurred_at").alias("tool_calls"),
        count_distinct("token_id").alias("auth_tokens"),
        sum_or_zero("billed_usd").alias("billed_usd"),
    )
    return with_share_of_total(
        owner_totals, ["tenant_id", "month_start"], "billed_usd", "spend_share"
    )


def prompt_cache_usage(responses: DataFrame) -> DataFrame:
    """Summarize prompt cache token usage, hit share and cost per tenant and model."""
    usage = responses.groupBy("tenant_id", "model").agg(
        count("*").alias("requests"),
        count_if(col("cache_read_tokens") > 0).alias("hit_requests"),
        sum_or_zero("prompt_tokens").alias("uncached_tokens"),
        sum_or_zero("cache_read_tokens").alias("read_tokens"),
        sum_or_zero("cache_creation_tokens").alias("creation_tokens"),
        sum_or_zero("cache_read_cost_usd").alias("read_usd"),
        sum_or_zero("cache_creation_cost_usd").alias("creation_usd"),
    )
    input_tokens = col("uncached_tokens") + col("read_tokens") + col("creation_tokens")
    return usage.withColumn("hit_share", try_divide("read_tokens", input_tokens))


def detect_spikes(
    responses: DataFrame, lookback_days: int = 7, factor: float = 3
) -> DataFrame:
    """Find days when a tenant's spend exceeds `factor` times its trailing daily average.

    The average covers the preceding `lookback_days` days, counting days without traffic as 0. A
    tenant needs a full lookback period of history. The window runs over one row per day.
    """
    window = Window.partitionBy("tenant_id").orderBy("day")
    daily = daily_spend(responses).withColumn("day", unix_date("event_date"))
    with_baseline = daily.withColumns(
        {
            "baseline_usd": F.sum("billed_usd").over(
                window.rangeBetween(-lookback_days, -1)
            )
            / lookback_days,
            "age": col("day") - F.min("day").over(window),
        }
    )
    spend = col("billed_usd")
    baseline = col("baseline_usd")
    spikes = with_baseline.filter(
        (col("age") >= lookback_days) & (baseline > 0) & (spend > factor * baseline)
    )
    ratio = (spend / baseline).alias("spike_ratio")
    return spikes.select("tenant_id", "event_date", spend, baseline, ratio)


def find_cost_bound_violations(
    messages: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Return responses whose reported waste exceeds the request cost, including redeliveries."""
    validated = validate_responses(
        messages, ["model", "total_cost_usd", *WASTE_COLUMNS], dialect
    )
    return validated.filter(col("reason") == COST_BOUND).select(
        "message_id",
        *RESPONSES.key,
        "model",
        "total_cost_usd",
        waste().alias("waste_usd"),
        (waste() - null_to_zero("total_cost_usd")).alias("excess_usd"),
    )
