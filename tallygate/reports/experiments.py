"""Results of the experiments that tenants run on their prompts and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, struct, var_samp

from tallygate.functions.measures import billed_cost
from tallygate.functions.nulls import all_not_null
from tallygate.operators.joins import lookup_join

EXPERIMENT_KEY = ("tenant_id", "experiment_id")
VARIANT_KEY = (*EXPERIMENT_KEY, "experiment_variant")

# Critical z-value for a two-sided test at 95% confidence.
_Z_95 = 1.96


def variant_results(responses: DataFrame) -> DataFrame:
    """Compute the success rate and mean score, latency and cost per variant."""
    by_variant = responses.filter(all_not_null("experiment_id")).groupBy(*VARIANT_KEY)
    return by_variant.agg(
        count("*").alias("requests"),
        (count_if(col("status") == "success") / count("*")).alias("success_rate"),
        avg("clear_composite").alias("mean_clear_composite"),
        avg("end_to_end_ms").alias("mean_latency_ms"),
        avg(billed_cost()).alias("mean_billed_usd"),
    )


def variant_lift(responses: DataFrame, control: str = "control") -> DataFrame:
    """Compare each variant's mean quality score with the control's, using Welch's standard error."""
    scored = responses.filter(all_not_null(*VARIANT_KEY, "clear_composite"))
    variant_stats = scored.groupBy(*VARIANT_KEY).agg(
        struct(
            count("*").alias("n"),
            avg("clear_composite").alias("mean"),
            (var_samp("clear_composite") / count("*")).alias("mean_variance"),
        ).alias("variant")
    )
    variant_stats = variant_stats.filter(col("variant.n") >= 2)
    is_control = col("experiment_variant") == control
    control_stats = variant_stats.filter(is_control).select(
        *EXPERIMENT_KEY, col("variant").alias("control")
    )
    std_error = sqrt(col("variant.mean_variance") + col("control.mean_variance"))
    lift = col("variant.mean") - col("control.mean")
    return lookup_join(
        variant_stats.filter(~is_control), control_stats, EXPERIMENT_KEY
    ).select(
        *VARIANT_KEY,
        col("variant.n").alias("variant_n"),
        col("control.n").alias("control_n"),
        col("variant.mean").alias("variant_mean"),
        col("control.mean").alias("control_mean"),
        std_error.alias("std_error"),
        ((std_error > 0) & (F.abs(lift) > _Z_95 * std_error)).alias("significant"),
    )
