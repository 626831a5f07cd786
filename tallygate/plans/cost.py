"""Plans for cost and spend reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.evolution import union_response_history
from tallygate.operators.responses import deduplicate_responses
from tallygate.reports import spend
from tallygate.sources.dataset import Dataset


def tenant_daily_model_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend per tenant and model directly from raw messages."""
    messages = Dataset(spark, data_dir).gateway_messages()
    return spend.daily_model_spend(
        deduplicate_responses(messages, spend.MODEL_SPEND_COLUMNS)
    )


def billed_cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost without cache pricing to billed cost, per model and pricing version."""
    return spend.cost_by_model(Dataset(spark, data_dir).responses())


def projected_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly projected waste and savings per tenant across both response tables."""
    data = Dataset(spark, data_dir)
    return spend.weekly_savings(
        union_response_history(data.legacy_responses(), data.responses())
    )


def spend_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tenant's spend for every combination of dashboard filters."""
    return spend.spend_cube(Dataset(spark, data_dir).responses())


def token_owner_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly spend and tool calls to the owner who issued the token."""
    data = Dataset(spark, data_dir)
    return spend.owner_chargeback(data.responses(), data.tool_calls())


def cache_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each tenant's input served from the prompt cache, and its cost."""
    return spend.prompt_cache_usage(Dataset(spark, data_dir).responses())


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a tenant's spend exceeded three times its average over the preceding week."""
    return spend.detect_spikes(Dataset(spark, data_dir).responses())


def cost_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find response messages whose reported waste exceeds the request's cost."""
    return spend.find_cost_bound_violations(Dataset(spark, data_dir).gateway_messages())
