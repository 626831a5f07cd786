"""Plans that report on tool catalogues, usage and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.reports import catalogue, tool_usage
from tallygate.sources.dataset import Dataset


def never_called_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tools that were offered but never called, and so only consume context."""
    data = Dataset(spark, data_dir)
    return catalogue.find_unused_tools(data.catalogue(), data.tool_calls())


def unused_tool_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's daily tool description overhead from tools that it never calls."""
    data = Dataset(spark, data_dir)
    return catalogue.unused_overhead(data.catalogue(), data.tool_calls())


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tools that each server added, removed or resized between snapshots."""
    return catalogue.diff_snapshots(Dataset(spark, data_dir).catalogue())


def calls_outside_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls to tools that were not in their server's catalogue at call time."""
    data = Dataset(spark, data_dir)
    return catalogue.find_unlisted_calls(data.tool_calls(), data.catalogue())


def unattributed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tool calls made without a valid token."""
    return tool_usage.summarize_unattributed_calls(
        Dataset(spark, data_dir).tool_calls()
    )


def tool_observer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call coverage by observer, and the overhead between observers, per tenant and day."""
    return tool_usage.observer_coverage(Dataset(spark, data_dir).tool_calls())


def reused_call_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find call ids that clients reuse, whose rows are therefore left unmerged."""
    return tool_usage.find_reused_ids(Dataset(spark, data_dir).tool_calls())


def double_counted_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmerged pairs of proxy and gateway rows that probably represent the same call."""
    return tool_usage.find_unmerged_pairs(Dataset(spark, data_dir).tool_calls())


def server_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: three or more consecutive calls with no response from a server."""
    return tool_usage.detect_outages(Dataset(spark, data_dir).tool_calls())


def tool_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tool-to-tool transitions within flows, and how many follow a failure."""
    return tool_usage.transitions(Dataset(spark, data_dir).tool_calls())


def tool_use_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tool calls, failures and result sizes per requesting model."""
    data = Dataset(spark, data_dir)
    return tool_usage.usage_by_model(data.tool_calls(), data.responses())
