"""Plans that report on agents and their flows, conversations and experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.reports import agents, experiments, flows
from tallygate.sources.dataset import Dataset


def agent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, flows, tokens, cost and latest activity per agent."""
    return agents.agent_totals(Dataset(spark, data_dir).responses())


def workflow_drift_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mismatch rate between gateway-inferred and caller-declared workflows."""
    return agents.workflow_drift(Dataset(spark, data_dir).responses())


def agent_drift_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mismatch rate between gateway-inferred and caller-declared agents."""
    return agents.agent_drift(Dataset(spark, data_dir).responses())


def conversation_context_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each conversation's input growth from turn to turn."""
    return agents.context_growth(Dataset(spark, data_dir).responses())


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tokens and users that are linked by usage, to detect shared credentials."""
    data = Dataset(spark, data_dir)
    return agents.cluster_tokens(data.responses(), data.tool_calls())


def flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate steps, agents, time span, cost and tool calls per flow."""
    data = Dataset(spark, data_dir)
    return flows.flow_totals(data.responses(), data.tool_calls())


def costliest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten flows by cost for each tenant."""
    return flows.rank_flows_by_cost(Dataset(spark, data_dir).responses())


def flow_step_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root and depth of every step, flagging missing parents and cycles."""
    return flows.step_lineage(Dataset(spark, data_dir).responses())


def flow_subtree_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cost of each step and all its descendants."""
    return flows.subtree_costs(Dataset(spark, data_dir).responses())


def flow_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slowest chain of dependent steps in each flow."""
    return flows.critical_paths(Dataset(spark, data_dir).responses())


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rate, score, latency and cost per experiment variant."""
    return experiments.variant_results(Dataset(spark, data_dir).responses())


def experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's quality score lift over its control."""
    return experiments.variant_lift(Dataset(spark, data_dir).responses())
