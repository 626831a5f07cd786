"""Flow reports. A flow is a single agent run whose steps form a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tallygate.functions.measures import billed_cost, is_failed_call
from tallygate.functions.nulls import all_not_null, null_to_zero, sum_or_zero
from tallygate.functions.text import is_non_empty
from tallygate.model.tables import FLOW_KEY, RESPONSE_ORDER
from tallygate.operators.dedupe import top_n_per_key
from tallygate.operators.forests import traverse_forest
from tallygate.operators.small_groups import MAX_ROWS_PER_TASK


def flow_totals(responses: DataFrame, calls: DataFrame) -> DataFrame:
    """Aggregate steps, agents, time range, cost and tool calls for each flow with a response."""
    root_step = when(isnull("parent_step_id"), col("step_id"))
    flows = (
        responses.filter(is_non_empty("flow_id"))
        .groupBy(*FLOW_KEY)
        .agg(
            count("*").alias("requests"),
            count_distinct("step_id").alias("step_count"),
            count_distinct(root_step).alias("root_steps"),
            count_distinct("agent_id").alias("agents"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.sum(billed_cost()).alias("billed_usd"),
        )
    )
    call_counts = (
        calls.filter(is_non_empty("flow_id"))
        .groupBy(*FLOW_KEY)
        .agg(
            count("*").alias("tool_calls"),
            count_if(is_failed_call()).alias("tool_failures"),
        )
    )
    zero_filled_counts = {
        name: null_to_zero(name) for name in ("tool_calls", "tool_failures")
    }
    return flows.join(call_counts, list(FLOW_KEY), "left").withColumns(
        zero_filled_counts
    )


def rank_flows_by_cost(responses: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each tenant's `top_n` most expensive flows, with their share of its total spend.

    Costs are ranked to ten decimal places so that floating-point summation order can't break a tie.
    """
    total_cost = F.sum(billed_cost())
    flows = (
        responses.filter(is_non_empty("flow_id"))
        .groupBy(*FLOW_KEY)
        .agg(count("*").alias("requests"), total_cost.alias("billed_usd"))
    )
    order_cols = (F.round("billed_usd", 10).desc(), "flow_id")
    top_flows = top_n_per_key(
        flows.filter(all_not_null("billed_usd")),
        ["tenant_id"],
        order_cols,
        top_n,
        "cost_rank",
    )
    tenant_totals = responses.groupBy("tenant_id").agg(total_cost.alias("tenant_usd"))
    spend_share = try_divide("billed_usd", "tenant_usd").alias("spend_share")
    return top_flows.join(tenant_totals, "tenant_id").select(
        "tenant_id", "cost_rank", "flow_id", "requests", "billed_usd", spend_share
    )


def step_lineage(
    responses: DataFrame, task_limit: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each step's root and depth, and classify it as rooted, orphaned or cyclic."""
    lineage = when(isnull("root"), "cyclic").when(col("orphaned"), "orphaned")
    return _traverse_step_trees(responses, lit(0), task_limit).select(
        *FLOW_KEY,
        "step_id",
        col("root").alias("root_step_id"),
        (col("path_nodes") - 1).cast("int").alias("depth"),
        lineage.otherwise("rooted").alias("lineage"),
    )


def subtree_costs(
    responses: DataFrame, task_limit: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute each step's own cost and its total cost including all descendants."""
    steps = _traverse_step_trees(responses, billed_cost(), task_limit).filter(
        all_not_null("root")
    )
    return steps.select(
        *FLOW_KEY,
        "step_id",
        col("weight").alias("own_usd"),
        col("subtree_nodes").alias("subtree_steps"),
        col("subtree_weight").alias("subtree_usd"),
    )


def critical_paths(
    responses: DataFrame, task_limit: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Find the slowest path of dependent steps in each flow. Negative latencies count as 0."""
    latency = greatest("end_to_end_ms", lit(0))
    steps = _traverse_step_trees(responses, latency, task_limit).filter(
        all_not_null("root")
    )
    slowest_path = F.min(struct(-col("path_weight"), "step_id", "path_nodes"))
    return steps.groupBy(*FLOW_KEY).agg(
        slowest_path["step_id"].alias("last_step_id"),
        slowest_path["path_nodes"].alias("path_steps"),
        F.max("path_weight").alias("path_ms"),
        F.sum("weight").alias("total_ms"),
    )


def _traverse_step_trees(
    responses: DataFrame, weight: Column, task_limit: int
) -> DataFrame:
    """Traverse the step trees, taking each step's parent from its earliest response."""
    step_responses = responses.filter(is_non_empty("flow_id") & all_not_null("step_id"))
    steps = step_responses.groupBy(*FLOW_KEY, col("step_id").alias("node")).agg(
        min_by("parent_step_id", struct(*RESPONSE_ORDER)).alias("parent"),
        sum_or_zero(weight).alias("weight"),
    )
    return traverse_forest(steps, FLOW_KEY, task_limit).withColumnRenamed(
        "node", "step_id"
    )
