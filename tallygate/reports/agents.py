"""Agent usage, declaration drift, conversation context growth and shared credential reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    substr,
    when,
)

from tallygate.functions.measures import billed_cost, context_tokens
from tallygate.functions.nulls import all_not_null
from tallygate.functions.text import is_non_empty
from tallygate.model.tables import RESPONSE_ORDER
from tallygate.operators.components import connected_components
from tallygate.operators.joins import lookup_join, union_by_name
from tallygate.operators.ordered import with_previous_row, time_bucket
from tallygate.operators.small_groups import MAX_ROWS_PER_TASK
from tallygate.workspace import materialize


def agent_totals(responses: DataFrame) -> DataFrame:
    """Aggregate requests, flows, tokens, cost and last activity per agent, with its latest name."""
    order_key = when(all_not_null("agent_name"), struct(*RESPONSE_ORDER))
    by_agent = responses.filter(all_not_null("agent_id")).groupBy(
        "tenant_id", "agent_id"
    )
    return by_agent.agg(
        max_by("agent_name", order_key).alias("agent_name"),
        count("*").alias("requests"),
        count_distinct("flow_id").alias("flows"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum(billed_cost()).alias("billed_usd"),
        avg("clear_composite").alias("mean_clear_composite"),
        F.max("event_time").alias("last_seen"),
    )


def workflow_drift(responses: DataFrame) -> DataFrame:
    """Compute each declared workflow's drift rate and most common conflicting inferred workflow."""
    group_cols = ("tenant_id", "workflow_declared")
    pair_counts = (
        responses.filter(all_not_null("workflow_declared"))
        .groupBy(*group_cols, "workflow_inferred")
        .agg(count("*").alias("declared"), count_if("workflow_drift").alias("drifted"))
    )
    has_drift = (col("drifted") > 0) & all_not_null("workflow_inferred")
    most_frequent_first = when(has_drift, struct(-col("drifted"), "workflow_inferred"))
    return pair_counts.groupBy(*group_cols).agg(
        F.sum("declared").alias("declared"),
        F.sum("drifted").alias("drifted"),
        (F.sum("drifted") / F.sum("declared")).alias("drift_rate"),
        min_by("workflow_inferred", most_frequent_first).alias("top_inferred"),
    )


def agent_drift(responses: DataFrame) -> DataFrame:
    """Compute the drift rate of declared agents per tenant and declaration source."""
    declared_count = count("*")
    drifted_count = count_if("agent_drift")
    drifted_agent = when(col("agent_drift"), col("agent_declared"))
    by_source = responses.filter(all_not_null("agent_declared")).groupBy(
        "tenant_id", "drift_source"
    )
    return by_source.agg(
        declared_count.alias("declared"),
        drifted_count.alias("drifted"),
        (drifted_count / declared_count).alias("drift_rate"),
        count_distinct(drifted_agent).alias("drifted_agents"),
    )


def context_growth(responses: DataFrame) -> DataFrame:
    """Measure turn-to-turn growth in input tokens, including cached tokens, per conversation."""
    conversation_key = ("tenant_id", "conversation_id")
    turns = responses.filter(
        is_non_empty("conversation_id") & all_not_null("prompt_tokens")
    ).select(*conversation_key, *RESPONSE_ORDER, context_tokens().alias("context"))
    bucket = time_bucket("event_time")
    turn_pairs = with_previous_row(
        turns, conversation_key, RESPONSE_ORDER, bucket, ["context"]
    )
    previous = col("previous.context")
    current = col("context")
    order_key = struct(*RESPONSE_ORDER)
    return turn_pairs.groupBy(*conversation_key).agg(
        (count("*") + 1).alias("turns"),
        min_by(previous, order_key).alias("first_context"),
        max_by(current, order_key).alias("last_context"),
        F.max(greatest(previous, current)).alias("peak_context"),
        F.max(current - previous).alias("largest_jump"),
        count_if(current > previous).alias("growing_turns"),
    )


def cluster_tokens(
    responses: DataFrame, calls: DataFrame, task_limit: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Cluster each tenant's tokens by connected component of the token-user graph."""
    usage = union_by_name(
        *(df.select("tenant_id", "token_id", "user_id") for df in (responses, calls))
    )
    # Prefixes prevent token and user ID collisions and make each component's minimum node a token.
    token_node = concat(lit("t"), "token_id")
    user_node = concat(lit("u"), "user_id")
    valid_usage = usage.filter(is_non_empty("token_id") & is_non_empty("user_id"))
    edges = materialize(
        valid_usage.select(
            "tenant_id", token_node.alias("a"), user_node.alias("b")
        ).distinct()
    )
    members = materialize(connected_components(edges, ["tenant_id"], task_limit))

    is_token = col("node").startswith("t")
    clusters = members.groupBy("tenant_id", "component").agg(
        count_if(is_token).alias("cluster_tokens"),
        count_if(~is_token).alias("cluster_users"),
    )
    direct_user_counts = edges.groupBy("tenant_id", col("a").alias("node")).count()
    tokens = members.join(direct_user_counts, ["tenant_id", "node"])
    return lookup_join(tokens, clusters, ["tenant_id", "component"], "left").select(
        "tenant_id",
        substr("node", lit(2)).alias("token_id"),
        substr("component", lit(2)).alias("cluster_id"),
        "cluster_tokens",
        "cluster_users",
        col("count").alias("direct_users"),
    )
