"""Measure definitions shared across reports.

Producers omit zero amounts and unpriced requests have no cost, so nulls are preserved in storage.
Each measure defines whether it skips nulls or treats them as zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

from tallygate.functions.nulls import null_to_zero

# The three components of a request's cost that the gateway classifies as waste.
WASTE_COLUMNS = (
    "projected_direct_payload_waste_usd",
    "induced_output_waste_estimated_usd",
    "genuine_post_model_waste_usd",
)
BILLING_COLUMNS = ("cache_aware_total_cost_usd", "total_cost_usd")

# Floating-point tolerance for comparing USD amounts.
USD_TOLERANCE = 1e-9


def billed_cost() -> Column:
    """Return a request's billed cost: the cache-aware total, falling back to `total_cost_usd`."""
    return coalesce(*BILLING_COLUMNS)


def waste() -> Column:
    """Return the total waste reported by a response, treating null components as 0."""
    direct, induced, genuine = (null_to_zero(col_name) for col_name in WASTE_COLUMNS)
    return direct + induced + genuine


def waste_exceeds_cost() -> Column:
    """Check whether the reported waste exceeds the request's total cost."""
    return waste() > null_to_zero("total_cost_usd") + USD_TOLERANCE


def context_tokens() -> Column:
    """Return total input tokens, including cached tokens, or null if `prompt_tokens` is null."""
    prompt_tokens = col("prompt_tokens").cast("bigint")
    return (
        prompt_tokens
        + null_to_zero("cache_read_tokens")
        + null_to_zero("cache_creation_tokens")
    )


def is_http_error() -> Column:
    """Check whether a response has a client or server error status."""
    return col("http_status") >= 400


def is_failed_call() -> Column:
    """Check whether a tool call has an outcome other than `ok`."""
    return col("outcome") != "ok"


def qualified_tool_name() -> Column:
    """Return the gateway's name for a proxy server's tool, or null if `server_id` is null."""
    return concat("server_id", lit("__"), "tool_name")
