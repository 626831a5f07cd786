"""Reports comparing the tool catalogue with actual tool calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    every,
    inline,
    isnull,
    lag,
    lead,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from tallygate.functions.measures import qualified_tool_name
from tallygate.functions.nulls import all_not_null, sum_or_zero
from tallygate.functions.times import utc_date
from tallygate.model.events import GATEWAY, PROXY
from tallygate.model.tables import TOOL_CALLS
from tallygate.operators.joins import lookup_join
from tallygate.operators.ordered import asof_join

_OFFER_KEY = ("observed_by", "offered_by", "tool_name")
_SNAPSHOT_KEY = ("server_id", "snapshot_at")


def find_unused_tools(catalogue: DataFrame, calls: DataFrame) -> DataFrame:
    """Return tools that a server or tenant offered but that were never called.

    A merged call keeps the proxy's unqualified tool name, so it is also matched against the
    gateway's qualified name. Filter both tables first to report on a specific period.
    """
    offers = (
        _with_offered_by(catalogue)
        .groupBy(*_OFFER_KEY)
        .agg(
            count_distinct("snapshot_at").alias("hours_offered"),
            F.min("snapshot_at").alias("first_offered"),
            F.max("snapshot_at").alias("last_offered"),
            F.max("schema_bytes").alias("max_schema_bytes"),
        )
    )
    return offers.join(_get_used_offers(calls), list(_OFFER_KEY), "left_anti")


def unused_overhead(catalogue: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the mean hourly size and share of unused tool descriptions per tenant and day.

    Descriptions are sent to the model as input, so they are billed even if the tool is never called.
    """
    gateway_offers = _with_offered_by(catalogue).filter(col("observed_by") == GATEWAY)
    joined = lookup_join(
        gateway_offers,
        _get_used_offers(calls).withColumn("called", lit(True)),
        _OFFER_KEY,
        "left",
    )
    hourly_totals = joined.groupBy("tenant_id", "snapshot_at").agg(
        count_if(isnull("called")).alias("unused_tools"),
        sum_or_zero("schema_bytes").alias("offered"),
        sum_or_zero(when(isnull("called"), col("schema_bytes"))).alias("unused"),
    )
    return hourly_totals.groupBy(
        "tenant_id", utc_date("snapshot_at").alias("event_date")
    ).agg(
        count("*").alias("hours"),
        F.max("unused_tools").alias("peak_unused_tools"),
        avg("offered").alias("mean_offered_bytes"),
        avg("unused").alias("mean_unused_bytes"),
        try_divide(F.sum("unused"), F.sum("offered")).alias("unused_share"),
    )


def diff_snapshots(catalogue: DataFrame) -> DataFrame:
    """Return the tools added, removed or resized between each server's consecutive snapshots."""
    listings = _filter_server_listings(catalogue)
    # This window runs over one row per server and hour, not one per tool.
    server_window = Window.partitionBy("server_id").orderBy("snapshot_at")
    snapshots = (
        listings.select(*_SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "previous_at": lag("snapshot_at").over(server_window),
                "next_at": lead("snapshot_at").over(server_window),
            }
        )
    )
    # Emit each listing twice: as the new side of one diff and the old side of the next.
    diff_sides = stack(
        lit(2),
        *("previous_at", "snapshot_at", lit(True)),
        *("snapshot_at", "next_at", lit(False)),
    ).alias("previous_at", "snapshot_at", "is_new")
    is_new = col("is_new")
    size = col("schema_bytes")
    old_bytes = F.max(when(~is_new, size))
    new_bytes = F.max(when(is_new, size))
    change_kind = when(every(is_new), "added").when(every(~is_new), "removed")
    return (
        lookup_join(listings, snapshots, _SNAPSHOT_KEY, "left")
        .select("server_id", "tool_name", size, diff_sides)
        .filter(all_not_null("previous_at", "snapshot_at"))
        .groupBy(*_SNAPSHOT_KEY, "tool_name", "previous_at")
        .agg(
            change_kind.when(old_bytes != new_bytes, "resized").alias("change_kind"),
            old_bytes.alias("old_bytes"),
            new_bytes.alias("new_bytes"),
        )
        .filter(all_not_null("change_kind"))
    )


def find_unlisted_calls(calls: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return calls to tools missing from the server's latest snapshot as of the call time."""
    listings = _filter_server_listings(catalogue).select(*_SNAPSHOT_KEY, "tool_name")
    calls = calls.select(*TOOL_CALLS.key, "server_id", "tool_name", "outcome")
    snapshots = listings.select(*_SNAPSHOT_KEY).distinct()
    matched = asof_join(calls, snapshots, ["server_id"], "occurred_at", "snapshot_at")
    calls_with_snapshot = matched.select(*calls.columns, "match.snapshot_at")
    return lookup_join(calls_with_snapshot, listings, listings.columns, "left_anti")


def _filter_server_listings(catalogue: DataFrame) -> DataFrame:
    """Return the proxy server tool listings that apply to all tenants."""
    is_shared = (
        (col("observed_by") == PROXY) & isnull("tenant_id") & all_not_null("server_id")
    )
    return catalogue.filter(is_shared)


def _with_offered_by(catalogue: DataFrame) -> DataFrame:
    """Add `offered_by` (server ID for proxy rows, tenant ID for gateway rows) and drop its nulls."""
    observer = col("observed_by")
    offered_by = when(observer == PROXY, col("server_id"))
    offered_by = offered_by.when(observer == GATEWAY, col("tenant_id"))
    return catalogue.withColumn("offered_by", offered_by).filter(
        all_not_null("offered_by")
    )


def _get_used_offers(calls: DataFrame) -> DataFrame:
    """Return the distinct offer keys referenced by at least one call."""
    offer_keys = array(
        _offer_struct(PROXY, "server_id", col("tool_name")),
        _offer_struct(GATEWAY, "tenant_id", col("tool_name")),
        _offer_struct(GATEWAY, "tenant_id", qualified_tool_name()),
    )
    return calls.select(inline(offer_keys)).distinct()


def _offer_struct(observer: str, offered_by_col: str, tool_name: Column) -> Column:
    values = (lit(observer), col(offered_by_col), tool_name)
    return struct(
        *(value.alias(column) for value, column in zip(values, _OFFER_KEY, strict=True))
    )
