"""Plans that check payload data quality and message delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.sightings import tool_call_sightings
from tallygate.reports import delivery, payloads
from tallygate.sources.dataset import Dataset
from tallygate.sources.subscription import JOB_SUBSCRIPTIONS


def message_routing_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, unparseable messages and version mismatches per topic and type."""
    return delivery.routing_summary(_read_all_messages(spark, data_dir))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered gateway events and report how their duplicates differ."""
    return delivery.find_redeliveries(Dataset(spark, data_dir).gateway_messages())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event arrival lag to the watermark, the refresh lookback and the merge window."""
    return delivery.arrival_lag_stats(_read_all_messages(spark, data_dir))


def stale_rollup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose call observations arrived too late for a four-hour refresh lookback."""
    return delivery.find_stale_hours(
        tool_call_sightings(Dataset(spark, data_dir).gateway_messages())
    )


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return delivery.find_offset_gaps(_read_all_messages(spark, data_dir))


def consumer_handover_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets at which each job cuts over from the archives to its live consumer."""
    return delivery.get_cutover_offsets(
        _read_all_messages(spark, data_dir), JOB_SUBSCRIPTIONS
    )


def undeclared_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON keys in gateway events that the schemas don't declare."""
    return payloads.find_undeclared_keys(Dataset(spark, data_dir).gateway_messages())


def mistyped_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gateway event fields that are parsed as null because of a type mismatch."""
    return payloads.find_mistyped_fields(Dataset(spark, data_dir).gateway_messages())


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fill rate of each response column. A sudden drop suggests a rename."""
    return payloads.fill_rates(Dataset(spark, data_dir).responses())


def activity_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in activity payloads, per event type."""
    return payloads.profile_payloads(Dataset(spark, data_dir).activity())


def _read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return delivery.union_feeds(data.gateway_messages(), data.activity_messages())
