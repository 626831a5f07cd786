"""Plans that summarize traffic over time, using exact aggregates or approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.model.tables import TableSchema
from tallygate.plans.run_folder import RunFolder
from tallygate.reports import capacity, rollups, sketches
from tallygate.sources.dataset import Dataset


def activity_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly event and user counts per tenant, type and severity."""
    hourly = rollups.activity_rollup(Dataset(spark, data_dir).activity())
    return _write_rollup(hourly, rollups.ACTIVITY_ROLLUP)


def response_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly requests, errors, tokens, cost, scores and latency per tenant and model."""
    hourly = rollups.response_rollup(Dataset(spark, data_dir).responses())
    return _write_rollup(hourly, rollups.RESPONSE_ROLLUP)


def tool_call_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly call counts by outcome per tenant, server and tool."""
    hourly = rollups.tool_call_rollup(Dataset(spark, data_dir).tool_calls())
    return _write_rollup(hourly, rollups.CALL_ROLLUP)


def tenant_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize responses, tool calls, offered tools and activity in one row per tenant and day."""
    data = Dataset(spark, data_dir)
    return rollups.tenant_overview(
        data.responses(), data.tool_calls(), data.catalogue(), data.activity()
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent requests per vendor and hour, for sizing rate limits."""
    return capacity.hourly_peak_concurrency(Dataset(spark, data_dir).responses())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches, and estimate daily and weekly active users from them."""
    data = Dataset(spark, data_dir)
    daily = sketches.daily_user_sketches(data.activity(), data.responses())
    return sketches.active_users(_write_rollup(daily, sketches.USER_SKETCHES))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency per model."""
    return sketches.latency_percentiles(Dataset(spark, data_dir).responses())


def approx_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tokens that account for at least 0.1% of all requests and tool calls."""
    data = Dataset(spark, data_dir)
    return sketches.find_heavy_hitter_tokens(data.responses(), data.tool_calls())


def _write_rollup(df: DataFrame, schema: TableSchema) -> DataFrame:
    return (
        RunFolder(df.sparkSession, "rollup").table("rollup", schema).create(df).read()
    )
