"""Plans that report on findings, compliance events and document processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.reports import compliance
from tallygate.sources.dataset import Dataset


def finding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scanner findings in tool results and responses, per tenant and category."""
    data = Dataset(spark, data_dir)
    return compliance.findings_by_category(data.tool_calls(), data.responses())


def risk_findings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily assurance findings per tenant, by direction and risk type."""
    return compliance.daily_risk(Dataset(spark, data_dir).responses())


def compliance_framework_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and affected subjects per tenant, framework and severity."""
    return compliance.framework_summary(Dataset(spark, data_dir).activity())


def compliance_events_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compliance events by the model and application of the triggering request."""
    data = Dataset(spark, data_dir)
    return compliance.events_by_model(data.activity(), data.responses())


def document_processing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the processing stages reached and indexing latency for each day's document uploads."""
    return compliance.document_funnel(Dataset(spark, data_dir).activity())
