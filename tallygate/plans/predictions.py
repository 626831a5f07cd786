"""Plans that fit models. Supervised models are trained only on rows before `train_until`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygate.functions.measures import is_failed_call
from tallygate.functions.times import utc_midnight_literal
from tallygate.learning import segments, trends
from tallygate.learning.predictors import (
    LatencyModel,
    ToolFailureRisk,
    WorkflowClassifier,
)
from tallygate.model.tables import RESPONSES, TOOL_CALLS
from tallygate.plans.run_folder import RunFolder
from tallygate.sources.dataset import Dataset

TRAIN_UNTIL = date(2025, 3, 3)


def workflow_classifier(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Predict the workflow of every holdout response, whether or not it declares one."""
    responses = Dataset(spark, data_dir).responses()
    is_train = col("event_time") < utc_midnight_literal(train_until)
    model = WorkflowClassifier.train(
        responses.filter(is_train), RunFolder(spark, "model").path
    )
    scored = model.score(responses.filter(~is_train))
    return scored.select(*RESPONSES.key, "workflow_declared", model.output)


def latency_model(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Return the predicted and actual latency of every successful holdout response."""
    responses = Dataset(spark, data_dir).responses().filter(LatencyModel.applies())
    is_train = col("event_time") < utc_midnight_literal(train_until)
    model = LatencyModel.train(
        responses.filter(is_train), RunFolder(spark, "model").path
    )
    scored = model.score(responses.filter(~is_train))
    return scored.select(*RESPONSES.key, "end_to_end_ms", model.output)


def tool_failure_risk(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Return the predicted failure risk and actual label of every call with a known outcome."""
    calls = Dataset(spark, data_dir).tool_calls().filter(ToolFailureRisk.applies())
    is_train = col("occurred_at") < utc_midnight_literal(train_until)
    model = ToolFailureRisk.train(
        calls.filter(is_train), RunFolder(spark, "model").path
    )
    return model.score(calls).select(
        *TOOL_CALLS.key,
        is_train.alias("is_training"),
        is_failed_call().alias("failed"),
        model.output,
    )


def agent_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into up to six segments by prompt size, response size and tool usage."""
    return segments.segment_agents(
        segments.build_agent_profiles(Dataset(spark, data_dir).responses())
    )


def implied_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective token prices of each pricing version, for auditing rate tables."""
    return trends.estimate_token_prices(Dataset(spark, data_dir).responses())


def tenant_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tenant's daily spend for the next week from its trend."""
    return trends.forecast_spend(Dataset(spark, data_dir).responses())
