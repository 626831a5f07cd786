"""Cluster agents into workload segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from tallygate.functions.nulls import all_not_null
from tallygate.workspace import materialize

FEATURES = ("log_prompt", "log_completion", "tool_share")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def build_agent_profiles(responses: DataFrame) -> DataFrame:
    """Compute each agent's mean log token counts and share of responses that call tools."""
    has_usage = (col("prompt_tokens") >= 0) & (col("completion_tokens") >= 0)
    agents = responses.filter(all_not_null("agent_id") & has_usage).groupBy(
        "tenant_id", "agent_id"
    )
    return agents.agg(
        avg(log1p("prompt_tokens")).alias("log_prompt"),
        avg(log1p("completion_tokens")).alias("log_completion"),
        (count_if(col("finish_reason") == "tool_calls") / count("*")).alias(
            "tool_share"
        ),
    )


def segment_agents(
    profiles: DataFrame, num_segments: int = 6, seed: int = 7
) -> DataFrame:
    """Assign each profile a `segment` using k-means on the standardized features."""
    profiles = materialize(profiles)
    stats = profiles.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")
