"""Check physical plan properties that matter at cluster scale but don't show in small results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallygate.operators.dedupe import get_new_records
from tallygate.operators.joins import with_share_of_total
from tallygate.plans import all_plans, cost, governance, tools
from tallygate.sources.dataset import Dataset

REPORTS = [
    name
    for name, plan in all_plans().items()
    if plan.__module__ in (cost.__name__, governance.__name__, tools.__name__)
]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, sample_dir, explain, name
):
    plan = explain(all_plans()[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_row_groups_of_single_archive_file_are_parsed_in_parallel(
    spark, large_sample_dir
):
    messages_df = Dataset(spark, large_sample_dir).gateway_messages()
    assert messages_df.select(spark_partition_id()).distinct().count() > 1


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir, explain):
    plan = explain(cost.tenant_daily_model_spend(spark, sample_dir))
    assert "row_number(), 1, Partial" in plan
    assert "agent_context" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, explain):
    plan = explain(all_plans()["agent_drift_rate"](spark, sample_dir))
    assert "PushedFilters: [IsNotNull(agent_declared)]" in plan
    assert "raw_json" not in plan


def test_funnel_scans_events_once_per_stage(spark, sample_dir, capsys):
    funnel_df = governance.document_processing_funnel(spark, sample_dir)
    assert funnel_df.collect()
    funnel_df.explain()
    executed_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert executed_plan.count("FileScan") == 3


def test_small_batch_is_broadcast_to_avoid_shuffling_large_table(spark, explain):
    batch_df = spark.range(100).withColumn("n", lit(1))
    existing_df = spark.range(10**12)
    plan = explain(get_new_records(batch_df, existing_df, ["id"], ["n"]))
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_share_of_total_uses_skew_join_for_hot_key(spark, explain, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    skewed_key = when(col("id") % 10 == 0, col("id")).otherwise(-1)
    skewed_df = spark.range(100_000, numPartitions=8).withColumn("name", skewed_key)
    shares_df = with_share_of_total(skewed_df, ["name"], "id", "share")
    assert len(shares_df.toArrow()) == 100_000
    assert "skew=true" in explain(shares_df)
