"""Tests for the built-in corpus queries against sample data and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

from tallygate.llm import __main__, plans
from tests.comparison import assert_same_rows, records, run_sql


def holdout_pass_rate(
    spark,
    plan,
    data_dir: str,
    ground_truth_table: str,
    pass_condition: str,
    row_filter: str = "true",
) -> float:
    joined_df = plan(spark, data_dir).join(
        plans.read_table(spark, data_dir, ground_truth_table), "doc_id"
    )
    return (
        joined_df.filter(f"held_out AND {row_filter}")
        .agg(avg(expr(pass_condition).cast("int")))
        .first()[0]
    )


@pytest.mark.parametrize(
    "plan", [plans.benchmark_overlap, plans.exact_duplicate_groups]
)
def test_plan_matches_reference_sql(spark, sample_dir, plan):
    expected = run_sql(sample_dir, plans.load_reference_sql(plan.__name__))
    assert_same_rows(records(plan(spark, sample_dir)), expected)


def test_toxicity_has_few_false_positives_and_negatives_on_holdout(
    spark, large_sample_dir
):
    metric_args = ("labels", "toxic = predicted", "toxic + predicted > 0")
    assert (
        holdout_pass_rate(spark, plans.toxicity_scores, large_sample_dir, *metric_args)
        > 0.8
    )


def test_quality_accuracy_on_holdout(spark, large_sample_dir):
    metric_args = ("labels", "quality = int(selected)")
    assert (
        holdout_pass_rate(spark, plans.quality_grades, large_sample_dir, *metric_args)
        > 0.98
    )


def test_language_accuracy_on_holdout(spark, sample_dir):
    metric_args = ("documents", "lang = lang_pred")
    assert (
        holdout_pass_rate(spark, plans.document_languages, sample_dir, *metric_args)
        > 0.98
    )


def test_ngram_model_outperforms_unigram_baseline_on_holdout(spark, sample_dir):
    metric_args = ("documents", "score > base_score")
    assert (
        holdout_pass_rate(spark, plans.language_model_scores, sample_dir, *metric_args)
        > 0.9
    )


@pytest.mark.parametrize("plan", [plans.shard_assignments, plans.source_mix])
def test_sharding_avoids_python_udfs_cross_joins_and_single_partition(
    spark, sample_dir, capsys, plan
):
    plan(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePart", capsys.readouterr().out
    )


def test_cli_writes_plan_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(__main__, "build_session", lambda name: spark)
    __main__.main(
        ["shard_assignments", "--data-dir", sample_dir, "--output", f"{tmp_path}/out"]
    )
    sharded_df = spark.read.parquet(f"{tmp_path}/out").filter(
        "grown_shard IN (shard, 16)"
    )
    assert (
        sharded_df.count() == plans.read_table(spark, sample_dir, "documents").count()
    )


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, name)).empty_table(), tmp_path / name
        )
    with ThreadPoolExecutor(max_workers=5) as pool:
        assert not any(
            pool.map(lambda plan: plan(spark, str(tmp_path)).collect(), plans.PLANS)
        )
