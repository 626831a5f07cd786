"""Evaluate models on held-out data against naive baselines."""

from __future__ import annotations

import random
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from tallygate.learning.predictors import (
    LatencyModel,
    ToolFailureRisk,
    WorkflowClassifier,
)
from tallygate.learning.segments import FEATURES, build_agent_profiles, segment_agents
from tallygate.model.tables import RESPONSES, TOOL_CALLS
from tallygate.plans import predictions
from tests.builders import make_call_row, make_df
from tests.comparison import assert_same_rows, records, values

TRAIN_CUTOFF = datetime(2025, 3, 3, tzinfo=UTC)
EDGE_CASE_RESPONSES = [
    {},
    {"model": "unseen", "prompt_tokens": -4, "completion_tokens": 2**31 - 1},
]


def generate_responses(count: int, seed: int) -> list[dict]:
    """Generate responses with short chat prompts, long summary prompts and one 10x slower model."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        workflow, base_tokens = rng.choice(
            [("chat", 100), ("", 1000), ("Summary", 10_000)]
        )
        model, ms_per_token = rng.choice([("quick", 2), ("slow", 20)])
        completion_tokens = rng.randrange(50, 500)
        usage = {
            "prompt_tokens": int(base_tokens * rng.uniform(1, 2)),
            "completion_tokens": completion_tokens,
        }
        timing = {
            "status": "success",
            "end_to_end_ms": int(
                ms_per_token * completion_tokens * rng.uniform(1, 1.2)
            ),
        }
        rows.append({"workflow_declared": workflow, "model": model} | usage | timing)
    return rows


def generate_calls(count: int, seed: int) -> list[dict]:
    """Generate calls to two tools with failure rates of 5% and 60%."""
    rng = random.Random(seed)
    sampled_tools = (
        rng.choice([("steady", 0.05), ("flaky", 0.6)]) for _ in range(count)
    )
    return [
        make_call_row(
            tool_name=name, outcome="timeout" if rng.random() < failure_rate else "ok"
        )
        for name, failure_rate in sampled_tools
    ]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted / actual)).mean()


def roc_auc(calls: pd.DataFrame) -> float:
    """Return the probability that a failed call scores above a successful one (ties count half)."""
    num_failed = calls.failed.sum()
    u_statistic = (
        calls.failure_risk.rank()[calls.failed].sum()
        - num_failed * (num_failed + 1) / 2
    )
    return u_statistic / (num_failed * (len(calls) - num_failed))


def test_saved_classifier_labels_unseen_and_edge_case_rows(spark, tmp_path):
    train_df = make_df(
        spark, RESPONSES, generate_responses(300, 1) + EDGE_CASE_RESPONSES
    )
    WorkflowClassifier.train(train_df, tmp_path / "model")
    test_df = make_df(
        spark, RESPONSES, generate_responses(100, 2) + EDGE_CASE_RESPONSES
    )
    scored = to_pandas(WorkflowClassifier.load(tmp_path / "model").score(test_df))
    assert len(scored) == 102 and set(scored.predicted_workflow) == {
        "chat",
        "",
        "Summary",
    }
    assert (scored.predicted_workflow == scored.workflow_declared).sum() >= 95


def test_saved_latency_model_scores_unseen_and_edge_case_rows(spark, tmp_path):
    train_df = make_df(
        spark, RESPONSES, generate_responses(300, 3) + EDGE_CASE_RESPONSES
    )
    LatencyModel.train(train_df, tmp_path / "model")
    test_df = make_df(
        spark, RESPONSES, generate_responses(100, 4) + EDGE_CASE_RESPONSES
    )
    scored = to_pandas(LatencyModel.load(tmp_path / "model").score(test_df))
    assert scored.predicted_ms.between(1, 2**31).sum() == 102
    assert mean_absolute_log_error(scored.predicted_ms, scored.end_to_end_ms) < 0.1


def test_saved_risk_model_ranks_tools_and_ignores_unknown_outcomes(spark, tmp_path):
    no_result_calls = [make_call_row(tool_name="steady", outcome="no_result")] * 500
    ToolFailureRisk.train(
        make_df(spark, TOOL_CALLS, generate_calls(900, 5) + no_result_calls),
        tmp_path / "m",
    )
    test_df = make_df(
        spark,
        TOOL_CALLS,
        [make_call_row(tool_name=name) for name in ("flaky", "new", "steady")],
    )
    scored_df = ToolFailureRisk.load(tmp_path / "m").score(test_df)
    risk = dict(values(scored_df, "tool_name", "failure_risk"))
    assert 0 < risk["steady"] < 0.1 < risk["new"] < 0.5 < risk["flaky"] < 0.7


@pytest.mark.parametrize(
    ("predictor", "layout", "example", "expected"),
    [
        (WorkflowClassifier, RESPONSES, {"workflow_declared": "chat"}, "chat"),
        (
            LatencyModel,
            RESPONSES,
            {"status": "success", "end_to_end_ms": 70},
            pytest.approx(70),
        ),
        (ToolFailureRisk, TOOL_CALLS, make_call_row(), pytest.approx(0)),
    ],
)
def test_predictor_trains_on_one_example_and_predicts_null_without_labels(
    spark, tmp_path, predictor, layout, example, expected
):
    unlabelled_df = make_df(spark, layout, [{}])
    fitted_model = predictor.train(make_df(spark, layout, [example]), tmp_path / "one")
    assert values(fitted_model.score(unlabelled_df), predictor.output) == [expected]
    empty_model = predictor.train(unlabelled_df, tmp_path / "none")
    assert values(empty_model.score(unlabelled_df), predictor.output) == [None]


def test_agents_with_equal_profiles_share_a_segment(spark):
    prompt_sizes = [("a", 0), ("b", 0), ("c", 999), ("c", -1), ("d", None), (None, 5)]
    rows = [
        {"agent_id": name, "prompt_tokens": n, "completion_tokens": 0}
        for name, n in prompt_sizes
    ]
    profiles_df = build_agent_profiles(make_df(spark, RESPONSES, rows))
    common_fields = {"tenant_id": None, "log_completion": 0.0, "tool_share": 0.0}
    expected = [
        common_fields | {"agent_id": name, "log_prompt": np.log1p(n)}
        for name, n in prompt_sizes[:3]
    ]
    assert_same_rows(records(profiles_df), expected)
    segment_by_agent = dict(values(segment_agents(profiles_df), "agent_id", "segment"))
    assert segment_by_agent["a"] == segment_by_agent["b"] != segment_by_agent["c"]
    assert values(segment_agents(profiles_df.where("agent_id = 'a'")), "segment") == [0]


@pytest.fixture(scope="module")
def earlier_responses(large_sample_dir) -> pd.DataFrame:
    responses = pd.read_parquet(f"{large_sample_dir}/stored_responses.parquet")
    return responses[responses.event_time < TRAIN_CUTOFF]


def test_sample_workflow_predictions_beat_majority_baseline(
    spark, large_sample_dir, earlier_responses
):
    scored = to_pandas(
        predictions.workflow_classifier(spark, large_sample_dir)
    ).dropna()
    majority_class = earlier_responses.workflow_declared.mode()[0]
    accuracy = (scored.workflow_declared == scored.predicted_workflow).mean()
    assert scored.event_time.min() >= TRAIN_CUTOFF
    assert accuracy >= (scored.workflow_declared == majority_class).mean() + 0.2


def test_sample_latency_predictions_beat_median_baseline(
    spark, large_sample_dir, earlier_responses
):
    scored = to_pandas(predictions.latency_model(spark, large_sample_dir))
    train = earlier_responses.query("status == 'success' and end_to_end_ms > 0")
    baseline_error = mean_absolute_log_error(
        train.end_to_end_ms.median(), scored.end_to_end_ms
    )
    assert (
        mean_absolute_log_error(scored.predicted_ms, scored.end_to_end_ms)
        <= 0.6 * baseline_error
    )


def test_sample_failure_risk_meets_auc_and_calibration_thresholds(
    spark, large_sample_dir
):
    scored = to_pandas(predictions.tool_failure_risk(spark, large_sample_dir))
    train = scored[scored.is_training]
    test = scored[~scored.is_training]
    assert roc_auc(train) >= 0.65 and roc_auc(test) >= 0.6
    assert abs(train.failure_risk.mean() - train.failed.mean()) <= 0.05


def test_sample_segments_have_low_within_cluster_variance(spark, large_sample_dir):
    agents = to_pandas(predictions.agent_usage_segments(spark, large_sample_dir))
    features = agents[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(agents.segment).mean()
    squared_distances = centroids.apply(
        lambda centroid: ((scaled - centroid) ** 2).sum(axis=1), axis=1
    ).T
    squared_errors = (
        (scaled - scaled.groupby(agents.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert squared_errors.sum() <= 0.4 * (scaled**2).to_numpy().sum()
    assert (squared_distances.idxmin(axis=1) == agents.segment).mean() >= 0.95
