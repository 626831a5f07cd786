import pytest

from tallygate.model.tables import TOOL_CALLS
from tallygate.reports import agents, capacity, experiments, flows
from tests.builders import START, at, make_call_row, make_df, responses
from tests.comparison import assert_same_rows, records, values


@pytest.fixture
def steps(spark):
    """Build a flow with a step tree (one step has two responses), an orphan and a cycle."""
    edges = [
        ("a", None, 10),
        ("b", "a", 5),
        ("b", "x", 20),
        ("c", "a", 24),
        ("d", "c", -9),
    ]
    edges += [("orphan", "lost", 1), ("x", "y", 99), ("y", "x", 99)]
    columns = ("step_id", "parent_step_id", "end_to_end_ms")
    defaults = {"flow_id": "f1", "total_cost_usd": 1.0}
    return responses(
        spark, *(defaults | dict(zip(columns, edge, strict=True)) for edge in edges)
    )


def test_lineage_flags_orphans_and_cycles(steps):
    lineage_df = flows.step_lineage(steps).filter("step_id IN ('d', 'orphan', 'x')")
    assert values(lineage_df, "step_id", "root_step_id", "depth", "lineage") == [
        ("d", "a", 2, "rooted"),
        ("orphan", "orphan", 0, "orphaned"),
        ("x", None, None, "cyclic"),
    ]


@pytest.mark.parametrize(
    "report", [flows.step_lineage, flows.subtree_costs, flows.critical_paths]
)
def test_report_is_unchanged_when_flow_exceeds_task_limit(steps, report):
    assert_same_rows(records(report(steps, task_limit=1)), records(report(steps)))


def test_token_clustering_falls_back_to_joins_when_tenant_exceeds_task_limit(spark):
    edges = [("a", "u1"), ("b", "u1"), ("b", "u2"), ("c", "u2"), ("d", "u3")]
    responses_df = responses(
        spark, *({"token_id": token, "user_id": user} for token, user in edges)
    )
    clusters_df = agents.cluster_tokens(
        responses_df, TOOL_CALLS.empty(spark), task_limit=1
    )
    expected = [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    assert values(clusters_df, "token_id", "cluster_id", "cluster_tokens") == expected


def test_subtree_cost_sums_all_responses_in_subtree(steps):
    costs = dict(values(flows.subtree_costs(steps), "step_id", "subtree_usd"))
    assert costs == {"a": 5.0, "b": 2.0, "c": 2.0, "d": 1.0, "orphan": 1.0}


def test_critical_path_is_chosen_by_duration_not_step_count(steps):
    columns = ("last_step_id", "path_steps", "path_ms", "total_ms")
    assert values(flows.critical_paths(steps), *columns) == [("b", 2, 35, 60)]


def test_tokens_cluster_by_shared_user_not_by_token_user_id_collision(spark):
    edges = [("k1", "ann"), ("k2", "ann"), ("k2", "bo"), ("k4", "k1"), ("k5", "")]
    responses_df = responses(
        spark, *({"token_id": token, "user_id": user} for token, user in edges)
    )
    calls_df = make_df(spark, TOOL_CALLS, [make_call_row(token_id="k3", user_id="bo")])
    clusters = dict(
        values(agents.cluster_tokens(responses_df, calls_df), "token_id", "cluster_id")
    )
    assert clusters == {"k1": "k1", "k2": "k1", "k3": "k1", "k4": "k4"}


def test_drift_ignores_undeclared_workflows_and_treats_null_flag_as_false(spark):
    cases = [
        ("chat", "b", True),
        ("chat", "a", True),
        ("chat", "c", None),
        ("chat", "c", False),
    ]
    columns = ("workflow_declared", "workflow_inferred", "workflow_drift")
    rows = (dict(zip(columns, row, strict=True)) for row in [*cases, (None, "b", True)])
    drift_df = agents.workflow_drift(responses(spark, *rows))
    assert values(drift_df, "drift_rate", "top_inferred") == [(0.5, "a")]


def test_back_to_back_requests_are_not_concurrent(spark):
    intervals = [(-30, 20), (0, 10), (10, 30), (20, 21)]
    rows = (
        {"event_time": at(seconds=end), "end_to_end_ms": (end - start) * 1000}
        for start, end in intervals
    )
    peaks_df = capacity.hourly_peak_concurrency(responses(spark, *rows))
    assert values(peaks_df, "started", "peak_in_flight", "peak_at") == [
        (1, 1, at(seconds=-30)),
        (3, 2, START),
    ]


def test_lift_requires_two_scores_per_variant_and_is_significant_above_margin_of_error(
    spark,
):
    scores_by_variant = {
        "control": [47, 53],
        "clear": [56, 64],
        "unclear": [55, 63],
        "single": [100],
    }
    rows = (
        {"experiment_id": "e1", "experiment_variant": variant, "clear_composite": score}
        for variant, scores in scores_by_variant.items()
        for score in scores
    )
    lift_df = experiments.variant_lift(responses(spark, *rows))
    assert values(lift_df, "experiment_variant", "std_error", "significant") == [
        ("clear", 5.0, True),
        ("unclear", 5.0, False),
    ]
