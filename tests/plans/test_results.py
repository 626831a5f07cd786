"""Compare each plan that has an exact result with its SQL, on sample and edge-case tables."""

from __future__ import annotations

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallygate.plans import all_plans, get_equivalent_sql
from tests.comparison import records
from tests.odd_tables import write_edge_case_tables

# Plans with no SQL equivalent. These are covered by the job, sketch and model tests.
PLANS_WITHOUT_SQL = {
    "catch_up_tool_calls_by_day",
    "approx_active_users",
    "approx_latency_percentiles",
    "approx_heavy_tokens",
    "workflow_classifier",
    "latency_model",
    "tool_failure_risk",
    "agent_usage_segments",
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected plans concurrently, since each leaves most cores idle on small tables."""
    tests = (item for item in request.session.items if "results" in item.fixturenames)
    plans = all_plans()
    selected_names = sorted({item.callspec.params["name"] for item in tests})

    def run_plan(name: str) -> list[dict]:
        return records(plans[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_plan, name) for name in selected_names}


def test_plans_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, size=0)
    plans = all_plans()
    with ThreadPoolExecutor(max_workers=6) as pool:
        actual = pool.map(lambda plan: records(plan(spark, data_dir)), plans.values())
        assert dict(zip(plans, actual, strict=True)) == {name: [] for name in plans}
