from __future__ import annotations

import random
from datetime import timedelta
from operator import itemgetter

import pytest
from tallygate.jobs.load import read_calls_in_window
from tallygate.model.tables import ARRIVAL_ORDER, MESSAGES, TOOL_CALLS
from tallygate.plans import get_equivalent_sql
from tallygate.plans.maintenance import catch_up_tool_calls_by_day
from tallygate.reports.rollups import CALL_ROLLUP, tool_call_rollup
from tests.builders import (
    OBSERVATIONS,
    at,
    make_call_row,
    make_df,
    with_arrival_order,
    message_rows,
    tool_call,
)
from tests.call_model import key_of, reference_merge, random_observation
from tests.comparison import run_sql, values


def random_batch(rng: random.Random) -> list[dict]:
    return [random_observation(rng, f"t{rng.randrange(40)}") for _ in range(90)]


def archive(spark, batches: dict[int, list[dict]]):
    """Build a messages DataFrame from batches of observations keyed by arrival day offset."""
    rows = []
    for day, observations in batches.items():
        for message in message_rows(
            (tool_call(**row) for row in observations), first_id=len(rows)
        ):
            rows.append(
                message | {"msg_time": message["msg_time"] + timedelta(days=day)}
            )
    return make_df(spark, MESSAGES, rows)


def make_batch_df(spark, *observations: dict):
    return make_df(spark, OBSERVATIONS, with_arrival_order(observations))


def reference_catch_up(table: list[dict], batches) -> tuple[list[dict], list[tuple]]:
    """Return the reference table after merging `batches`, and the expected counts per batch."""
    batch_counts = []
    for batch in batches:
        before = set(map(key_of, table))
        table = reference_merge(table, batch)
        after = set(map(key_of, table))
        merged = sum(row["observed_by"] == "both" for row in table)
        batch_counts.append(
            (len(batch), len(after - before), len(before - after), len(after), merged)
        )
    return table, batch_counts


def test_catch_up_on_sample_archive_matches_reference(spark, sample_dir):
    observations = run_sql(sample_dir, get_equivalent_sql("parts/sightings"))
    by_day = {}
    for row in sorted(observations, key=itemgetter(*ARRIVAL_ORDER)):
        by_day.setdefault(row["msg_time"].date(), []).append(row)
    _, batch_counts = reference_catch_up(
        run_sql(sample_dir, "FROM stored_tool_calls"), by_day.values()
    )
    report = catch_up_tool_calls_by_day(spark, sample_dir)
    expected = [
        (day, *counts) for day, counts in zip(by_day, batch_counts, strict=True)
    ]
    assert values(report, *report.columns) == expected


def test_late_observation_does_not_scan_intervening_partitions(spark, new_table):
    stored = [make_call_row(f"p{day}", occurred_at=at(days=day)) for day in range(10)]
    table = new_table(TOOL_CALLS).create(make_df(spark, TOOL_CALLS, stored))
    calls_in_window = read_calls_in_window(
        table, make_batch_df(spark, stored[0], stored[8])
    )
    assert values(calls_in_window, "event_id") == ["p0", "p1", "p7", "p8", "p9"]
    assert len(calls_in_window.inputFiles()) == 5


@pytest.fixture
def rolled_up(spark, new_table):
    """Create a tool-call table and its rollup, with one unrelated group deliberately miscounted."""
    unrelated_call = make_call_row("p9", tenant_id="t2")
    stored = [
        make_call_row("g1", occurred_at=at(hours=14), tool_name="s1__search"),
        unrelated_call,
    ]
    table = new_table(TOOL_CALLS).create(make_df(spark, TOOL_CALLS, stored))
    miscounted = tool_call_rollup(make_df(spark, TOOL_CALLS, [*stored, unrelated_call]))
    return table, new_table(CALL_ROLLUP, "rollup").create(miscounted)
