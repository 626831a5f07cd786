from __future__ import annotations

import random
from unittest import mock

import pytest

from tallygate.jobs import load
from tallygate.model.tables import TOOL_CALLS
from tallygate.workspace import materialize
from tests.builders import OBSERVATIONS, at, make_call_row, make_df, with_arrival_order
from tests.call_model import reference_merge, random_observation
from tests.comparison import assert_same_rows, records, values
from tests.faults import list_data_files


def sightings(spark, *rows: dict):
    return materialize(make_df(spark, OBSERVATIONS, with_arrival_order(rows)))


@pytest.mark.parametrize(
    "stored", [[], [make_call_row("p0", occurred_at=at(days=-9))]], ids=["new", "far"]
)
def test_upsert_writes_directly_when_no_stored_calls_in_window(
    spark, new_table, capsys, stored
):
    table = new_table(TOOL_CALLS).create(make_df(spark, TOOL_CALLS, stored))
    with (
        mock.patch.object(
            load, "materialized", wraps=load.materialized
        ) as materialized_spy,
        mock.patch.object(
            table, "replace_rows", wraps=table.replace_rows
        ) as replace_rows_spy,
    ):
        load.upsert_tool_calls(
            sightings(spark, make_call_row("p1"), make_call_row("g1")), table
        )

    materialized_spy.assert_not_called()
    deletes, _ = replace_rows_spy.call_args.args
    deletes.explain()
    assert "FileScan" not in capsys.readouterr().out
    expected = [("p0", "proxy")] * len(stored) + [("p1", "both")]
    assert values(table.read(), "event_id", "observed_by") == expected


def test_initial_and_incremental_loads_match_reference_with_nulls_and_duplicates(
    spark, new_table
):
    rng = random.Random(5)
    table = new_table(TOOL_CALLS)
    expected = []
    load.upsert_tool_calls(sightings(spark), table)
    assert not list_data_files(table.path)
    for _ in range(2):
        batch = with_arrival_order(
            random_observation(rng, f"t{rng.randrange(100)}") for _ in range(300)
        )
        load.upsert_tool_calls(sightings(spark, *batch, *batch[::7]), table)
        expected = reference_merge(expected, batch)
        assert_same_rows(records(table.read()), expected)
