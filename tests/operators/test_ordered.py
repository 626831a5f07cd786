"""Bucketed operators must match a sequential pass per key, regardless of bucket boundaries."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tallygate.operators.ordered import (
    asof_join,
    with_previous_row,
    with_running_aggregate,
)
from tallygate.operators.sessions import build_partial_sessions, merge_sessions
from tests.builders import START, at
from tests.comparison import values

KEYS = ("a", "b", None)


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    rng = random.Random(5)
    positions = sorted(rng.sample(range(3000), 300))
    return [(rng.choice(KEYS), position, rng.randint(-9, 9)) for position in positions]


@pytest.fixture(scope="module")
def series_rows(spark, series):
    return spark.createDataFrame(series, "name string, place int, value int")


def group_by_key(series) -> list[list[tuple]]:
    return [
        [(position, value) for name, position, value in series if name == key]
        for key in KEYS
    ]


@pytest.mark.parametrize("slot_length", [1, 50, 10_000])
def test_each_row_is_paired_with_previous_row_per_key(series, series_rows, slot_length):
    bucket = floor(col("place") / slot_length)
    pairs_df = with_previous_row(series_rows, ["name"], ["place"], bucket, ["place"])
    expected = [
        (a, b) for rows in group_by_key(series) for (a, _), (b, _) in pairwise(rows)
    ]
    actual_df = pairs_df.select(col("previous.place").alias("before"), "place")
    assert values(actual_df, "before", "place") == sorted(expected)


@pytest.mark.parametrize("slot_length", [1, 50, 10_000])
def test_running_sum_accumulates_across_buckets(series, series_rows, slot_length):
    bucket = floor(col("place") / slot_length)
    running_sum_df = with_running_aggregate(
        series_rows, ["name"], ["place"], bucket, "value"
    )
    expected = [
        step
        for rows in group_by_key(series)
        for step in accumulate(rows, lambda acc, row: (row[0], acc[1] + row[1]))
    ]
    assert values(running_sum_df, "place", "value") == sorted(expected)


def test_running_min_supports_descending_order(series, series_rows):
    bucket = floor(col("place") / 50)
    running_min_df = with_running_aggregate(
        series_rows, ["name"], ["place"], bucket, "value", F.min, descending=True
    )
    expected = [
        (position, min(value for _, value in rows[index:]))
        for rows in group_by_key(series)
        for index, (position, _) in enumerate(rows)
    ]
    assert values(running_min_df, "place", "value") == sorted(expected)


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = random.Random(6)
    left, right = (
        [
            (rng.choice(KEYS), at(minutes=rng.randrange(90)), row_id)
            for row_id in range(count)
        ]
        for count in (200, 40)
    )
    joined_df = asof_join(
        spark.createDataFrame(left, "name string, asked timestamp, question int"),
        spark.createDataFrame(right, "name string, known timestamp, answer int"),
        ["name"],
        "asked",
        "known",
    )
    expected = []
    for name, left_time, left_id in left:
        candidates = [
            row
            for row in right
            if name is not None and row[0] == name and row[1] <= left_time
        ]
        expected += [(left_id, max(candidates)[2])] if candidates else []
    assert values(joined_df, "question", "match.answer") == expected


def test_sessions_split_only_on_gaps_over_30_minutes(spark):
    after_timeout = at(minutes=89, microseconds=1)
    events = [(START, "a")] * 2 + [
        (at(minutes=29), None),
        (at(minutes=59), "b"),
        (after_timeout, None),
    ]
    events_df = spark.createDataFrame(events, "event_time timestamp, event_type string")
    user_events_df = events_df.withColumns(
        {"tenant_id": lit("t1"), "user_id": lit("u1")}
    )
    sessions_df = merge_sessions(build_partial_sessions(user_events_df))
    assert values(
        sessions_df, "session_start", "session_end", "event_count", "type_count"
    ) == [
        (START, at(minutes=59), 4, 2),
        (after_timeout, after_timeout, 1, 0),
    ]
