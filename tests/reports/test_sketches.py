"""Compare sketch estimates with exact results on synthetic data."""

import math
import random
from collections import Counter
from datetime import date

from tallygate.model.tables import RESPONSES
from tallygate.reports import sketches
from tests.builders import START, at, make_df
from tests.comparison import records, values

USAGE_LAYOUT = RESPONSES.narrowed_to(
    "user_id", "token_id", "vendor", "model", "end_to_end_ms"
)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_estimates_active_users_for_any_date_range(spark):
    users = {
        ("t1", 0): range(20_000),
        ("t1", 6): range(15_000, 30_000),
        ("t1", 7): range(3),
        ("", 7): range(1),
    }
    rows = [
        {"tenant_id": tenant, "event_time": at(days=day), "user_id": f"u{user_id}"}
        for (tenant, day), user_ids in users.items()
        for user_id in user_ids
    ]
    anonymous_rows = [
        {"tenant_id": "t2", "event_time": START, "user_id": user_id}
        for user_id in (None, "")
    ]
    sketches_df = sketches.daily_user_sketches(
        make_df(spark, USAGE_LAYOUT, rows[:30_000] + anonymous_rows),
        make_df(spark, USAGE_LAYOUT, rows[10_000:]),
    )

    actual = records(sketches.active_users(sketches_df))
    assert len(actual) == len(users)
    for row in actual:
        tenant, day = row["tenant_id"], (row["event_date"] - START.date()).days
        weekly_users = {
            user for lag in range(7) for user in users.get((tenant, day - lag), ())
        }
        assert is_close(row["daily_users"], len(users[tenant, day]))
        assert is_close(row["weekly_users"], len(weekly_users))
    (period_users,) = values(
        sketches.estimate_distinct_users(sketches_df, START.date(), date(2025, 3, 16)),
        "users",
    )
    assert is_close(period_users, 30_000)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(4)
    latencies = {
        "busy": [int(rng.lognormvariate(7, 1)) for _ in range(30_000)],
        None: [0],
    }
    rows = [
        {"event_time": START, "model": model, "end_to_end_ms": latency}
        for model, valid_latencies in latencies.items()
        for latency in (*valid_latencies, -1, None)
    ]
    actual = records(sketches.latency_percentiles(make_df(spark, USAGE_LAYOUT, rows)))
    assert len(actual) == len(latencies)
    for row in actual:
        sorted_ms = sorted(latencies[row["model"]])
        assert row["requests"] == len(sorted_ms)
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            low, high = (
                math.floor((quantile + error) * len(sorted_ms))
                for error in (-0.005, 0.005)
            )
            assert sorted_ms[low] <= row[column] <= sorted_ms[high]


def test_finds_heavy_hitters_when_token_cardinality_exceeds_sketch_size(spark):
    counts = Counter({("t1", f"rare{i}"): 1 for i in range(60_000)})
    counts += {
        ("t1", "hot"): 30_000,
        ("t2", "hot"): 100,
        ("", '",\\'): 95,
        ("t1", "warm"): 44,
    }
    rows = [
        {"tenant_id": tenant, "token_id": token} for tenant, token in counts.elements()
    ]
    random.Random(5).shuffle(rows)
    responses_df, calls_df = (
        make_df(spark, USAGE_LAYOUT, [*rows[n::2], {"tenant_id": "t1"}]) for n in (0, 1)
    )

    actual = records(sketches.find_heavy_hitter_tokens(responses_df, calls_df))

    estimates = {
        (row["tenant_id"], row["token_id"]): row["estimated_uses"] for row in actual
    }
    assert estimates.keys() == {("t1", "hot"), ("t2", "hot"), ("", '",\\')}
    assert all(
        abs(estimate - counts[key]) <= 0.0005 * len(rows)
        for key, estimate in estimates.items()
    )
    assert {row["total_uses"] for row in actual} == {len(rows)}


def test_no_heavy_hitters_without_token_usage(spark):
    no_tokens_df = make_df(spark, USAGE_LAYOUT, [{"tenant_id": "t1"}])
    assert records(sketches.find_heavy_hitter_tokens(no_tokens_df, no_tokens_df)) == []
