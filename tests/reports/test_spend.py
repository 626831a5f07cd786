from datetime import date

import pytest

from tallygate.learning.trends import forecast_spend, estimate_token_prices
from tallygate.reports import spend
from tests.builders import at, encode, response, responses
from tests.comparison import values


def spent(day: int, usd: float | None, **columns) -> dict:
    return {"event_time": at(days=day), "total_cost_usd": usd} | columns


def test_billed_cost_prefers_cache_aware_total_and_reconciles_components(spark):
    df = responses(
        spark,
        spent(0, 1.0),
        spent(0, 1.0, cache_read_cost_usd=0.5, cache_aware_total_cost_usd=1.5),
        spent(0, None, cache_aware_total_cost_usd=2.0),
        spent(0, None, model="unpriced"),
    )
    columns = ("model", "legacy_usd", "billed_usd", "gap_usd", "identity_breaks")
    assert values(spend.cost_by_model(df), *columns) == [
        (None, 2.0, 4.5, 2.5, 1),
        ("unpriced", None, None, None, 0),
    ]


def test_spike_requires_full_week_of_history_and_over_3x_trailing_average(spark):
    df = responses(
        spark,
        *(spent(day, usd, tenant_id="spiking") for day, usd in [(0, 7.0), (7, 3.5)]),
        *(
            spent(day, usd, tenant_id="on the line")
            for day, usd in [(0, 7.0), (7, 3.0)]
        ),
        *(spent(day, usd, tenant_id="too new") for day, usd in [(1, 7.0), (7, 99.0)]),
        *(spent(day, usd, tenant_id="idle week") for day, usd in [(0, 7.0), (8, 99.0)]),
    )
    assert values(spend.detect_spikes(df), "tenant_id", "spike_ratio") == [
        ("spiking", 3.5)
    ]


def test_cube_distinguishes_subtotals_from_null_values(spark):
    cube_df = spend.spend_cube(
        responses(spark, spent(0, 1.0, vendor="v1"), spent(0, 2.0))
    )
    by_vendor_df = cube_df.filter("rolled_up IN (7, 15)")
    assert values(by_vendor_df, "rolled_up", "vendor", "billed_usd") == [
        (7, None, 2.0),
        (7, "v1", 1.0),
        (15, None, 3.0),
    ]


def test_savings_fall_back_to_raw_json_and_weeks_start_on_monday(spark):
    accounting = {"reduction_mode": "shadow", "genuine_post_model_waste_usd": 0.5}
    raw = encode(response(token_accounting=accounting)).decode()
    df = responses(
        spark, spent(0, 1.0, **accounting), spent(6, 3.0, raw_json=raw), spent(7, 9.0)
    )
    weeks = values(spend.weekly_savings(df), "week_start", "genuine_usd", "waste_share")
    assert weeks == [(date(2025, 3, 10), 1.0, 0.25)]


def test_forecast_zero_fills_missing_days_and_is_non_negative(spark):
    df = responses(
        spark, spent(0, 6.0, tenant_id="fading"), spent(0, None), spent(2, 6.0)
    )
    assert values(forecast_spend(df, horizon_days=2), "tenant_id", "forecast_usd") == [
        ("fading", 0.0),
        ("fading", 0.0),
        ("t1", 8.0),
        ("t1", 11.0),
    ]


def test_estimates_prices_unless_token_counts_are_collinear(spark):
    def make_row(version: str, prompt_tokens: int, completion_tokens: int) -> dict:
        usage = {"prompt_tokens": prompt_tokens, "completion_tokens": completion_tokens}
        return spent(
            0,
            prompt_tokens * 2e-6 + completion_tokens * 9e-6,
            model_pricing_version=version,
            **usage,
        )

    rows = (
        make_row("a", 100, 10),
        make_row("a", 10, 70),
        make_row("b", 100, 10),
        make_row("b", 200, 20),
    )
    prices_df = estimate_token_prices(responses(spark, *rows))
    actual = values(prices_df, "input_usd_per_million", "output_usd_per_million")
    assert actual == [(None, None), pytest.approx((2, 9))]
