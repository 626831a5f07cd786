from tallygate.model.tables import MESSAGES
from tallygate.reports import delivery, payloads
from tests.builders import (
    OBSERVATIONS,
    at,
    make_call_row,
    make_df,
    with_arrival_order,
    message_rows,
    messages,
    request,
    response,
    responses,
    tool_call,
)
from tests.comparison import values


def test_redeliveries_without_event_time_have_distinct_timestamps(spark):
    without_time = tool_call("untimed") | {"time": None}
    with_time = tool_call("changed")
    batch_df = messages(
        spark,
        without_time,
        without_time,
        with_time,
        with_time,
        with_time | {"source": "x"},
        tool_call(),
    )
    columns = ("event_id", "deliveries", "distinct_bodies", "distinct_times")
    expected = [("changed", 3, 2, 1), ("untimed", 2, 1, 2)]
    assert values(delivery.find_redeliveries(batch_df), *columns) == expected


def test_observation_is_late_only_if_first_delivered_after_refresh_window(spark):
    arrivals = [
        ("p1", at(hours=4)),
        ("p1", at(days=9)),
        ("p2", at(hours=4, microseconds=1)),
    ]
    rows = with_arrival_order(
        make_call_row(event_id, msg_time=time) for event_id, time in arrivals
    )
    stale_df = delivery.find_stale_hours(make_df(spark, OBSERVATIONS, rows))
    assert values(stale_df, "sightings", "late_sightings") == [(2, 1)]


def test_finds_offset_gaps_of_any_length_per_feed(spark):
    (message,) = message_rows([None])
    rows = [message | {"msg_offset": offset} for offset in (5, 6, 8, 10**12)]
    feeds_df = delivery.union_feeds(
        make_df(spark, MESSAGES, rows), messages(spark, None)
    )
    gaps = values(delivery.find_offset_gaps(feeds_df), "first_missing", "last_missing")
    assert gaps == [(7, 7), (9, 10**12 - 1)]


def test_undeclared_keys_are_reported_with_parent_path(spark):
    fields = {
        "assurance": {"Inbound_count": 1, "tag_findings": {"free": 1}},
        "clear_scores": "n/a",
    }
    drifted_response = response(**fields) | {"trace": None}
    batch_df = messages(
        spark, drifted_response, tool_call(model="m"), request(unchecked=1)
    )
    assert values(
        payloads.find_undeclared_keys(batch_df), "family", "parent_path", "key_name"
    ) == [
        ("response", "$", "trace"),
        ("response", "$.data.assurance", "Inbound_count"),
        ("tool_call", "$.data", "model"),
    ]


def test_non_null_value_parsed_as_null_is_type_mismatch(spark):
    statuses = (200, None, "200", 200.5, 2**31)
    mistyped_df = payloads.find_mistyped_fields(
        messages(spark, *(response(http_status=s) for s in statuses))
    )
    columns = ("field_path", "present_count", "mistyped_count", "first_message_id")
    assert values(mistyped_df, *columns) == [("$.data.http_status", 4, 3, 2)]


def test_fill_rate_is_compared_only_with_previous_calendar_day(spark):
    models = [(0, ""), (0, None), (1, None), (3, "m")]
    df = responses(
        spark, *({"event_time": at(days=day), "model": name} for day, name in models)
    )
    rates_df = payloads.fill_rates(df).filter("column_name = 'model'")
    assert values(rates_df, "fill_rate", "previous_fill_rate") == [
        (0, 0.5),
        (0.5, None),
        (1, None),
    ]
