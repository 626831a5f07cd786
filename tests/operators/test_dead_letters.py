"""All malformed messages in this module are synthetic test data."""

from tallygate.operators.dead_letters import activity_dead_letters, gateway_dead_letters
from tests.builders import (
    activity,
    encode,
    catalogue_event,
    messages,
    request,
    response,
    tool_call,
)
from tests.comparison import values


def assert_rejection_reasons(spark, get_dead_letters, cases: list[tuple]) -> None:
    dead_letters_df = get_dead_letters(messages(spark, *(event for event, _ in cases)))
    expected = [
        (i, reason, encode(event)) for i, (event, reason) in enumerate(cases) if reason
    ]
    assert values(dead_letters_df, "message_id", "reason", "msg_value") == expected


def test_gateway_dead_letters_record_raw_payload_and_first_rejection_reason(spark):
    excess_waste = {"genuine_post_model_waste_usd": 1.0}
    cases = [
        (None, "unreadable"),
        (b"\xff\xfe", "unreadable"),
        (response(None) | {"specversion": None}, "bad_version"),
        (response() | {"type": None}, "unknown_type"),
        (request(tenant_id=None), None),
        (response(), None),
        (response(None, token_accounting=excess_waste), "missing_key"),
        (response(token_accounting=excess_waste), "cost_bound"),
        (tool_call("", tool_name=""), "missing_id"),
        (tool_call(tool_name="", observed_by="both"), "missing_tool"),
        (tool_call(observed_by="both", outcome="fine"), "bad_observer"),
        (tool_call("g1", outcome="fine", tenant_id=""), "bad_outcome"),
        (tool_call("g1", tenant_id=""), "missing_tenant"),
        (tool_call(tenant_id=""), None),
        (catalogue_event(observed_by=None), "bad_observer"),
        (catalogue_event(server_id=" "), "missing_server"),
        (catalogue_event(observed_by="gateway"), "missing_tenant"),
        (catalogue_event(" ", None), "no_tools"),
        (catalogue_event(tools=None), "no_tools"),
        (catalogue_event(" ", "a"), None),
    ]
    assert_rejection_reasons(spark, gateway_dead_letters, cases)


def test_activity_messages_require_only_version_and_id(spark):
    cases = [
        ("{", "unreadable"),
        (activity(specversion="2.0"), "bad_version"),
        (activity(None), "missing_id"),
        (activity("", type=None), None),
    ]
    assert_rejection_reasons(spark, activity_dead_letters, cases)
