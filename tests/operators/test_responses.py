import json

import pytest

from tallygate.model.events import Dialect
from tallygate.model.tables import RESPONSES
from tallygate.operators.evolution import backfill_from_raw, align_to_layout
from tallygate.operators.responses import (
    deduplicate_responses,
    enrich_from_requests,
    get_valid_responses,
    validate_responses,
)
from tests.builders import START, TOKEN, encode, make_df, messages, request, response
from tests.comparison import records, values


def response_with_cost(total_cost: object, **waste: float) -> dict:
    return response(token_accounting={"total_cost_usd": total_cost, **waste})


def test_nested_fields_are_flattened_and_missing_fields_are_null(spark):
    event = response(
        auth_token_id=TOKEN.upper(),
        token_owner_sub="",
        event_timestamps={"end_to_end_ms": 850},
        token_accounting={"prompt_tokens": 12, "total_cost_usd": 3.25e-7},
        clear_scores={"composite": 88},
        assurance={"inbound_count": 0, "tag_findings": {"pii": 2}},
        agent_context={"flow_id": "f1", "agent_drift": False},
    )
    (row,) = records(
        get_valid_responses(messages(spark, event)).select(RESPONSES.columns)
    )
    assert len(row) == 69
    assert json.loads(row.pop("tags")) == {"pii": 2}
    assert {name: value for name, value in row.items() if value is not None} == {
        "event_time": START,
        "tenant_id": "t1",
        "response_event_id": "r1",
        "token_id": TOKEN,
        "end_to_end_ms": 850,
        "prompt_tokens": 12,
        "total_cost_usd": 3.25e-7,
        "clear_composite": 88,
        "assurance_inbound_count": 0,
        "flow_id": "f1",
        "agent_drift": False,
        "raw_json": encode(event).decode(),
    }


def test_overflowing_latency_and_invalid_token_are_null(spark):
    event = response(event_timestamps={"end_to_end_ms": 2**31}, auth_token_id="key-7")
    responses_df = get_valid_responses(
        messages(spark, event), ["end_to_end_ms", "token_id"]
    )
    assert values(responses_df, "end_to_end_ms", "token_id") == [(None, None)]


def test_null_keys_and_excess_waste_are_rejected(spark):
    cases = [
        (response(tenant_id=None), "missing_key"),
        (response(None), "missing_key"),
        (response("", tenant_id=""), None),
        (response_with_cost(0.25, genuine_post_model_waste_usd=0.25), None),
        (response_with_cost(0.25, genuine_post_model_waste_usd=0.25 + 1e-10), None),
        (
            response_with_cost(0.25, genuine_post_model_waste_usd=0.25 + 1e-8),
            "cost_bound",
        ),
        (
            response_with_cost(None, projected_direct_payload_waste_usd=0.01),
            "cost_bound",
        ),
        (
            response_with_cost("0.5", induced_output_waste_estimated_usd=0.01),
            "cost_bound",
        ),
    ]
    events, reasons = zip(*cases, strict=True)
    validated_df = validate_responses(messages(spark, *events), [])
    assert values(validated_df, "message_id", "reason") == list(enumerate(reasons))


def test_deduplication_keeps_first_valid_response(spark):
    rejected = response_with_cost(0.0, genuine_post_model_waste_usd=1.0)
    batch_df = messages(
        spark, rejected, response(model="first"), response(model="second")
    )
    assert values(deduplicate_responses(batch_df, ["model"]), "model") == ["first"]


def test_event_types_use_dialect_namespace(spark):
    batch_df = messages(
        spark, response("ours") | {"type": "org.acme.response.v1"}, response()
    )
    assert values(
        get_valid_responses(batch_df, [], Dialect("org.acme")), "response_event_id"
    ) == ["ours"]


def test_mapped_field_uses_first_key_with_correctly_typed_value(spark):
    key_mapping = {
        "specversion": ["specversion", "specVersion"],
        "data.tenant_id": ["tenant_id", "tenant.id"],
        "data.auth_token_id": ["apiKey"],
        "data.token_accounting.total_cost_usd": ["total_cost_usd", "cost"],
    }
    costs = {"total_cost_usd": "high", "cost": 2.0, "genuine_post_model_waste_usd": 1.0}
    batch_df = messages(
        spark,
        response("r1", tenant_id=None, apiKey=TOKEN.upper(), **{"tenant.id": "t2"}),
        response("r2", tenant_id="", auth_token_id=TOKEN, **{"tenant.id": "t2"}),
        response("r3", token_accounting=costs)
        | {"specversion": None, "specVersion": "1.0"},
    )
    responses_df = get_valid_responses(batch_df, dialect=Dialect(keys=key_mapping))
    assert values(
        responses_df, "response_event_id", "tenant_id", "token_id", "total_cost_usd"
    ) == [
        ("r1", "t2", TOKEN, None),
        ("r2", "", None, None),
        ("r3", "t1", None, 2.0),
    ]
    with pytest.raises(ValueError, match="declared field"):
        Dialect(keys={"data.tenant": ["tenantId"]})


def test_enrichment_fills_only_null_fields_from_first_matching_request(spark):
    batch_df = messages(
        spark,
        response("r1", request_event_id="q1", vendor=""),
        request("q1", vendor="v1", model="first"),
        request("q1", model="second"),
        response("r2", request_event_id="q1", tenant_id="t2"),
        response("r3"),
        request(None, model="nobody's"),
    )
    assert values(
        enrich_from_requests(batch_df),
        "response_event_id",
        "has_request",
        "vendor",
        "model",
    ) == [
        ("r1", True, "", "first"),
        ("r2", False, None, None),
        ("r3", False, None, None),
    ]


def test_new_columns_are_backfilled_from_raw_json(spark):
    accounting = {
        "reduction_mode": "raw",
        "cache_read_tokens": 5,
        "cache_creation_tokens": "5",
    }
    raw_json = encode(response(token_accounting=accounting)).decode()
    old_schema_df = make_df(
        spark,
        RESPONSES.narrowed_to("reduction_mode", "raw_json"),
        [{"reduction_mode": "kept", "raw_json": raw_json}, {"raw_json": raw_json[:-1]}],
    )
    backfilled_df = backfill_from_raw(align_to_layout(old_schema_df, RESPONSES))
    assert values(backfilled_df, *accounting, "filled_count") == [
        (None, None, None, 0),
        ("kept", 5, None, 1),
    ]
    assert values(backfill_from_raw(backfilled_df), "filled_count") == [0, 0]
