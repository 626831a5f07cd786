"""Test plans on small synthetic inputs against hand-calculated expected results."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallygate.model.events import UNATTRIBUTED
from tallygate.model.tables import MESSAGES, STORED_TABLES
from tallygate.plans import all_plans
from tests.builders import (
    DOCUMENT_TOPIC,
    GATEWAY_TOPIC,
    START,
    activity,
    make_arrow_table,
    at,
    make_call_row,
    message_rows,
    response,
    tool_call,
)
from tests.comparison import assert_same_rows, records

LAYOUTS = STORED_TABLES | {"gateway_messages": MESSAGES, "activity_messages": MESSAGES}

DAY = date(2025, 3, 10)
NEXT_DAY = date(2025, 3, 11)
MIDNIGHT = at(hours=14)
BEFORE_MIDNIGHT = at(hours=14, microseconds=-1)


@dataclass(frozen=True)
class Example:
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def stored(columns: str, *rows: tuple) -> dict[str, list[dict]]:
    """Build `stored_responses` rows with sequential IDs and a default tenant and event time."""
    defaults = {"event_time": START, "tenant_id": "t1"}
    numbered = enumerate(rows_to_dicts(columns, *rows))
    return {
        "stored_responses": [
            defaults | {"response_event_id": f"{n:02}"} | r for n, r in numbered
        ]
    }


def calls(columns: str, *rows: tuple) -> dict[str, list[dict]]:
    numbered = enumerate(rows_to_dicts(columns, *rows))
    return {"stored_tool_calls": [make_call_row(f"p{n}", **row) for n, row in numbered]}


def gateway(*events) -> dict[str, list[dict]]:
    return {"gateway_messages": message_rows(events)}


def priced_response(
    response_id: str | None, time=START, data: dict | None = None, **accounting
) -> dict:
    return response(response_id, token_accounting=accounting, **data or {}) | {
        "time": time
    }


def flow_fields(flow_id: str, status: str | None = None) -> dict:
    return {"agent_context": {"flow_id": flow_id}, "status": status}


WORKLOAD_EXAMPLES = {
    "agent_rollup": Example(
        stored(
            "tenant_id agent_id agent_name flow_id total_tokens total_cost_usd event_time",
            ("t1", "a", "old", "f", 1, 0.5, START),
            ("t1", "a", "tied", "f", None, None, START),
            ("t1", "a", None, "", 2, 0.25, at(hours=1)),
            ("t2", "a", None, None, None, None, START),
            ("t1", "", "blank", None, 4, None, START),
            ("t1", None, "nobody", "f", 8, 8.0, START),
        ),
        "tenant_id agent_id agent_name requests flows total_tokens billed_usd last_seen",
        [
            ("t1", "a", "tied", 3, 2, 3, 0.75, at(hours=1)),
            ("t2", "a", None, 1, 0, None, None, START),
            ("t1", "", "blank", 1, 0, 4, None, START),
        ],
    ),
    "agent_drift_rate": Example(
        stored(
            "drift_source agent_declared agent_drift",
            *[("header", "a", True)] * 2,
            ("header", "", None),
            ("header", "b", False),
            ("header", None, True),
            (None, "a", None),
        ),
        "drift_source declared drifted drift_rate drifted_agents",
        [("header", 4, 2, 0.5, 1), (None, 1, 0, 0.0, 0)],
    ),
    "flow_rollup": Example(
        stored(
            "flow_id step_id parent_step_id agent_id total_cost_usd event_time",
            ("f", "s1", None, "a", None, START),
            ("f", "s1", "s2", "a", 2.0, at(minutes=1)),
            ("f", "s2", "s1", None, 1.0, at(minutes=2)),
            ("f", None, None, "b", None, at(minutes=-1)),
            ("g", None, None, None, None, START),
            ("", "s1", None, "a", 1.0, START),
        )
        | calls(
            "tenant_id flow_id outcome",
            *[
                ("t1", "f", "ok"),
                ("t1", "f", "no_result"),
                ("t2", "f", "ok"),
                ("t1", "h", "ok"),
            ],
        ),
        "flow_id requests step_count root_steps agents first_time billed_usd tool_failures",
        [("f", 4, 2, 1, 2, at(minutes=-1), 3.0, 1), ("g", 1, 0, 0, 0, START, None, 0)],
    ),
    "costliest_flows": Example(
        stored(
            "flow_id total_cost_usd cache_aware_total_cost_usd",
            *((name, 1.0, None) for name in "abcdefghZ"),
            ("i", 1 + 1e-12, None),
            ("top", 0.0, 2.0),
            ("top", None, None),
            ("unpriced", None, None),
            ("", 8.0, None),
        ),
        "cost_rank flow_id requests spend_share",
        [
            (1, "top", 2, 0.1),
            *((n, name, 1, 0.05) for n, name in enumerate("Zabcdefgh", 2)),
        ],
    ),
    "experiment_results": Example(
        stored(
            "experiment_id experiment_variant status clear_composite end_to_end_ms total_cost_usd",
            ("x", "a", "success", 80, 30, 2.0),
            ("x", "a", "Success", 61, -10, None),
            ("x", None, None, None, None, None),
            (None, "a", "success", 1, 1, 1.0),
        ),
        "experiment_variant success_rate mean_clear_composite mean_latency_ms mean_billed_usd",
        [("a", 0.5, 70.5, 10.0, 2.0), (None, 0.0, None, None, None)],
    ),
    "conversation_context_growth": Example(
        stored(
            "conversation_id prompt_tokens cache_read_tokens cache_creation_tokens event_time",
            ("c", 10, None, None, START),
            ("c", 10, 20, 5, START),
            ("c", None, 999, None, at(minutes=1)),
            ("c", 35, None, None, at(minutes=2)),
            ("c", 4, None, None, at(days=1)),
            *[
                ("shrinking", 9, None, None, START),
                ("shrinking", 2, None, None, at(hours=1)),
            ],
            *[("lone", 1, None, None, START), *[("", 1, None, None, START)] * 2],
        ),
        "conversation_id turns first_context last_context peak_context largest_jump growing_turns",
        [("c", 4, 10, 4, 35, 25, 1), ("shrinking", 2, 9, 2, 9, -7, 0)],
    ),
}

COST_EXAMPLES = {
    "tenant_daily_model_spend": Example(
        gateway(
            priced_response("r1", total_tokens=999, genuine_post_model_waste_usd=1.0),
            priced_response(
                "r1", total_tokens=5, total_cost_usd=1.0, cache_aware_total_cost_usd=1.5
            ),
            priced_response("r1", total_tokens=999, total_cost_usd=999.0),
            priced_response(
                "r2", BEFORE_MIDNIGHT, total_tokens="7", total_cost_usd=0.25
            ),
            priced_response("r2", MIDNIGHT, {"model": ""}, total_tokens=2**31),
            priced_response(None, total_tokens=999),
        ),
        "event_date model requests total_tokens billed_usd",
        [(DAY, None, 2, 5, 1.75), (NEXT_DAY, "", 1, None, None)],
    ),
    "token_owner_chargeback": Example(
        stored(
            "owner_sub token_id user_id total_cost_usd",
            *[
                ("kim", "k1", "lee", 3.0),
                ("kim", None, None, None),
                (None, "k1", "kim", 1.0),
            ],
        )
        | calls(
            "owner_sub token_id occurred_at",
            *[("kim", "k1", START), ("kim", "k2", START), (None, None, START)],
            ("lee", "l1", at(days=21, hours=14)),
        ),
        "month_start owner_sub requests tool_calls auth_tokens billed_usd spend_share",
        [
            (date(2025, 3, 1), "kim", 2, 2, 2, 3.0, 0.75),
            (date(2025, 3, 1), None, 1, 1, 1, 1.0, 0.25),
            (date(2025, 4, 1), "lee", 0, 1, 1, 0.0, None),
        ],
    ),
    "cache_efficiency": Example(
        stored(
            "model prompt_tokens cache_read_tokens cache_creation_tokens cache_read_cost_usd",
            *[
                ("m", 10, 60, None, 0.5),
                ("m", None, 0, 30, None),
                (None, None, None, None, None),
            ],
        ),
        "model requests hit_requests uncached_tokens read_tokens read_usd creation_usd hit_share",
        [("m", 2, 1, 10, 60, 0.5, 0.0, 0.6), (None, 1, 0, 0, 0, 0.0, 0.0, None)],
    ),
    "cost_bound_violations": Example(
        gateway(
            *[
                priced_response(
                    "twice", total_cost_usd=1.0, projected_direct_payload_waste_usd=1.5
                )
            ]
            * 2,
            priced_response("unpriced", induced_output_waste_estimated_usd=2e-9),
            priced_response("on the bound", genuine_post_model_waste_usd=1e-9),
            priced_response("mistyped", genuine_post_model_waste_usd="9"),
            priced_response(None, genuine_post_model_waste_usd=9.0),
        ),
        "message_id response_event_id total_cost_usd waste_usd excess_usd",
        [
            (0, "twice", 1.0, 1.5, 0.5),
            (1, "twice", 1.0, 1.5, 0.5),
            (2, "unpriced", None, 2e-9, 2e-9),
        ],
    ),
    "tenant_daily_overview": Example(
        stored("event_time total_cost_usd", (BEFORE_MIDNIGHT, 2.0), (MIDNIGHT, None))
        | calls(
            "tenant_id outcome", ("t1", "ok"), ("t1", "blocked"), (UNATTRIBUTED, "ok")
        )
        | {
            "stored_catalogue": rows_to_dicts(
                "snapshot_at tenant_id tool_name",
                *[(START, "t1", "a"), (at(hours=1), "t1", "a"), (START, None, "b")],
            ),
            "stored_activity": rows_to_dicts(
                "event_time tenant_id user_id",
                *[(START, "", "u")] * 2,
                (START, "", None),
            ),
        },
        "tenant_id event_date requests billed_usd tool_calls tool_failures tools_offered"
        " activity_events active_users",
        [
            ("t1", DAY, 1, 2.0, 2, 1, 1, 0, 0),
            ("t1", NEXT_DAY, 1, None, 0, 0, 0, 0, 0),
            (UNATTRIBUTED, DAY, 0, None, 1, 0, 0, 0, 0),
            ("", DAY, 0, None, 0, 0, 0, 3, 1),
        ],
    ),
}

TOOL_EXAMPLES = {
    "unattributed_calls": Example(
        calls(
            "tenant_id server_id outcome occurred_at",
            *[
                (UNATTRIBUTED, None, "ok", START),
                (UNATTRIBUTED, None, "timeout", at(hours=1)),
            ],
            *[("t1", None, "timeout", at(hours=9)), ("", None, "ok", at(hours=-9))],
            *[(UNATTRIBUTED, "s1", "ok", START), ("(Unattributed)", "s2", "ok", START)],
        ),
        "server_id calls failures first_time last_time unattributed_share",
        [(None, 2, 1, START, at(hours=1), 0.5), ("s1", 1, 0, START, START, 1.0)],
    ),
    "tool_observer_coverage": Example(
        calls(
            "observed_by outcome scan_skipped round_trip_ms duration_ms occurred_at",
            ("both", "ok", True, 10, 15, START),
            ("both", "ok", False, 30, 10, START),
            ("both", "ok", False, 30, None, START),
            ("gateway", "no_result", None, 999, 1, BEFORE_MIDNIGHT),
            ("proxy", "ok", None, 999, 1, MIDNIGHT),
        ),
        "event_date calls both_calls proxy_only gateway_only no_result_calls scan_skipped_calls"
        " scan_unknown_calls median_overhead_ms",
        [(DAY, 4, 3, 0, 1, 1, 1, 1, 7.5), (NEXT_DAY, 1, 0, 1, 0, 0, 0, 1, None)],
    ),
    "tool_use_by_model": Example(
        stored(
            "flow_id step_id model event_time",
            *[("f", "s", "outranked", START), ("f", "s", "first", START)],
            *[("f", "s", None, at(hours=1)), ("f", None, "stepless", START)],
        )
        | calls(
            "flow_id step_id outcome result_tokens_est occurred_at",
            ("f", "s", "ok", 99, at(microseconds=-1)),
            ("f", "s", "ok", 3, START),
            ("f", "s", "timeout", None, at(hours=1, microseconds=-1)),
            ("f", "s", "ok", None, at(hours=1)),
            ("f", None, "ok", 99, START),
        ),
        "model calls failures failure_rate result_tokens",
        [("first", 2, 1, 0.5, 3), (None, 1, 0, 0.0, None)],
    ),
    "tool_call_merge_pools": Example(
        calls(
            "tool_call_id occurred_at",
            *[
                ("near", at(days=-1)),
                ("far", at(days=-1, microseconds=-1)),
                ("reused", START),
            ],
        )
        | gateway(
            *[tool_call("g1", tool_call_id="near")] * 2,
            tool_call("g2", tool_call_id="far"),
            tool_call("p9", tool_call_id="reused"),
            tool_call("g3", tool_call_id=""),
        ),
        "tool_call_id sightings stored_partners observed_by mergeable",
        [
            ("near", 2, 1, "both", True),
            ("far", 1, 0, "gateway", True),
            ("reused", 1, 1, "proxy", False),
        ],
    ),
}

QUALITY_EXAMPLES = {
    "risk_findings_daily": Example(
        stored(
            "tenant_id assurance_inbound_count assurance_outbound_count nist_safe event_time",
            *[
                ("", 2, None, 1, START),
                ("", 1, 4, None, START),
                ("", 0, None, 7, START),
            ],
            *[
                ("", None, None, None, BEFORE_MIDNIGHT),
                ("", None, None, None, MIDNIGHT),
            ],
        ),
        "tenant_id event_date requests flagged_share inbound_findings outbound_findings safe",
        [("", DAY, 4, 0.5, 3, 4, 8), ("", NEXT_DAY, 1, 0.0, 0, 0, 0)],
    ),
    "late_arrival_profile": Example(
        {
            "activity_messages": [
                message_rows([event], DOCUMENT_TOPIC)[0] | {"msg_time": arrival_time}
                for event, arrival_time in [
                    *((activity(), at(microseconds=n)) for n in (-1, 0)),
                    *((activity(), at(minutes=2, microseconds=n)) for n in (0, 1)),
                    *((activity(), at(hours=n)) for n in (4, 24, 25)),
                    (activity(time="soon", type=None), START),
                    (activity(specversion="0.3"), at(days=9)),
                ]
            ]
        },
        "event_type messages untimed early over_2_minutes over_4_hours over_24_hours"
        " max_lag_seconds",
        [("uploaded", 7, 0, 1, 4, 2, 1, 90_000.0), (None, 1, 1, 0, 0, 0, 0, None)],
    ),
    "activity_payload_profile": Example(
        {
            "stored_activity": rows_to_dicts(
                "tenant_id payload",
                *[
                    ("t1", '{"a": "1", "b": {"c": 1}}'),
                    ("t2", '{"a": 1, "\\u0061": "x"}'),
                ],
                *[("t2", '{"a": "y"}'), ("t1", '{"a": null}')],
                *[("t1", '[{"a": 1}]'), ("t1", '{"a": 1'), ("t1", None)],
            )
        },
        "event_type key_name value_kind event_count tenant_count",
        [
            (None, "a", "string", 3, 2),
            (None, "a", "null", 1, 1),
            (None, "b", "object", 1, 1),
        ],
    ),
    "message_routing_census": Example(
        gateway(
            None,
            activity(),
            activity(time=at(days=1)),
            activity(specversion=None),
            "[]",
        ),
        "topic event_type verdict messages first_time last_time",
        [
            (GATEWAY_TOPIC, None, "unreadable", 2, at(hours=5), at(hours=5, seconds=4)),
            (GATEWAY_TOPIC, "uploaded", "event", 2, START, at(days=1)),
            (GATEWAY_TOPIC, "uploaded", "bad_version", 1, START, START),
        ],
    ),
    "consumer_handover_offsets": Example(
        {
            "gateway_messages": message_rows([None], first_id=41),
            "activity_messages": [
                *message_rows([None, None], DOCUMENT_TOPIC, first_id=10),
                *message_rows([None], DOCUMENT_TOPIC, first_id=15),
                *message_rows([None], "app.activity", first_id=99),
            ],
        },
        "consumer_group topic next_offset archived_records lost_records",
        [
            ("tallygate-activity", DOCUMENT_TOPIC, 16, 3, 3),
            ("tallygate-gateway-responses", GATEWAY_TOPIC, 42, 1, 0),
            ("tallygate-gateway-tool_calls", GATEWAY_TOPIC, 42, 1, 0),
            ("tallygate-gateway-catalogue", GATEWAY_TOPIC, 42, 1, 0),
        ],
    ),
}

STREAMING_EXAMPLES = {
    "stream_activity_rollup": Example(
        {
            "activity_messages": message_rows(
                [
                    activity("a1", severity="HIGH"),
                    activity("a1", severity="high"),
                    activity("", severity="error", time=at(minutes=5, microseconds=-1)),
                    activity("a1", tenantid=None, type=None, time=at(minutes=5)),
                    activity(None, severity="critical"),
                ],
                DOCUMENT_TOPIC,
            )
        },
        "window_start tenant_id event_type event_count severe_count",
        [(START, "t1", "uploaded", 2, 1), (at(minutes=5), "", None, 1, 0)],
    ),
    "stream_model_error_rate": Example(
        gateway(
            response("r1", http_status=400, event_timestamps={"end_to_end_ms": 10}),
            response("r1", http_status=200, model="changed on redelivery"),
            response("r2") | {"time": at(minutes=30, microseconds=-1)},
        ),
        "window_start model requests errors error_rate mean_latency_ms",
        [
            (at(minutes=-45), None, 1, 1, 1.0, 10.0),
            *((at(minutes=n), None, 2, 1, 0.5, 10.0) for n in (-30, -15, 0)),
            (at(minutes=15), None, 1, 0, 0.0, None),
        ],
    ),
    "stream_flow_totals": Example(
        gateway(
            priced_response(
                "r2", START, flow_fields("f"), total_tokens=1, total_cost_usd=0.5
            ),
            priced_response("r1", START, flow_fields("f", "outranked"), total_tokens=2),
            priced_response(
                "r9", at(days=-9), flow_fields("f", "late"), total_cost_usd=0.25
            ),
            priced_response("r1", START, flow_fields("changed on redelivery")),
            priced_response("r3", START, flow_fields("g", "success")),
            priced_response("r4", START, flow_fields("")),
        ),
        "flow_id requests total_tokens billed_usd first_time last_time last_status",
        [
            ("f", 3, 3, 0.75, at(days=-9), START, None),
            ("g", 1, None, None, START, START, "success"),
        ],
    ),
}

EXAMPLES = (
    WORKLOAD_EXAMPLES
    | COST_EXAMPLES
    | TOOL_EXAMPLES
    | QUALITY_EXAMPLES
    | STREAMING_EXAMPLES
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected plans concurrently on their examples and return futures by plan name."""
    tests = (item for item in request.session.items if "outcomes" in item.fixturenames)
    selected = [item.callspec.params["name"] for item in tests]
    plans = all_plans()
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[dict]:
        example, input_dir = EXAMPLES[name], root / name
        input_dir.mkdir()
        for table_name, layout in LAYOUTS.items():
            arrow_table = make_arrow_table(layout, example.tables.get(table_name, []))
            pq.write_table(arrow_table, input_dir / f"{table_name}.parquet")
        return records(
            plans[name](spark, str(input_dir)).select(example.columns.split())
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_example, name) for name in selected}


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(name, outcomes):
    example = EXAMPLES[name]
    assert_same_rows(
        outcomes[name].result(), rows_to_dicts(example.columns, *example.expected)
    )
