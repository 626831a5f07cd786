"""Pure-Python reference for Spark's merge of tool-call observations, one merge key at a time."""

from __future__ import annotations

import random
from datetime import timedelta

from tallygate.model.tables import TOOL_CALLS
from tests.builders import at, make_call_row


def reference_merge(stored: list[dict], batch: list[dict]) -> list[dict]:
    """Return the tool-call table after merging a `batch` of observations given in arrival order."""
    retained, merged, consumed = list(stored), [], []
    for key in {_merge_key(row) for row in batch if row["tool_call_id"] is not None}:
        incoming = [row for row in batch if _merge_key(row) == key]
        matches = [
            row
            for row in stored
            if _merge_key(row) == key and _is_within_one_day(row, incoming)
        ]
        if _is_single_call(matches + incoming):
            merged.append(_merge_rows(matches + incoming))
            retained = [row for row in retained if row not in matches]
            consumed += incoming
        else:
            paired_ids = {
                row["gateway_event_id"]
                for row in matches
                if row["observed_by"] == "both"
            }
            consumed += [
                row for row in incoming if row["gateway_event_id"] in paired_ids
            ]
    table = {}
    for row in (
        retained
        + sorted(merged, key=_arrival_order)
        + [r for r in batch if r not in consumed]
    ):
        table.setdefault(key_of(row), {name: row[name] for name in TOOL_CALLS.columns})
    return list(table.values())


def random_observation(rng: random.Random, tenant: str) -> dict:
    """Generate an observation from a few ids and timestamps, so all collision types are common."""
    return make_call_row(
        rng.choice(["p1", "p1", "p1", "p2", "g1", "g1", "g1", "g2"]),
        tenant_id=tenant,
        tool_call_id=rng.choice(["c1", "c1", "c1", "c2", None]),
        occurred_at=at(
            hours=rng.choice([0, 0, 14, 24, 48]), microseconds=rng.choice([0, 0, 1])
        ),
        outcome=rng.choice(["ok", "timeout", "no_result"]),
        agent_id=rng.choice([None, "x", "y"]),
        duration_ms=rng.choice([None, 0, 5]),
        scan_skipped=rng.choice([None, True, False]),
    )


def key_of(row: dict) -> tuple:
    return tuple(row[name] for name in TOOL_CALLS.key)


def _merge_key(row: dict) -> tuple:
    return row["tenant_id"], row["tool_call_id"]


def _arrival_order(row: dict) -> int:
    return row.get("message_id", -1)


def _is_within_one_day(row: dict, others: list[dict]) -> bool:
    return any(
        abs(row["occurred_at"] - other["occurred_at"]) <= timedelta(1)
        for other in others
    )


def _is_single_call(rows: list[dict]) -> bool:
    proxy_ids = {row["event_id"] for row in rows if row["observed_by"] != "gateway"}
    gateway_ids = {
        row["gateway_event_id"] for row in rows if row["observed_by"] != "proxy"
    }
    return len(proxy_ids) <= 1 and len(gateway_ids) <= 1


def _merge_rows(rows: list[dict]) -> dict:
    def precedence_key(row: dict) -> tuple:
        return row["observed_by"] == "gateway", row["occurred_at"], _arrival_order(row)

    ranked = sorted(rows, key=precedence_key)
    merged = {
        name: next((row[name] for row in ranked if row[name] is not None), None)
        for name in TOOL_CALLS.columns
    }
    if len({row["observed_by"] for row in rows}) > 1:
        merged["observed_by"] = "both"
    return merged | {"message_id": _arrival_order(ranked[0])}
