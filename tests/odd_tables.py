"""Synthetic edge-case tables that satisfy only the schemas' unique key and non-null constraints.

Values are sampled from very small sets, so nulls, empty strings, ties, reused IDs, cycles and
redeliveries with changed content are common. Some messages deliberately have wrong field types
or are truncated.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tallygate.model import events
from tallygate.model.tables import (
    LEGACY_RESPONSES,
    MESSAGES,
    STORED_TABLES,
    TableSchema,
)
from tests.builders import (
    DOCUMENT_TOPIC,
    GATEWAY_TOPIC,
    TOKEN,
    make_arrow_table,
    at,
    encode,
)

LAYOUTS = STORED_TABLES | {"legacy_responses": LEGACY_RESPONSES}

_STAGES = ("uploaded", "processed", "indexed", "failed")
_IDS = [f"id{i}" for i in range(40)]
_STEPS = [f"step{i}" for i in range(12)]
_TEXT_VALUES_BY_COLUMN = {
    "tenant_id": ["acme", "acme", "acme", "Acme", "", " ", events.UNATTRIBUTED],
    "token_id": [TOKEN, TOKEN.upper(), "a", *_IDS],
    "user_id": ["", "a", *_IDS[:20]],
    "tool_name": ["a", "a", "a__a", "a__a", "A", "ﬁ", "😀", " "],
    "observed_by": ["proxy", "proxy", "gateway", "gateway", "both"],
    "outcome": [*events.OUTCOMES, "ok", "timeout", "timeout", "unreachable", "other"],
    "status": ["success", "success", "Success", "error"],
    "severity": ["info", "INFO", "error", "high", "critical"],
    "experiment_variant": ["control", "Control", "b"],
    "finish_reason": ["stop", "tool_calls"],
    "event_type": [
        "com.example.compliance.raised",
        *(f"com.example.activity.document.{stage}" for stage in _STAGES),
    ],
    **dict.fromkeys(("step_id", "parent_step_id"), _STEPS),
    **dict.fromkeys(
        ("event_id", "gateway_event_id", "response_event_id", "subject"), ["", *_IDS]
    ),
    **dict.fromkeys(("request_id", "request_event_id"), ["", *_IDS]),
    "tool_call_id": ["", *_IDS, *["call_0"] * 40],
}
_VALUES_BY_TYPE = {
    "string": ["a", "a", "A", "", "a ", "ﬁ", "😀"],
    "int": [0, 1, -5, 200, 500, 300_000, 2**31 - 1],
    "bigint": [0, -1, 77, 2**40],
    "double": [0.0, 0.25, 0.5, 4.0, 64.0],
    "boolean": [True, False],
    "array<string>": [[], ["a", "a"], ["A", None, "a,b"]],
    events.ANY_JSON: [
        {},
        {"a": 1, "b.c": -2},
        {"a": "1", "é": 2**31, "d": 1.5, "e": [1]},
        [1],
        7,
    ],
}
_VALUES_BY_TYPE[events.HELD_JSON] = _VALUES_BY_TYPE[events.ANY_JSON]
_NON_NULL_COLUMNS = (
    "tenant_id",
    "event_id",
    "response_event_id",
    "observed_by",
    "outcome",
    "tool_name",
)
_MISTYPED_VALUES = ("7", "", 2**70, 1.5, True, [], {})
_ACTIVITY_TOPICS = (DOCUMENT_TOPIC, DOCUMENT_TOPIC, "app.compliance.x", "app.activity")
_GATEWAY_FAMILIES = (
    events.REQUEST,
    events.RESPONSE,
    events.TOOL_CALL,
    events.TOOL_CATALOGUE,
)


def write_edge_case_tables(output_dir: Path, size: int = 400, seed: int = 11) -> str:
    """Write all seven tables as Parquet, with about `size` rows in each stored table."""
    generator = _EdgeCaseRowGenerator(random.Random(seed))
    tables = {
        name: (schema, generator.stored(schema, size))
        for name, schema in LAYOUTS.items()
    }
    gateway_rows = generator.messages(_GATEWAY_FAMILIES, [GATEWAY_TOPIC], 4 * size)
    activity_rows = generator.messages([events.ACTIVITY], _ACTIVITY_TOPICS, 2 * size)
    tables |= {
        "gateway_messages": (MESSAGES, gateway_rows),
        "activity_messages": (MESSAGES, activity_rows),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


class _EdgeCaseRowGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.pick, self.random = rng.choice, rng.random

    def stored(self, schema: TableSchema, count: int) -> Iterable[dict]:
        rows = [
            {column: self._cell(column, schema) for column in schema.columns}
            for _ in range(count)
        ]
        return {
            tuple(row[column] for column in schema.key): row for row in rows
        }.values()

    def messages(self, families, topics, count: int) -> list[dict]:
        bodies = []
        for _ in range(count):
            is_duplicate = bodies and self.random() < 0.1
            bodies.append(
                self.pick(bodies) if is_duplicate else self._body(self.pick(families))
            )
        return [
            {
                "message_id": count - index,
                "topic": self.pick(topics),
                "partition_no": self.pick([0, 1]),
                "msg_offset": index + 100_000 * (index // 300),
                "msg_time": self._time(days=(0, 1)),
                "msg_value": body,
            }
            for index, body in enumerate(bodies)
        ]

    def _cell(self, column: str, schema: TableSchema):
        is_catalogue = schema.time == "snapshot_at"
        if column == schema.time:
            timestamp = self._time()
            return (
                timestamp.replace(minute=0, microsecond=0)
                if is_catalogue
                else timestamp
            )
        is_nullable = column not in _NON_NULL_COLUMNS or (
            is_catalogue and column == "tenant_id"
        )
        if is_nullable and self.random() < (0.4 if is_catalogue else 0.2):
            return None
        if column == "tool_name" and is_catalogue and self.random() < 0.1:
            return "unused"
        if column == "raw_json":
            return (self._body(events.RESPONSE) or b"").decode(errors="replace")
        if column in ("tags", "findings", "payload"):
            valid_json = encode(self._value(column, events.ANY_JSON)).decode()
            return self.pick(
                [valid_json, valid_json, valid_json, '{"a": 1, "a": 2}', '{"a": 1']
            )
        return self._value(column, schema.types[column])

    def _body(self, family: events.EventFamily) -> bytes | None:
        event: dict = {}
        for field in (*events.ENVELOPE_FIELDS, *family.fields):
            if self.random() < (0.7 if "waste" in field.column else 0.1):
                continue
            parent = event
            for key in field.path[:-1]:
                parent = parent.setdefault(key, {})
            valid_value = self._value(field.column, field.type)
            parent[field.path[-1]] = (
                self.pick(_MISTYPED_VALUES) if self.random() < 0.03 else valid_value
            )
            if self.random() < 0.01:
                parent[self.pick([field.path[-1].upper(), "", "a.b"])] = self.pick(
                    [None, {"a": 1}]
                )
        event["specversion"] = "1.0" if self.random() < 0.97 else "0.3"
        if family is not events.ACTIVITY:
            event["type"] = family.event_type()
        encoded_event = encode(event)
        return (
            encoded_event
            if self.random() < 0.97
            else self.pick([None, b"\xff", encoded_event[:-1]])
        )

    def _value(self, column: str, data_type: str):
        if data_type == "timestamp" or column == "snapshot_at":
            return self._time()
        if data_type == events.TOOL_LIST_TYPE:
            tool_names = [
                self._value("tool_name", "string") for _ in range(self.pick([0, 1, 3]))
            ]
            return [
                {"name": tool_name, "schema_bytes": self._value("", "bigint")}
                for tool_name in tool_names
            ]
        return self.pick(
            _TEXT_VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[data_type]
        )

    def _time(self, days=(-20, -12, -8, -1, 0, 0, 0, 1)) -> datetime:
        time_offset = {
            "hours": self.pick([-10, 0, 4, 13]),
            "minutes": self.pick([0, 0, 5, 10, 30, 55]),
        }
        return at(
            days=self.pick(days), microseconds=self.pick([0, 0, 0, 1]), **time_offset
        )
