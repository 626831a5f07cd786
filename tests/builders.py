"""Builders for test events, messages and rows. All ids, tokens and amounts are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallygate.model.tables import MESSAGES, RESPONSES, TOOL_CALLS, TableSchema

START = datetime(2025, 3, 10, 10, tzinfo=UTC)
ARRIVAL_TIME = START + timedelta(hours=5)
TOKEN = "0a1b2c3d-0000-4000-8000-00000000beef"

GATEWAY_TOPIC = "gateway.events.v1"
DOCUMENT_TOPIC = "app.activity.documents"

OBSERVATIONS = TableSchema.of(
    TOOL_CALLS.key, **TOOL_CALLS.types, msg_time="timestamp", message_id="bigint"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset: float) -> datetime:
    """Return `START` plus an offset given as `timedelta` keyword arguments."""
    return START + timedelta(**offset)


def gateway_event(family: str, data: dict) -> dict:
    """Wrap `data` in an event envelope. Override its attributes with `event | {...}`."""
    event_type = f"com.example.gateway.{family}.v1"
    return {
        "specversion": "1.0",
        "type": event_type,
        "id": "e1",
        "time": START,
        "data": data,
    }


def request(request_id: str = "q1", **data) -> dict:
    return gateway_event(
        "request", {"tenant_id": "t1", "request_event_id": request_id} | data
    )


def response(response_id: str | None = "r1", **data) -> dict:
    return gateway_event(
        "response", {"tenant_id": "t1", "response_event_id": response_id} | data
    )


def tool_call(event_id: str = "p1", **data) -> dict:
    """Build a tool-call event, observed by the gateway if its id starts with g, else the proxy."""
    return gateway_event("tool_call", _call_fields(event_id) | data) | {"id": event_id}


def catalogue_event(*names: str | None, **data) -> dict:
    fields = {"observed_by": "proxy", "server_id": "s1", "tools": tools(*names)}
    return gateway_event("tool_catalogue", fields | data)


def tools(*names: str | None, size: object = 100) -> list[dict]:
    return [{"name": name, "schema_bytes": size} for name in names]


def activity(event_id: str | None = "a1", **attributes) -> dict:
    envelope = {"specversion": "1.0", "type": "uploaded", "id": event_id, "time": START}
    return envelope | {"tenantid": "t1"} | attributes


def make_call_row(event_id: str = "p1", **columns) -> dict:
    """Build a complete tool-call table row, with the observer chosen as in `tool_call`."""
    event_fields = {"event_id": event_id, "occurred_at": START}
    if event_id.startswith("g"):
        event_fields["gateway_event_id"] = event_id
    return (
        dict.fromkeys(TOOL_CALLS.columns)
        | _call_fields(event_id)
        | event_fields
        | columns
    )


def with_arrival_order(rows: Iterable[dict], first_id: int = 0) -> list[dict]:
    """Add increasing message ids and transport timestamps to `rows`, in input order."""
    return [
        {
            "message_id": message_id,
            "msg_time": ARRIVAL_TIME + timedelta(seconds=message_id),
        }
        | row
        for message_id, row in enumerate(rows, first_id)
    ]


def message_rows(
    events: Iterable, topic: str = GATEWAY_TOPIC, first_id: int = 0
) -> list[dict]:
    """Build one message per event. Text and bytes are sent as is, and None as a null value."""
    rows = with_arrival_order(
        ({"msg_value": encode(event)} for event in events), first_id
    )
    topic_partition = {"topic": topic, "partition_no": 0}
    return [row | topic_partition | {"msg_offset": row["message_id"]} for row in rows]


def messages(spark: SparkSession, *events, topic: str = GATEWAY_TOPIC) -> DataFrame:
    return make_df(spark, MESSAGES, message_rows(events, topic))


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a responses DataFrame, defaulting to one tenant, one timestamp and sequential ids."""
    defaults = {"event_time": START, "tenant_id": "t1"}
    numbered = (
        defaults | {"response_event_id": f"r{n:04}"} | row for n, row in enumerate(rows)
    )
    return make_df(spark, RESPONSES, numbered)


def make_df(
    spark: SparkSession, table_schema: TableSchema, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the given schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(table_schema, rows))


def make_arrow_table(table_schema: TableSchema, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[type_] for name, type_ in table_schema.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def encode(event: object) -> bytes | None:
    if event is None or isinstance(event, bytes):
        return event
    text = (
        event
        if isinstance(event, str)
        else json.dumps(event, default=datetime.isoformat)
    )
    return text.encode()


class ArchiveWriter:
    """Writes messages to an archive folder, one Parquet file per delivery."""

    def __init__(self, folder: Path, topic: str = GATEWAY_TOPIC) -> None:
        folder.mkdir()
        self.path = str(folder)
        self._topic = topic
        self._sent = 0

    def deliver(self, *events) -> None:
        self.deliver_rows(message_rows(events, self._topic, self._sent))

    def deliver_rows(self, rows: list[dict]) -> None:
        self._sent += len(rows)
        file = f"{self.path}/{self._sent:08}.parquet"
        pq.write_table(make_arrow_table(MESSAGES, rows), file)
        # A file stream orders files by modification time, which could otherwise tie.
        os.utime(file, (self._sent, self._sent))


def _call_fields(event_id: str) -> dict:
    observer = "gateway" if event_id.startswith("g") else "proxy"
    ids = {"tenant_id": "t1", "tool_call_id": "c1"}
    return ids | {"tool_name": "search", "observed_by": observer, "outcome": "ok"}
