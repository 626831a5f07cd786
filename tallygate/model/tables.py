"""Schemas and keys for the message feed and the tables populated by ingestion."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallygate.model.events import (
    PROMOTED_FIELDS,
    STORED_RESPONSE_FIELDS,
    TOOL_CALL,
    Field,
)

# Broker arrival order, which defines "first" in first-write-wins deduplication.
ARRIVAL_ORDER = ("msg_time", "message_id")

# The sort order of a tenant's responses, and the key that identifies one agent run.
RESPONSE_ORDER = ("event_time", "response_event_id")
FLOW_KEY = ("tenant_id", "flow_id")


@dataclass(frozen=True)
class TableSchema:
    """A table's column types and unique key.

    The key starts with the table's partition timestamp, so a batch only needs to scan its own
    time range to determine which of its keys are new.
    """

    types: Mapping[str, str]
    key: tuple[str, ...]

    @classmethod
    def of(cls, key: Iterable[str], /, **types: str) -> TableSchema:
        return cls(types, tuple(key))

    @property
    def time(self) -> str:
        return self.key[0]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        return [name for name in self.types if name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {type_}" for name, type_ in self.types.items())

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        null_exprs = (
            f"CAST(NULL AS {type_}) AS `{name}`" for name, type_ in self.types.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def narrowed_to(self, *value_cols: str) -> TableSchema:
        """Return a schema with only the key columns and `value_cols`."""
        return TableSchema(
            {name: self.types[name] for name in (*self.key, *value_cols)}, self.key
        )


def _column_types(fields: Iterable[Field]) -> dict[str, str]:
    return {field.column: field.column_type for field in fields}


MESSAGES = TableSchema.of(
    ("msg_time", "topic", "message_id"),
    message_id="bigint",
    topic="string",
    partition_no="bigint",
    msg_offset="bigint",
    msg_time="timestamp",
    msg_key="string",
    msg_value="binary",
)

QUARANTINE = TableSchema.of(
    (*MESSAGES.key, "feed"), feed="string", reason="string", **MESSAGES.types
)

ACTIVITY_EVENTS = TableSchema.of(
    ("event_time", "tenant_id", "event_id"),
    event_id="string",
    event_time="timestamp",
    tenant_id="string",
    event_source="string",
    event_type="string",
    subject="string",
    space_id="string",
    user_id="string",
    request_id="string",
    severity="string",
    frameworks="array<string>",
    payload="string",
    raw_json="string",
)

RESPONSES = TableSchema.of(
    ("event_time", "tenant_id", "response_event_id"),
    event_time="timestamp",
    **_column_types(STORED_RESPONSE_FIELDS),
    raw_json="string",
)

# The response table schema before the migrations.
LEGACY_RESPONSES = RESPONSES.narrowed_to(
    *(name for name in RESPONSES.values if name not in _column_types(PROMOTED_FIELDS))
)

TOOL_CALLS = TableSchema(
    {
        "event_id": "string",
        "occurred_at": "timestamp",
        "tenant_id": "string",
        "gateway_event_id": "string",
        **_column_types(TOOL_CALL.fields),
    },
    key=("occurred_at", "tenant_id", "event_id"),
)

CATALOGUE = TableSchema.of(
    ("snapshot_at", "server_id", "tool_name", "observed_by", "tenant_id"),
    snapshot_at="timestamp",
    server_id="string",
    tool_name="string",
    observed_by="string",
    tenant_id="string",
    schema_bytes="int",
)

# Schemas keyed by the table names that jobs write to and reports read from.
STORED_TABLES = {
    "stored_activity": ACTIVITY_EVENTS,
    "stored_responses": RESPONSES,
    "stored_tool_calls": TOOL_CALLS,
    "stored_catalogue": CATALOGUE,
}
