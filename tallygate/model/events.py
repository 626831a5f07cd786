"""Field definitions for each CloudEvents event family.

These definitions are the single source of truth for the wire format. Parsing schemas, table
columns and drift reports are all derived from them, so a new field is added in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

SPEC_VERSION = "1.0"

# The observer of a tool call. Producers report PROXY or GATEWAY; merged calls are marked BOTH.
PROXY, GATEWAY, BOTH = "proxy", "gateway", "both"
OBSERVERS = (PROXY, GATEWAY)

# Valid tool call outcomes.
OUTCOMES = ("ok", "tool_error", "timeout", "unreachable", "blocked", "no_result")

# Placeholder tenant for proxy calls made without a valid token.
UNATTRIBUTED = "(unattributed)"

# Custom field types. ANY_JSON keeps any JSON value as text; HELD_JSON also unwraps JSON encoded in
# a string; PRESENCE flags whether a value exists; TOOL_LIST_TYPE is a list of offered tools.
ANY_JSON = "json"
HELD_JSON = "held json"
PRESENCE = "presence"
TOOL_LIST_TYPE = "array<struct<name: string, schema_bytes: bigint>>"


@dataclass(frozen=True)
class Field:
    """Maps the value at `path` in the JSON envelope to `column`, parsed as `type`."""

    column: str
    path: tuple[str, ...]
    type: str

    @property
    def column_type(self) -> str:
        return "string" if self.type in (ANY_JSON, HELD_JSON) else self.type


@dataclass(frozen=True)
class Dialect:
    """A producer's naming conventions: its event type prefix and field aliases.

    `keys` maps the path of a declared field, such as `data.tenant_id`, to candidate keys in the
    same object. The first one that parses to a non-null value is used.
    """

    namespace: str = "com.example.gateway"
    keys: Mapping[str, Sequence[str]] = MappingProxyType({})

    def __post_init__(self) -> None:
        for path, aliases in self.keys.items():
            if path not in DECLARED_PATHS or isinstance(aliases, str) or not aliases:
                raise ValueError(
                    f"{path} must be a declared field and map to a list of keys"
                )

    def keys_of(self, field: Field) -> Sequence[str]:
        return self.keys.get(".".join(field.path), field.path[-1:])


STANDARD_DIALECT = Dialect()


@dataclass(frozen=True)
class EventFamily:
    """An event category and the fields it adds to the envelope."""

    name: str
    fields: tuple[Field, ...]

    def event_type(self, dialect: Dialect = STANDARD_DIALECT) -> str:
        return f"{dialect.namespace}.{self.name}.v1"

    def pick(self, columns: Iterable[str]) -> tuple[Field, ...]:
        """Return the fields that populate any of `columns`."""
        selected_columns = set(columns)
        return tuple(field for field in self.fields if field.column in selected_columns)


def _declare_fields(
    parent: str, type_: str, *keys: str, **aliases: str
) -> tuple[Field, ...]:
    """Declare fields of one type under `parent`. `aliases` maps column names to their JSON keys."""
    prefix = tuple(parent.split(".")) if parent else ()
    keys_by_column = {key: key for key in keys} | aliases
    return tuple(
        Field(column, (*prefix, key), type_) for column, key in keys_by_column.items()
    )


_TIMESTAMPS = "data.event_timestamps"
_ACCOUNTING = "data.token_accounting"
_ASSURANCE = "data.assurance"
_SCORES = "data.clear_scores"
_AGENT = "data.agent_context"

ENVELOPE_FIELDS = (
    *_declare_fields("", "string", "specversion", "datacontenttype"),
    *_declare_fields(
        "", "string", event_type="type", event_source="source", event_id="id"
    ),
    *_declare_fields("", "timestamp", envelope_time="time"),
)

ACTIVITY = EventFamily(
    "activity",
    (
        *_declare_fields("", "string", "subject", "severity"),
        *_declare_fields("", "string", tenant_id="tenantid", space_id="spaceid"),
        *_declare_fields("", "string", user_id="userid", request_id="requestid"),
        *_declare_fields("", "array<string>", "frameworks"),
        *_declare_fields("", HELD_JSON, payload="data"),
    ),
)

# Model traffic dimensions, quality scores, and the risk categories used to count findings.
DIMENSIONS = ("vendor", "model", "workflow", "source_app")
SCORES = ("composite", "cost", "latency", "efficacy", "assurance", "reliability")
RISKS = ("secure_resilient", "privacy_enhanced", "valid_reliable", "safe")

REQUEST = EventFamily(
    "request",
    _declare_fields(
        "data", "string", "request_event_id", "tenant_id", "account_id", *DIMENSIONS
    ),
)

# Response fields promoted to columns in three schema migrations after the table was created.
CLASSIFICATION_DRIFT = (
    *_declare_fields("data", "string", "workflow_declared", "workflow_declared_op"),
    *_declare_fields("data", "string", "workflow_inferred", "otel_map_version"),
    *_declare_fields("data", "boolean", "workflow_drift"),
    *_declare_fields(
        _AGENT, "string", "agent_declared", "agent_inferred", "drift_source"
    ),
    *_declare_fields(_AGENT, "boolean", "agent_drift"),
)
COST_DECOMPOSITION = (
    *_declare_fields(_ACCOUNTING, "string", "reduction_mode"),
    *_declare_fields(
        _ACCOUNTING,
        "double",
        "projected_direct_payload_waste_usd",
        "projected_reduction_relevance_usd",
        "projected_reduction_slm_usd",
        "projected_reduction_combined_usd",
        "induced_output_waste_estimated_usd",
        "genuine_post_model_waste_usd",
        "context_efficiency_ratio",
    ),
)
CACHE_AWARE_COST = (
    *_declare_fields(_ACCOUNTING, "string", "model_pricing_version"),
    *_declare_fields(_ACCOUNTING, "int", "cache_creation_tokens", "cache_read_tokens"),
    *_declare_fields(
        _ACCOUNTING, "double", "cache_creation_cost_usd", "cache_read_cost_usd"
    ),
    *_declare_fields(_ACCOUNTING, "double", "cache_aware_total_cost_usd"),
)
MIGRATIONS = (CLASSIFICATION_DRIFT, COST_DECOMPOSITION, CACHE_AWARE_COST)
PROMOTED_FIELDS = tuple(field for migration in MIGRATIONS for field in migration)

STORED_RESPONSE_FIELDS = (
    *_declare_fields("data", "string", "response_event_id"),
    *REQUEST.fields,
    *_declare_fields(
        "data", "string", token_id="auth_token_id", owner_sub="token_owner_sub"
    ),
    *_declare_fields(
        "data",
        "string",
        "experiment_id",
        "experiment_variant",
        "status",
        "finish_reason",
    ),
    *_declare_fields("data", "int", "http_status"),
    *_declare_fields(_TIMESTAMPS, "int", "end_to_end_ms"),
    *_declare_fields(
        _ACCOUNTING, "int", "prompt_tokens", "completion_tokens", "total_tokens"
    ),
    *_declare_fields(_ACCOUNTING, "double", "total_cost_usd"),
    *_declare_fields(_SCORES, "int", **{f"clear_{score}": score for score in SCORES}),
    *_declare_fields(_ASSURANCE, "int", assurance_inbound_count="inbound_count"),
    *_declare_fields(_ASSURANCE, "int", assurance_outbound_count="outbound_count"),
    *_declare_fields(_ASSURANCE, "int", *(f"nist_{risk}" for risk in RISKS)),
    *_declare_fields(
        _AGENT, "string", "agent_id", "agent_name", "user_id", "conversation_id"
    ),
    *_declare_fields(_AGENT, "string", "principal_id", "client_ip", "identity_source"),
    *_declare_fields(_AGENT, "string", "flow_id", "step_id", "parent_step_id"),
    *_declare_fields(_AGENT, "int", "flow_step_seq"),
    *PROMOTED_FIELDS,
    *_declare_fields(_ASSURANCE, ANY_JSON, tags="tag_findings"),
)

RESPONSE = EventFamily(
    "response",
    (
        *STORED_RESPONSE_FIELDS,
        *_declare_fields(
            _TIMESTAMPS, "timestamp", "request_received_at", "response_complete_at"
        ),
        *_declare_fields(_ACCOUNTING, "double", "input_cost_usd", "output_cost_usd"),
        *_declare_fields("data", TOOL_LIST_TYPE, "tools_offered"),
    ),
)

TOOL_CALL = EventFamily(
    "tool_call",
    (
        *_declare_fields("data", "timestamp", "occurred_at"),
        *_declare_fields(
            "data",
            "string",
            "tenant_id",
            "token_id",
            "owner_sub",
            "user_id",
            "agent_id",
        ),
        *_declare_fields(
            "data", "string", "source_app", "flow_id", "step_id", "tool_call_id"
        ),
        *_declare_fields(
            "data", "string", "tool_name", "server_id", "observed_by", "outcome"
        ),
        *_declare_fields(
            "data", "int", "duration_ms", "round_trip_ms", "result_tokens_est"
        ),
        *_declare_fields("data", "bigint", "result_bytes", "reduced_bytes"),
        *_declare_fields("data", "boolean", "scan_skipped"),
        *_declare_fields("data", HELD_JSON, "findings"),
    ),
)

TOOL_CATALOGUE = EventFamily(
    "tool_catalogue",
    (
        *_declare_fields(
            "data", "string", "snapshot_at", "server_id", "observed_by", "tenant_id"
        ),
        *_declare_fields("data", TOOL_LIST_TYPE, "tools"),
    ),
)

DECLARED_PATHS = frozenset(
    ".".join(field.path)
    for family in (ACTIVITY, REQUEST, RESPONSE, TOOL_CALL, TOOL_CATALOGUE)
    for field in (*ENVELOPE_FIELDS, *family.fields)
)
