"""Flatten model request and response events into the columns of the response table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, struct, when

from tallygate.functions.measures import WASTE_COLUMNS, waste_exceeds_cost
from tallygate.functions.nulls import all_not_null
from tallygate.functions.text import empty_to_null, uuid_or_null
from tallygate.model.events import (
    DIMENSIONS,
    REQUEST,
    RESPONSE,
    STANDARD_DIALECT,
    Dialect,
)
from tallygate.model.tables import RESPONSES
from tallygate.operators.dedupe import deduplicate_by_key
from tallygate.operators.envelopes import read_events
from tallygate.operators.joins import lookup_join
from tallygate.operators.screening import accepted, validate_events

MISSING_KEY = "missing_key"
COST_BOUND = "cost_bound"
REQUEST_KEY = ("tenant_id", "request_event_id")

_CLEANERS = {"token_id": uuid_or_null, "owner_sub": empty_to_null}


def response_rejection_reason() -> Column:
    """Return a response's rejection reason, or null if it is valid. Empty-string ids are valid."""
    has_null_key = isnull("tenant_id") | isnull("response_event_id")
    return when(has_null_key, MISSING_KEY).when(waste_exceeds_cost(), COST_BOUND)


# The fields required by `response_rejection_reason`.
RESPONSE_VALIDATION_FIELDS = RESPONSE.pick(
    (*RESPONSES.key, "total_cost_usd", *WASTE_COLUMNS)
)


def validate_responses(
    messages: DataFrame,
    columns: Sequence[str] | None = None,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Return one row per response message, with a rejection `reason` that is null if it is valid.

    Only the key, the cost bound fields and `columns` (default: all table columns) are parsed.
    """
    columns = RESPONSES.columns if columns is None else [*RESPONSES.key, *columns]
    fields = (*RESPONSE_VALIDATION_FIELDS, *RESPONSE.pick(columns))
    events = read_events(
        messages, fields, [RESPONSE.event_type(dialect)], dialect=dialect
    )
    cleaned = {
        name: clean(name) for name, clean in _CLEANERS.items() if name in columns
    }
    return validate_events(
        events.withColumns(cleaned), columns, response_rejection_reason()
    )


def get_valid_responses(
    messages: DataFrame,
    columns: Sequence[str] | None = None,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Return the responses that pass `validate_responses`, including redelivered duplicates."""
    return accepted(validate_responses(messages, columns, dialect))


def deduplicate_responses(
    messages: DataFrame,
    columns: Sequence[str] | None = None,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Keep the first valid delivery of each response, as a load into an empty table would."""
    return deduplicate_by_key(
        get_valid_responses(messages, columns, dialect), RESPONSES.key
    )


def enrich_from_requests(
    messages: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Fill each response's null dimensions from its first matching request.

    Older gateways set vendor, model, workflow and application on the request only.
    """
    requests = read_events(
        messages, REQUEST.fields, [REQUEST.event_type(dialect)], dialect=dialect
    )
    first_requests = deduplicate_by_key(
        requests.filter(all_not_null(*REQUEST_KEY)), REQUEST_KEY
    )
    request_dims = first_requests.select(
        *REQUEST_KEY, struct(*DIMENSIONS).alias("request")
    )
    responses = deduplicate_responses(
        messages, ["request_event_id", *DIMENSIONS], dialect
    )
    return lookup_join(responses, request_dims, REQUEST_KEY, "left").select(
        *RESPONSES.key,
        "request_event_id",
        all_not_null("request").alias("has_request"),
        *(coalesce(name, f"request.{name}").alias(name) for name in DIMENSIONS),
    )
