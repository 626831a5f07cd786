"""Collect dead-letter messages using the same validation rules as ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallygate.model.events import (
    REQUEST,
    RESPONSE,
    STANDARD_DIALECT,
    TOOL_CALL,
    TOOL_CATALOGUE,
    Dialect,
)
from tallygate.operators.activity import activity_rejection
from tallygate.operators.envelopes import decode_envelopes, envelope_rejection_reason
from tallygate.operators.offers import listing_rejection
from tallygate.operators.responses import (
    RESPONSE_VALIDATION_FIELDS,
    response_rejection_reason,
)
from tallygate.operators.screening import (
    ACTIVITY_FEED,
    GATEWAY_FEED,
    rejected,
    validate_events,
)
from tallygate.operators.sightings import SIGHTING_CHECKED, sighting_rejection


def gateway_dead_letters(
    messages: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Return invalid gateway topic messages as quarantine rows, parsing each message once."""
    fields = (*RESPONSE_VALIDATION_FIELDS, *SIGHTING_CHECKED, *TOOL_CATALOGUE.fields)
    event_type = col("event_type")
    reason = (
        envelope_rejection_reason()
        .when(event_type == REQUEST.event_type(dialect), None)
        .when(event_type == RESPONSE.event_type(dialect), response_rejection_reason())
        .when(event_type == TOOL_CALL.event_type(dialect), sighting_rejection())
        .when(event_type == TOOL_CATALOGUE.event_type(dialect), listing_rejection())
        .otherwise("unknown_type")
    )
    return rejected(
        validate_events(decode_envelopes(messages, fields, dialect), [], reason),
        GATEWAY_FEED,
    )


def activity_dead_letters(
    messages: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Return invalid messages from the activity topics as quarantine rows."""
    reason = envelope_rejection_reason().otherwise(activity_rejection())
    return rejected(
        validate_events(decode_envelopes(messages, (), dialect), [], reason),
        ACTIVITY_FEED,
    )
