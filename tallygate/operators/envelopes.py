"""Decode broker messages into CloudEvents and route them by type.

These operators are shuffle-free and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, try_validate_utf8, when

from tallygate.functions.text import is_one_of
from tallygate.model.events import (
    ENVELOPE_FIELDS,
    SPEC_VERSION,
    STANDARD_DIALECT,
    Dialect,
    Field,
)
from tallygate.operators.json_fields import parse_json_fields


def decode_envelopes(
    messages: DataFrame,
    fields: Iterable[Field] = (),
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Parse each message's envelope attributes and `fields` into columns.

    Also adds `raw_json`, `readable` and `event_time` (the envelope time, falling back to the
    message time). Messages that aren't a single UTF-8 JSON object are kept, with null fields.
    """
    raw_df = messages.withColumn(
        "raw_json", try_validate_utf8(col("msg_value").cast("string"))
    )
    decoded_df = parse_json_fields(
        raw_df, "raw_json", (*ENVELOPE_FIELDS, *fields), dialect
    )
    return decoded_df.withColumn("event_time", coalesce("envelope_time", "msg_time"))


def envelope_rejection_reason() -> Column:
    """Return the rejection reason for a decoded envelope, or null if it is valid."""
    is_supported_version = is_one_of("specversion", SPEC_VERSION)
    return when(~col("readable"), "unreadable").when(
        ~is_supported_version, "bad_version"
    )


def filter_by_event_type(envelopes: DataFrame, types: Sequence[str] = ()) -> DataFrame:
    """Keep valid envelopes whose event type is in `types`, or all valid ones if `types` is empty."""
    events = envelopes.filter(col("specversion") == SPEC_VERSION)
    return events.filter(col("event_type").isin(*types)) if types else events


def read_events(
    messages: DataFrame,
    fields: Iterable[Field] = (),
    types: Sequence[str] = (),
    keys: Sequence[str] = (),
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Decode and filter events, using a text prefilter to avoid parsing irrelevant messages.

    The prefilter searches for `types` by default. Pass `keys` to search for those instead when
    only events containing one of those JSON keys are needed.
    """
    if search_terms := keys or types:
        messages = messages.filter(
            may_contain_any(col("msg_value").cast("string"), search_terms)
        )
    return filter_by_event_type(decode_envelopes(messages, fields, dialect), types)


def may_contain_any(json_text: Column, search_terms: Sequence[str]) -> Column:
    """Check whether the JSON may contain any of `search_terms` as a key or string value.

    There are no false negatives: escapes are the only other way to encode a term, so text with
    escapes always matches. Literal regex patterns use Boyer-Moore search, which is faster than
    `contains` for long terms.
    """
    literal_matches = (json_text.rlike(re.escape(f'"{term}"')) for term in search_terms)
    return reduce(or_, literal_matches) | json_text.contains("\\")
