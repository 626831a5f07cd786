"""Strict JSON parsing.

`from_json` stops after the first value, so it accepts trailing garbage. To detect this, the input
is wrapped in a two-element array that ends with a sentinel. The sentinel is parsed as the second
element only if the input is exactly one JSON value.

`from_json` also has lossy edge cases: it nulls a field for both syntax errors and type mismatches,
keeps the earlier value of a duplicate key if the later one doesn't match the schema, and converts
numbers through a double when reading them as strings. The few inputs that may be affected are
parsed a second time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    to_json,
    transform,
    when,
)

# Randomized so that producers can't inject the sentinel into a message.
END_SENTINEL = f"_end_{secrets.token_hex(6)}"

_SENTINEL_OBJECT = f'{{"{END_SENTINEL}":"."}}'
_CORRUPT_RECORD_COLUMN = "_problem"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Matches a JSON string after its opening quote. Possessive to avoid backtracking on long strings.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"?'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^-"\d]++|"{_STRING_TAIL_PATTERN})*+)([-\d][-+.\deE]*+)'


def parse_object(
    text: Column,
    schema: str,
    postprocess: Callable[
        [Column, Column], Column
    ] = lambda parsed, has_parse_error: parsed,
) -> Column:
    """Parse `text` into a one-element array, holding null unless it is exactly one JSON object.

    `schema` is a map of strings, or a struct that has `END_SENTINEL` among its string fields.
    `postprocess` receives the parsed object and a flag for whether any value failed to match the
    schema, and returns the final element.
    """

    def unwrap_object(parsed: Column) -> Column:
        values = parsed[END_SENTINEL]
        has_parse_error = parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
        is_complete = (size(values) == 2) & get(values, 1)[END_SENTINEL].isNotNull()
        is_well_formed = ~has_parse_error | json_or_null(text).isNotNull()
        return when(
            is_complete & is_well_formed, postprocess(get(values, 0), has_parse_error)
        )

    return transform(array(_parse_with_sentinel(text, schema)), unwrap_object)


def parse_valid_object(text: Column, schema: str) -> Column:
    """Parse text known to be exactly one JSON object, skipping the checks in `parse_object`."""
    return get(_parse_with_sentinel(text, schema)[END_SENTINEL], 0)


def tag_strings(text: Column | str) -> Column:
    """Prefix every JSON string and key with `s` to distinguish "1" from 1 after parsing."""
    return regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', '"s$1')


def tag_scalars(text: Column) -> Column:
    """Tag the strings in valid JSON, and quote each number verbatim with an `n` prefix."""
    return regexp_replace(tag_strings(text), _NEXT_NUMBER_PATTERN, '$1"n$2"')


def untag_value(value: Column) -> Column:
    """Strip tags from a value parsed as text. Return a string's content, or JSON otherwise."""
    untagged = regexp_replace(
        value, f'"n([^"]*+)"|(")s({_STRING_TAIL_PATTERN})', "$1$2$3"
    )
    return when(value.rlike(r"\A[sn]"), substr(value, lit(2))).otherwise(untagged)


def quote_json_string(text: Column) -> Column:
    """Serialize text as a JSON string, and null as `null`."""
    return btrim(to_json(array(text)), lit("[]"))


def json_or_null(text: Column) -> Column:
    """Return the text if it is exactly one JSON value of any type, otherwise null."""
    trailing_elements = F.slice(
        _parse_with_sentinel(text, "string")[END_SENTINEL], 2, 2
    )
    return when(trailing_elements == array(lit(_SENTINEL_OBJECT)), text)


def object_or_null(json_text: Column) -> Column:
    """Return the text if it is a JSON object, otherwise null. Assumes valid JSON."""
    return when(json_text.rlike(r"\A\s*\{"), json_text)


def _parse_with_sentinel(text: Column, element_type: str) -> Column:
    """Parse `{END_SENTINEL: [text, {END_SENTINEL: "."}]}`.

    `_CORRUPT_RECORD_COLUMN` is set if any value failed to parse.
    """
    wrapped = concat(lit(f'{{"{END_SENTINEL}":['), text, lit(f",{_SENTINEL_OBJECT}]}}"))
    return from_json(
        wrapped,
        f"{END_SENTINEL} array<{element_type}>, {_CORRUPT_RECORD_COLUMN} string",
        _JSON_OPTIONS,
    )
