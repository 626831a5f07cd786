"""Parse a JSON string column into typed columns, or explode it into one row per key."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, reduce
from itertools import groupby
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    map_entries,
    map_filter,
    map_keys,
    reverse,
    size,
    substr,
    transform,
    when,
)

from tallygate.functions import json_text
from tallygate.functions.nulls import all_not_null
from tallygate.functions.numbers import finite_or_null
from tallygate.functions.times import from_epoch_seconds, parse_timestamp
from tallygate.model.events import (
    ANY_JSON,
    HELD_JSON,
    PRESENCE,
    STANDARD_DIALECT,
    TOOL_LIST_TYPE,
    Dialect,
    Field,
)

# The JSON path and type of a leaf value.
Leaf = tuple[tuple[str, ...], str]

# Field types that are parsed as strings and validated afterwards.
_PARSED_AS_TEXT = ("string", "timestamp", ANY_JSON, HELD_JSON, PRESENCE)

# Two patterns per type: one matches parsed values that the parser may have altered, the other the
# start of their source text. A document is reparsed only if both match. Free-form JSON is assumed
# lossless only in its usual form, an object of counts.
_LOSSY_PARSE_PATTERN = r'\A(?:0\z|-?\d+\.\d|"-?Inf|[\[{].*(?:\d\.\d|Infinity))'
_LOSSY_PATTERNS_BY_TYPE = {
    "string": (_LOSSY_PARSE_PATTERN, r"[-\d\[{]"),
    HELD_JSON: (_LOSSY_PARSE_PATTERN, r"[-\d\[{]"),
    ANY_JSON: (r"\A", r'"|[-\d\[]|\{(?:\s*+"[^"\\]*+"\s*+:\s*+\d++\s*+,?)*+(?!\s*\})'),
    "timestamp": (r"\A-?\d+\z", r'"-?\d+"'),
    "array<string>": (r"\d\.\d|Infinity|\b0\b", r"\["),
    TOOL_LIST_TYPE: (r"\d\.\d|Infinity|\{0,", r"\["),
}


def parse_json_fields(
    df: DataFrame,
    json_col: str,
    fields: Iterable[Field],
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Parse `json_col` into one column per field, plus `readable`. Typical rows are parsed once.

    A row is readable if it contains exactly one JSON object. Missing or mistyped fields become
    null without affecting their siblings, and undeclared keys are skipped without parsing. The
    last value of a duplicate key is used. Numbers read as strings keep their original formatting.
    """
    paths_by_field = {
        field: [(*field.path[:-1], key) for key in dialect.keys_of(field)]
        for field in fields
    }
    leaves = sorted(
        {
            (path, field.type)
            for field, paths in paths_by_field.items()
            for path in paths
        }
    )
    document = _parse_lossless(json_col, tuple(leaves))

    def coalesce_aliases(field: Field) -> Column:
        primary, *fallbacks = (
            _extract_field_value(path, field.type) for path in paths_by_field[field]
        )
        return (coalesce(primary, *fallbacks) if fallbacks else primary).alias(
            field.column
        )

    new_cols = all_not_null("_document").alias("readable"), *map(
        coalesce_aliases, paths_by_field
    )
    return _with_document(df, document).select("*", *new_cols).drop("_document")


def explode_entries(df: DataFrame, json_col: str) -> DataFrame:
    """Explode the JSON object in `json_col` into one row per top-level key, dropping `json_col`.

    Adds `key_name`, `value_kind` and `value_text`. The last value of a duplicate key is used. Null,
    malformed and non-object inputs produce no rows.
    """
    document = json_text.parse_object(
        json_text.tag_strings(json_col), "map<string, string>"
    )
    value = col("value")
    kind = (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    other_cols = [name for name in df.columns if name != json_col]
    return (
        _with_document(df.filter(all_not_null(json_col)), document)
        .select(*other_cols, inline(_deduplicate_entries(col("_document"))))
        .select(
            *other_cols,
            substr("key", lit(2)).alias("key_name"),
            kind.alias("value_kind"),
            substr(value, when(kind == "string", 2).otherwise(1)).alias("value_text"),
        )
    )


def _with_document(df: DataFrame, document: Column) -> DataFrame:
    # Catalyst inlines a projected expression into every filter it pushes down. A generator blocks
    # that pushdown, so exploding a single-element array ensures one parse per row.
    return df.withColumn("_document", explode(document))


# Cached because building this expression takes thousands of JVM calls and jobs reuse the same few.
@lru_cache(maxsize=64)
def _parse_lossless(column: str, leaves: tuple[Leaf, ...]) -> Column:
    raw_json = col(column)
    all_leaves = [*leaves, ((json_text.END_SENTINEL,), "string")]
    source_schema = _build_struct_type(all_leaves, str)
    encoded_schema = _build_struct_type(all_leaves, _encode_field_name)

    def finalize_parse(parsed: Column, has_schema_mismatch: Column) -> Column:
        def reparse_if_needed(document: Column) -> Column:
            reparsed = json_text.parse_valid_object(
                _normalize_object(json_text.tag_scalars(raw_json), leaves),
                source_schema,
            )
            needs_reparse = has_schema_mismatch | _may_be_lossy(
                document, raw_json, leaves
            )
            return when(needs_reparse, reparsed.cast(encoded_schema)).otherwise(
                document
            )

        return transform(array(parsed.cast(encoded_schema)), reparse_if_needed)[0]

    return json_text.parse_object(raw_json, source_schema, finalize_parse)


def _encode_field_name(key: str) -> str:
    """Escape a JSON key as a field name, since Spark ignores case and treats dots as nesting."""
    return re.sub(r"[^a-z\d_]", lambda match: f"__{ord(match[0])}_", key)


def _group_leaves_by_key(leaves: Sequence[Leaf]) -> dict[str, str | list[Leaf]]:
    """Map each top-level key to its value type, or to its nested leaves if it is an object."""
    members = {}
    for key, group in groupby(sorted(leaves), key=lambda leaf: leaf[0][0]):
        nested_leaves = [(path[1:], type_) for path, type_ in group]
        subpath, type_ = nested_leaves[0]
        members[key] = nested_leaves if subpath else type_
    return members


def _build_struct_type(
    leaves: Sequence[Leaf], format_name: Callable[[str], str]
) -> str:
    def get_parse_type(member: str | list[Leaf]) -> str:
        if isinstance(member, list):
            return _build_struct_type(member, format_name)
        return "string" if member in _PARSED_AS_TEXT else member

    field_ddls = (
        f"`{format_name(key)}`: {get_parse_type(member)}"
        for key, member in _group_leaves_by_key(leaves).items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def _extract_field_value(path: tuple[str, ...], type_: str) -> Column:
    value = col(".".join(("_document", *map(_encode_field_name, path))))
    if type_ == "timestamp":
        epoch_seconds = when(value.rlike(r"\A-?\d+\z"), value.try_cast("bigint"))
        return coalesce(parse_timestamp(value), from_epoch_seconds(epoch_seconds))
    if type_ == HELD_JSON:
        return json_text.json_or_null(value)
    if type_ == PRESENCE:
        return value.isNotNull()
    return finite_or_null(value) if type_ == "double" else value


def _may_be_lossy(parsed: Column, raw_json: Column, leaves: Sequence[Leaf]) -> Column:
    """Cheaply check whether parsing may have altered any value, with no false negatives."""
    # Keys written with Unicode escapes would be missed by the regex search below.
    has_escapes = raw_json.contains("\\u00")
    maybe_lossy = when(lit(False), False)
    for path, type_ in leaves:
        if type_ in _LOSSY_PATTERNS_BY_TYPE:
            value_pattern, source_pattern = _LOSSY_PATTERNS_BY_TYPE[type_]
            value = reduce(getitem, map(_encode_field_name, path), parsed).cast(
                "string"
            )
            source_matches = raw_json.rlike(
                rf'"{re.escape(path[-1])}"\s*:\s*+(?:{source_pattern})'
            )
            # `null AND x` still evaluates x, which would scan the JSON once per missing field.
            value_matches = value.isNotNull() & value.rlike(value_pattern)
            maybe_lossy = maybe_lossy.when(
                value_matches & (source_matches | has_escapes), True
            )
    return maybe_lossy


def _normalize_object(tagged_json: Column, leaves: Sequence[Leaf]) -> Column:
    """Rewrite a tagged object for lossless parsing by deduplicating keys and quoting text values."""
    members = {
        f"s{key}": member for key, member in _group_leaves_by_key(leaves).items()
    }

    def has_type(key: Column, *types: str) -> Column:
        return key.isin([name for name, member in members.items() if member in types])

    def normalize_entry(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        text = json_text.untag_value(value)
        is_string = value.startswith("s")
        json_value = when(is_string, json_text.quote_json_string(text)).otherwise(text)
        normalized = (
            when(has_type(key, "timestamp") & value.rlike(r"\As-?\d+\z"), None)
            .when(has_type(key, "string", HELD_JSON), json_text.quote_json_string(text))
            .when(has_type(key, ANY_JSON), json_text.quote_json_string(json_value))
        )
        for name, member in members.items():
            if isinstance(member, list):
                normalized = normalized.when(
                    key == name, _normalize_object(value, member)
                )
            elif member.startswith("array"):
                normalized = normalized.when(
                    key == name, _normalize_array(value, member)
                )
        untagged_key = json_text.quote_json_string(substr(key, lit(2)))
        return concat(untagged_key, lit(":"), normalized.otherwise(json_value))

    entries = from_json(tagged_json, "map<string, string>")
    declared_entries = array(
        map_filter(entries, lambda key, _: key.isin(list(members)))
    )
    normalized = transform(
        transform(declared_entries, _deduplicate_entries)[0], normalize_entry
    )
    json_object = concat(lit("{"), array_join(normalized, ","), lit("}"))
    return when(tagged_json.rlike(r"\A\s*\{"), json_object)


def _normalize_array(tagged_json: Column, type_: str) -> Column:
    def normalize_element(element: Column) -> Column:
        if type_ != TOOL_LIST_TYPE:
            return json_text.quote_json_string(json_text.untag_value(element))
        tool_leaves = [(("name",), "string"), (("schema_bytes",), "bigint")]
        return coalesce(
            _normalize_object(element, tool_leaves),
            json_text.quote_json_string(element),
        )

    elements = transform(from_json(tagged_json, "array<string>"), normalize_element)
    return concat(lit("["), array_join(elements, ","), lit("]"))


def _deduplicate_entries(document: Column) -> Column:
    keys = map_keys(document)
    entries = map_entries(document)
    last_entry_per_key = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry.key)
        == size(keys) - index,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        last_entry_per_key
    )
