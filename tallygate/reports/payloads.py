"""Schema drift between producer payloads and the declared schemas.

Parsing is permissive, so a field whose name or type changes silently becomes null.
These reports detect such drift across whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    from_json,
    inline_outer,
    isnull,
    json_object_keys,
    lit,
    map_from_arrays,
    map_keys,
    posexplode_outer,
    struct,
    unix_date,
    when,
)

from tallygate.functions.nulls import all_not_null
from tallygate.functions.times import utc_date
from tallygate.model.events import (
    ENVELOPE_FIELDS,
    PRESENCE,
    RESPONSE,
    STANDARD_DIALECT,
    TOOL_CALL,
    TOOL_CATALOGUE,
    Dialect,
    EventFamily,
    Field,
)
from tallygate.operators.envelopes import read_events
from tallygate.operators.json_fields import explode_entries, parse_json_fields

_GENERIC_OBJECT_TYPE = "map<string, string>"
_SCALAR_TYPES = ("int", "bigint", "double", "boolean", "timestamp")


def find_undeclared_keys(
    messages: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Return JSON keys not declared in the schema, per event family and parent path."""
    families = (RESPONSE, TOOL_CALL, TOOL_CATALOGUE)
    nested_cols = {
        path: f"block_{path[-1]}" for path in _declared_keys(RESPONSE) if len(path) > 1
    }
    fields = [
        Field(column, path, _GENERIC_OBJECT_TYPE)
        for path, column in nested_cols.items()
    ]
    keys_by_path = {
        (): json_object_keys("raw_json"),
        ("data",): map_keys(
            from_json("raw_json", f"data {_GENERIC_OBJECT_TYPE}")["data"]
        ),
        **{path: map_keys(column) for path, column in nested_cols.items()},
    }

    def get_undeclared_keys(family: EventFamily) -> Column:
        path_structs = (
            struct(
                lit(family.name).alias("family"),
                lit(_json_path(path)).alias("parent_path"),
                array_except(keys_by_path[path], lit(declared)).alias("keys"),
            )
            for path, declared in _declared_keys(family).items()
        )
        return when(
            col("event_type") == family.event_type(dialect), array(*path_structs)
        )

    return (
        read_events(
            messages, fields, [family.event_type(dialect) for family in families]
        )
        .select("msg_time", inline_outer(coalesce(*map(get_undeclared_keys, families))))
        .withColumn("key_name", explode("keys"))
        .groupBy("family", "parent_path", "key_name")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def find_mistyped_fields(
    messages: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Find typed fields that are present in the payload but parse as null, in a single scan."""
    fields_by_family = {
        family: [
            field
            for field in (*ENVELOPE_FIELDS, *family.fields)
            if field.type in _SCALAR_TYPES
        ]
        for family in (RESPONSE, TOOL_CALL)
    }
    fields = [
        field for family_fields in fields_by_family.values() for field in family_fields
    ]
    presence_fields = [
        Field(f"has_{field.column}", field.path, PRESENCE) for field in fields
    ]
    event_types = [family.event_type(dialect) for family in fields_by_family]
    events = read_events(messages, fields, event_types, dialect=dialect).drop(
        "readable"
    )
    # One flag per field: null if absent, true if mistyped, false otherwise.
    mistyped_flags = (
        when(col(f"has_{field.column}"), isnull(field.column)) for field in fields
    )
    # There are few distinct flag patterns, so aggregate by pattern before exploding by field.
    pattern_counts = (
        parse_json_fields(events, "raw_json", presence_fields, dialect)
        .groupBy("event_type", array(*mistyped_flags).alias("verdicts"))
        .agg(count("*").alias("messages"), F.min("message_id").alias("first_id"))
    )
    families = [
        family
        for family, family_fields in fields_by_family.items()
        for _ in family_fields
    ]
    field_index = col("place")
    is_mistyped = col("mistyped")
    # With a non-outer explode, Spark would infer a filter on all fields and take hours to plan it.
    return (
        pattern_counts.select(
            "*", posexplode_outer("verdicts").alias("place", "mistyped")
        )
        .filter(
            lit([family.event_type(dialect) for family in families])[field_index]
            == col("event_type")
        )
        .filter(all_not_null("mistyped"))
        .groupBy(
            lit([family.name for family in families])[field_index].alias("family"),
            lit([_json_path(field.path) for field in fields])[field_index].alias(
                "field_path"
            ),
        )
        .agg(
            F.sum("messages").alias("present_count"),
            F.sum(when(is_mistyped, col("messages"))).alias("mistyped_count"),
            F.min(when(is_mistyped, col("first_id"))).alias("first_message_id"),
        )
        .filter(all_not_null("mistyped_count"))
    )


def fill_rates(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Compute each column's daily non-null rate, alongside the previous day's rate."""
    non_null_counts = map_from_arrays(lit(df.columns), array(*map(count, df.columns)))
    by_day = df.groupBy(utc_date(time_col).alias("event_date"))
    # Each window partition has only one row per day.
    date_window = Window.partitionBy("column_name").orderBy(unix_date("event_date"))
    return (
        by_day.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("*", explode("filled").alias("column_name", "filled_count"))
        .select("event_date", "column_name", "row_count", "filled_count")
        .withColumn("fill_rate", col("filled_count") / col("row_count"))
        .withColumn(
            "previous_fill_rate",
            F.max("fill_rate").over(date_window.rangeBetween(-1, -1)),
        )
    )


def profile_payloads(activity: DataFrame) -> DataFrame:
    """Profile the top-level keys and value types of activity payloads per event type."""
    entries = explode_entries(
        activity.select("event_type", "tenant_id", "payload"), "payload"
    )
    return entries.groupBy("event_type", "key_name", "value_kind").agg(
        count("*").alias("event_count"),
        count_distinct("tenant_id").alias("tenant_count"),
    )


def _declared_keys(family: EventFamily) -> dict[tuple[str, ...], list[str]]:
    """Map each object path in an event family's envelope to its declared keys."""
    keys_by_path: dict[tuple[str, ...], set[str]] = {}
    for field in (*ENVELOPE_FIELDS, *family.fields):
        for depth, key in enumerate(field.path):
            keys_by_path.setdefault(field.path[:depth], set()).add(key)
    return {path: sorted(keys) for path, keys in keys_by_path.items()}


def _json_path(path: tuple[str, ...]) -> str:
    return ".".join(("$", *path))
