"""Additive schema evolution: new columns are null in older rows until backfilled from raw JSON."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit

from tallygate.model.events import PROMOTED_FIELDS, Field
from tallygate.model.tables import RESPONSES, TableSchema
from tallygate.operators.json_fields import parse_json_fields

# Output schema of `backfill_from_raw` applied to the result of `union_response_history`.
BACKFILLED_HISTORY = TableSchema.of(
    (*RESPONSES.key, "origin"), **RESPONSES.types, origin="string", filled_count="int"
)


def align_to_layout(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the schema's columns in order, adding typed nulls for any missing from `df`."""
    existing_cols = set(df.columns)
    missing_types = {
        name: type_ for name, type_ in schema.types.items() if name not in existing_cols
    }
    null_exprs = {name: lit(None).cast(type_) for name, type_ in missing_types.items()}
    return df.withColumns(null_exprs).select(*schema.columns)


def union_response_history(legacy: DataFrame, stored: DataFrame) -> DataFrame:
    """Union the pre-migration and current response tables, tagging each row with its `origin`."""
    aligned_legacy = align_to_layout(legacy, RESPONSES).withColumn(
        "origin", lit("legacy")
    )
    return aligned_legacy.unionByName(
        align_to_layout(stored, RESPONSES).withColumn("origin", lit("stored"))
    )


def backfill_from_raw(
    responses: DataFrame, fields: Sequence[Field] = PROMOTED_FIELDS
) -> DataFrame:
    """Backfill null `fields` from `raw_json` and count the filled values in `filled_count`.

    Existing values are never overwritten. Values missing from the JSON stay null, not zero.
    """
    raw_fields = {
        field.column: replace(field, column=f"_raw_{field.column}") for field in fields
    }
    fill_flags = (
        isnull(name) & isnotnull(field.column) for name, field in raw_fields.items()
    )
    backfilled_df = parse_json_fields(
        responses, "raw_json", raw_fields.values()
    ).withColumns(
        {
            "filled_count": sum(flag.cast("int") for flag in fill_flags),
            **{
                name: coalesce(name, field.column) for name, field in raw_fields.items()
            },
        }
    )
    return backfilled_df.drop(
        "readable", *(field.column for field in raw_fields.values())
    )
