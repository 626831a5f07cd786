"""Ingested row counts per tenant and UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from tallygate.functions.times import utc_date
from tallygate.model.tables import TableSchema
from tallygate.operators.joins import lookup_join


def daily_row_counts(table_name: str, df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the row count and time range per tenant and day, labelled with `table_name`."""
    counts = _group_by_tenant_and_day(df, schema).agg(
        count("*").alias("row_count"),
        F.min(schema.time).alias("first_time"),
        F.max(schema.time).alias("last_time"),
    )
    return counts.select(lit(table_name).alias("target_table"), "*")


def daily_growth(
    current_df: DataFrame, previous_df: DataFrame, schema: TableSchema
) -> DataFrame:
    """Count total rows and rows whose key is absent from `previous_df`, per tenant and day."""
    previous_keys = previous_df.select(*schema.key, lit(True).alias("_known"))
    return _group_by_tenant_and_day(
        lookup_join(current_df, previous_keys, schema.key, "left"), schema
    ).agg(
        count("*").alias("row_count"), count_if(isnull("_known")).alias("added_count")
    )


def _group_by_tenant_and_day(df: DataFrame, schema: TableSchema) -> GroupedData:
    return df.groupBy("tenant_id", utc_date(schema.time).alias("event_date"))
