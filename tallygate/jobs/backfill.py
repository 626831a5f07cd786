"""Backfill tables from archived messages and from the raw JSON in stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from tallygate.functions.times import utc_date
from tallygate.jobs.load import load_validated_messages
from tallygate.jobs.migrate import screened_for
from tallygate.model.events import STANDARD_DIALECT, Dialect
from tallygate.model.tables import RESPONSE_ORDER, RESPONSES
from tallygate.operators.dead_letters import activity_dead_letters, gateway_dead_letters
from tallygate.operators.evolution import backfill_from_raw
from tallygate.operators.joins import lookup_join, union_by_name, anti_join
from tallygate.operators.offers import hourly_catalogue, offers_in_raw_json
from tallygate.operators.responses import COST_BOUND, MISSING_KEY, validate_responses
from tallygate.operators.screening import GATEWAY_FEED
from tallygate.operators.time_spans import TimeSpans
from tallygate.sinks.table import Table
from tallygate.workspace import materialize, materialized


def backfill_responses(
    messages_df: DataFrame,
    table: Table,
    quarantine: Table,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Replay archived messages into the response table and return their reconciliation counts."""
    with materialized(
        screened_for(table, validate_responses(messages_df, dialect=dialect))
    ) as validated_df:
        stored_df = table.read(TimeSpans.of(validated_df, RESPONSES.time))
        counts_df = materialize(reconcile_response_counts(validated_df, stored_df))
        load_validated_messages(validated_df, table, quarantine, GATEWAY_FEED)
    return counts_df


def reconcile_response_counts(validated_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Count response messages by load outcome per tenant and day, excluding those without a key.

    Each message is rejected by the cost check, already stored, an in-batch duplicate, or inserted.
    """
    key_cols = RESPONSES.key
    reason = col("reason")
    key_counts_df = (
        validated_df.filter(~reason.eqNullSafe(MISSING_KEY))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("messages"),
            count_if(reason == COST_BOUND).alias("rejected"),
        )
    )
    joined_df = lookup_join(
        key_counts_df,
        stored.select(*key_cols, lit(True).alias("stored")),
        key_cols,
        "left",
    )
    valid_count = col("messages") - col("rejected")
    new_count = when(col("stored"), 0).otherwise(valid_count)
    inserted_count = least(new_count, lit(1))
    return joined_df.groupBy(
        "tenant_id", utc_date("event_time").alias("event_date")
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum("rejected").alias("rejected"),
        F.sum(valid_count - new_count).alias("already_stored"),
        F.sum(new_count - inserted_count).alias("repeated"),
        F.sum(inserted_count).alias("inserted"),
    )


def backfill_promoted_columns(table: Table, spans: TimeSpans | None = None) -> int:
    """Backfill promoted response columns from raw JSON and return the number of rows updated."""
    backfilled_df = backfill_from_raw(table.read(spans))
    with materialized(backfilled_df.filter(col("filled_count") > 0)) as updated_df:
        table.replace_rows(updated_df, updated_df)
        return updated_df.count()


def replay_catalogue(history_df: DataFrame, table: Table) -> DataFrame:
    """Append gateway offers found in stored responses but not in the catalogue, and return them.

    `history_df` is the output of `union_response_history`. Each key takes its size from its
    earliest offer.
    """
    order_cols = (*RESPONSE_ORDER, "origin")
    offers_df = hourly_catalogue(
        offers_in_raw_json(history_df, order_cols), (*order_cols, "position")
    )
    # Catalogue keys take a few bytes each in Parquet but hundreds in a hash table. Based on file
    # size, Spark would broadcast millions of them, so hint a sort-merge join to distribute them.
    stored_df = table.read(TimeSpans.of(history_df, RESPONSES.time)).hint("merge")
    missing_df = materialize(anti_join(offers_df, stored_df, table.layout.key))
    table.append(missing_df)
    return missing_df


def quarantine_messages(
    gateway: DataFrame,
    activity: DataFrame,
    quarantine: Table,
    dialect: Dialect = STANDARD_DIALECT,
) -> None:
    """Quarantine invalid messages from both feeds, with their raw bytes and rejection reason."""
    invalid_dfs = gateway_dead_letters(gateway, dialect), activity_dead_letters(
        activity, dialect
    )
    with materialized(union_by_name(*invalid_dfs)) as dead_letters_df:
        quarantine.append_new(dead_letters_df)
