"""Keep accepted and rejected events in one DataFrame, so that a batch is parsed only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallygate.functions.nulls import all_not_null
from tallygate.model.tables import ARRIVAL_ORDER, MESSAGES, QUARANTINE
from tallygate.operators.time_spans import BatchHours, TimeSpans

GATEWAY_FEED = "gateway"
ACTIVITY_FEED = "activity"
ACCEPTED, REJECTED = "accepted", "rejected"


def validate_events(
    events: DataFrame, columns: Sequence[str], reason: Column
) -> DataFrame:
    """Select `columns`, the arrival order and `reason`. Rejected rows also keep their `message`."""
    message = when(all_not_null("reason"), struct(*MESSAGES.columns))
    validated = events.withColumn("reason", reason)
    return validated.select(
        *columns, *ARRIVAL_ORDER, "reason", message.alias("message")
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(isnull("reason")).drop("reason", "message")


def rejected(validated: DataFrame, feed: str) -> DataFrame:
    """Return the rows that failed validation, in the quarantine table's schema."""
    invalid = validated.filter(all_not_null("reason"))
    return invalid.select(lit(feed).alias("feed"), "reason", "message.*")


def collect_hours_by_validity(validated: DataFrame, time_col: str) -> BatchHours:
    """Collect `ACCEPTED` hours by `time_col` and `REJECTED` hours by arrival time in one pass."""
    is_valid = isnull("reason")
    row_time = when(is_valid, col(time_col)).otherwise(col(QUARANTINE.time))
    return TimeSpans.of(
        validated, row_time, by=when(is_valid, ACCEPTED).otherwise(REJECTED)
    )
