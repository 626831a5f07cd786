"""Sessionize each user's events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    count,
    count_if,
    flatten,
    size,
    sort_array,
)

from tallygate.functions.times import floor_timestamp, to_micros, micros_between

USER = ("tenant_id", "user_id")
IDLE_GAP = timedelta(minutes=30)


def build_partial_sessions(
    events: DataFrame, *extra_aggs: Column, gap: timedelta = IDLE_GAP
) -> DataFrame:
    """Pre-aggregate events per user and `gap`-sized time bucket, including any `extra_aggs`.

    A user's events in one bucket always share a session, so even a high-volume service account
    contributes only one row per bucket to the sort.
    """
    return events.groupBy(
        *USER, floor_timestamp("event_time", gap).alias("bucket")
    ).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        count("*").alias("event_count"),
        collect_set("event_type").alias("event_types"),
        *extra_aggs,
    )


def merge_sessions(
    sessions: DataFrame, *extra_aggs: Column, gap: timedelta = IDLE_GAP
) -> DataFrame:
    """Merge each user's partial or existing sessions that are at most `gap` apart."""
    window = Window.partitionBy(*USER).orderBy("session_start")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    event_types = sort_array(array_distinct(flatten(collect_set("event_types"))))
    return (
        sessions.withColumn(
            "after_pause", micros_between(prev_end, "session_start") > to_micros(gap)
        )
        .withColumn("session_no", count_if("after_pause").over(window))
        .groupBy(*USER, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            size(event_types).cast("bigint").alias("type_count"),
            event_types.alias("event_types"),
            *extra_aggs,
        )
        .drop("session_no")
    )
