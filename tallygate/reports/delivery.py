"""Message delivery reports: duplicates, late arrivals and missing offsets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    sha2,
    shiftright,
    unhex,
    when,
)

from tallygate.functions.nulls import all_not_null
from tallygate.functions.times import to_micros, micros_between, utc_hour
from tallygate.model.tables import TOOL_CALLS
from tallygate.operators.dedupe import deduplicate_by_key
from tallygate.operators.envelopes import (
    decode_envelopes,
    envelope_rejection_reason,
    read_events,
)
from tallygate.operators.joins import union_by_name
from tallygate.operators.ordered import with_previous_row
from tallygate.operators.screening import ACTIVITY_FEED, GATEWAY_FEED
from tallygate.sources.subscription import Subscription

# Lag thresholds match the watermark, the scheduled rollup refresh lookback and the merge window.
REFRESH_LOOKBACK = timedelta(hours=4)
LAG_THRESHOLDS = {
    "over_2_minutes": timedelta(minutes=2),
    "over_4_hours": REFRESH_LOOKBACK,
    "over_24_hours": timedelta(hours=24),
}

TOPIC_PARTITION_KEY = ("topic", "partition_no")

# Offsets are compared in buckets of 2^16 to bound task size regardless of partition size.
_OFFSET_BUCKET_BITS = 16


def union_feeds(gateway: DataFrame, activity: DataFrame) -> DataFrame:
    """Union the messages of both feeds, adding a `feed` column to identify the source."""
    return union_by_name(
        gateway.withColumn("feed", lit(GATEWAY_FEED)),
        activity.withColumn("feed", lit(ACTIVITY_FEED)),
    )


def routing_summary(messages: DataFrame) -> DataFrame:
    """Return message counts and time ranges per topic, event type and envelope validation result."""
    validation_result = envelope_rejection_reason().otherwise("event").alias("verdict")
    return (
        decode_envelopes(messages)
        .groupBy("topic", "event_type", validation_result)
        .agg(
            count("*").alias("messages"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def find_redeliveries(messages: DataFrame) -> DataFrame:
    """Return events delivered more than once, with counts of distinct bodies and event times.

    Bodies are compared by SHA-256 digest to avoid shuffling them. Duplicates without an event time
    fall back to different transport times, so a key that includes the time cannot deduplicate them.
    """
    event_key = ["event_type", "event_id"]
    deliveries = read_events(messages).filter(all_not_null(*event_key))
    events = (
        deliveries.withColumn("body", unhex(sha2("msg_value", 256)))
        .groupBy(event_key)
        .agg(
            count("*").alias("deliveries"),
            count_distinct("body").alias("distinct_bodies"),
            count_distinct("event_time").alias("distinct_times"),
            F.min("msg_time").alias("first_arrival"),
            F.max("msg_time").alias("last_arrival"),
        )
    )
    return events.filter(col("deliveries") > 1)


def arrival_lag_stats(messages: DataFrame) -> DataFrame:
    """Summarize the lag from event time to transport time per topic and event type."""
    lag = col("lag")
    events = read_events(messages).withColumn(
        "lag", micros_between("envelope_time", "msg_time")
    )
    return events.groupBy("topic", "event_type").agg(
        count("*").alias("messages"),
        count_if(lag.isNull()).alias("untimed"),
        count_if(lag < 0).alias("early"),
        *(
            count_if(lag > to_micros(threshold)).alias(name)
            for name, threshold in LAG_THRESHOLDS.items()
        ),
        (F.max(lag) / 1e6).alias("max_lag_seconds"),
    )


def find_stale_hours(
    observations: DataFrame, lookback: timedelta = REFRESH_LOOKBACK
) -> DataFrame:
    """Return the hours with late observations that a refresh limited to `lookback` would miss."""
    is_late = micros_between("occurred_at", "msg_time") > to_micros(lookback)
    hour = utc_hour("occurred_at").alias("hour_start")
    hourly_counts = (
        deduplicate_by_key(observations, TOOL_CALLS.key)
        .groupBy("tenant_id", hour)
        .agg(
            count("*").alias("sightings"),
            count_if(is_late).alias("late_sightings"),
            F.max(when(is_late, col("msg_time"))).alias("last_arrival"),
        )
    )
    return hourly_counts.filter(col("late_sightings") > 0)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges within each topic partition of each `feed`."""
    partition_key = ("feed", *TOPIC_PARTITION_KEY)
    offsets = messages.select(*partition_key, "msg_offset", "message_id", "msg_time")
    bucket = shiftright("msg_offset", _OFFSET_BUCKET_BITS)
    order_cols = ("msg_offset", "message_id")
    lag_cols = ("msg_offset", "msg_time")
    gap_start = col("previous.msg_offset") + 1
    gap_end = col("msg_offset") - 1
    gaps = with_previous_row(
        offsets, partition_key, order_cols, bucket, lag_cols
    ).filter(gap_start <= gap_end)
    return gaps.select(
        *partition_key,
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing_count"),
        col("previous.msg_time").alias("time_before"),
        col("msg_time").alias("time_after"),
    )


def partition_positions(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range and lost record count, for batch or streaming input."""
    first_offset = F.min("msg_offset")
    next_offset = F.max("msg_offset") + 1
    record_count = count("*")
    return messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        first_offset.alias("first_offset"),
        next_offset.alias("next_offset"),
        record_count.alias("records"),
        greatest(next_offset - first_offset - record_count, lit(0)).alias(
            "lost_records"
        ),
        F.max("msg_time").alias("last_arrival"),
    )


def get_cutover_offsets(
    archive: DataFrame, subscriptions: Sequence[Subscription]
) -> DataFrame:
    """Return the end offsets of the archived partitions that each consumer group subscribes to.

    `next_offset` is where a live consumer must start to take over from a backfill of the archive.
    """
    consumer_groups = array(
        *(when(sub.covers(col("topic")), sub.group) for sub in subscriptions)
    )
    return partition_positions(archive).select(
        explode(array_compact(consumer_groups)).alias("consumer_group"),
        *TOPIC_PARTITION_KEY,
        "next_offset",
        col("records").alias("archived_records"),
        "lost_records",
    )
