"""Live views of the activity and compliance topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    posexplode,
    sort_array,
    unix_micros,
)

from tallygate.functions.text import empty_to_null
from tallygate.functions.times import (
    HOUR,
    floor_timestamp,
    to_micros,
    shift_timestamp,
    utc_hour,
)
from tallygate.jobs.refresh import refresh_groups
from tallygate.model.tables import ACTIVITY_EVENTS, TableSchema
from tallygate.operators.activity import activity_events
from tallygate.operators.joins import lookup_join, union_by_name
from tallygate.operators.sessions import USER, build_partial_sessions, merge_sessions
from tallygate.streaming.views import KeyedView, DeduplicatingView


class ActivityCounts(DeduplicatingView):
    """Total and severe event counts per five-minute window, tenant and event type."""

    window = timedelta(minutes=5)
    severe = ("error", "high", "critical")

    ledger_layout = ACTIVITY_EVENTS.narrowed_to("event_type", "severity")
    result_layout = TableSchema.of(
        ("window_start", "tenant_id", "event_type"),
        window_start="timestamp",
        tenant_id="string",
        event_type="string",
        event_count="bigint",
        severe_count="bigint",
    )

    def extract(self, messages: DataFrame) -> DataFrame:
        return activity_events(messages, self.ledger_layout.values, self.dialect)

    def update(self, batch_df: DataFrame) -> None:
        self.ledger.append_new(batch_df)
        refresh_groups(self.result, self.ledger, self._count, batch_df, self.window)

    def _count(self, events: DataFrame) -> DataFrame:
        window_start = floor_timestamp("event_time", self.window).alias("window_start")
        return events.groupBy(window_start, "tenant_id", "event_type").agg(
            count("*").alias("event_count"),
            count_if(col("severity").isin(*self.severe)).alias("severe_count"),
        )


class UserSessions(KeyedView):
    """Sessions per user. A late event can extend a session or merge two sessions."""

    key = USER
    ledger_layout = ACTIVITY_EVENTS.narrowed_to()
    result_layout = TableSchema.of(
        ("session_end", *USER),
        tenant_id="string",
        user_id="string",
        session_start="timestamp",
        session_end="timestamp",
        event_count="bigint",
        type_count="bigint",
        event_types="array<string>",
        updated_at="timestamp",
    )
    bookkeeping = ("event_types", "updated_at")

    def events(self, messages: DataFrame) -> DataFrame:
        events = activity_events(messages, ["user_id", "event_type"], self.dialect)
        return events.withColumn("user_id", empty_to_null("user_id"))

    def whereabouts(self) -> Column:
        """Collect the distinct hours in which a user was active into a sorted array."""
        return sort_array(collect_set(utc_hour("event_time")))

    def hours_to_search(self, keys: DataFrame, events: DataFrame) -> DataFrame:
        """Return the hours to scan for sessions that `events` could affect.

        Such a session ends no earlier than the hour before an event, and before the user's next
        inactive hour.
        """
        active_hours = keys.select(
            *USER, posexplode("whereabouts").alias("place", "hour")
        )
        hour = utc_hour("event_time")
        event_hours = events.select(
            *USER, hour.alias("hour"), hour.alias("reached")
        ).distinct()
        joined_df = lookup_join(active_hours, event_hours, [*USER, "hour"], "left")
        consecutive_hours = Window.partitionBy(
            *USER, unix_micros("hour") - col("place") * to_micros(HOUR)
        )
        scan_start = shift_timestamp(F.min("reached").over(consecutive_hours), -HOUR)
        return joined_df.withColumn("since", scan_start).filter(
            col("hour") >= col("since")
        )

    def revise(
        self, existing_df: DataFrame, events: DataFrame, keys: DataFrame
    ) -> None:
        def merge_events(sessions: DataFrame, new_events: DataFrame) -> DataFrame:
            partials = union_by_name(
                sessions,
                build_partial_sessions(new_events, F.max("updated_at").alias("now")),
            )
            updated_at = coalesce(F.max("now"), F.max("updated_at"))
            return merge_sessions(partials, updated_at.alias("updated_at"))

        self.accumulate(existing_df, events, merge_events)
