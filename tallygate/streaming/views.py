"""Live views: result tables updated incrementally from the raw stream, counting each event once.

Spark's stateful operators either evict state at the watermark, which would drop events that are
days late, or keep every event id on the executors indefinitely. Views that need deduplication store
seen events in a time-partitioned ledger table instead. The I/O of a batch depends on the hours and
groups that it touches, never on the size of the history, and replaying a batch is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, current_timestamp, explode, isnull
from pyspark.sql.streaming import StreamingQuery

from tallygate.filesystem import list_directory
from tallygate.functions.nulls import all_not_null
from tallygate.functions.times import HOUR, shift_timestamp, utc_hour
from tallygate.jobs.refresh import groups_of
from tallygate.model.events import STANDARD_DIALECT, Dialect
from tallygate.model.tables import TableSchema
from tallygate.operators.dedupe import get_new_records
from tallygate.operators.joins import union_by_name, anti_join
from tallygate.operators.time_spans import TimeSpans
from tallygate.sinks.table import Table
from tallygate.sinks.target import Target
from tallygate.streaming.runner import PERIODIC, Trigger, start_sink
from tallygate.workspace import materialized


@dataclass(frozen=True)
class LiveView(ABC):
    """A result table `name` in `target`, plus the state needed to update it incrementally."""

    target: Target
    name: str
    dialect: Dialect = STANDARD_DIALECT

    result_layout: ClassVar[TableSchema]
    # Internal columns of the result table, which `read` drops.
    bookkeeping: ClassVar[tuple[str, ...]] = ()

    @classmethod
    def layouts(cls) -> dict[str, TableSchema]:
        """Return the schemas of the view's tables, keyed by table name suffix."""
        return {"": cls.result_layout}

    def table(self, suffix: str) -> Table:
        return self.target.table(self.name + suffix, self.layouts()[suffix])

    @cached_property
    def result(self) -> Table:
        return self.table("")

    def read(self) -> DataFrame:
        return self.result.read().drop(*self.bookkeeping)

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: Trigger = PERIODIC
    ) -> StreamingQuery:
        """Start a streaming query over `messages`, resuming from `checkpoint` if it exists."""
        return start_sink(self.extract(messages), self.update, checkpoint, trigger)

    @abstractmethod
    def extract(self, messages: DataFrame) -> DataFrame:
        """Select only the rows and columns that the view needs."""

    @abstractmethod
    def update(self, batch: DataFrame) -> None:
        """Apply one micro-batch of extracted rows to the result table."""


class DeduplicatingView(LiveView):
    """A view that deduplicates events by recording the first delivery of each in a ledger table."""

    ledger_layout: ClassVar[TableSchema]

    @classmethod
    def layouts(cls) -> dict[str, TableSchema]:
        return super().layouts() | {"_ledger": cls.ledger_layout}

    @cached_property
    def ledger(self) -> Table:
        return self.table("_ledger")


class KeyedView(DeduplicatingView):
    """A view whose `key`, such as a flow id, doesn't identify the hour that holds its rows.

    Spark's state store keeps a location hint (`whereabouts`) for every key, with no watermark, and
    emits it in each batch that contains the key. The checkpoint is therefore as much a part of the
    view as its tables. Events get the batch timestamp as `updated_at`, which is stable on replay.
    """

    key: ClassVar[tuple[str, ...]]

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: Trigger = PERIODIC
    ) -> StreamingQuery:
        if (
            not list_directory(self.target.spark, str(checkpoint))
            and not self.read().isEmpty()
        ):
            raise ValueError(
                f"{self.name} must go on from the checkpoint that it was made with"
            )
        return super().start(messages, checkpoint, trigger)

    def extract(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages).withColumn("updated_at", current_timestamp())
        by_key = events.filter(all_not_null(*self.key)).groupBy(*self.key)
        return union_by_name(
            events, by_key.agg(self.whereabouts().alias("whereabouts"))
        )

    def update(self, batch: DataFrame) -> None:
        events = batch.filter(isnull("whereabouts")).drop("whereabouts")
        keys = batch.filter(all_not_null("whereabouts")).select(
            *self.key, "whereabouts"
        )
        with (
            groups_of(
                self.hours_to_search(keys, events), "hour", self.key
            ) as affected_groups,
            materialized(affected_groups.read(self.result)) as stale_rows,
        ):
            self.revise(stale_rows, events, keys)

    @abstractmethod
    def events(self, messages: DataFrame) -> DataFrame:
        """Select only the events and columns that the view needs."""

    def whereabouts(self) -> Column:
        """Return the aggregate that locates a key's rows. Defaults to its first-seen hour."""
        return F.min(utc_hour("updated_at"))

    def hours_to_search(self, keys: DataFrame, events: DataFrame) -> DataFrame:
        """Pair each key with every `hour` in which it may have rows affected by the events."""
        # If the clock was set back since a key was first seen, its row is in the next hour.
        hours = array("whereabouts", shift_timestamp("whereabouts", HOUR))
        return keys.withColumn("hour", explode(hours))

    @abstractmethod
    def revise(self, stale_rows: DataFrame, events: DataFrame, keys: DataFrame) -> None:
        """Record the events and replace the `stale_rows` found for their keys."""

    def accumulate(
        self,
        stale_rows: DataFrame,
        events: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge each new event into `stale_rows` exactly once, using `combine`.

        The result is written first. If the job fails before the ledger is written, the events still
        look new on replay, but `updated_at` on their result rows shows they were already applied.
        """
        seen = self.ledger.read(TimeSpans.of(events, self.ledger_layout.time))
        with materialized(
            get_new_records(events, seen, self.ledger_layout.key)
        ) as new_events:
            applied = stale_rows.select(*self.key, "updated_at").distinct()
            pending = anti_join(
                new_events.filter(all_not_null(*self.key)), applied, applied.columns
            )
            self.result.update_rows(stale_rows, combine(stale_rows, pending))
            self.ledger.append(new_events)
