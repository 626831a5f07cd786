"""Keep rollup tables current by recomputing only the groups that a batch touches.

Distinct counts and percentiles can't be patched, so a group is always rebuilt from its facts. That
also makes every refresh safe to repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tallygate.functions.times import HOUR, floor_timestamp
from tallygate.operators.joins import lookup_join
from tallygate.operators.reconcile import apply_changes, images
from tallygate.operators.time_spans import TimeSpans
from tallygate.reports.rollups import tool_call_rollup
from tallygate.sinks.table import Table
from tallygate.workspace import cached

Aggregate = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RollupGroups:
    """An exact set of groups, each a time `bucket` with some other keys, and their hours."""

    keys: DataFrame
    bucket: timedelta
    spans: TimeSpans

    def among(self, rows: DataFrame, time: str) -> DataFrame:
        """The rows that belong to one of the groups."""
        bucketed = rows.withColumn("_bucket", floor_timestamp(time, self.bucket))
        return lookup_join(bucketed, self.keys, self.keys.columns, "left_semi").drop(
            "_bucket"
        )

    def read(self, table: Table) -> DataFrame:
        return self.among(table.read(self.spans), table.layout.time)


@contextmanager
def groups_of(
    rows: DataFrame, time: str, key: Sequence[str], bucket: timedelta = HOUR
) -> Iterator[RollupGroups]:
    """The groups that `rows` fall into, held for a block. `bucket` must divide an hour.

    Cached, few groups are known to be few, so a table isn't shuffled to meet them.
    """
    with cached(
        rows.select(floor_timestamp(time, bucket).alias("_bucket"), *key).distinct()
    ) as keys:
        yield RollupGroups(keys, bucket, TimeSpans.of(keys, "_bucket"))


def refresh_groups(
    rollup: Table,
    facts: Table,
    aggregate: Aggregate,
    batch: DataFrame,
    bucket: timedelta = HOUR,
) -> None:
    """Recompute the groups that the rows of `batch`, by now among the `facts`, belong to."""
    with groups_of(batch, facts.layout.time, rollup.layout.key[1:], bucket) as touched:
        rollup.update_rows(touched.read(rollup), aggregate(touched.read(facts)))


def refresh_changed_calls(rollup: Table, table: Table, changes: DataFrame) -> None:
    """Recompute the groups that `changes` touch, from the call `table` as it stands after them.

    The changes may already be written or not. A call that moves leaves one group and enters
    another, so both are refreshed, however old they are.
    """
    calls = images(changes, "before").union(images(changes, "after"))
    with groups_of(calls, table.layout.time, rollup.layout.key[1:]) as touched:
        current = apply_changes(touched.read(table), changes)
        rollup.update_rows(touched.read(rollup), tool_call_rollup(current))


def refresh_period(
    rollup: Table, facts: Table, aggregate: Aggregate, period: TimeSpans
) -> None:
    """Recompute all groups in the hours that overlap one unbroken `period`."""
    if hours := period.aligned(HOUR):
        rollup.update_rows(rollup.read(hours), aggregate(facts.read(hours)))
