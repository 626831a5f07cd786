"""Idempotent loaders that write a batch of extracted rows to its target table.

The loaders scan their batch more than once, so callers should cache or materialize it. Passing
the batch's precomputed `hours` saves one of those scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallygate.model.tables import ARRIVAL_ORDER, CATALOGUE
from tallygate.operators.offers import OFFER_ORDER
from tallygate.operators.reconcile import (
    MERGE_WINDOW,
    images,
    merge_changes,
    merge_reach,
)
from tallygate.operators.screening import (
    ACCEPTED,
    REJECTED,
    accepted,
    rejected,
    collect_hours_by_validity,
)
from tallygate.operators.time_spans import BatchHours, TimeSpans
from tallygate.sinks.table import Table
from tallygate.workspace import cached, materialized


def load_validated_messages(
    validated_df: DataFrame,
    table: Table,
    quarantine: Table,
    feed: str,
    hours: BatchHours | None = None,
) -> None:
    """Append the first valid message to arrive for each new key, and quarantine rejected ones."""
    if hours is None:
        hours = collect_hours_by_validity(validated_df, table.layout.time)
    if REJECTED in hours.groups:
        quarantine.append_new(
            rejected(validated_df, feed), ARRIVAL_ORDER, hours.groups[REJECTED]
        )
    if ACCEPTED in hours.groups:
        table.append_new(accepted(validated_df), ARRIVAL_ORDER, hours.groups[ACCEPTED])


def load_catalogue_snapshots(
    offers_df: DataFrame, table: Table, hours: TimeSpans | None = None
) -> int:
    """Append new hourly catalogue rows and return the number inserted."""
    if hours is None:
        hours = TimeSpans.of(offers_df, CATALOGUE.time)
    with cached(table.unseen(offers_df, hours, OFFER_ORDER)) as new_rows_df:
        if inserted_count := new_rows_df.count():
            table.append(new_rows_df)
    return inserted_count


def upsert_tool_calls(
    sightings: DataFrame,
    table: Table,
    window: timedelta = MERGE_WINDOW,
    hours: TimeSpans | None = None,
) -> None:
    """Upsert a batch of tool-call observations into the tool-call table."""
    stored_df = read_calls_in_window(table, sightings, window, hours)
    stage_changes = _insert_only_changes if _is_plan_empty(stored_df) else materialized
    with pending_changes(stored_df, sightings, window, stage_changes) as changes_df:
        write_changes(changes_df, table)


def read_calls_in_window(
    table: Table,
    sightings: DataFrame,
    window: timedelta = MERGE_WINDOW,
    hours: TimeSpans | None = None,
) -> DataFrame:
    """Read the stored calls within `window` of the time ranges covered by a batch."""
    return table.read(merge_reach(sightings, window, hours))


@contextmanager
def pending_changes(
    stored: DataFrame,
    sightings: DataFrame,
    window: timedelta = MERGE_WINDOW,
    hold: Callable[[DataFrame], AbstractContextManager[DataFrame]] = materialized,
) -> Iterator[DataFrame]:
    """Yield the change set for merging a batch into `stored`, valid within the `with` block.

    The change set must outlive its source files, so by default `hold` materializes it.

    Write any derived data before writing the changes. If the job crashes between the two writes, a
    retry computes the same change set; once the changes are written, a retry finds none.
    """
    with ExitStack() as stack:

        def cache_in_scope(rows: DataFrame) -> DataFrame:
            return stack.enter_context(cached(rows))

        yield stack.enter_context(
            hold(merge_changes(stored, sightings, window, cache_in_scope))
        )


def write_changes(changes: DataFrame, table: Table) -> None:
    """Replace superseded calls with their merged versions and insert new calls."""
    table.replace_rows(images(changes, "before"), images(changes, "after"))


@contextmanager
def _insert_only_changes(changes: DataFrame) -> Iterator[DataFrame]:
    """Yield the changes as insert-only, for use when there are no stored calls to merge with.

    A literal null `before` tells Spark there are no deletes, so it computes the changes only once.
    """
    yield changes.withColumn(
        "before", lit(None).cast(changes.schema["before"].dataType)
    )


def _is_plan_empty(rows: DataFrame) -> bool:
    """Check whether the optimized plan guarantees zero rows. Unlike `isEmpty`, this runs no job."""
    max_rows = rows._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0
