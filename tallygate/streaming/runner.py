"""Start and supervise streaming queries that write through `foreachBatch`."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallygate.operators.time_spans import BatchHours
from tallygate.workspace import cached

log = logging.getLogger(__name__)

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Trigger:
    """Micro-batch trigger: run every `seconds` or, with `once`, process available input and stop."""

    seconds: int = 30
    once: bool = False

    @property
    def options(self) -> dict[str, object]:
        if self.once:
            return {"availableNow": True}
        return {"processingTime": f"{self.seconds} seconds"}


PERIODIC, ONCE = Trigger(), Trigger(once=True)


def start_sink(
    stream_df: DataFrame,
    write: Callable[..., int | None],
    checkpoint: str,
    trigger: Trigger = PERIODIC,
    persist: Callable[[DataFrame], AbstractContextManager[DataFrame]] = cached,
    find_hours: Callable[[DataFrame], BatchHours] | None = None,
) -> StreamingQuery:
    """Pass each non-empty micro-batch to `write` and log the inserted row count it returns.

    The source is read once per batch, and `persist` retains the rows so `write` can reuse them.
    An uncommitted batch is replayed after a restart, so `write` must be idempotent. For a
    streaming aggregation, it receives only the updated groups.

    If `find_hours` is set, `write` also receives the batch's `hours`, computed in the same pass
    as the row count.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persist(batch_df) as persisted_df:
            if find_hours:
                hours = find_hours(persisted_df)
                row_count, write_fn = hours.row_count, partial(write, hours=hours)
            else:
                row_count, write_fn = persisted_df.count(), write
            if row_count:
                inserted_count = write_fn(persisted_df)
                outcome = (
                    "written" if inserted_count is None else f"{inserted_count} added"
                )
                log.info(
                    "%s, batch %d: %d rows, %s",
                    checkpoint,
                    batch_id,
                    row_count,
                    outcome,
                )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return (
        writer.trigger(**trigger.options)
        .option("checkpointLocation", str(checkpoint))
        .start()
    )


def start_all(
    start_fns: Iterable[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start all queries. If one fails to start, stop those already started."""
    queries = []
    with ExitStack() as on_failure:
        for start_fn in start_fns:
            queries.append(start_fn())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
