"""Track the time ranges that a batch covers, so that jobs can prune table scans.

Spans are only used for pruning. The rows that a job modifies are always determined by key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    bitmap_construct_agg,
    count,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    unix_seconds,
)

from tallygate.functions.times import HOUR, epoch_micros, to_micros

# One Spark bitmap holds 2**15 hours. The years 1 to 9999 take 2,676 bitmaps, or 11 MB.
_PAGE_BITS = 15


@dataclass(frozen=True, eq=False)
class TimeSpans:
    """Sorted, disjoint ranges of epoch microseconds, stored as inclusive [start, end] rows."""

    ranges: np.ndarray = field(default_factory=lambda: np.zeros((0, 2), np.int64))

    @classmethod
    def of(
        cls, rows: DataFrame, time: Column | str, by: Column | None = None
    ) -> BatchHours:
        """Collect the UTC hours that contain rows, overall and per value of a low-cardinality `by`.

        Executors aggregate the hours into bitmaps of nearly four years each. A typical batch sends
        one row to the driver, and even arbitrary producer timestamps yield a few megabytes at most.
        """
        hour = floor(unix_seconds(time) / HOUR.total_seconds())
        bitmap = bitmap_construct_agg(pmod(hour, lit(1 << _PAGE_BITS)))
        keys = lit(by).alias("group"), shiftright(hour, _PAGE_BITS).alias("number")
        pages = (
            rows.groupBy(*keys)
            .agg(bitmap.alias("bitmap"), count("*").alias("rows"))
            .collect()
        )
        pages_by_group = defaultdict(list)
        for page in pages:
            pages_by_group[page.group].append(page)
        return BatchHours(
            _bitmap_pages_to_spans(pages).ranges,
            row_count=sum(page.rows for page in pages),
            groups={
                key: _bitmap_pages_to_spans(group)
                for key, group in pages_by_group.items()
            },
        )

    @classmethod
    def between(cls, start: datetime, end: datetime) -> TimeSpans:
        """Return spans covering the half-open interval [`start`, `end`)."""
        return cls.covering(
            [(epoch_micros(start), epoch_micros(end) - 1)] if start < end else []
        )

    @classmethod
    def covering(cls, ranges: ArrayLike) -> TimeSpans:
        """Return spans covering exactly `ranges`, which may be overlapping and unsorted."""
        starts, ends = np.sort(np.asarray(ranges, np.int64).reshape(-1, 2), axis=0).T
        is_new_range = np.ones(len(starts), dtype=bool)
        is_new_range[1:] = starts[1:] > ends[:-1] + 1
        return TimeSpans(_merge_ranges(starts, ends, is_new_range))

    def __bool__(self) -> bool:
        return bool(len(self.ranges))

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> TimeSpans:
        """Return spans with each range starting `before` earlier and ending `after` later."""
        return self.covering(self.ranges + [-to_micros(before), to_micros(after)])

    def aligned(self, bucket: timedelta) -> TimeSpans:
        """Return spans with each range expanded to epoch-aligned bucket boundaries."""
        size = to_micros(bucket)
        return self.covering(self.ranges - self.ranges % size + [0, size - 1])

    def overlaps(self, start: int, end: int) -> bool:
        """Return whether any span overlaps [`start`, `end`], given in epoch microseconds."""
        index = np.searchsorted(self.ranges[:, 1], start)
        return bool(index < len(self.ranges) and self.ranges[index, 0] <= end)

    def outline(self) -> np.ndarray:
        """Coarsen the spans into at most a few dozen covering ranges, finest near the median range.

        Most rows of a batch are near the median, and outliers get sparser with distance. Ranges on
        the same side of it are merged if their distances from it, in hours, have equal bit length.
        """
        starts, ends = self.ranges.T
        distance = (starts - starts[len(starts) // 2 :][:1]) // to_micros(HOUR)
        log_bucket = np.sign(distance) * np.frexp(distance)[1]
        return _merge_ranges(starts, ends, np.diff(log_bucket, prepend=-np.inf) > 0)

    def may_contain(self, time: str) -> Column:
        """Return a pushdown predicate that tests whether column `time` is within the `outline`."""
        return expr(self.as_sql(time))

    def as_sql(self, time: str) -> str:
        """Return the `may_contain` predicate as a Spark SQL string."""
        predicates = (
            f"({time} >= timestamp_micros({start}) AND {time} <= timestamp_micros({end}))"
            for start, end in self.outline()
        )
        return f"({' OR '.join(predicates) or 'false'})"


@dataclass(frozen=True, eq=False, kw_only=True)
class BatchHours(TimeSpans):
    """The hours that a batch covers, overall and per group, and its row count, from a single pass.

    Rows with a null timestamp cover no hour, but are included in `row_count` and `groups`.
    """

    row_count: int
    groups: Mapping[object, TimeSpans]


def _bitmap_pages_to_spans(pages: Iterable[Row]) -> TimeSpans:
    bounds = [np.zeros(0, np.int64)]
    for page in pages:
        if page.number is not None:
            bits = np.unpackbits(
                np.frombuffer(page.bitmap, np.uint8), bitorder="little"
            )
            transitions = np.flatnonzero(np.diff(bits, prepend=0, append=0))
            bounds.append(transitions + (page.number << _PAGE_BITS))
    return TimeSpans.covering(
        np.concatenate(bounds).reshape(-1, 2) * to_micros(HOUR) - [0, 1]
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, is_new_range: np.ndarray
) -> np.ndarray:
    """Merge each of the sorted ranges into the previous one unless `is_new_range` is set for it."""
    return np.stack([starts[is_new_range], ends[np.roll(is_new_range, -1)]], axis=1)
