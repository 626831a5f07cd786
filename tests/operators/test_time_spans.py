from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.functions.times import (
    FIRST_INSTANT,
    HOUR,
    LAST_INSTANT,
    epoch_micros,
    to_micros,
)
from tallygate.operators.time_spans import TimeSpans
from tests.builders import START, at
from tests.comparison import values

RANGE = st.builds(
    lambda start, length: (start, start + length),
    st.integers(-500, 500),
    st.integers(0, 20),
)
RANGES = st.lists(RANGE, max_size=80)


def expand_ranges(ranges) -> set[int]:
    return {instant for start, end in ranges for instant in range(start, end + 1)}


@settings(deadline=None)
@given(
    st.lists(
        st.integers(epoch_micros(FIRST_INSTANT), epoch_micros(LAST_INSTANT)),
        max_size=300,
    )
)
def test_outline_has_bounded_size_and_covers_all_timestamps(timestamps):
    outline = TimeSpans.covering([(ts, ts) for ts in timestamps]).outline()
    assert len(outline) <= 55
    assert all(TimeSpans(outline).overlaps(ts, ts) for ts in timestamps)


@settings(deadline=None)
@given(RANGES, RANGE)
def test_ranges_are_covered_exactly(ranges, query_range):
    spans = TimeSpans.covering(ranges)
    assert expand_ranges(spans.ranges) == expand_ranges(ranges)
    assert spans.overlaps(*query_range) == bool(
        expand_ranges(ranges) & expand_ranges([query_range])
    )


@settings(deadline=None)
@given(RANGES)
def test_aligned_spans_expand_to_bucket_boundaries(ranges):
    buckets = {instant // 7 for instant in expand_ranges(ranges)}
    aligned = TimeSpans.covering(ranges).aligned(timedelta(microseconds=7))
    assert expand_ranges(aligned.ranges) == expand_ranges(
        (7 * n, 7 * n + 6) for n in buckets
    )


def test_span_filter_excludes_gaps_between_timestamps(spark):
    def make_time_df(*timestamps):
        return spark.createDataFrame([(ts,) for ts in timestamps], "time timestamp")

    spans = TimeSpans.of(make_time_df(START, at(days=9), None), "time").widened(
        after=HOUR
    )
    candidates_df = make_time_df(
        at(microseconds=-1), START, at(hours=1), at(days=4), at(days=9), at(days=99)
    )
    filtered_df = candidates_df.filter(spans.may_contain("time"))
    assert values(filtered_df, "time") == [START, at(hours=1), at(days=9)]
    assert candidates_df.filter(
        TimeSpans.of(make_time_df(), "time").may_contain("time")
    ).isEmpty()


def test_sparse_hourly_spans_are_exact_before_and_after_epoch(spark):
    df = spark.range(-100_000, 100_000, 3).selectExpr(
        "timestamp_seconds(id * 3600 + 5) AS time"
    )
    hour_micros = to_micros(HOUR)
    expected = [
        [n * hour_micros, (n + 1) * hour_micros - 1]
        for n in range(-100_000, 100_000, 3)
    ]
    assert TimeSpans.of(df, "time").ranges.tolist() == expected


def test_rows_with_null_timestamps_are_counted_and_grouped(spark):
    rows = [("a", START), ("a", START), ("b", at(days=9)), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "kind string, time timestamp")
    hourly_spans = TimeSpans.of(df, "time", by=df.kind)
    first, last = (
        TimeSpans.between(t, t + HOUR).ranges.tolist() for t in (START, at(days=9))
    )
    assert (hourly_spans.row_count, hourly_spans.ranges.tolist()) == (5, first + last)
    groups = {
        kind: spans.ranges.tolist() for kind, spans in hourly_spans.groups.items()
    }
    assert groups == {"a": first, "b": last, "c": []}
