"""Timestamp parsing and bucketing.

Spark's `date_trunc`, `to_date` and day intervals depend on the session time zone. These functions
use epoch arithmetic instead, so hours and days are always in UTC.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    left,
    lit,
    pmod,
    regexp_like,
    right,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    upper,
    when,
    window,
)

from tallygate.functions.numbers import in_range_or_null

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FIRST_INSTANT = datetime.min.replace(tzinfo=UTC)
LAST_INSTANT = datetime.max.replace(tzinfo=UTC)

# An RFC 3339 timestamp with up to nine fractional digits.
_RFC_3339 = (
    r"\A\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d:\d\d(\.\d{1,9})?"
    r"([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)

_SECONDS_RANGE = ((FIRST_INSTANT - EPOCH) // SECOND, (LAST_INSTANT - EPOCH) // SECOND)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(instant: datetime) -> int:
    """Convert a datetime, which must be timezone-aware, to microseconds since the epoch."""
    return to_micros(instant - EPOCH)


def parse_timestamp(text: Column | str) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds. Return null for invalid input.

    Also return null if the offset moves the timestamp outside years 1 to 9999, because databases
    reject such values.
    """
    upper_text = upper(text)
    # Spark's cast only supports offsets up to 18 hours, so subtract larger ones manually.
    local_ts = concat(left(upper_text, F.length(text) - 6), lit("Z")).try_cast(
        "timestamp"
    )
    offset = right(text, lit(6)).try_cast("interval hour to minute")
    is_well_formed = regexp_like(text, lit(_RFC_3339))
    ts = when(
        is_well_formed, coalesce(upper_text.try_cast("timestamp"), local_ts - offset)
    )
    return when(unix_seconds(ts).between(*_SECONDS_RANGE), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside years 1 to 9999."""
    return timestamp_seconds(in_range_or_null(seconds, *_SECONDS_RANGE))


def floor_timestamp(ts: Column | str, interval: timedelta) -> Column:
    """Round `ts` down to the start of its epoch-aligned bucket of length `interval`."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(interval))))


def window_start(
    time_col: str, length: timedelta, slide: timedelta | None = None
) -> Column:
    """Return the start of each tumbling or sliding window containing `time_col`, for `groupBy`."""
    durations = (
        f"{to_micros(duration)} microseconds" for duration in (length, slide or length)
    )
    return window(time_col, *durations)["start"]


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return floor_timestamp(ts, HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def instant(ts: datetime) -> Column:
    """Build a timestamp literal. Unlike `lit`, this avoids converting via the process time zone."""
    return timestamp_micros(lit(epoch_micros(ts)))


def utc_midnight_literal(day: date) -> Column:
    """Return midnight UTC on the given date as a timestamp literal."""
    return instant(utc_midnight(day))


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)
