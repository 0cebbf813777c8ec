"""UTC time arithmetic that does not depend on the session's time zone.

Stored and reported timestamps are ``timestamp_ntz`` values in UTC. Time-zone-aware timestamps,
called instants here, are used only in streaming queries, because watermarks require them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = datetime(1970, 1, 1)

# Maximum allowed clock skew, in seconds, for a client running ahead of the broker.
CLOCK_TOLERANCE = MINUTE

# Unix seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.
MIN_UNIX_SECONDS = -62_135_596_800
MAX_UNIX_SECONDS = 253_402_300_799


def timestamp_literal(value: datetime) -> Column:
    """Build a UTC timestamp literal from a naive datetime."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_seconds(start: Column, seconds: Column | int) -> Column:
    return timestamp_add("SECOND", lit(seconds), start)


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC timestamp; null outside the years 1 to 9999."""
    return when(
        seconds.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS),
        add_seconds(timestamp_literal(EPOCH), seconds),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from start to end, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from start to end, truncated to an integer."""
    return (end - start).cast("bigint")


def unix_seconds(time: Column) -> Column:
    """Convert a timestamp to Unix seconds, rounding down."""
    return floor(seconds_between(timestamp_literal(EPOCH), time)).cast("bigint")


def period_index(start: datetime, time: Column, period_seconds: int) -> Column:
    """Return the index of the period containing a timestamp: 0 at ``start``, -1 just before it."""
    return floor(
        floor(seconds_between(timestamp_literal(start), time)).cast("bigint")
        / period_seconds
    )


def to_instant(time: Column) -> Column:
    micros = seconds_between(timestamp_literal(EPOCH), time) * 1_000_000
    return timestamp_micros(micros.cast("bigint"))


def from_instant(instant: Column) -> Column:
    return timestamp_add("MICROSECOND", unix_micros(instant), timestamp_literal(EPOCH))


def day_of(time: Column) -> Column:
    return time.cast("date")


def week_start(time: Column) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return trunc(day_of(time), "week")


def day_start(time: Column) -> Column:
    return day_of(time).cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    return add_seconds(day_start(time), hour(time) * HOUR)


def minute_start(time: Column) -> Column:
    return add_seconds(day_start(time), hour(time) * HOUR + minute(time) * MINUTE)


def is_future_dated(event_time: Column, arrived_at: Column) -> Column:
    """Check whether event time is ahead of arrival time by more than the allowed clock skew."""
    return event_time > add_seconds(arrived_at, CLOCK_TOLERANCE)


def in_date_range(
    time: Column, first_day: date | None, last_day: date | None
) -> Column:
    """Build an inclusive date range filter on a timestamp that supports predicate pushdown."""
    start = datetime.combine(first_day or date.min, datetime.min.time())
    end = datetime.combine(last_day or date.max, datetime.max.time())
    after_start = lit(True) if first_day is None else time >= timestamp_literal(start)
    before_end = lit(True) if last_day is None else time <= timestamp_literal(end)
    return after_start & before_end
