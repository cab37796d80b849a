"""Date and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_sub,
    dayofweek,
    dayofyear,
    lit,
    timestamp_add,
    year,
)

from shelftide.functions import ColumnOrName, column
from shelftide.schemas import TIME

SECONDS_PER_HOUR = 3_600

_EPOCH = datetime(1970, 1, 1)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return lit(to_naive_utc(dt).isoformat()).cast(TIME)


def now() -> Column:
    """Return the current time as a literal, so that a retried task writes the same value."""
    return timestamp_literal(datetime.now(timezone.utc))


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return column(timestamp).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before the given date."""
    return date_sub(day, dayofweek(day) - 1)


def year_week(day: ColumnOrName) -> Column:
    """Return the YYYYWW week key. Weeks start on Sunday, so early January can fall in the previous year."""
    sunday = week_start(day)
    return (year(sunday) * 100 + ceil(dayofyear(sunday) / 7)).cast("int")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (seconds_between(timestamp_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from `start` to `end` as an exact decimal."""
    return (column(end) - column(start)).cast("interval second").cast("decimal(18,6)")
