"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH_WEEKDAY = 3


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width bucket containing a timestamp."""
    return timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def weekday(date: Column | str) -> Column:
    """Return the day of the week (Monday = 0). Plain arithmetic is several times faster than Spark's calendar functions."""
    return pmod(unix_date(date) + _EPOCH_WEEKDAY, lit(7))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def hour_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddHH`` in UTC, such as ``2020102618``."""
    day = replace(utc_date(timestamp).cast("string"), lit("-"))
    hour = pmod(time_bucket(timestamp, HOUR), lit(24)).cast("string")
    return concat(day, lpad(hour, 2, "0"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def load_timestamp(timestamp: datetime | None = None) -> Column:
    """Return a single timestamp for a load, defaulting to now. It is a literal, so it is stable across task retries."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )
