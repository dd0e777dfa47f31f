"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> Column:
    """Return the start of the day as a timestamp literal, so that filters on it can be pushed down to the scan."""
    return lit(datetime.combine(day, time(), UTC))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(utc_date(timestamp), "month")


def format_month(day: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2024-03``."""
    return date_format(day, "yyyy-MM")


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return floor(pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY)) / 3600)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp without fractional seconds, e.g. ``2024-03-05 17:04:09``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of the given duration between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the period of the given duration that contains the timestamp."""
    return timestamp_seconds(
        period_index(timestamp, duration) * int(duration.total_seconds())
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from start to end in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000
