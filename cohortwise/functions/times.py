"""Timestamp helpers for the ad logs, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def since_utc_day(timestamp: Column, day: date) -> Column:
    """Check whether a timestamp is on or after a UTC date. Supports Parquet predicate pushdown."""
    return timestamp >= datetime.combine(day, time(), UTC)


def follows_within(later: Column, earlier: Column, max_gap: timedelta) -> Column:
    """Check whether ``later`` is 0 to ``max_gap`` (inclusive) after ``earlier``; false if null."""
    gap_micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.coalesce(
        gap_micros.between(0, max_gap // timedelta(microseconds=1)), F.lit(False)
    )
