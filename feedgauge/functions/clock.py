"""Expressions for dates and 30-minute time buckets.

Timestamps are timezone-naive and are never converted to timezone-aware ones here, so results do not
depend on the session time zone or its daylight-saving gaps.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_timestamp,
    when,
    window,
)

BUCKET = timedelta(minutes=30)
BUCKETS_PER_DAY = timedelta(days=1) // BUCKET
BUCKET_SECONDS = int(BUCKET.total_seconds())
DAY_SECONDS = BUCKET_SECONDS * BUCKETS_PER_DAY


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    """Create a date literal; ``F.lit`` fails on years before 1000, which faulty clocks can emit."""
    return lit(value.isoformat()).cast("date")


def event_day(column: str = "time") -> Column:
    """Return the date of a timestamp.

    Integer division is more than twice as fast as casting, which builds calendar objects per row.
    Both division steps truncate toward zero, so timestamps before 1970 fall back to the cast.
    """
    seconds = epoch_seconds(column)
    days = call_function("div", seconds, lit(DAY_SECONDS)).cast("int")
    return when(seconds > 0, date_from_unix_date(days)).otherwise(
        col(column).cast("date")
    )


def bucket_window(column: str = "time") -> Column:
    """Return a timestamp's 30-minute tumbling window. Selecting it drops null-timestamp rows."""
    return window(column, f"{BUCKET_SECONDS} seconds")


def epoch_seconds(column: str) -> Column:
    """Return whole seconds since the Unix epoch. No time zone is applied to ``timestamp_ntz``."""
    return unix_timestamp(column)


def bucket_number(column: str = "bucket") -> Column:
    """Return the index of a timestamp's 30-minute bucket; consecutive buckets differ by one."""
    return floor(epoch_seconds(column) / BUCKET_SECONDS)
