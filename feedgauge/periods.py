"""Date ranges and helpers for filtering events by date.

Date-partitioned events have an ``event_date`` column. When it is present, the filters use it
instead of ``time``, which enables partition pruning and avoids reading ``time``, the largest column.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feedgauge.functions.clock import date_lit, event_day, timestamp_ntz_lit


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def before(cls, as_of: date, days: int = 1) -> Period:
        """Return the last ``days`` complete days before the run date ``as_of``."""
        return cls(as_of - timedelta(days=days), as_of - timedelta(days=1))

    @classmethod
    def covering(cls, *periods: Period) -> Period:
        """Return the shortest period that contains all the given periods."""
        return cls(
            min(period.start for period in periods),
            max(period.end for period in periods),
        )

    def days(self) -> list[date]:
        """Return every date in the period, in order."""
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def holds(self, column: str = "time") -> Column:
        """Check whether a timestamp is in the period, with bounds that allow predicate pushdown."""
        return col(column).between(
            timestamp_ntz_lit(datetime.combine(self.start, time.min)),
            timestamp_ntz_lit(datetime.combine(self.end, time.max)),
        )

    def holds_day(self, column: str = "event_date") -> Column:
        """Check whether a date is in the period."""
        return col(column).between(date_lit(self.start), date_lit(self.end))


def during(events: DataFrame, period: Period | None) -> DataFrame:
    """Filter events to ``period``, or return all events if it is ``None``."""
    if period is None:
        return events
    return events.filter(
        period.holds_day() if "event_date" in events.columns else period.holds()
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date`` if missing and drop undated events, which belong to no period."""
    if "event_date" in events.columns:
        return events.filter(col("event_date").isNotNull())
    return events.filter(col("time").isNotNull()).withColumn("event_date", event_day())


def filter_to_days(events: DataFrame, days: Collection[date]) -> DataFrame:
    """Apply :func:`with_event_date` and filter to ``days``, which need not be consecutive."""
    date_range = Period(min(days), max(days)) if days else None
    date_literals = [date_lit(day) for day in sorted(days)]
    return with_event_date(during(events, date_range)).filter(
        col("event_date").isin(date_literals)
    )
