"""Build the monitored metric series. These operators support batch and streaming DataFrames."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, count

from feedgauge.functions.clock import BUCKET, bucket_window, timestamp_ntz_lit
from feedgauge.functions.metrics import action_counts, monitoring_ctr
from feedgauge.operators.shapes import unpivot_metrics
from feedgauge.periods import Period, during

SERIES_KEYS = ["os", "metric"]
FEED_COUNTS = ("active_users", "views", "likes")
FEED_METRICS = (*FEED_COUNTS, "ctr")
MESSAGE_METRICS = ("messages",)

MONITOR_DAYS = 7


def with_bucket(events: DataFrame) -> DataFrame:
    """Add ``bucket``, the start of the event's 30-minute window, dropping rows with a null time."""
    return events.withColumn("bucket", bucket_window()["start"])


def group_by_bucket(events: DataFrame, *keys: Column | str) -> GroupedData:
    """Group events by bucket, OS and any additional keys. Empty buckets produce no group."""
    return with_bucket(events).groupBy("bucket", "os", *keys)


def feed_counts() -> list[Column]:
    """Return the feed aggregate expressions.

    ``active_users`` counts rows with a non-null ``user_id``, not distinct users.
    """
    return [count("user_id").alias("active_users"), *action_counts()]


def message_counts() -> list[Column]:
    """Return the aggregate expression that counts messages with a non-null sender."""
    return [count("user_id").alias("messages")]


def feed_buckets(feed: DataFrame) -> DataFrame:
    """Aggregate activity, views, likes and click-through rate per bucket and OS."""
    return group_by_bucket(feed).agg(*feed_counts()).select("*", monitoring_ctr())


def message_buckets(messages: DataFrame) -> DataFrame:
    """Count messages per bucket and OS."""
    return group_by_bucket(messages).agg(*message_counts())


def build_metric_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return all five metrics per non-null OS as ``os``, ``bucket``, ``metric`` and ``value``."""
    keys = ["os", "bucket"]
    return (
        unpivot_metrics(feed_buckets(feed), keys, FEED_METRICS)
        .unionByName(unpivot_metrics(message_buckets(messages), keys, MESSAGE_METRICS))
        .filter(col("os").isNotNull())
    )


def filter_to_monitor_window(
    events: DataFrame, as_of: date, end: datetime | None = None
) -> DataFrame:
    """Keep events from midnight a week before ``as_of`` through the bucket containing ``end``.

    By default the window ends with the first bucket of the day before ``as_of``. The filter uses
    the raw timestamp because a predicate on the bucket would not be pushed down to the scan.
    """
    end = end or datetime.combine(as_of - timedelta(days=1), time.min)
    end_exclusive = end - (end - datetime.min) % BUCKET + BUCKET
    period = Period(as_of - timedelta(days=MONITOR_DAYS), end.date())
    return during(events, period).filter(col("time") < timestamp_ntz_lit(end_exclusive))
