"""Sessionization and daily cohort retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, floor, lag, lit

from feedgauge.functions.clock import epoch_seconds
from feedgauge.functions.metrics import action_counts, sum_columns
from feedgauge.operators.activity import USER_DAY_KEY
from feedgauge.operators.shapes import union_by_source, is_feed
from feedgauge.periods import with_event_date

SESSION_GAP = timedelta(minutes=30)


def sessionize(
    feed: DataFrame, messages: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each user's feed events and sent messages into sessions, returning one row per session.

    A session ends when inactivity exceeds ``gap``. Events in the same ``gap``-wide time bucket
    always share a session, so they are pre-aggregated to limit skew. Even an account with a third
    of all events contributes only one row per bucket to the window sort.
    """
    if gap < timedelta(seconds=1):
        raise ValueError("The gap must be at least a second")
    time_bucket = floor(epoch_seconds("time") / int(gap.total_seconds()))
    user_window = Window.partitionBy("user_id").orderBy("started")
    is_new_session = col("started") > lag("ended").over(user_window) + lit(gap)
    return (
        union_by_source(feed, messages)
        .dropna(subset=["user_id", "time"])
        .groupBy("user_id", time_bucket)
        .agg(
            F.min("time").alias("started"),
            F.max("time").alias("ended"),
            count("*").alias("events"),
            *action_counts(),
            count_if(~is_feed()).alias("messages_sent"),
        )
        .withColumn("follows_pause", is_new_session)
        .withColumn("session_number", 1 + count_if("follows_pause").over(user_window))
        .groupBy("user_id", "session_number")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            *sum_columns("events", "views", "likes", "messages_sent"),
        )
    )


def retention(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute daily active users, remaining users and retention per source and first-use cohort.

    Only sent messages count as messenger activity. Users churn after their last active day, so
    ``remaining_users`` is a reverse cumulative count of last active days. This avoids exploding
    users over the days in between.
    """
    day = col("event_date")
    user_window = Window.partitionBy("source", "user_id")
    cohort_window = Window.partitionBy("source", "cohort_day")
    return (
        union_by_source(
            with_event_date(feed).select(*USER_DAY_KEY),
            with_event_date(messages).select(*USER_DAY_KEY),
        )
        .dropna(subset="user_id")
        .distinct()
        .withColumns(
            {
                "cohort_day": F.min(day).over(user_window),
                "last_day": F.max(day).over(user_window),
            }
        )
        .groupBy(
            "source", "cohort_day", datediff(day, "cohort_day").alias("days_since")
        )
        .agg(
            count("*").alias("active_users"),
            count_if(day == col("last_day")).alias("last"),
        )
        .select(
            "source",
            "cohort_day",
            "days_since",
            F.sum("last").over(cohort_window).alias("cohort_users"),
            "active_users",
            F.sum("last")
            .over(cohort_window.orderBy(desc("days_since")))
            .alias("remaining_users"),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )
