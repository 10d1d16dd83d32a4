"""Queries on daily user activity and the daily summary table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import summary
from feedgauge.jobs.late_events import refresh_incrementally
from feedgauge.operators import activity, journeys
from feedgauge.periods import Period
from feedgauge.plans import sql
from feedgauge.plans.settings import RUN_DATE
from feedgauge.session import make_temp_path
from feedgauge.sources.dataset import Dataset

# Timestamp of the nightly run that precedes the refresh for late-arriving events.
EARLIER_RUN = datetime(2024, 10, 1, 23)


def feed_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per user, day and profile: the feed side of the daily summary."""
    return activity.aggregate_daily_feed(Dataset(spark, data_dir).feed())


FEED_USER_DAY_SQL = f"""
SELECT time::DATE AS event_date, user_id, gender, age, os, {sql.COUNTS}
FROM {sql.LABELLED_FEED} GROUP BY ALL
"""


def message_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct contacts, sent and received, per sender and day."""
    return activity.aggregate_daily_senders(
        activity.aggregate_daily_contacts(Dataset(spark, data_dir).messages())
    )


MESSAGE_USER_DAY_SQL = """
SELECT time::DATE AS event_date, person AS user_id,
    count(*) FILTER (is_sender) AS messages_sent,
    count(DISTINCT other) FILTER (is_sender) AS users_sent,
    count(*) FILTER (NOT is_sender) AS messages_received,
    count(DISTINCT other) FILTER (NOT is_sender) AS users_received
FROM (SELECT time, user_id AS person, receiver_id AS other, true AS is_sender FROM message_actions
      UNION ALL SELECT time, receiver_id, user_id, false FROM message_actions)
WHERE time IS NOT NULL AND person IS NOT NULL
GROUP BY ALL HAVING messages_sent > 0
"""


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine feed and message activity per user and day with a full outer join."""
    dataset = Dataset(spark, data_dir)
    return activity.join_daily_activity(dataset.feed(), dataset.messages())


USER_DAY_ACTIVITY_SQL = f"""
SELECT * FROM ({FEED_USER_DAY_SQL}) FULL JOIN ({MESSAGE_USER_DAY_SQL}) USING (event_date, user_id)
"""

SEGMENT_SUMMARY_SQL = f"""
SELECT event_date, dimension, dimension_value,
    sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
    coalesce(sum(messages_received), 0)::BIGINT AS messages_received,
    coalesce(sum(messages_sent), 0)::BIGINT AS messages_sent,
    coalesce(sum(users_received), 0)::BIGINT AS users_received,
    coalesce(sum(users_sent), 0)::BIGINT AS users_sent
FROM ({USER_DAY_ACTIVITY_SQL}), {sql.UNPIVOT_DIMENSIONS}
WHERE dimension_value IS NOT NULL GROUP BY ALL
"""


def daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load of yesterday's totals by gender, OS and age band into a new table."""
    return summary.load_daily_summary(
        Dataset(spark, data_dir), RUN_DATE, make_temp_path(spark, "summary")
    )


DAILY_SUMMARY_JOB_SQL = f"""
SELECT * FROM ({SEGMENT_SUMMARY_SQL}) WHERE event_date = DATE '{Period.before(RUN_DATE).start}'
"""


def daily_summary_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append yesterday's totals to a copy of the existing summary table, keeping all its rows."""
    dataset = Dataset(spark, data_dir)
    target_path = make_temp_path(spark, "summary")
    dataset.summary_history().write.parquet(target_path)
    return summary.load_daily_summary(dataset, RUN_DATE, target_path, append=True)


DAILY_SUMMARY_APPEND_SQL = (
    f"FROM summary_history UNION ALL BY NAME ({DAILY_SUMMARY_JOB_SQL})"
)


def summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the existing summary table, rebuilding every day that has events."""
    dataset = Dataset(spark, data_dir)
    target_path = make_temp_path(spark, "summary")
    summary.import_history(dataset.summary_history(), target_path)
    return summary.backfill(dataset, target_path)


SUMMARY_BACKFILL_SQL = f"""
FROM summary_history ANTI JOIN feed_actions ON event_date = time::DATE
UNION ALL BY NAME ({SEGMENT_SUMMARY_SQL})
"""


def summary_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary as of an earlier run, then refresh it with the events loaded since."""
    dataset = Dataset(spark, data_dir)
    target_path = make_temp_path(spark, "summary")
    refresh_incrementally(dataset, target_path, through=EARLIER_RUN)
    return refresh_incrementally(dataset, target_path)


SUMMARY_LATE_REFRESH_SQL = f"""
SELECT *, CASE WHEN event_date IN (
    SELECT time::DATE FROM feed_actions WHERE loaded_at > TIMESTAMP '{EARLIER_RUN}'
    UNION SELECT time::DATE FROM message_actions WHERE loaded_at > TIMESTAMP '{EARLIER_RUN}'
) THEN 2 ELSE 1 END AS revision
FROM ({SEGMENT_SUMMARY_SQL})
"""


def summary_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the summary table and report how many copies each key had."""
    output_dir = make_temp_path(spark, "summary-repair")
    history = Dataset(spark, data_dir).summary_history()
    return summary.repair(history, f"{output_dir}/summary", f"{output_dir}/removed")


SUMMARY_HISTORY_REPAIR_SQL = """
SELECT event_date, dimension, dimension_value, unnest(max(totals)),
    count(*) AS copies, count(DISTINCT totals) AS versions
FROM (SELECT *, struct_pack(views, likes, messages_received, messages_sent, users_received,
                            users_sent) AS totals
      FROM summary_history)
GROUP BY event_date, dimension, dimension_value
"""


def summary_message_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per day that the summary omits or counts more than once."""
    dataset = Dataset(spark, data_dir)
    return activity.reconcile_message_counts(dataset.feed(), dataset.messages())


SUMMARY_MESSAGE_LOSS_SQL = f"""
WITH counted AS (
    SELECT event_date, user_id, count(*) AS profiles
    FROM ({FEED_USER_DAY_SQL}) SEMI JOIN ({MESSAGE_USER_DAY_SQL}) USING (event_date, user_id)
    GROUP BY ALL
)
SELECT m.time::DATE AS event_date, count(*) AS messages,
    count(*) FILTER (sender.profiles IS NULL) AS sent_lost,
    coalesce(sum(sender.profiles - 1), 0)::BIGINT AS sent_extra,
    count(*) FILTER (receiver.profiles IS NULL) AS received_lost,
    coalesce(sum(receiver.profiles - 1), 0)::BIGINT AS received_extra
FROM message_actions m
LEFT JOIN counted sender ON sender.event_date = m.time::DATE AND sender.user_id = m.user_id
LEFT JOIN counted receiver
    ON receiver.event_date = m.time::DATE AND receiver.user_id = m.receiver_id
WHERE m.time IS NOT NULL GROUP BY m.time::DATE
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's feed and message events, returning session times and event counts."""
    dataset = Dataset(spark, data_dir)
    return journeys.sessionize(dataset.feed(), dataset.messages())


USER_SESSIONS_SQL = f"""
WITH events AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE
        AS follows_pause
    FROM (SELECT user_id, time, action, false AS is_message FROM feed_actions
          UNION ALL SELECT user_id, time, NULL, true FROM message_actions)
    WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT user_id, session_number, min(time) AS started, max(time) AS ended, count(*) AS events,
    {sql.COUNTS}, count(*) FILTER (is_message) AS messages_sent
FROM (SELECT *, 1 + count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY time)
        AS session_number FROM events)
GROUP BY user_id, session_number
"""
