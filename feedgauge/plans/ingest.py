"""Queries for raw event ingestion and data quality checks."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import ingest
from feedgauge.operators.quality import compute_arrival_delays, compute_arrival_quality
from feedgauge.plans import sql
from feedgauge.plans.settings import HISTORY_WEEK, UNTREATED_GROUPS
from feedgauge.session import make_temp_path
from feedgauge.sources import schemas
from feedgauge.sources.dataset import FEED_TABLE, Dataset
from feedgauge.sources.templates import register_table, run_template

UNIT_COUNTS_TEMPLATE = """
SELECT user_id, exp_group,
    count_if(action = 'like') AS likes,
    count_if(action = 'view') AS views
FROM {db}.feed_actions
WHERE event_date BETWEEN :start AND :end AND exp_group IN (:group_a, :group_b)
GROUP BY ALL
"""


def sql_template_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract per-user likes and views for the untreated groups using a SQL template."""
    feed_path = Dataset(spark, data_dir).path(FEED_TABLE)
    database = f"events_{zlib.crc32(feed_path.encode())}"
    register_table(spark, database, FEED_TABLE, feed_path, schemas.FEED_SCHEMA)
    parameters = {
        "start": HISTORY_WEEK.start,
        "end": HISTORY_WEEK.end,
        "group_a": UNTREATED_GROUPS[0],
        "group_b": UNTREATED_GROUPS[1],
    }
    return run_template(spark, UNIT_COUNTS_TEMPLATE, database, parameters)


SQL_TEMPLATE_EXTRACT_SQL = f"""
SELECT user_id, exp_group, {sql.LIKES} AS likes, {sql.VIEWS} AS views
FROM feed_actions WHERE {sql.build_period_filter(HISTORY_WEEK)} AND exp_group IN {UNTREATED_GROUPS} GROUP BY ALL
"""


def feed_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed dumps into typed and quarantine tables; return one row per line with its status."""
    output_dir = make_temp_path(spark, "dumps")
    lines = Dataset(spark, data_dir).dump_lines()
    return ingest.load_dumps(lines, f"{output_dir}/events", f"{output_dir}/quarantine")


FEED_EXPORT_INGEST_SQL = r"""
WITH fields AS (
    SELECT *, [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS f FROM feed_export
), judged AS (
    SELECT *, CASE
        WHEN f = ['user_id', 'time', 'action', 'exp_group', 'gender', 'age', 'os'] THEN 'header'
        WHEN len(f) <> 7 THEN 'bad_shape'
        WHEN f[1] IS NOT NULL
            AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL)
            THEN 'bad_value'
        WHEN f[2] IS NOT NULL AND (f[2] LIKE '0000%' OR len(f[2]) <> 19 OR f[2] IS DISTINCT FROM
            strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'))
            THEN 'bad_value'
        WHEN len([x FOR x IN f[4:6] IF x IS NOT NULL
            AND NOT (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL)]) > 0
            THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM fields
), kept AS (SELECT *, CASE WHEN status = 'ok' THEN f END AS good FROM judged)
SELECT line_id, file_name, status, good[1]::BIGINT AS user_id, good[2]::TIMESTAMP AS time,
    good[3] AS action, good[4]::INTEGER AS exp_group, good[5]::INTEGER AS gender,
    good[6]::INTEGER AS age, good[7] AS os
FROM kept
"""


def event_tables_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both event tables partitioned by day; return daily row and user counts and time ranges."""
    return ingest.store_by_day(
        Dataset(spark, data_dir), make_temp_path(spark, "events-by-day")
    )


EVENT_TABLES_BY_DAY_SQL = """
SELECT source, time::DATE AS event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
    min(time) AS first_time, max(time) AS last_time
FROM (SELECT 'feed' AS source, user_id, time FROM feed_actions
      UNION ALL SELECT 'messages', user_id, time FROM message_actions)
GROUP BY ALL
"""


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, unknown values and late or future-dated events per load date."""
    data = Dataset(spark, data_dir)
    return compute_arrival_quality(data.feed(), data.messages())


EVENT_QUALITY_REPORT_SQL = """
SELECT source, loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) - count(DISTINCT (user_id, receiver_id, time, action, exp_group, gender, age, os))
        AS repeated_rows,
    count(*) FILTER (user_id IS NULL) AS null_user,
    count(*) FILTER (time IS NULL) AS null_time,
    count(*) FILTER (coalesce(os, '') NOT IN ('Android', 'iOS')) AS unknown_os,
    count(*) FILTER (source = 'feed' AND coalesce(action, '') NOT IN ('view', 'like'))
        AS unknown_action,
    count(*) FILTER (source = 'feed' AND exp_group IS NULL) AS null_group,
    count(*) FILTER (source = 'messages' AND receiver_id IS NULL) AS null_receiver,
    count(*) FILTER (loaded_at > time + INTERVAL 1 HOUR) AS late_rows,
    count(*) FILTER (time > loaded_at) AS future_rows
FROM (SELECT 'feed' AS source, * FROM feed_actions
      UNION ALL BY NAME SELECT 'messages' AS source, * FROM message_actions)
GROUP BY source, load_date
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each event table's completeness at ingestion delays from one minute to one week."""
    data = Dataset(spark, data_dir)
    return compute_arrival_delays(data.feed(), data.messages())


ARRIVAL_DELAY_PROFILE_SQL = """
SELECT source, wait_minutes,
    count(*) FILTER (loaded_at <= time + to_minutes(wait_minutes)) AS arrived,
    count(*) AS row_count, arrived / row_count AS share
FROM (SELECT 'feed' AS source, time, loaded_at FROM feed_actions
      UNION ALL SELECT 'messages', time, loaded_at FROM message_actions),
    unnest([1, 5, 30, 60, 180, 720, 1440, 4320, 10080]) AS waits(wait_minutes)
WHERE time IS NOT NULL GROUP BY source, wait_minutes
"""
