"""Queries for the daily report and related dashboards."""

from __future__ import annotations

import zlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import reports
from feedgauge.jobs.morning import METRICS_SCHEMA, run_morning
from feedgauge.operators import audience, journeys, kpis
from feedgauge.operators.attribution import rate_change_by_segment
from feedgauge.operators.monitoring.limits import RUSSIAN_DIGEST
from feedgauge.periods import Period, during
from feedgauge.plans import sql
from feedgauge.plans.settings import RUN_DATE
from feedgauge.session import make_temp_path
from feedgauge.sources import schemas
from feedgauge.sources.dataset import BASELINE_TABLE, FEED_TABLE, MESSAGE_TABLE, Dataset
from feedgauge.sources.templates import register_table

LAST_WEEK = Period.before(RUN_DATE, audience.WEEK_DAYS)
MISSED_RUN_DATES = Period(date(2024, 9, 16), date(2024, 10, 8))
TEAM_CHANNEL = "product-team"


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily active users (DAU), views, likes and CTR over the full history."""
    return kpis.daily_kpis(Dataset(spark, data_dir).feed())


DAILY_KPIS_SQL = f"""
SELECT time::DATE AS day, count(DISTINCT user_id) AS dau, {sql.COUNTS_AND_CTR}
FROM feed_actions WHERE time IS NOT NULL GROUP BY ALL
"""
DAILY_SERIES_SQL = f"""
SELECT day, metric, value::DOUBLE AS value
FROM ({DAILY_KPIS_SQL}),
    LATERAL (VALUES ('dau', dau), ('views', views), ('likes', likes), ('ctr', ctr))
        AS metrics(metric, value)
"""
DAILY_REPORTS_SQL = f"""
SELECT day + 1 AS as_of, 'daily_report' AS kind, concat_ws(chr(10),
    'Отчет за ' || day || ':', 'DAU - ' || dau, 'Просмотры - ' || views, 'Лайки - ' || likes,
    'CTR - ' || CASE WHEN views > 0 THEN (round_even(ctr * 100, 0) / 100)::VARCHAR
                     WHEN likes > 0 THEN 'inf' ELSE 'nan' END) AS text
FROM ({DAILY_KPIS_SQL})
"""


def weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU, views, likes and CTR for each of the last seven days."""
    return kpis.with_day_number(
        kpis.daily_kpis(during(Dataset(spark, data_dir).feed(), LAST_WEEK))
    )


WEEKLY_KPIS_SQL = f"""
SELECT day, row_number() OVER (ORDER BY day)::INTEGER AS day_number, dau, views, likes, ctr
FROM ({DAILY_KPIS_SQL}) WHERE day BETWEEN '{LAST_WEEK.start}' AND '{LAST_WEEK.end}' ORDER BY day
"""


def kpi_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly chart's four KPI series in long format."""
    return kpis.build_chart_series(
        kpis.daily_kpis(during(Dataset(spark, data_dir).feed(), LAST_WEEK))
    )


KPI_CHART_SERIES_SQL = f"""
FROM ({DAILY_SERIES_SQL}) WHERE day BETWEEN '{LAST_WEEK.start}' AND '{LAST_WEEK.end}'
"""


def kpi_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the previous day's KPI report and return its outbox record."""
    data = Dataset(spark, data_dir)
    output_dir = make_temp_path(spark, "report")
    return reports.post_daily_report(
        data, RUN_DATE, f"{output_dir}/outbox", f"{output_dir}/chart"
    )


KPI_REPORT_JOB_SQL = f"""
SELECT 'default' AS channel, * FROM ({DAILY_REPORTS_SQL}) WHERE as_of = '{RUN_DATE}'
"""


def report_outbox_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reports for the missed run dates and return the outbox contents."""
    data = Dataset(spark, data_dir)
    outbox_path = make_temp_path(spark, "outbox")
    return reports.backfill_reports(data, MISSED_RUN_DATES, outbox_path, TEAM_CHANNEL)


REPORT_OUTBOX_CATCHUP_SQL = f"""
SELECT '{TEAM_CHANNEL}' AS channel, * FROM ({DAILY_REPORTS_SQL})
WHERE as_of BETWEEN '{MISSED_RUN_DATES.start}' AND '{MISSED_RUN_DATES.end}'
"""


def kpi_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day and week-over-week ratios for each daily KPI."""
    return kpis.compute_period_change(
        kpis.build_chart_series(kpis.daily_kpis(Dataset(spark, data_dir).feed()))
    )


KPI_PERIOD_CHANGE_SQL = f"""
WITH series AS ({DAILY_SERIES_SQL})
SELECT s.*, d.value AS day_before, w.value AS week_before,
    s.value / nullif(d.value, 0) AS day_ratio, s.value / nullif(w.value, 0) AS week_ratio
FROM series s
LEFT JOIN series d ON d.metric = s.metric AND d.day = s.day - 1
LEFT JOIN series w ON w.metric = s.metric AND w.day = s.day - 7
"""


def segment_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of daily KPIs by gender, age band and OS, including all subtotals."""
    return kpis.build_segment_cube(Dataset(spark, data_dir).feed())


SEGMENT_KPI_CUBE_SQL = f"""
SELECT time::DATE AS day, gender, age, os, count(DISTINCT user_id) AS dau, {sql.COUNTS_AND_CTR}
FROM {sql.LABELLED_FEED}
GROUP BY day, CUBE (gender, age, os) HAVING grouping(os) = 1 OR os IS NOT NULL
"""


def messaging_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily messaging KPIs: messages, senders, receivers and sender-receiver pairs."""
    return kpis.compute_messaging_kpis(Dataset(spark, data_dir).messages())


MESSAGING_KPIS_SQL = """
SELECT time::DATE AS day, count(*) AS messages, count(DISTINCT user_id) AS senders,
    count(DISTINCT receiver_id) AS receivers,
    count(DISTINCT (user_id, receiver_id))
        FILTER (user_id IS NOT NULL AND receiver_id IS NOT NULL) AS pairs,
    count(user_id) / nullif(count(DISTINCT user_id), 0) AS messages_per_sender
FROM message_actions WHERE time IS NOT NULL GROUP BY ALL
"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only, and both services."""
    data = Dataset(spark, data_dir)
    return audience.service_overlap(data.feed(), data.messages())


AUDIENCE_OVERLAP_SQL = """
SELECT day, count(*) FILTER (wrote IS NULL) AS feed_only,
    count(*) FILTER (browsed IS NULL) AS messenger_only,
    count(*) FILTER (browsed AND wrote) AS both_services, count(*) AS total_users
FROM (SELECT DISTINCT time::DATE AS day, user_id, true AS browsed FROM feed_actions)
FULL JOIN (SELECT DISTINCT time::DATE AS day, user_id, true AS wrote FROM message_actions)
    USING (day, user_id)
WHERE day IS NOT NULL AND user_id IS NOT NULL GROUP BY day
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, trailing seven-day active users (WAU), new users and stickiness."""
    return audience.count_rolling_users(Dataset(spark, data_dir).feed())


ROLLING_ACTIVE_USERS_SQL = """
WITH visits AS (
    SELECT DISTINCT time::DATE AS visit, user_id,
        min(time::DATE) OVER (PARTITION BY user_id) AS first_visit
    FROM feed_actions WHERE time IS NOT NULL AND user_id IS NOT NULL
)
SELECT day, count(*) FILTER (visit = day) AS dau, count(DISTINCT user_id) AS wau,
    count(*) FILTER (visit = day AND first_visit = day) AS new_users, dau / wau AS stickiness
FROM (SELECT DISTINCT visit AS day FROM visits) JOIN visits ON visit BETWEEN day - 6 AND day
GROUP BY day
"""


def approx_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs over the full history, using an approximate distinct count for DAU."""
    return kpis.daily_kpis(Dataset(spark, data_dir).feed(), approximate=True)


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly active users per OS using only stored daily sketches."""
    data = Dataset(spark, data_dir)
    output_path = make_temp_path(spark, "sketches")
    return audience.estimate_rolling_users(
        reports.store_audience_sketches(data, output_path)
    )


def catalog_morning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the daily report with approximate DAU and all digests in Russian from catalog tables."""
    data = Dataset(spark, data_dir)
    database = f"morning_{zlib.crc32(str(data_dir).encode())}"
    for table, schema in (
        (FEED_TABLE, schemas.FEED_SCHEMA),
        (MESSAGE_TABLE, schemas.MESSAGES_SCHEMA),
        (BASELINE_TABLE, schemas.BASELINES_SCHEMA),
    ):
        register_table(spark, database, table, data.path(table), schema)
    outbox_path = make_temp_path(spark, "outbox")
    posted_messages = run_morning(
        spark, database, RUN_DATE, outbox_path, RUSSIAN_DIGEST, approximate=True
    )
    return posted_messages.select("kind", *METRICS_SCHEMA, "text")


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention and churn for daily cohorts of new feed and messenger users."""
    data = Dataset(spark, data_dir)
    return journeys.retention(data.feed(), data.messages())


RETENTION_COHORTS_SQL = """
WITH visits AS (
    SELECT DISTINCT source, user_id,
        min(time::DATE) OVER (PARTITION BY source, user_id) AS cohort_day,
        (time::DATE - cohort_day)::INTEGER AS days_since
    FROM (SELECT 'feed' AS source, user_id, time FROM feed_actions
          UNION ALL SELECT 'messages', user_id, time FROM message_actions)
    WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT source, cohort_day, cell.days_since, count(DISTINCT user_id) AS cohort_users,
    count(*) FILTER (visits.days_since = cell.days_since) AS active_users,
    count(DISTINCT user_id) FILTER (visits.days_since >= cell.days_since) AS remaining_users,
    active_users / cohort_users AS retention
FROM (SELECT DISTINCT source, cohort_day, days_since FROM visits) AS cell
JOIN visits USING (source, cohort_day)
GROUP BY source, cohort_day, cell.days_since
"""


def ctr_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day-over-day CTR change into rate and mix effects by segment."""
    return rate_change_by_segment(Dataset(spark, data_dir).feed())


CTR_CHANGE_ATTRIBUTION_SQL = f"""
WITH segments AS (
    SELECT time::DATE + lag AS day, dimension, dimension_value,
        count(*) FILTER (lag = 0 AND action = 'view') AS views,
        count(*) FILTER (lag = 0 AND action = 'like') AS likes,
        count(*) FILTER (lag = 1 AND action = 'view') AS old_views,
        count(*) FILTER (lag = 1 AND action = 'like') AS old_likes
    FROM {sql.LABELLED_FEED}, {sql.UNPIVOT_DIMENSIONS}, (VALUES (0), (1)) AS lags(lag)
    WHERE action IN ('view', 'like') GROUP BY ALL
), compared AS (
    SELECT *, sum(views) OVER whole AS all_views, sum(old_views) OVER whole AS all_old_views,
        sum(old_likes) OVER whole / all_old_views AS c
    FROM segments WINDOW whole AS (PARTITION BY day, dimension)
)
SELECT day, dimension, dimension_value,
    views / all_views - old_views / all_old_views AS share_change,
    (likes - c * views) / all_views - (old_likes - c * old_views) / all_old_views AS contribution,
    if(old_views > 0, share_change * (old_likes / old_views - c), 0) AS mix_effect,
    contribution - mix_effect AS rate_effect
FROM compared WHERE all_views > 0 AND all_old_views > 0
"""
