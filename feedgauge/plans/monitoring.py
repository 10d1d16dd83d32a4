"""Queries for monitoring metrics in 30-minute buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import monitor
from feedgauge.operators.monitoring import baselines, incidents, limits, series
from feedgauge.operators.monitoring.forecast import forecast_day
from feedgauge.plans import sql
from feedgauge.plans.settings import HISTORY_WEEK, RUN_DATE
from feedgauge.session import make_temp_path
from feedgauge.sources.dataset import Dataset


def feed_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed activity, views, likes and CTR by 30-minute bucket and OS."""
    return series.feed_buckets(Dataset(spark, data_dir).feed())


FEED_BUCKET_METRICS_SQL = f"""
SELECT {sql.BUCKET} AS bucket, os, count(user_id) AS active_users, {sql.COUNTS},
    {sql.MONITORED_CTR} AS ctr
FROM feed_actions WHERE time IS NOT NULL GROUP BY ALL
"""


def message_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by 30-minute bucket and OS."""
    return series.message_buckets(Dataset(spark, data_dir).messages())


MESSAGE_BUCKET_METRICS_SQL = f"""
SELECT {sql.BUCKET} AS bucket, os, count(user_id) AS messages
FROM message_actions WHERE time IS NOT NULL GROUP BY ALL
"""


def control_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build control chart data for every check over the monitoring window."""
    data = Dataset(spark, data_dir)
    events = [
        series.filter_to_monitor_window(table, RUN_DATE)
        for table in (data.feed(), data.messages())
    ]
    return limits.control_bands(series.build_metric_series(*events), data.baselines())


CONTROL_BANDS_SQL = f"""
SELECT check_id, bucket, os, metric, value,
    mean - 3 * sd AS outer_low, mean - 1.96 * sd AS inner_low,
    mean + 1.96 * sd AS inner_high, mean + 3 * sd AS outer_high,
    CASE WHEN {sql.ANOMALY_DIRECTION} IS NULL THEN 'ok' ELSE 'outlier' END AS status
FROM {sql.build_metric_series_sql()} JOIN metric_baselines USING (os, metric)
WHERE bucket BETWEEN DATE '{RUN_DATE}' - INTERVAL 7 DAY AND DATE '{RUN_DATE}' - INTERVAL 1 DAY
"""


def metric_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily monitoring job and return the digest posted to the outbox for each check."""
    data = Dataset(spark, data_dir)
    output_dir = make_temp_path(spark, "monitor")
    outbox_path = f"{output_dir}/outbox"
    chart_path = f"{output_dir}/chart"
    return monitor.run_monitor(
        data, RUN_DATE, data.baselines(), outbox_path, chart_path
    )


METRIC_MONITOR_JOB_SQL = f"""
SELECT *, 'Latest ' || metric || ' on ' || os || ': '
    || CASE WHEN latest_bucket IS NULL THEN 'no data' WHEN latest_value IS NULL THEN 'nan'
            ELSE rtrim(rtrim(printf('%.4f', latest_value), '0'), '.') END
    || chr(10) || 'Outliers: ' || outliers || ' [' || outlier_times || ']' AS text
FROM (
    SELECT check_id, os, metric, coalesce(channel, 'default') AS channel,
        max(bucket) AS latest_bucket, last(value ORDER BY bucket) AS latest_value,
        count(*) FILTER (status = 'outlier') AS outliers,
        coalesce(string_agg(bucket::VARCHAR, ', ' ORDER BY bucket) FILTER (status = 'outlier'), '')
            AS outlier_times
    FROM metric_baselines LEFT JOIN ({CONTROL_BANDS_SQL}) USING (check_id, os, metric) GROUP BY ALL)
"""


def fit_metric_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each series' history-week mean and standard deviation as new baselines."""
    data = Dataset(spark, data_dir)
    output_path = make_temp_path(spark, "baselines")
    return monitor.refit_baselines(data, HISTORY_WEEK, output_path)


FIT_METRIC_BASELINES_SQL = f"""
SELECT os, metric, count(*) AS buckets, avg(value) AS mean, stddev_samp(value) AS sd
FROM {sql.build_metric_series_sql(sql.build_period_filter(HISTORY_WEEK))} WHERE isfinite(value) GROUP BY ALL
"""


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baselines over the full history, excluding outliers from past incidents."""
    data = Dataset(spark, data_dir)
    return baselines.fit_clipped_baselines(
        series.build_metric_series(data.feed(), data.messages())
    )


def seasonal_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 30-minute buckets that are outliers for their time of day."""
    data = Dataset(spark, data_dir)
    return baselines.detect_seasonal_outliers(
        series.build_metric_series(data.feed(), data.messages())
    )


SEASONAL_BASELINE_ALERTS_SQL = f"""
WITH series AS {sql.build_metric_series_sql()}
SELECT os, metric, s.bucket, s.value, count(*) AS history_buckets, avg(past.value) AS mean,
    stddev_samp(past.value) AS sd
FROM series s JOIN series past USING (os, metric)
WHERE isfinite(past.value) AND past.bucket::TIME = s.bucket::TIME
    AND s.bucket::DATE - past.bucket::DATE BETWEEN 1 AND 7
GROUP BY ALL HAVING history_buckets >= 5 AND abs(s.value - mean) > 3 * sd + 1e-9
"""


def rolling_user_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct feed users per 30-minute bucket against a trailing 24-hour baseline."""
    return baselines.compute_rolling_user_status(Dataset(spark, data_dir).feed())


ROLLING_USER_ALERTS_SQL = f"""
SELECT *, CASE WHEN history_buckets < 12 THEN 'unknown'
               WHEN abs(users - mean) > 3 * sd + 1e-9 THEN 'outlier' ELSE 'ok' END AS status
FROM (
    SELECT *, count(*) OVER past AS history_buckets, avg(users) OVER past AS mean,
        stddev_samp(users) OVER past AS sd
    FROM (SELECT os, {sql.BUCKET} AS bucket, count(DISTINCT user_id) AS users FROM feed_actions
          WHERE time IS NOT NULL AND os IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
    WINDOW past AS (PARTITION BY os ORDER BY bucket
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 30 MINUTE PRECEDING))
"""


def silent_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages, defined as consecutive buckets with no events for a monitored OS."""
    data = Dataset(spark, data_dir)
    return incidents.detect_outages(data.feed(), data.messages(), data.baselines())


SILENT_BUCKETS_SQL = f"""
WITH active AS (
    SELECT 'feed' AS source, os, {sql.BUCKET} AS bucket FROM feed_actions
    UNION SELECT 'messages', os, {sql.BUCKET} FROM message_actions
), spans AS (
    SELECT source, unnest(generate_series(min(bucket), max(bucket), INTERVAL 30 MINUTE)) AS bucket
    FROM active GROUP BY source
), silent AS (
    SELECT source, os, bucket FROM spans, metric_baselines EXCEPT FROM active
)
SELECT source, os, min(bucket) AS silent_from, max(bucket) + INTERVAL 30 MINUTE AS silent_until,
    count(*) AS buckets
FROM (SELECT *, epoch(bucket) / 1800 - row_number() OVER (PARTITION BY source, os ORDER BY bucket)
          AS run FROM silent)
GROUP BY source, os, run
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive outlier buckets into incidents over the full history."""
    data = Dataset(spark, data_dir)
    return incidents.find_breach_episodes(
        series.build_metric_series(data.feed(), data.messages()), data.baselines()
    )


ALERT_EPISODES_SQL = f"""
WITH outliers AS (
    SELECT check_id, bucket, value, {sql.ANOMALY_DIRECTION} AS direction
    FROM {sql.build_metric_series_sql()} JOIN metric_baselines USING (os, metric) WHERE direction IS NOT NULL
), marked AS (
    SELECT *, lag(bucket) OVER run = bucket - INTERVAL 30 MINUTE
        AND lag(direction) OVER run = direction AS continues
    FROM outliers WINDOW run AS (PARTITION BY check_id ORDER BY bucket)
)
SELECT check_id, started, max(bucket) + INTERVAL 30 MINUTE AS ended, direction, count(*) AS buckets,
    CASE WHEN direction = 'high' THEN max(value) ELSE min(value) END AS extreme_value
FROM (SELECT *, max(bucket) FILTER (continues IS NOT TRUE)
          OVER (PARTITION BY check_id ORDER BY bucket) AS started FROM marked)
GROUP BY check_id, started, direction
"""


def outlier_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by event count for each traffic spike."""
    data = Dataset(spark, data_dir)
    return incidents.find_spike_contributors(
        data.feed(), data.messages(), data.baselines()
    )


OUTLIER_TOP_USERS_SQL = f"""
WITH counted AS (
    SELECT 'active_users' AS metric, os, time, user_id FROM feed_actions
    UNION ALL SELECT action || 's', os, time, user_id FROM feed_actions
        WHERE action IN ('view', 'like')
    UNION ALL SELECT 'messages', os, time, user_id FROM message_actions
)
SELECT check_id, bucket,
    row_number() OVER (PARTITION BY check_id, bucket ORDER BY user_rows DESC, user_id)::INTEGER
        AS place,
    user_id, user_rows, user_rows / value AS share
FROM (SELECT metric, os, {sql.BUCKET} AS bucket, user_id, count(*) AS user_rows FROM counted
      WHERE user_id IS NOT NULL GROUP BY ALL)
JOIN {sql.build_metric_series_sql()} USING (os, metric, bucket) JOIN metric_baselines USING (os, metric)
WHERE {sql.ANOMALY_DIRECTION} = 'high' QUALIFY place <= 5
"""


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the run date's 30-minute counts from earlier days and return them with actuals."""
    data = Dataset(spark, data_dir)
    return forecast_day(data.feed(), data.messages(), RUN_DATE)
