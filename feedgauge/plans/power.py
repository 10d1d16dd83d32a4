"""Queries for power analysis and sample size estimation based on the history week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs.experiments import run_power_analysis
from feedgauge.operators import audience
from feedgauge.operators.power import estimate, history, members
from feedgauge.periods import during
from feedgauge.plans import sql
from feedgauge.plans.settings import BOTH_WEEKS, EXPERIMENT_WEEK, HISTORY_WEEK, SEED
from feedgauge.sources.dataset import Dataset

VIEW_PERIODS = {
    "history": HISTORY_WEEK,
    "experiment": EXPERIMENT_WEEK,
    "both": BOTH_WEEKS,
}
RESAMPLES = 20
CURVE_SIZE_PERCENTS = (25, 50, 100)
CURVE_EXTRA_VIEWS = (0, 1, 10, 30)


def views_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of views per user for the history week, experiment week and both."""
    return history.views_distribution(Dataset(spark, data_dir).feed(), VIEW_PERIODS)


_USER_VIEWS = " UNION ALL ".join(
    f"""SELECT '{name}' AS period, {sql.VIEWS} AS views FROM feed_actions
    WHERE {sql.build_period_filter(period)} AND user_id IS NOT NULL GROUP BY user_id"""
    for name, period in VIEW_PERIODS.items()
)
VIEWS_DISTRIBUTION_SQL = f"""
SELECT DISTINCT period, views, count(*) OVER (PARTITION BY period, views) AS users,
    users / count(*) OVER (PARTITION BY period) AS p,
    cume_dist() OVER (PARTITION BY period ORDER BY views) AS cumulative_p
FROM ({_USER_VIEWS})
"""


def daily_ctr_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of CTR per user and day in the history week."""
    return history.compute_daily_rate_distribution(
        Dataset(spark, data_dir).feed(), HISTORY_WEEK
    )


DAILY_CTR_DISTRIBUTION_SQL = f"""
SELECT DISTINCT ctr, count(*) OVER (PARTITION BY ctr) AS users, users / count(*) OVER () AS p,
    cume_dist() OVER (ORDER BY ctr) AS cumulative_p
FROM (SELECT {sql.COUNTS_AND_CTR} FROM feed_actions
      WHERE {sql.build_period_filter(HISTORY_WEEK)} AND user_id IS NOT NULL GROUP BY user_id, time::DATE)
WHERE views > 0
"""


def users_per_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users per arm for a two-week, two-arm experiment with a cheap approximate count."""
    feed = during(Dataset(spark, data_dir).feed(), BOTH_WEEKS)
    return audience.users_per_arm(feed, approximate=True)


def minimum_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum detectable effect for each per-user metric from history-week users."""
    user_metrics = history.compute_user_metrics(
        Dataset(spark, data_dir).feed(), HISTORY_WEEK
    )
    return history.compute_minimum_detectable_effects(user_metrics)


MINIMUM_DETECTABLE_EFFECT_SQL = f"""
SELECT metric, scenario, count(value) AS users, avg(value) AS mean, stddev_samp(value) AS sd,
    2.801585 * sd * sqrt(4 / users) AS effect, effect / nullif(mean, 0) AS relative_effect
FROM (FROM (VALUES ('views'), ('likes'), ('ctr')) AS metrics(metric),
          (VALUES ('all', 0), ('active', 30)) AS scenarios(scenario, min_views))
LEFT JOIN (
    FROM (SELECT {sql.COUNTS_AND_CTR} FROM feed_actions
          WHERE {sql.build_period_filter(HISTORY_WEEK)} AND user_id IS NOT NULL GROUP BY user_id),
        LATERAL (VALUES ('views', views), ('likes', likes), ('ctr', ctr)) AS metrics(name, value)
) ON name = metric AND views >= min_views
GROUP BY metric, scenario
"""


def resample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 20 resamples of history-week users, drawing views and CTR independently."""
    return members.resample_members(_load_pools(spark, data_dir), RESAMPLES, SEED)


def uplifted_user_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the planned treatment for every history-week user and resample their likes."""
    user_metrics = history.compute_user_metrics(
        Dataset(spark, data_dir).feed(), HISTORY_WEEK
    )
    return members.apply_treatment(user_metrics, SEED)


def power_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the power of a two-week experiment to detect the planned effect."""
    return run_power_analysis(Dataset(spark, data_dir), HISTORY_WEEK, BOTH_WEEKS, SEED)


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate power across several arm sizes and effect sizes, including zero effect."""
    uplifts = [members.Uplift(extra_views) for extra_views in CURVE_EXTRA_VIEWS]
    return estimate.power_curve(
        _load_pools(spark, data_dir), CURVE_SIZE_PERCENTS, uplifts, SEED
    )


def required_arm_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum arm size that achieves 80% power for the planned uplift."""
    return estimate.find_required_arm_size(_load_pools(spark, data_dir), SEED)


def _load_pools(spark: SparkSession, data_dir: str) -> history.Pools:
    return history.build_history_pools(Dataset(spark, data_dir).feed(), HISTORY_WEEK)
