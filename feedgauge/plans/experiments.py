"""Queries for feed experiment metrics and hypothesis tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import experiments as jobs
from feedgauge.operators.experiments import readouts, units, validity
from feedgauge.operators.experiments.bootstrap import (
    poisson_bootstrap,
    compute_replicate_differences,
)
from feedgauge.operators.experiments.capping import run_capped_tests
from feedgauge.operators.experiments.comparisons import with_sides
from feedgauge.operators.experiments.distributions import (
    histograms,
    compute_approx_quantiles,
)
from feedgauge.operators.experiments.ranks import with_midranks
from feedgauge.operators.experiments.units import UNIT_KEYS
from feedgauge.periods import during
from feedgauge.plans import sql
from feedgauge.plans.settings import (
    CONTROL_GROUP,
    EXPERIMENT_WEEK,
    HISTORY_WEEK,
    GROUP_PAIRS,
    RANKING_TEST_GROUPS,
    SEED,
    UNTREATED_GROUPS,
)
from feedgauge.session import make_temp_path
from feedgauge.sources.dataset import Dataset

_UNITS = sql.build_user_metrics_sql(EXPERIMENT_WEEK)
_PAIRS = f"(VALUES {', '.join(map(str, GROUP_PAIRS))}) AS pairs(group_a, group_b)"
_SIDES = "LATERAL (VALUES ('a', group_a), ('b', group_b)) AS sides(side, side_group)"
_CONTROL_MEAN = f"(SELECT avg(ctr) FROM {_UNITS} WHERE exp_group = {CONTROL_GROUP})"


def experiment_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute experiment-week likes, views and click-through rate (CTR) per user and group."""
    return units.compute_unit_metrics(Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK)


EXPERIMENT_USER_METRICS_SQL = (
    f"SELECT user_id, exp_group, likes, views, ctr FROM {_UNITS}"
)


def group_ctr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group's size, totals, and mean and pooled CTR before and during the test."""
    periods = {"history": HISTORY_WEEK, "experiment": EXPERIMENT_WEEK}
    metrics_by_period = units.compute_unit_metrics_by_period(
        Dataset(spark, data_dir).feed(), periods
    )
    return units.summarize_groups(metrics_by_period, ["period", "exp_group"])


GROUP_CTR_SUMMARY_SQL = f"""
SELECT period, exp_group, count(*) AS users, count(ctr) AS users_with_views,
    sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes, avg(ctr) AS mean_ctr,
    sum(likes) / nullif(sum(views), 0) AS pooled_ctr
FROM (SELECT 'history' AS period, * FROM {sql.build_user_metrics_sql(HISTORY_WEEK)}
      UNION ALL SELECT 'experiment', * FROM {_UNITS})
GROUP BY ALL
"""


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink user CTR toward the group's pooled CTR to reduce noise for users with few views."""
    smoothed = units.with_smoothed_rate(experiment_user_metrics(spark, data_dir))
    return smoothed.select(*UNIT_KEYS, "ctr", "group_ctr", "smoothed_ctr")


SMOOTHED_CTR_SQL = f"""
SELECT user_id, exp_group, ctr,
    sum(likes) OVER own_group / nullif(sum(views) OVER own_group, 0) AS group_ctr,
    (likes + 5 * group_ctr) / (views + 5) AS smoothed_ctr
FROM {_UNITS} WINDOW own_group AS (PARTITION BY exp_group)
"""


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's likes minus expected likes at the control's mean and pooled CTRs."""
    user_metrics = experiment_user_metrics(spark, data_dir)
    return units.with_linearized_likes(user_metrics, CONTROL_GROUP).drop("ctr")


LINEARIZED_LIKES_SQL = f"""
SELECT user_id, exp_group, likes, views, likes - {_CONTROL_MEAN} * views AS linearized,
    likes - (SELECT sum(likes) / nullif(sum(views), 0) FROM {_UNITS}
             WHERE exp_group = {CONTROL_GROUP}) * views AS linearized_pooled
FROM {_UNITS}
"""


def ctr_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by CTR across both ranking test groups, assigning tied users their average rank."""
    user_metrics = units.compute_unit_metrics(
        Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK, RANKING_TEST_GROUPS
    )
    return with_midranks(user_metrics.select(*UNIT_KEYS, "ctr"), "ctr")


CTR_MIDRANKS_SQL = f"""
SELECT user_id, exp_group, ctr, count(*) OVER (PARTITION BY ctr) AS ties,
    rank() OVER (ORDER BY ctr) - 1 + (ties + 1) / 2 AS midrank
FROM {_UNITS} WHERE exp_group IN {RANKING_TEST_GROUPS} AND ctr IS NOT NULL
"""


def ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build raw and smoothed CTR histograms, with bins shared by both ranking test groups."""
    user_metrics = units.compute_unit_metrics(
        Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK, RANKING_TEST_GROUPS
    )
    return histograms(units.unpivot_rates(units.to_cells(user_metrics)))


CTR_HISTOGRAM_SQL = f"""
WITH rates AS (
    SELECT metric, exp_group, x, min(x) OVER own AS lo, (max(x) OVER own - lo) / 50 AS w
    FROM ({SMOOTHED_CTR_SQL}),
        LATERAL (VALUES ('ctr', ctr), ('smoothed_ctr', smoothed_ctr)) AS metrics(metric, x)
    WHERE exp_group IN {RANKING_TEST_GROUPS} AND x IS NOT NULL WINDOW own AS (PARTITION BY metric)
)
SELECT metric, exp_group, number::INTEGER AS bin, lo + (number - 1) * w AS bin_low,
    lo + number * w AS bin_high,
    count(*) FILTER (number = if(w = 0, 1, least(50, 1 + floor((x - lo) / w + 1e-9)))) AS users
FROM rates, range(1, 51) AS bins(number) GROUP BY metric, exp_group, number, lo, w
"""


def approx_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of views, likes and CTR per group."""
    return compute_approx_quantiles(
        experiment_user_metrics(spark, data_dir), ["views", "likes", "ctr"]
    )


def group_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who appear in multiple groups and are therefore counted in multiple samples."""
    feed = during(Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK)
    return validity.find_multi_group_users(feed)


GROUP_ASSIGNMENT_AUDIT_SQL = f"""
SELECT user_id, exp_group, count(*) OVER (PARTITION BY user_id) AS group_count,
    count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
    row_number() OVER (PARTITION BY user_id ORDER BY min(time), exp_group) = 1 AS is_first
FROM feed_actions
WHERE {sql.build_period_filter(EXPERIMENT_WEEK)} AND user_id IS NOT NULL AND exp_group IS NOT NULL
GROUP BY user_id, exp_group QUALIFY group_count > 1
"""


def cross_group_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages between groups to assess potential treatment spillover."""
    data = Dataset(spark, data_dir)
    events = [
        during(table, EXPERIMENT_WEEK) for table in (data.feed(), data.messages())
    ]
    return validity.count_cross_group_messages(*events)


CROSS_GROUP_MESSAGES_SQL = f"""
WITH members AS (
    SELECT user_id, first(exp_group ORDER BY time, exp_group) AS exp_group FROM feed_actions
    WHERE {sql.build_period_filter(EXPERIMENT_WEEK)} AND exp_group IS NOT NULL GROUP BY user_id
)
SELECT sender.exp_group AS sender_group, receiver.exp_group AS receiver_group, count(*) AS messages,
    count(DISTINCT (m.user_id, m.receiver_id))
        FILTER (m.user_id IS NOT NULL AND m.receiver_id IS NOT NULL) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY sender.exp_group) AS share
FROM message_actions m
LEFT JOIN members sender ON sender.user_id = m.user_id
LEFT JOIN members receiver ON receiver.user_id = m.receiver_id
WHERE {sql.build_period_filter(EXPERIMENT_WEEK)} GROUP BY sender.exp_group, receiver.exp_group
"""


def aa_pair_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run A/A tests on every pair of groups to check balance in the week before the experiment."""
    preperiod_metrics = units.compute_unit_metrics(
        Dataset(spark, data_dir).feed(), HISTORY_WEEK
    )
    return validity.run_pairwise_tests(preperiod_metrics)


_HISTORY_GROUPS = (
    f"(SELECT DISTINCT exp_group FROM {sql.build_user_metrics_sql(HISTORY_WEEK)})"
)
_ALL_PAIRS = f"""(
    SELECT a.exp_group AS group_a, b.exp_group AS group_b
    FROM {_HISTORY_GROUPS} a JOIN {_HISTORY_GROUPS} b ON a.exp_group < b.exp_group)"""
AA_PAIR_TESTS_SQL = sql.build_welch_tests_sql(
    comparisons=f"FROM {_ALL_PAIRS}",
    samples=f"""SELECT *, ctr AS value FROM {_ALL_PAIRS}, {_SIDES}, {sql.build_user_metrics_sql(HISTORY_WEEK)}
        WHERE exp_group = side_group""",
    keys="group_a, group_b",
)


def aa_split_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the test's false positive rate from 1,000 random splits of untreated users."""
    preperiod_metrics = units.compute_unit_metrics(
        Dataset(spark, data_dir).feed(), HISTORY_WEEK, UNTREATED_GROUPS
    )
    return validity.run_random_split_tests(preperiod_metrics, SEED)


def ctr_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ranking treatment with Welch's t-test, two rank tests and a bootstrap."""
    data = Dataset(spark, data_dir)
    output_path = make_temp_path(spark, "histograms")
    return jobs.run_ctr_test(
        data, EXPERIMENT_WEEK, RANKING_TEST_GROUPS, SEED, output_path
    )


def linearized_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test both treatments on CTR and linearized likes, and report the pre-period mean CTR."""
    return jobs.run_linearized_test(
        Dataset(spark, data_dir),
        EXPERIMENT_WEEK,
        HISTORY_WEEK,
        CONTROL_GROUP,
        GROUP_PAIRS,
        UNTREATED_GROUPS,
    )


_LINEARIZED_TESTS = sql.build_welch_tests_sql(
    comparisons=f"FROM {_PAIRS}, (VALUES ('ctr'), ('linearized_likes')) AS metrics(metric)",
    samples=f"""FROM {_PAIRS}, {_SIDES}, (SELECT *, {_CONTROL_MEAN} AS k FROM {_UNITS}),
        LATERAL (VALUES ('ctr', ctr), ('linearized_likes', likes - k * views)) AS m(metric, value)
        WHERE exp_group = side_group""",
    keys="group_a, group_b, metric",
    size=sql.LINEARIZED_MAGNITUDE,
)
LINEARIZED_EXPERIMENT_JOB_SQL = f"""
SELECT group_a, group_b, metric, {_CONTROL_MEAN} AS k,
    (SELECT avg(ctr) FROM {sql.build_user_metrics_sql(HISTORY_WEEK)} WHERE exp_group IN {UNTREATED_GROUPS})
        AS pre_mean_ctr,
    n_a, n_b, mean_a, mean_b, t, dof, p_value
FROM ({_LINEARIZED_TESTS})
"""


def segment_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the ranking treatment within each gender, OS and age band."""
    return readouts.run_segment_tests(
        Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK, RANKING_TEST_GROUPS
    )


_SEGMENT_RATES = f"""
    SELECT dimension, dimension_value, user_id,
        if(exp_group = {RANKING_TEST_GROUPS[0]}, 'a', 'b') AS side,
        {sql.LIKES} / nullif({sql.VIEWS}, 0) AS value
    FROM {sql.LABELLED_FEED}, {sql.UNPIVOT_DIMENSIONS}
    WHERE {sql.build_period_filter(EXPERIMENT_WEEK)} AND user_id IS NOT NULL AND exp_group IN {RANKING_TEST_GROUPS}
        AND dimension_value IS NOT NULL
    GROUP BY ALL"""
SEGMENT_EFFECT_TESTS_SQL = sql.build_welch_tests_sql(
    comparisons=f"SELECT DISTINCT dimension, dimension_value FROM ({_SEGMENT_RATES})",
    samples=_SEGMENT_RATES,
    keys="dimension, dimension_value",
)


def cumulative_daily_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each group pair on cumulative data through each day of the experiment."""
    return readouts.run_cumulative_tests(
        Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK, GROUP_PAIRS
    )


_DAYS = f"""(SELECT generate_series::DATE AS day FROM generate_series(
    DATE '{EXPERIMENT_WEEK.start}', DATE '{EXPERIMENT_WEEK.end}', INTERVAL 1 DAY))"""
CUMULATIVE_DAILY_TESTS_SQL = sql.build_welch_tests_sql(
    comparisons=f"FROM {_DAYS}, {_PAIRS}",
    samples=f"""
        SELECT day, group_a, group_b, side, user_id, {sql.LIKES} / nullif({sql.VIEWS}, 0) AS value
        FROM {_DAYS}, {_PAIRS}, {_SIDES}, feed_actions
        WHERE exp_group = side_group AND user_id IS NOT NULL
            AND time::DATE BETWEEN DATE '{EXPERIMENT_WEEK.start}' AND day
        GROUP BY ALL""",
    keys="day, group_a, group_b",
)


def active_user_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the experiment's tests on users with at least 30 views."""
    return readouts.run_active_user_tests(
        Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK, GROUP_PAIRS
    )


ACTIVE_USER_TESTS_SQL = sql.build_welch_tests_sql(
    comparisons=f"FROM {_PAIRS}, (VALUES ('likes'), ('ctr')) AS metrics(metric)",
    samples=f"""FROM {_PAIRS}, {_SIDES}, {_UNITS},
        LATERAL (VALUES ('likes', likes), ('ctr', ctr)) AS metrics(metric, value)
        WHERE exp_group = side_group AND views >= 30""",
    keys="group_a, group_b, metric",
)


def preperiod_adjusted_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test likes with CUPED variance reduction, using pre-period likes as the covariate."""
    feed = Dataset(spark, data_dir).feed()
    return readouts.preperiod_adjusted_tests(
        feed, EXPERIMENT_WEEK, HISTORY_WEEK, GROUP_PAIRS
    )


_ADJUSTED_LIKES = f"""
    SELECT group_a, group_b, side,
        if(min(x) OVER pair < max(x) OVER pair, regr_slope(likes, x) OVER pair, 0) AS theta,
        likes - theta * (x - avg(x) OVER pair) AS value,
        likes + abs(theta) * (x + avg(x) OVER pair) AS size
    FROM {_PAIRS}, {_SIDES}, (
        SELECT *, coalesce(earlier, 0) AS x FROM {_UNITS} LEFT JOIN (
            SELECT user_id, {sql.LIKES} AS earlier FROM feed_actions
            WHERE {sql.build_period_filter(HISTORY_WEEK)} GROUP BY user_id) USING (user_id))
    WHERE exp_group = side_group WINDOW pair AS (PARTITION BY group_a, group_b)"""
_ADJUSTED_TESTS = sql.build_welch_tests_sql(
    f"FROM {_PAIRS}", _ADJUSTED_LIKES, "group_a, group_b", "size"
)
PREPERIOD_ADJUSTED_TESTS_SQL = f"""
SELECT group_a, group_b, coalesce(theta, 0) AS theta, n_a, n_b, mean_a, mean_b, t, dof, p_value
FROM ({_ADJUSTED_TESTS})
LEFT JOIN (SELECT group_a, group_b, max(theta) AS theta FROM ({_ADJUSTED_LIKES}) GROUP BY ALL)
    USING (group_a, group_b)
"""


def capped_user_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test both treatments on raw and capped counts, and report minimum detectable effects."""
    return run_capped_tests(
        experiment_user_metrics(spark, data_dir), GROUP_PAIRS, CONTROL_GROUP
    )


_CAPS = f"""(
    SELECT list_sort(list(views))[ceil(0.99 * count(*))::BIGINT] AS views_cap,
        list_sort(list(likes))[ceil(0.99 * count(*))::BIGINT] AS likes_cap
    FROM {_UNITS})"""
_CAPPED_TESTS = sql.build_welch_tests_sql(
    comparisons=f"""FROM {_PAIRS}, (VALUES (false), (true)) AS ways(capped),
        (VALUES ('views'), ('likes'), ('linearized_likes')) AS metrics(metric)""",
    samples=f"""FROM {_PAIRS}, {_SIDES}, (
            SELECT exp_group, capped, {_CONTROL_MEAN} AS k,
                if(capped, least(views, views_cap), views) AS views,
                if(capped, least(likes, likes_cap), likes) AS likes
            FROM {_UNITS}, {_CAPS}, (VALUES (false), (true)) AS ways(capped)),
        LATERAL (VALUES ('views', views), ('likes', likes), ('linearized_likes', likes - k * views))
            AS m(metric, value)
        WHERE exp_group = side_group""",
    keys="group_a, group_b, metric, capped",
    size=sql.LINEARIZED_MAGNITUDE,
    with_error=True,
)
CAPPED_USER_TESTS_SQL = f"""
SELECT group_a, group_b, metric, capped, views_cap, likes_cap, n_a, n_b, mean_a, mean_b, t, dof,
    p_value, 2.801585 * sqrt(error) AS detectable_effect
FROM ({_CAPPED_TESTS}), {_CAPS}
"""


def poisson_bootstrap_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 Poisson bootstrap replicates of each group's pooled CTR."""
    return poisson_bootstrap(
        units.to_cells(experiment_user_metrics(spark, data_dir)), SEED
    )


def bootstrap_ctr_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking test groups' pooled CTRs and their difference per bootstrap replicate."""
    user_metrics = units.compute_unit_metrics(
        Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK, RANKING_TEST_GROUPS
    )
    replicates = poisson_bootstrap(units.to_cells(user_metrics), SEED)
    return compute_replicate_differences(with_sides(replicates, RANKING_TEST_GROUPS))
