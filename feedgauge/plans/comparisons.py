"""Queries that evaluate all comparisons in the experiment plans table at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators.experiments import planned, validity
from feedgauge.plans import sql
from feedgauge.plans.settings import SEED
from feedgauge.sources.dataset import Dataset

PLAN_UNITS_SQL = f"""
SELECT plan_id, side, user_id, {sql.COUNTS_AND_CTR}
FROM experiment_plans,
    LATERAL (VALUES ('a', group_a), ('b', group_b), ('control', control_group))
        AS sides(side, side_group),
    feed_actions
WHERE exp_group = side_group AND user_id IS NOT NULL AND time::DATE BETWEEN start_date AND end_date
GROUP BY ALL
"""


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each plan's two groups for sample ratio mismatch and overlapping users."""
    dataset = Dataset(spark, data_dir)
    return validity.check_sample_ratios(dataset.feed(), dataset.plans())


SAMPLE_RATIO_CHECK_SQL = f"""
SELECT *, {sql.build_normal_p_value_sql("sqrt(chi_square)")} AS p_value
FROM (
    SELECT plan_id, count(*) FILTER (side = 'a') AS n_a, count(*) FILTER (side = 'b') AS n_b,
        n_a + n_b - count(DISTINCT user_id) FILTER (side <> 'control') AS n_both,
        pow(n_a - n_b, 2) / nullif(n_a + n_b, 0) AS chi_square
    FROM experiment_plans LEFT JOIN ({PLAN_UNITS_SQL}) USING (plan_id) GROUP BY plan_id)
"""


def plan_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-tests on click-through rate, likes and linearized likes for every plan."""
    dataset = Dataset(spark, data_dir)
    return planned.run_mean_tests(dataset.feed(), dataset.plans())


PLAN_WELCH_TESTS_SQL = sql.build_welch_tests_sql(
    comparisons="""FROM experiment_plans,
        (VALUES ('ctr'), ('likes'), ('linearized_likes')) AS metrics(metric)""",
    samples=f"""
        FROM (SELECT *, avg(ctr) FILTER (side = 'control') OVER (PARTITION BY plan_id) AS k
              FROM ({PLAN_UNITS_SQL})),
            LATERAL (VALUES ('ctr', ctr), ('likes', likes), ('linearized_likes', likes - k * views))
                AS metrics(metric, value)""",
    keys="plan_id, metric",
    size=sql.LINEARIZED_MAGNITUDE,
)


def plan_mann_whitney_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney tests on raw and smoothed click-through rate for every plan."""
    dataset = Dataset(spark, data_dir)
    return planned.run_rank_tests(dataset.feed(), dataset.plans())


PLAN_MANN_WHITNEY_TESTS_SQL = f"""
WITH ranked AS (
    SELECT plan_id, metric, side, count(*) OVER (PARTITION BY plan_id, metric, value) AS ties,
        rank() OVER (PARTITION BY plan_id, metric ORDER BY value) + (ties - 1) / 2 AS midrank
    FROM (SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS g
          FROM ({PLAN_UNITS_SQL}) WINDOW own AS (PARTITION BY plan_id, side)),
        LATERAL (VALUES ('ctr', ctr), ('smoothed_ctr', (likes + 5 * g) / (views + 5)))
            AS metrics(metric, value)
    WHERE side <> 'control' AND value IS NOT NULL
), tests AS (
    SELECT plan_id, metric,
        count(*) FILTER (side = 'a') AS n_a, count(*) FILTER (side = 'b') AS n_b,
        if(n_b > 0, sum(midrank) FILTER (side = 'a') - n_a * (n_a + 1) / 2, NULL) AS u,
        (abs(u - n_a * n_b / 2) - 0.5)
            / nullif(sqrt(n_a * n_b / (n_a + n_b) * var_samp(midrank)), 0) AS z
    FROM (FROM experiment_plans, (VALUES ('ctr'), ('smoothed_ctr')) AS metrics(metric))
    LEFT JOIN ranked USING (plan_id, metric) GROUP BY plan_id, metric
)
SELECT *, {sql.build_normal_p_value_sql("z")} AS p_value FROM tests
"""


def message_guardrail_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each plan's feed change also affected the number of messages sent per user."""
    dataset = Dataset(spark, data_dir)
    return planned.run_message_guardrail_tests(
        dataset.feed(), dataset.messages(), dataset.plans()
    )


MESSAGE_GUARDRAIL_TESTS_SQL = sql.build_welch_tests_sql(
    comparisons="FROM experiment_plans",
    samples=f"""
        SELECT plan_id, side, (
            SELECT count(*) FROM message_actions m
            WHERE m.user_id = u.user_id AND m.time::DATE BETWEEN start_date AND end_date) AS value
        FROM ({PLAN_UNITS_SQL}) u JOIN experiment_plans USING (plan_id)""",
    keys="plan_id",
)


def plan_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's bootstrap interval for the difference in pooled click-through rate."""
    dataset = Dataset(spark, data_dir)
    return planned.compute_bootstrap_intervals(dataset.feed(), dataset.plans(), SEED)


def plan_delta_method_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each plan's difference in pooled click-through rate using the delta method."""
    dataset = Dataset(spark, data_dir)
    return planned.run_pooled_rate_tests(dataset.feed(), dataset.plans())


PLAN_DELTA_METHOD_TESTS_SQL = f"""
WITH sides AS (
    SELECT plan_id, side, rate,
        var_samp(likes - rate * views) / count(*) / pow(avg(views), 2) AS variance
    FROM (SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS rate
          FROM ({PLAN_UNITS_SQL}) WINDOW own AS (PARTITION BY plan_id, side))
    GROUP BY ALL
), tests AS (
    SELECT plan_id, a.rate AS ctr_a, b.rate AS ctr_b, ctr_b - ctr_a AS ctr_diff,
        sqrt(a.variance + b.variance) AS standard_error, ctr_diff / nullif(standard_error, 0) AS z
    FROM experiment_plans
    LEFT JOIN (FROM sides WHERE side = 'a') a USING (plan_id)
    LEFT JOIN (FROM sides WHERE side = 'b') b USING (plan_id)
)
SELECT *, {sql.build_normal_p_value_sql("abs(z)")} AS p_value FROM tests
"""


def plan_adjusted_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the plans' Welch test p-values for multiple comparisons within each metric."""
    p_values = plan_welch_tests(spark, data_dir).select("plan_id", "metric", "p_value")
    return validity.with_adjusted_p_values(p_values, family=["metric"])


PLAN_ADJUSTED_P_VALUES_SQL = f"""
WITH tests AS MATERIALIZED (
    SELECT plan_id, metric, p_value, count(p_value) OVER (PARTITION BY metric) AS m,
        row_number() OVER (PARTITION BY metric ORDER BY p_value NULLS LAST) AS i
    FROM ({PLAN_WELCH_TESTS_SQL})
)
SELECT t.plan_id, t.metric, t.p_value,
    max(least(1, (o.m - o.i + 1) * o.p_value)) FILTER (o.i <= t.i AND t.i <= t.m) AS holm_p,
    min(least(1, o.m / o.i * o.p_value)) FILTER (o.i BETWEEN t.i AND t.m) AS fdr_p
FROM tests t JOIN tests o USING (metric) GROUP BY ALL
"""
