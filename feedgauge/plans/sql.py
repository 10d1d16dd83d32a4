"""DuckDB SQL fragments shared by the ``*_SQL`` statements of several queries.

They favour straightforward SQL over performance, since their purpose is to validate the Spark code.
"""

from __future__ import annotations

from feedgauge.functions.metrics import DERIVED_TOLERANCE
from feedgauge.periods import Period

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
COUNTS = f"{VIEWS} AS views, {LIKES} AS likes"
COUNTS_AND_CTR = f"{COUNTS}, {LIKES} / nullif({VIEWS}, 0) AS ctr"
MONITORED_CTR = (
    f"CASE WHEN {VIEWS} > 0 THEN {LIKES} / {VIEWS} WHEN {LIKES} > 0 THEN 'inf' END"
)
LINEARIZED_MAGNITUDE = "if(metric = 'linearized_likes', likes + k * views, 0)"
BUCKET = "time_bucket(INTERVAL 30 MINUTE, time)"

LABELLED_FEED = """(
    SELECT * REPLACE (
        CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS gender,
        CASE WHEN age <= 17 THEN 'до 18' WHEN age <= 30 THEN '18-30'
             WHEN age <= 50 THEN '31-50' ELSE '50+' END AS age)
    FROM feed_actions WHERE time IS NOT NULL)"""

UNPIVOT_DIMENSIONS = """LATERAL (VALUES ('gender', gender), ('age', age), ('os', os))
    AS segment(dimension, dimension_value)"""

ANOMALY_DIRECTION = """CASE
    WHEN NOT isnan(mean + 3 * sd) AND value > mean + 3 * sd THEN 'high'
    WHEN NOT isnan(mean - 3 * sd) AND value < mean - 3 * sd THEN 'low' END"""


def build_period_filter(period: Period) -> str:
    """Build a predicate that restricts ``time`` to the period."""
    return f"time::DATE BETWEEN DATE '{period.start}' AND DATE '{period.end}'"


def build_user_metrics_sql(period: Period) -> str:
    """Build a subquery for views, likes and CTR per user and experiment group."""
    return f"""(
    SELECT user_id, exp_group, {COUNTS_AND_CTR} FROM feed_actions
    WHERE {build_period_filter(period)} AND user_id IS NOT NULL AND exp_group IS NOT NULL GROUP BY ALL)"""


def build_metric_series_sql(condition: str = "true") -> str:
    """Build a subquery for the five half-hourly metrics over rows matching ``condition``."""
    predicate = f"time IS NOT NULL AND os IS NOT NULL AND {condition}"
    return f"""(
    SELECT os, bucket, metric, value::DOUBLE AS value
    FROM (SELECT os, {BUCKET} AS bucket, count(user_id) AS events, {COUNTS}, {MONITORED_CTR} AS ctr
          FROM feed_actions WHERE {predicate} GROUP BY ALL),
        LATERAL (VALUES ('active_users', events), ('views', views), ('likes', likes), ('ctr', ctr))
            AS metrics(metric, value)
    UNION ALL
    SELECT os, {BUCKET}, 'messages', count(user_id)::DOUBLE
    FROM message_actions WHERE {predicate} GROUP BY ALL)"""


def build_normal_p_value_sql(z: str) -> str:
    """Build SQL for a two-sided normal p-value, using the trapezoid rule over x = z + exp(s)."""
    return f"""CASE WHEN {z} <= 0 THEN 1 ELSE sqrt(2 / pi()) / 8 * list_sum(
        [exp(step / 8 - pow({z} + exp(step / 8), 2) / 2) FOR step IN range(-320, 33)]) END"""


def build_welch_tests_sql(
    comparisons: str, samples: str, keys: str, size: str = "0", with_error: bool = False
) -> str:
    """Build a query that runs Welch's t-test for each row of ``comparisons``.

    ``samples`` must have the key columns, ``side`` and ``value``.
    ``size`` is the magnitude of a derived value's operands; differences within its rounding error
    are treated as zero. ``with_error`` adds ``error``, the squared standard error.
    DuckDB has no t distribution, so its tail is integrated over the angle atan(t / sqrt(dof)).
    """
    tolerance = f"{DERIVED_TOLERANCE} * ({size})"
    sample_stats = ", ".join(f"""count(value) FILTER (side = '{side}') AS n_{side},
            avg(value) FILTER (side = '{side}') AS mean_{side},
            CASE WHEN min(value + {tolerance}) FILTER (side = '{side}')
                    < max(value - {tolerance}) FILTER (side = '{side}')
                THEN var_samp(value) FILTER (side = '{side}') / n_{side}
                ELSE 0 END AS error_{side}""" for side in "ab")
    return f"""
    SELECT {keys}, {"error," if with_error else ""} n_a, n_b, mean_a, mean_b, t, dof,
        2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * arc / 8 * list_sum(
            [pow(sin(arc / (1 + exp(step / 8))), dof - 1) / (2 + 2 * cosh(step / 8))
             FOR step IN range(-320, 321)]) AS p_value
    FROM (
        SELECT *, CASE WHEN n_a > 1 AND n_b > 1 THEN nullif(error_a + error_b, 0) END AS error,
            (mean_a - mean_b) / sqrt(error) AS t,
            error * error / (error_a * error_a / (n_a - 1) + error_b * error_b / (n_b - 1)) AS dof,
            atan2(sqrt(dof), abs(t)) AS arc
        FROM (SELECT {keys}, {sample_stats}
              FROM ({comparisons}) LEFT JOIN ({samples}) USING ({keys}) GROUP BY {keys}))"""
