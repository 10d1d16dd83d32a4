"""Empirical distributions of views and click-through rate from historical events."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    inline,
    least,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from feedgauge.functions.metrics import (
    action_counts,
    clamp,
    click_through_rate,
    sum_columns,
)
from feedgauge.operators.activity import USER_DAY_KEY
from feedgauge.operators.experiments.units import MIN_ACTIVE_VIEWS
from feedgauge.operators.experiments.welch import SIGNIFICANCE
from feedgauge.operators.ordering import with_shares
from feedgauge.operators.shapes import count_by_period
from feedgauge.periods import Period, with_event_date, during
from feedgauge.session import materialize

ALL_USERS, ACTIVE_USERS = "all", "active"
TARGET_POWER = 0.8


@dataclass(frozen=True)
class Pools:
    """Sampling pools: frequency tables of ``views`` and ``ctr``, with counts in ``users``."""

    views: DataFrame
    rates: DataFrame


def compute_user_metrics(feed: DataFrame, period: Period) -> DataFrame:
    """Compute views, likes and click-through rate per user, across experiment groups."""
    counts = (
        _drop_null_users(during(feed, period)).groupBy("user_id").agg(*action_counts())
    )
    return counts.select("*", click_through_rate())


def views_distribution(feed: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Compute the count and share of ``users`` for each ``views`` value in each named period."""
    frequencies = (
        count_by_period(_drop_null_users(feed), ["user_id"], periods)
        .groupBy("period", "views")
        .agg(count("*").alias("users"))
    )
    return with_shares(frequencies, "views", by=["period"])


def compute_daily_rate_distribution(feed: DataFrame, period: Period) -> DataFrame:
    """Compute the count and share of user-days for each ``ctr``, excluding those without views."""
    frequencies = (
        _compute_daily_user_metrics(feed, period)
        .filter(col("views") > 0)
        .groupBy("ctr")
        .agg(count("*").alias("users"))
    )
    return with_shares(frequencies, "ctr")


def build_history_pools(feed: DataFrame, period: Period) -> Pools:
    """Build both pools in one scan. Rates are capped at 1 because they serve as probabilities."""
    return build_pools_and_audience(feed, period, period)[0]


def build_pools_and_audience(
    feed: DataFrame, history_period: Period, audience_period: Period
) -> tuple[Pools, DataFrame]:
    """Build the sampling pools and count the audience in one scan.

    Returns the same pools as :func:`build_history_pools` and a single-row DataFrame with the number
    of ``users`` in ``audience_period``.
    """
    in_history = history_period.holds_day()
    in_audience = audience_period.holds_day()
    daily_rate = when(in_history & (col("views") > 0), clamp(col("ctr"), 0.0, 1.0))
    # Per-user array layout: audience flag, total views, then at most one rate per day.
    user_summary = array(
        F.max(when(in_audience, 1.0)), F.sum(when(in_history, col("views")))
    )
    frequencies = materialize(
        _compute_daily_user_metrics(
            feed, Period.covering(history_period, audience_period)
        )
        .filter(in_history | in_audience)
        .groupBy("user_id")
        .agg(concat(user_summary, collect_list(daily_rate)).alias("entries"))
        .select(posexplode("entries").alias("position", "value"))
        .dropna()
        .groupBy(least("position", lit(2)).alias("kind"), "value")
        .agg(count("*").alias("users"))
    )
    audience, views, rates = (
        frequencies.filter(col("kind") == kind) for kind in range(3)
    )
    pools = Pools(
        views=views.select(col("value").cast("long").alias("views"), "users"),
        rates=rates.select(col("value").alias("ctr"), "users"),
    )
    return pools, audience.agg(*sum_columns("users"))


def compute_mde_multiplier(
    power: float = TARGET_POWER, significance: float = SIGNIFICANCE
) -> float:
    """Return the minimum detectable effect in standard errors, rounded to 6 decimal places."""
    normal = NormalDist()
    return round(normal.inv_cdf(1 - significance / 2) + normal.inv_cdf(power), 6)


def compute_minimum_detectable_effects(
    user_metrics: DataFrame,
    power: float = TARGET_POWER,
    significance: float = SIGNIFICANCE,
    min_active_views: int = MIN_ACTIVE_VIEWS,
) -> DataFrame:
    """Compute each metric's minimum detectable effect with users split into two equal arms."""
    scenario_filters = {
        ALL_USERS: lit(True),
        ACTIVE_USERS: col("views") >= min_active_views,
    }
    stat_structs = []
    for metric in ("views", "likes", "ctr"):
        for scenario, condition in scenario_filters.items():
            value = when(condition, col(metric))
            stat_structs.append(
                struct(
                    lit(metric).alias("metric"),
                    lit(scenario).alias("scenario"),
                    count(value).alias("users"),
                    avg(value).alias("mean"),
                    stddev_samp(value).alias("sd"),
                )
            )
    standard_error = col("sd") * sqrt(try_divide(lit(4), "users"))
    return (
        user_metrics.agg(array(*stat_structs).alias("rows"))
        .select(inline("rows"))
        .withColumn(
            "effect", compute_mde_multiplier(power, significance) * standard_error
        )
        .withColumn("relative_effect", try_divide("effect", "mean"))
    )


def _drop_null_users(feed: DataFrame) -> DataFrame:
    return feed.filter(col("user_id").isNotNull())


def _compute_daily_user_metrics(feed: DataFrame, period: Period) -> DataFrame:
    counts = (
        with_event_date(_drop_null_users(during(feed, period)))
        .groupBy(*USER_DAY_KEY)
        .agg(*action_counts())
    )
    return counts.select("*", click_through_rate())
