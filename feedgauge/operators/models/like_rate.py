"""Empirical Bayes prediction of each user's future click-through rate.

A unit's prior mean is the current rate of its segment (group and OS), adjusted by the user's
pre-experiment odds ratio of liking relative to all users. Their likes in the experiment's first
days then update that prior. Two prior strengths, measured in views, control the shrinkage:
``alike`` reflects similarity between users, and ``steady`` the stability of a user's odds ratio
over time. Both are selected by maximizing the marginal likelihood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, try_divide, when

from feedgauge.functions.metrics import clamp, smoothed_ctr, total
from feedgauge.functions.special import beta_binomial_log_likelihood
from feedgauge.operators.experiments.comparisons import expand_comparisons
from feedgauge.operators.experiments.units import UNIT_KEYS
from feedgauge.operators.joins import skew_aware_join
from feedgauge.operators.models.trials import FITTED_DIGITS
from feedgauge.operators.shapes import count_by_period
from feedgauge.periods import Period
from feedgauge.session import materialize

_SEGMENT_KEYS = ["exp_group", "os"]
_PRIOR_STRENGTHS = [3.0, 10.0, 30.0, 100.0, 300.0, 1000.0, 3000.0]
# Number of views at which a user gets half the maximum weight in a segment's rate.
_HALF_WEIGHT_VIEWS = 20
# Pseudo-count of users that shrinks segment rates toward the group's, and those toward the overall.
_PRIOR_USERS = 5.0
_EPSILON = 1e-6


def predict_rates(
    feed: DataFrame, history: Period, training: Period, holdout: Period
) -> DataFrame:
    """Return ``predicted_ctr`` and holdout views and likes for each unit with views in ``holdout``.

    ``history`` precedes the experiment and ``training`` covers its first days. No ``holdout`` data
    leaks into the predictions.
    """
    if not history.end < training.start <= training.end < holdout.start:
        raise ValueError("History, training and holdout must follow each other")
    units = materialize(_build_unit_features(feed, history, training, holdout))
    history_baseline, training_baseline = units.agg(
        _baseline_rate("past_"), _baseline_rate("")
    ).first()
    units = skew_aware_join(
        units, _compute_segment_rates(units, training_baseline), _SEGMENT_KEYS
    )

    log_likelihood = beta_binomial_log_likelihood(col("prior"), col("strength"))
    # Units with identical features have the same likelihood, so deduplicate before the grid search.
    cells = units.groupBy(
        "segment_ctr", "past_views", "past_likes", "views", "likes"
    ).count()
    mean_log_likelihood = F.sum(col("count") * log_likelihood) / F.sum("count")
    candidates = expand_comparisons(
        expand_comparisons(cells, "alike", _PRIOR_STRENGTHS), "steady", _PRIOR_STRENGTHS
    )
    best_fit = (
        _with_prior(candidates, history_baseline)
        .groupBy("alike", "steady")
        .agg(F.round(mean_log_likelihood, FITTED_DIGITS).alias("fit"))
        .agg(F.max(struct("fit", "alike", "steady")))
        .first()[0]
    )
    best_params = {
        name: lit(best_fit[name] if best_fit else _PRIOR_STRENGTHS[0])
        for name in ("alike", "steady")
    }
    predicted_ctr = F.round(smoothed_ctr(col("prior"), col("strength")), FITTED_DIGITS)
    return (
        _with_prior(units.withColumns(best_params), history_baseline)
        .filter(col("next_views") > 0)
        .select(
            *UNIT_KEYS,
            col("next_views").alias("views"),
            col("next_likes").alias("likes"),
            clamp(predicted_ctr, _EPSILON, 1 - _EPSILON).alias("predicted_ctr"),
        )
    )


def _build_unit_features(
    feed: DataFrame, history: Period, training: Period, holdout: Period
) -> DataFrame:
    """Compute each unit's views and likes in the three periods, and the user's primary OS.

    Likes are capped at views. Historical counts cover all of the user's groups, including null.
    """
    periods = {"past_": history, "": training, "next_": holdout}
    user_window = Window.partitionBy("user_id")
    period = col("period")
    pre_holdout_usage = when(period != "next_", struct("views", "os"))
    count_exprs = [
        total(when(period == prefix, col(count_col))).alias(f"{prefix}{count_col}")
        for prefix in periods
        for count_col in ("views", "likes")
    ]
    return (
        count_by_period(
            feed.filter(col("user_id").isNotNull()), [*UNIT_KEYS, "os"], periods
        )
        .repartition("user_id")
        .groupBy(*UNIT_KEYS)
        .agg(*count_exprs, F.max(pre_holdout_usage).alias("main"))
        .withColumns(
            {
                name: F.sum(name).over(user_window)
                for name in ("past_views", "past_likes")
            }
        )
        .withColumn("os", coalesce(F.max("main").over(user_window)["os"], lit("")))
        .withColumns({f"{p}likes": least(f"{p}likes", f"{p}views") for p in periods})
        .filter(col("exp_group").isNotNull() & (col("views") + col("next_views") > 0))
        .drop("main")
    )


def _bounded_weighted_sum(count_col: str, prefix: str = "") -> Column:
    """Sum a count column with bounded per-user weights, so no single account dominates a rate."""
    return total(
        col(f"{prefix}{count_col}") / (col(f"{prefix}views") + _HALF_WEIGHT_VIEWS)
    )


def _baseline_rate(prefix: str) -> Column:
    rate = coalesce(
        try_divide(
            _bounded_weighted_sum("likes", prefix),
            _bounded_weighted_sum("views", prefix),
        ),
        lit(0.5),
    )
    return clamp(F.round(rate, FITTED_DIGITS), _EPSILON, 1 - _EPSILON)


def _compute_segment_rates(units: DataFrame, baseline: float) -> DataFrame:
    group_window = Window.partitionBy("exp_group")
    likes = F.sum("likes").over(group_window)
    views = F.sum("views").over(group_window)
    group_rate = (likes + _PRIOR_USERS * baseline) / (views + _PRIOR_USERS)
    return (
        units.groupBy(*_SEGMENT_KEYS)
        .agg(
            _bounded_weighted_sum("likes").alias("likes"),
            _bounded_weighted_sum("views").alias("views"),
        )
        .select(
            *_SEGMENT_KEYS,
            F.round(smoothed_ctr(group_rate, _PRIOR_USERS), FITTED_DIGITS),
        )
        .toDF(*_SEGMENT_KEYS, "segment_ctr")
    )


def _with_prior(units: DataFrame, history_baseline: float) -> DataFrame:
    """Add the mean (``prior``) and concentration (``strength``) of each unit's beta prior."""
    pseudo_count = col("alike")
    likes = col("past_likes")
    views = col("past_views")
    success_weight = col("segment_ctr") * (likes / history_baseline + pseudo_count)
    failure_weight = (1 - col("segment_ctr")) * (
        (views - likes) / (1 - history_baseline) + pseudo_count
    )
    return units.withColumns(
        {
            "prior": clamp(
                success_weight / (success_weight + failure_weight),
                _EPSILON,
                1 - _EPSILON,
            ),
            "strength": 1 / (1 / (pseudo_count + views) + 1 / col("steady")),
        }
    )
