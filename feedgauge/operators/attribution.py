"""Mix and rate decomposition of day-over-day click-through rate changes by segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from feedgauge.functions.metrics import COUNTED_ACTIONS, action_counts, total
from feedgauge.functions.segments import each_dimension, profile
from feedgauge.operators.joins import skew_aware_join
from feedgauge.periods import with_event_date
from feedgauge.session import materialize

# Lag of each comparison period, in days before the reporting date.
_LAGS = {"now": 0, "then": 1}


def rate_change_by_segment(feed: DataFrame) -> DataFrame:
    """Decompose each segment's ``contribution`` to the day-over-day change in the pooled rate.

    ``mix_effect`` is the effect of the segment's change in view share (``share_change``) at its
    previous rate, and ``rate_effect`` is the remainder. Rates are centered on the previous day's
    overall rate, so an average segment that only grows contributes zero. Within each dimension,
    contributions sum to the total change. A day is reported only if both days have views.
    """
    profile_counts = materialize(
        with_event_date(feed.filter(col("action").isin(*COUNTED_ACTIONS.values())))
        .groupBy("event_date", *profile())
        .agg(*action_counts())
    )
    lagged = profile_counts.withColumn(
        "lag", explode(lit(list(_LAGS.values())))
    ).withColumn("day", date_add("event_date", col("lag")))
    segments = lagged.select("*", each_dimension()).groupBy(
        "day", "dimension", "dimension_value"
    )
    daily_totals = lagged.groupBy("day").agg(*_counts_by_lag("all_"))
    daily_totals = daily_totals.filter("all_views_now > 0 AND all_views_then > 0")

    baseline_rate = col("all_likes_then") / col("all_views_then")
    shares, weighted_lifts = {}, {}
    for period in _LAGS:
        likes, views, all_views = (
            col(f"{c}_{period}") for c in ("likes", "views", "all_views")
        )
        shares[period], weighted_lifts[period] = (
            views / all_views,
            (likes - baseline_rate * views) / all_views,
        )
    share_change, contribution = (
        values["now"] - values["then"] for values in (shares, weighted_lifts)
    )
    mix_effect = zeroifnull(
        share_change * (try_divide("likes_then", "views_then") - baseline_rate)
    )
    return skew_aware_join(
        segments.agg(*_counts_by_lag()), daily_totals, ["day"]
    ).select(
        "day",
        "dimension",
        "dimension_value",
        share_change.alias("share_change"),
        contribution.alias("contribution"),
        mix_effect.alias("mix_effect"),
        (contribution - mix_effect).alias("rate_effect"),
    )


def _counts_by_lag(prefix: str = "") -> list[Column]:
    return [
        total(when(col("lag") == lag, col(metric))).alias(f"{prefix}{metric}_{period}")
        for period, lag in _LAGS.items()
        for metric in COUNTED_ACTIONS
    ]
