"""Readouts for a single experiment: analyses that compare pairs of groups over one period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    regr_slope,
    sequence,
    when,
)

from feedgauge.functions.metrics import (
    action_counts,
    click_through_rate,
    is_action,
    rounding_error_bound,
    sum_columns,
)
from feedgauge.functions.segments import each_dimension, profile
from feedgauge.operators.experiments.comparisons import (
    PAIR,
    Pair,
    arms,
    expand_comparisons,
    get_distinct_groups,
    create_pairs_df,
    with_sides,
)
from feedgauge.operators.experiments.units import (
    MIN_ACTIVE_VIEWS,
    UNIT_KEYS,
    active_only,
    control_rate,
    filter_enrolled,
    linearized_metric_columns,
    compute_daily_unit_counts,
    compute_unit_metrics,
    compute_unit_metrics_by_period,
)
from feedgauge.operators.experiments.welch import (
    WELCH_RESULT,
    compare_means,
    unpivot_test_metrics,
    welch_test,
)
from feedgauge.operators.joins import skew_aware_join
from feedgauge.periods import Period, with_event_date, during
from feedgauge.session import materialize


def run_metric_tests(
    units: DataFrame, pairs: Sequence[Pair], metrics: Sequence[str]
) -> DataFrame:
    """Run one Welch test for each pair of groups and unit-level metric."""
    comparisons = expand_comparisons(
        create_pairs_df(units.sparkSession, pairs), "metric", metrics
    )
    return compare_means(
        comparisons, unpivot_test_metrics(units, ["exp_group"], metrics), on=["metric"]
    )


def run_linearized_tests(
    feed: DataFrame,
    period: Period,
    pre_period: Period,
    control: int,
    pairs: Sequence[Pair],
    pre_groups: Sequence[int],
) -> DataFrame:
    """Test each pair on click-through rate and on linearized likes, which is often more sensitive.

    All pairs are linearized at the control group's mean rate ``k``, even pairs without that group.
    ``pre_mean_ctr``, the pre-experiment mean rate of ``pre_groups``, is included for reference.
    """
    enrolled_events = filter_enrolled(
        feed, [control, *pre_groups, *get_distinct_groups(pairs)]
    )
    units_by_period = materialize(
        compute_unit_metrics_by_period(
            enrolled_events, {"before": pre_period, "during": period}
        )
    )
    units = units_by_period.filter(col("period") == "during")
    pre_units = filter_enrolled(
        units_by_period.filter(col("period") == "before"), pre_groups
    )
    k = control_rate(units, control)
    linearized = units.withColumns(linearized_metric_columns(k))
    return run_metric_tests(linearized, pairs, ["ctr", "linearized_likes"]).select(
        *PAIR,
        "metric",
        k.alias("k"),
        pre_units.agg(avg("ctr")).scalar().alias("pre_mean_ctr"),
        *WELCH_RESULT,
    )


def run_active_user_tests(
    feed: DataFrame,
    period: Period,
    pairs: Sequence[Pair],
    min_views: int = MIN_ACTIVE_VIEWS,
) -> DataFrame:
    """Test likes and click-through rate among the units with at least ``min_views`` views."""
    units = active_only(
        compute_unit_metrics(feed, period, get_distinct_groups(pairs)), min_views
    )
    return run_metric_tests(units, pairs, ["likes", "ctr"])


def run_cumulative_tests(
    feed: DataFrame, period: Period, pairs: Sequence[Pair]
) -> DataFrame:
    """Test cumulative click-through rate as of the end of each day in the period.

    No correction is made for repeated testing (peeking). A unit's running totals are forward-filled
    until its next active day; those days are exploded only after the last user-level shuffle.
    """
    unit_window = Window.partitionBy(*UNIT_KEYS).orderBy("event_date")
    valid_until = coalesce(
        date_sub(lead("event_date").over(unit_window), 1), lit(period.end)
    )
    cumulative_rates = (
        compute_daily_unit_counts(
            filter_enrolled(during(feed, period), get_distinct_groups(pairs))
        )
        .withColumns(
            {metric: F.sum(metric).over(unit_window) for metric in ("likes", "views")}
        )
        .withColumn("until", valid_until)
        .select(
            "exp_group",
            click_through_rate(),
            explode(sequence("event_date", "until")).alias("day"),
        )
    )
    comparisons = expand_comparisons(
        create_pairs_df(feed.sparkSession, pairs), "day", period.days()
    )
    return compare_means(
        comparisons.select("day", *PAIR), cumulative_rates, on=["day"], value="ctr"
    )


def run_segment_tests(feed: DataFrame, period: Period, pair: Pair) -> DataFrame:
    """Test click-through rate within each gender, OS and age band, using only that segment's rows."""
    segment_keys = ["dimension", "dimension_value"]
    rates = (
        filter_enrolled(during(feed, period), pair)
        .groupBy(*UNIT_KEYS, *profile())
        .agg(*action_counts())
        .repartition(*UNIT_KEYS)
        .select(*UNIT_KEYS, "likes", "views", each_dimension())
        .filter(col("dimension_value").isNotNull())
        .groupBy(*UNIT_KEYS, *segment_keys)
        .agg(*sum_columns("likes", "views"))
        .select("*", click_through_rate())
    )
    return welch_test(with_sides(rates, pair), segment_keys, "ctr")


def preperiod_adjusted_tests(
    feed: DataFrame, period: Period, pre_period: Period, pairs: Sequence[Pair]
) -> DataFrame:
    """Test likes with a CUPED adjustment for each user's pre-period likes (Deng et al. 2013).

    ``theta`` is the regression slope of likes on pre-period likes over both groups of a pair.
    Pre-period likes are summed per user, regardless of the user's group at the time.
    """
    likes = col("likes")
    pre_likes = col("earlier")
    units = materialize(
        with_event_date(during(feed, Period.covering(pre_period, period)))
        .filter(col("user_id").isNotNull())
        .groupBy(*UNIT_KEYS)
        .agg(
            bool_or(period.holds_day()).alias("took_part"),
            count_if(period.holds_day() & is_action("likes")).alias("likes"),
            count_if(pre_period.holds_day() & is_action("likes")).alias("earlier"),
        )
        .withColumn("earlier", F.sum(pre_likes).over(Window.partitionBy("user_id")))
        .filter(col("took_part") & col("exp_group").isin(get_distinct_groups(pairs)))
        .select("exp_group", "likes", "earlier")
    )
    comparisons = create_pairs_df(feed.sparkSession, pairs)
    # Safe to broadcast: only two rows per caller-supplied pair.
    samples = units.join(broadcast(arms(comparisons)), "exp_group")
    slope = when(
        F.min(pre_likes) < F.max(pre_likes), regr_slope(likes, pre_likes)
    ).otherwise(0.0)
    cuped_params = samples.groupBy(*PAIR).agg(
        slope.alias("theta"), avg(pre_likes).alias("centre")
    )
    theta, pre_mean = col("theta"), col("centre")
    adjusted = skew_aware_join(samples, cuped_params, PAIR).select(
        "*",
        (likes - theta * (pre_likes - pre_mean)).alias("value"),
        rounding_error_bound(likes, theta * pre_likes, theta * pre_mean),
    )
    results = welch_test(adjusted, [*PAIR, "theta"])
    return comparisons.join(results, PAIR, "left").fillna(0, ["theta", "n_a", "n_b"])
