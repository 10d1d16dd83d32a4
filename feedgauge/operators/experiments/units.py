"""The unit-level input table for all experiment tests, and the metrics derived from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from feedgauge.functions.metrics import (
    action_counts,
    click_through_rate,
    rounding_error_bound,
    smoothed_ctr,
    sum_columns,
)
from feedgauge.operators.joins import skew_aware_join
from feedgauge.operators.shapes import unpivot_metrics, count_by_period
from feedgauge.periods import Period, with_event_date, during
from feedgauge.session import materialize

UNIT_KEYS = ["user_id", "exp_group"]
RATE_METRICS = ("ctr", "smoothed_ctr")

# Minimum views in a period for a user to count as active.
MIN_ACTIVE_VIEWS = 30
# Pseudocount of views added to every user for CTR smoothing.
SMOOTHING_VIEWS = 5.0


def filter_enrolled(feed: DataFrame, groups: Sequence[int] | None = None) -> DataFrame:
    """Keep rows with a non-null user and experiment group, optionally limited to ``groups``."""
    group = col("exp_group")
    in_group = group.isNotNull() if groups is None else group.isin(*groups)
    return feed.filter(col("user_id").isNotNull() & in_group)


def compute_unit_metrics(
    feed: DataFrame, period: Period, groups: Sequence[int] | None = None
) -> DataFrame:
    """Compute likes, views and click-through rate for each unit with a feed row in the period."""
    return (
        filter_enrolled(during(feed, period), groups)
        .groupBy(*UNIT_KEYS)
        .agg(*action_counts())
        .select(*UNIT_KEYS, "likes", "views", click_through_rate())
    )


def compute_unit_metrics_by_period(
    feed: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Compute the metrics of :func:`compute_unit_metrics` for several named periods in one scan."""
    return count_by_period(filter_enrolled(feed), UNIT_KEYS, periods).select(
        "*", click_through_rate()
    )


def compute_daily_unit_counts(feed: DataFrame) -> DataFrame:
    """Count views and likes per unit and day, a grain that can be rolled up to any period."""
    return (
        filter_enrolled(with_event_date(feed))
        .groupBy("event_date", *UNIT_KEYS)
        .agg(*action_counts())
    )


def active_only(units: DataFrame, min_views: int = MIN_ACTIVE_VIEWS) -> DataFrame:
    """Keep rows with at least ``min_views`` views."""
    return units.filter(col("views") >= min_views)


def to_cells(units: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Aggregate units with the same likes and views into one row (a cell) with a ``users`` count.

    Cells suffice for ranking, resampling and model fitting, and reduce billions of rows to millions.
    """
    return units.groupBy(*by, "likes", "views").agg(count("*").alias("users"))


def summarize_groups(units: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Compute user counts, total views and likes, mean user CTR and pooled CTR per group."""
    return (
        units.groupBy(*by)
        .agg(
            count("*").alias("users"),
            count("ctr").alias("users_with_views"),
            *sum_columns("views", "likes"),
            avg("ctr").alias("mean_ctr"),
        )
        .withColumn("pooled_ctr", click_through_rate())
    )


def user_weight(df: DataFrame) -> Column:
    """Return the number of users each row represents: ``users`` for cells, 1 for units."""
    return col("users") if "users" in df.columns else lit(1)


def pooled_rate(weight: Column | int = 1) -> Column:
    """Return an aggregate of total likes over total views, weighting each row by ``weight``."""
    return try_divide(F.sum(weight * col("likes")), F.sum(weight * col("views")))


def with_group_rate(
    df: DataFrame, by: Sequence[str] = ("exp_group",), listed_keys: bool = False
) -> DataFrame:
    """Add ``group_ctr``, the total likes over the total views of a unit's or cell's group."""
    df = materialize(df)
    rates = df.groupBy(*by).agg(pooled_rate(user_weight(df)).alias("group_ctr"))
    return skew_aware_join(df, rates, by, listed_keys=listed_keys)


def with_smoothed_rate(
    df: DataFrame,
    by: Sequence[str] = ("exp_group",),
    strength: float = SMOOTHING_VIEWS,
    listed_keys: bool = False,
) -> DataFrame:
    """Add ``smoothed_ctr``, which shrinks low-view users' rates toward :func:`with_group_rate`."""
    smoothed = smoothed_ctr(col("group_ctr"), strength)
    return with_group_rate(df, by, listed_keys).withColumns(
        {"ctr": click_through_rate(), "smoothed_ctr": smoothed}
    )


def unpivot_rates(
    cells: DataFrame, by: Sequence[str] = ("exp_group",), listed_keys: bool = False
) -> DataFrame:
    """Unpivot each cell's raw and smoothed rates to ``metric`` and ``value``, keeping ``users``."""
    smoothed = with_smoothed_rate(cells, by, listed_keys=listed_keys)
    return unpivot_metrics(smoothed, [*by, "users"], RATE_METRICS)


def control_rate(units: DataFrame, control: int, pooled: bool = False) -> Column:
    """Return the control group's mean user CTR, or its pooled CTR, as a scalar subquery."""
    rate = pooled_rate() if pooled else avg("ctr")
    return units.filter(col("exp_group") == control).agg(rate).scalar()


def linearized_likes(rate: Column) -> Column:
    """Return likes minus expected likes at ``rate``, making the ratio metric additive over users."""
    return col("likes") - rate * col("views")


def linearized_metric_columns(rate: Column) -> dict[str, Column]:
    """Return the columns needed to test :func:`linearized_likes`: value and rounding error bound."""
    error_bound = rounding_error_bound(col("likes"), rate * col("views"))
    return {
        "linearized_likes": linearized_likes(rate),
        "linearized_likes_noise": error_bound,
    }


def with_linearized_likes(units: DataFrame, control: int) -> DataFrame:
    """Add likes linearized at the control group's mean rate, and at its pooled rate."""
    units = materialize(units)
    return units.withColumns(
        {
            "linearized": linearized_likes(control_rate(units, control)),
            "linearized_pooled": linearized_likes(
                control_rate(units, control, pooled=True)
            ),
        }
    )
