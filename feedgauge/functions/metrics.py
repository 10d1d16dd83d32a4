"""Count and ratio metrics shared by all reports and experiments."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

# Maps each count metric to the exact ``action`` value it counts.
COUNTED_ACTIONS = {"views": "view", "likes": "like"}

# Doubles cast to this type can be added and subtracted without further rounding error.
EXACT_SUM_TYPE = "decimal(38,18)"

# Relative tolerance for rounding error in values derived from a fitted mean or slope.
DERIVED_TOLERANCE = 1e-10


def is_action(metric: str) -> Column:
    """Return whether a feed row counts toward ``metric`` (``views`` or ``likes``)."""
    return col("action") == COUNTED_ACTIONS[metric]


def action_counts() -> list[Column]:
    """Return the ``views`` and ``likes`` aggregates for feed rows. Other actions are ignored."""
    return [count_if(is_action(metric)).alias(metric) for metric in COUNTED_ACTIONS]


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a :func:`total` for each column, aliased to the column name."""
    return [total(column).alias(column) for column in columns]


def deterministic_sum(value: Column) -> Column:
    """Return a :func:`total` of doubles that is identical regardless of row order.

    Values are summed as decimals with a scale of 18, which suits rates and their squares.
    """
    return total(value.cast(EXACT_SUM_TYPE)).cast("double")


def rounding_error_bound(*operands: Column) -> Column:
    """Return ``noise``, the rounding error bound for a sum or difference of the operands."""
    return (DERIVED_TOLERANCE * sum(map(F.abs, operands))).alias("noise")


def click_through_rate() -> Column:
    """Return ``ctr`` (likes per view), or null if no views. Lost view events can push it over 1."""
    return try_divide("likes", "views").alias("ctr")


def monitoring_ctr() -> Column:
    """Return ``ctr`` for monitoring; likes with zero views yield infinity to breach a threshold."""
    has_only_likes = (col("views") == 0) & (col("likes") > 0)
    return when(has_only_likes, math.inf).otherwise(click_through_rate()).alias("ctr")


def smoothed_ctr(prior: Column, strength: Column | float) -> Column:
    """Return likes per view, smoothed with ``strength`` pseudo-views at the ``prior`` rate."""
    return try_divide(col("likes") + strength * prior, col("views") + strength)


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))
