"""Welch's two-sided t-test for unequal variances (Welch 1947).

The test needs only each side's count, mean and variance, which Spark aggregates map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from feedgauge.functions.metrics import deterministic_sum, total
from feedgauge.functions.special import student_t_p_value
from feedgauge.operators.experiments.comparisons import (
    SIDES,
    when_side,
    join_group_stats,
)
from feedgauge.operators.shapes import unpivot_metrics

SIGNIFICANCE = 0.05
WELCH_RESULT = ["n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p_value"]

# Rounding error bounds for a sum of squares: relative to the sum, and absolute per decimal term.
_SQUARES_NOISE = 1e-14
_TERM_NOISE = 2e-18


def moment_aggregates(df: DataFrame, value: Column, suffix: str = "") -> list[Column]:
    """Return ``n``, ``mean`` and ``var`` aggregates over the non-null values of units or cells.

    Constant values get a variance of exactly 0, since rounding error would look like a huge effect.
    If ``df`` has a ``noise`` column (see :func:`rounding_error_bound`), values that agree within
    those bounds are treated as equal.
    """
    if "users" in df.columns:
        weight = when(value.isNotNull(), col("users"))
        n = total(weight)
        value_sum = deterministic_sum(weight * value)
        mean, variance = mean_and_variance(
            n, value_sum, deterministic_sum(weight * value**2)
        )
    else:
        n = count(value)
        mean = avg(value)
        variance = var_samp(value)
    error_bound = col("noise") if "noise" in df.columns else lit(0)
    variance = when(
        F.min(value + error_bound) < F.max(value - error_bound), variance
    ).otherwise(0.0)
    return [
        n.alias(f"n{suffix}"),
        mean.alias(f"mean{suffix}"),
        variance.alias(f"var{suffix}"),
    ]


def mean_and_variance(
    n: Column, value_sum: Column, sum_of_squares: Column
) -> tuple[Column, Column]:
    """Compute the mean and sample variance of ``n`` values from their sum and sum of squares.

    A variance within the rounding error of those sums is set to 0.
    """
    mean = try_divide(value_sum, n)
    squared_deviations = sum_of_squares - value_sum * mean
    exceeds_tolerance = (
        squared_deviations > _SQUARES_NOISE * sum_of_squares + _TERM_NOISE * n
    )
    return mean, when(
        exceeds_tolerance, try_divide(squared_deviations, n - 1)
    ).otherwise(0.0)


def moments_from_sums(side: str) -> dict[str, Column]:
    """Compute a side's mean and variance from its ``n``, ``sum`` and ``squares`` columns."""
    sums = [col(f"{name}_{side}").cast("double") for name in ("n", "sum", "squares")]
    mean, variance = mean_and_variance(*sums)
    return {f"mean_{side}": mean, f"var_{side}": variance}


def with_welch_statistics(moments: DataFrame) -> DataFrame:
    """Add ``standard_error``, ``t`` (a minus b), ``dof`` and ``p_value`` to both sides' moments.

    All four are null if either side has fewer than two values or both sides are constant.
    """
    n_a, n_b = col("n_a"), col("n_b")
    mean_var_a = try_divide("var_a", n_a)
    mean_var_b = try_divide("var_b", n_b)
    diff_var = mean_var_a + mean_var_b
    is_testable = (n_a > 1) & (n_b > 1) & (diff_var > 0)
    t = (col("mean_a") - col("mean_b")) / sqrt(diff_var)
    dof = 1 / (
        (mean_var_a / diff_var) ** 2 / (n_a - 1)
        + (mean_var_b / diff_var) ** 2 / (n_b - 1)
    )
    stats = {"standard_error": sqrt(diff_var), "t": t, "dof": dof}
    tests = moments.withColumns(
        {name: when(is_testable, value) for name, value in stats.items()}
    )
    return tests.withColumn("p_value", student_t_p_value(col("t"), col("dof")))


def welch_test(
    samples: DataFrame, by: Sequence[str] = (), value: str = "value"
) -> DataFrame:
    """Run Welch's t-test per ``by`` key on units or cells with a ``side`` column."""
    aggs_a, aggs_b = (
        moment_aggregates(samples, when_side(side, value), f"_{side}") for side in SIDES
    )
    return with_welch_statistics(samples.groupBy(*by).agg(*aggs_a, *aggs_b)).select(
        *by, *WELCH_RESULT
    )


def compute_group_moments(
    df: DataFrame, on: Sequence[str] = (), value: str = "value"
) -> DataFrame:
    """Compute :func:`moment_aggregates` per ``on`` key and ``exp_group``."""
    return df.groupBy(*on, "exp_group").agg(*moment_aggregates(df, col(value)))


def compare_moments(
    comparisons: DataFrame, group_moments: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Test each comparison using :func:`compute_group_moments` output, joined by group and ``on``."""
    paired_moments = join_group_stats(comparisons, group_moments, on).fillna(
        0, ["n_a", "n_b"]
    )
    return with_welch_statistics(paired_moments).select(
        *comparisons.columns, *WELCH_RESULT
    )


def compare_means(
    comparisons: DataFrame,
    samples: DataFrame,
    on: Sequence[str] = (),
    value: str = "value",
) -> DataFrame:
    """Test each comparison using the ``samples`` that match its two groups and ``on`` keys.

    Samples are pre-aggregated per group, so comparisons of the same groups reuse their moments.
    """
    return compare_moments(comparisons, compute_group_moments(samples, on, value), on)


def unpivot_test_metrics(
    units: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Apply :func:`unpivot_metrics` and add ``noise`` from ``<metric>_noise``, defaulting to 0."""
    noise_cols = {
        name: f"{name}_noise" for name in metrics if f"{name}_noise" in units.columns
    }
    noise_exprs = [
        when(col("metric") == name, col(column)) for name, column in noise_cols.items()
    ]
    unpivoted = unpivot_metrics(units, [*keys, *noise_cols.values()], metrics)
    return unpivoted.withColumn("noise", coalesce(*noise_exprs, lit(0.0))).drop(
        *noise_cols.values()
    )


def rejected_percent(significance: float = SIGNIFICANCE) -> Column:
    """Aggregate the percentage of significant tests. Null p-values count toward the denominator."""
    return 100.0 * count_if(col("p_value") < significance) / count("*")
