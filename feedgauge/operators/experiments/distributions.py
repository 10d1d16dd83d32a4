"""Histogram and percentile tables for inspecting metric distributions beyond the mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from feedgauge.functions.metrics import finite_or_null
from feedgauge.operators.experiments.units import user_weight
from feedgauge.operators.joins import skew_aware_join
from feedgauge.operators.shapes import unpivot_metrics
from feedgauge.session import materialize

DEFAULT_BINS = 50
DEFAULT_PERCENTS = (5, 25, 50, 75, 95, 99)

# Keep a value in its bin when floating-point rounding puts it just below the lower edge.
_EDGE_TOLERANCE = 1e-9


def histograms(
    values: DataFrame,
    by: Sequence[str] = ("exp_group",),
    bins: int = DEFAULT_BINS,
    listed_keys: bool = False,
) -> DataFrame:
    """Build a histogram of finite ``value`` rows per ``metric`` and ``by`` key, keeping empty bins.

    Histograms of the same metric share bin edges, so they can be overlaid. Input rows are units or
    cells. ``listed_keys`` indicates that the caller specified the metrics; see ``skew_aware_join``.
    """
    values = materialize(values).filter(finite_or_null(col("value")).isNotNull())
    edges = values.groupBy("metric").agg(
        F.min("value").alias("low"),
        ((F.max("value") - F.min("value")) / bins).alias("width"),
    )
    low = col("low")
    width = col("width")
    bin_number = col("bin")
    bin_offset = floor(try_divide(col("value") - low, width) + _EDGE_TOLERANCE)
    assigned_bin = least(coalesce(bin_offset, lit(0)) + 1, lit(bins)).cast("int")
    keys = ["metric", *by, "low", "width"]
    return (
        skew_aware_join(values, edges, ["metric"], listed_keys=listed_keys)
        .groupBy(*keys, assigned_bin.alias("bin"))
        .agg(F.sum(user_weight(values)).alias("users"))
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("bin", "users"))).alias("filled"))
        .withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .select(
            "metric",
            *by,
            "bin",
            (low + (bin_number - 1) * width).alias("bin_low"),
            (low + bin_number * width).alias("bin_high"),
            coalesce(try_element_at("filled", bin_number), lit(0)).alias("users"),
        )
    )


def compute_approx_quantiles(
    units: DataFrame,
    metrics: Sequence[str],
    percentiles: Sequence[int] = DEFAULT_PERCENTS,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles and the number of ``users`` per group and metric.

    Each task summarizes its own partition, so no group's values are collected in one place. Each
    result is an observed value with a rank error of at most ``relative_error`` times ``users``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        unpivot_metrics(units, ["exp_group"], metrics)
        .filter(col("value").isNotNull())
        .groupBy("exp_group", "metric")
        .agg(
            count("*").alias("users"),
            percentile_approx("value", probabilities, round(1 / relative_error)).alias(
                "value"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("exp_group", "metric", "users", inline(arrays_zip("pct", "value")))
        .select("exp_group", "metric", "pct", "users", "value")
    )
