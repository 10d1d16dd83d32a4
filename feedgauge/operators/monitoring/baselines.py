"""Fit static, sigma-clipped and rolling baselines from the metric series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    shiftrightunsigned,
    stddev_samp,
    when,
    xxhash64,
)

from feedgauge.functions.clock import BUCKETS_PER_DAY, bucket_number
from feedgauge.functions.metrics import finite_or_null
from feedgauge.operators.monitoring.limits import NORMAL, OUTER_SDS, OUTLIER
from feedgauge.operators.monitoring.series import SERIES_KEYS, group_by_bucket
from feedgauge.sources.schemas import BASELINES_SCHEMA

# Prevents floating-point error from flagging values in a constant series as outliers.
TOLERANCE = 1e-9
UNKNOWN = "unknown"

_CLIPPED_SCHEMA = "os string, metric string, kept long, removed long, rounds int, mean double, sd double"


def fit_baselines(series: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each series' finite values."""
    return (
        _filter_finite_values(series)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("buckets"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("sd"),
        )
    )


def as_checks(baselines: DataFrame) -> DataFrame:
    """Convert fitted baselines with a non-null ``sd`` to monitoring checks.

    ``check_id`` is a hash of the series keys, so it is stable across refits.
    """
    check_id = shiftrightunsigned(xxhash64(*SERIES_KEYS), 1)
    return (
        baselines.filter(col("sd").isNotNull())
        .withColumns({"check_id": check_id, "channel": lit(None).cast("string")})
        .select(*BASELINES_SCHEMA)
    )


def fit_clipped_baselines(series: DataFrame, num_sds: float = OUTER_SDS) -> DataFrame:
    """Fit baselines robust to past incidents by sigma clipping until no outliers remain.

    Series converge independently and have only 48 values per day, so each is iterated within a
    single task. This takes one shuffle instead of one Spark job per iteration.
    """

    def sigma_clip(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values = np.sort(table["value"].to_numpy())
        iterations = 0
        while len(values) > 1:
            is_inlier = (
                np.abs(values - values.mean())
                <= num_sds * values.std(ddof=1) + TOLERANCE
            )
            if is_inlier.all():
                break
            values = values[is_inlier]
            iterations = iterations + 1
        return pa.table(
            {
                "os": [key[0]],
                "metric": [key[1]],
                "kept": [len(values)],
                "removed": [len(table) - len(values)],
                "rounds": pa.array([iterations], pa.int32()),
                "mean": [values.mean()],
                "sd": pa.array(
                    [values.std(ddof=1) if len(values) > 1 else None], pa.float64()
                ),
            }
        )

    values = _filter_finite_values(series).select(*SERIES_KEYS, "value")
    return values.groupBy(*SERIES_KEYS).applyInArrow(sigma_clip, _CLIPPED_SCHEMA)


def detect_seasonal_outliers(
    series: DataFrame, lookback_days: int = 7, min_history: int = 5
) -> DataFrame:
    """Return outliers relative to the same time of day over the previous ``lookback_days`` days."""
    seasonal_window = (
        Window.partitionBy(*SERIES_KEYS, pmod(bucket_number(), BUCKETS_PER_DAY))
        .orderBy(bucket_number())
        .rangeBetween(-lookback_days * BUCKETS_PER_DAY, -1)
    )
    history_stats = _history_stats(finite_or_null(col("value")), seasonal_window)
    return series.select(*SERIES_KEYS, "bucket", "value", *history_stats).filter(
        (col("history_buckets") >= min_history) & _is_outlier("value")
    )


def compute_rolling_user_status(
    feed: DataFrame, lookback_buckets: int = BUCKETS_PER_DAY, min_history: int = 12
) -> DataFrame:
    """Compare distinct users per OS and bucket with the previous ``lookback_buckets`` buckets.

    Unlike with event counts, a single high-volume account cannot mask a drop in users.
    """
    trailing_window = (
        Window.partitionBy("os")
        .orderBy(bucket_number())
        .rangeBetween(-lookback_buckets, -1)
    )
    status = (
        when(col("history_buckets") < min_history, UNKNOWN)
        .when(_is_outlier("users"), OUTLIER)
        .otherwise(NORMAL)
    )
    return (
        group_by_bucket(feed.filter(col("os").isNotNull() & col("user_id").isNotNull()))
        .agg(count_distinct("user_id").alias("users"))
        .select("os", "bucket", "users", *_history_stats(col("users"), trailing_window))
        .withColumn("status", status)
    )


def _filter_finite_values(series: DataFrame) -> DataFrame:
    return series.filter(finite_or_null(col("value")).isNotNull())


def _history_stats(value: Column, window: WindowSpec) -> list[Column]:
    return [
        count(value).over(window).alias("history_buckets"),
        avg(value).over(window).alias("mean"),
        stddev_samp(value).over(window).alias("sd"),
    ]


def _is_outlier(column: str) -> Column:
    return F.abs(col(column) - col("mean")) > OUTER_SDS * col("sd") + TOLERANCE
