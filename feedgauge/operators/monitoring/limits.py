"""Evaluate series against static baselines: control bands, outliers and per-check digests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    max_by,
    nanvl,
    size,
    when,
)

from feedgauge.functions.text import format_decimal, render_template, format_sorted_list
from feedgauge.operators.monitoring.series import SERIES_KEYS
from feedgauge.sources.outbox import DEFAULT_CHANNEL

# Distances from the mean in standard deviations. Only the outer limits raise alerts.
OUTER_SDS = 3.0
INNER_SDS = 1.96

OUTLIER, NORMAL = "outlier", "ok"
HIGH, LOW = "high", "low"

DIGEST_KIND = "digest"

# Built-in digest templates. Custom templates can use the same five placeholders.
ENGLISH_DIGEST = "Latest {metric} on {os}: {latest_value}\nOutliers: {outliers} [{ascending_outlier_starts}]"
RUSSIAN_DIGEST = (
    "Отчет на текущий момент ({os}): \n{metric}: {latest_value}, Выбросы : {outliers},"
    " Дата/время выбросов: {ascending_outlier_starts}"
)


def limit(num_sds: float) -> Column:
    """Return the control limit ``mean + num_sds * sd``."""
    return col("mean") + num_sds * col("sd")


def breach_direction(num_sds: float = OUTER_SDS) -> Column:
    """Return ``high`` or ``low`` if ``value`` is strictly outside the limits, otherwise null.

    Spark orders NaN above every number, so NaN is converted to null and never triggers a breach.
    """
    value, upper, lower = (
        nanvl(column, lit(None))
        for column in (col("value"), limit(num_sds), limit(-num_sds))
    )
    return when(value > upper, HIGH).when(value < lower, LOW)


def alert_channel(default: str = DEFAULT_CHANNEL) -> Column:
    """Return the check's ``channel``, or ``default`` if it is null."""
    return coalesce("channel", lit(default)).alias("channel")


def find_breaches(series: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return rows outside a check's limits, with the check columns and breach ``direction``."""
    return (
        series.join(baselines, SERIES_KEYS)
        .withColumn("direction", breach_direction())
        .filter(col("direction").isNotNull())
    )


def control_bands(
    series: DataFrame,
    baselines: DataFrame,
    outer_sds: float = OUTER_SDS,
    inner_sds: float = INNER_SDS,
) -> DataFrame:
    """Build control chart data per check: each value with its four limits and ``status``."""
    return series.join(baselines, SERIES_KEYS).select(
        "check_id",
        "bucket",
        *SERIES_KEYS,
        "value",
        limit(-outer_sds).alias("outer_low"),
        limit(-inner_sds).alias("inner_low"),
        limit(inner_sds).alias("inner_high"),
        limit(outer_sds).alias("outer_high"),
        when(breach_direction(outer_sds).isNull(), NORMAL)
        .otherwise(OUTLIER)
        .alias("status"),
    )


def build_check_digests(
    bands: DataFrame,
    baselines: DataFrame,
    default_channel: str = DEFAULT_CHANNEL,
    template: str = ENGLISH_DIGEST,
) -> DataFrame:
    """Build one digest row per check with its latest value, outliers and rendered ``text``.

    Checks without data are included. The collected list of outlier times is bounded by the
    monitoring window, at 48 entries per day.
    """
    check_summaries = bands.groupBy("check_id").agg(
        F.max("bucket").alias("latest_bucket"),
        max_by("value", "bucket").alias("latest_value"),
        collect_list(when(col("status") == OUTLIER, col("bucket"))).alias("times"),
    )
    outlier_times = coalesce("times", array())
    latest_text = when(isnull("latest_bucket"), "no data").otherwise(
        format_decimal(col("latest_value"), "0.####")
    )
    values = {name: col(name) for name in (*SERIES_KEYS, "outliers")}
    values |= {
        "latest_value": latest_text,
        "ascending_outlier_starts": col("outlier_times"),
    }
    return (
        baselines.join(check_summaries, "check_id", "left")
        .select(
            "check_id",
            *SERIES_KEYS,
            alert_channel(default_channel),
            "latest_bucket",
            "latest_value",
            size(outlier_times).cast("long").alias("outliers"),
            format_sorted_list(outlier_times).alias("outlier_times"),
        )
        .withColumn("text", render_template(template, values))
    )


def to_outbox_messages(digests: DataFrame, as_of: date) -> DataFrame:
    """Add the outbox message key columns to the output of :func:`build_check_digests`."""
    key_columns = {
        "as_of": lit(as_of),
        "kind": lit(DIGEST_KIND),
        "subject": col("check_id").cast("string"),
    }
    return digests.withColumns(key_columns)
