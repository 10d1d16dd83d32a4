"""Forecast a day's half-hourly traffic to provide expected values for monitoring.

Each count is modeled as the product of two components. The *level* is a source's total daily
traffic, which has weekly seasonality and a trend. The *intraday profile* is a series' share of that
level in each 30-minute bucket. Both are medians over past days, so the forecast is robust to
incidents and transient changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    sequence,
    sqrt,
    when,
)

from feedgauge.functions.clock import BUCKET, BUCKETS_PER_DAY
from feedgauge.operators.monitoring.series import SERIES_KEYS, build_metric_series
from feedgauge.operators.quality import KNOWN_SYSTEMS
from feedgauge.periods import Period, during
from feedgauge.session import materialize
from feedgauge.sources.tables import create_parameter_table

SOURCE_OF_METRIC = {"views": "feed", "likes": "feed", "messages": "messages"}

# A bucket is an incident if it deviates from its median count by more than this fraction plus a
# Poisson noise margin.
_INCIDENT_SHARE = 0.5
_NOISE_SDS = 4


def forecast_day(
    feed: DataFrame,
    messages: DataFrame,
    day: date,
    systems: Sequence[str] = KNOWN_SYSTEMS,
    lookback_weeks: int = 4,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` counts for each OS, metric and bucket of ``day``.

    The forecast uses only the ``lookback_weeks`` weeks before ``day``.
    """
    grid = materialize(
        _build_count_grid(feed, messages, day, systems, 7 * lookback_weeks)
    )
    history = _with_levels(grid.filter(col("days_back") > 0))
    intraday_profile = history.groupBy("source", *SERIES_KEYS, "slot").agg(
        F.median(col("count") / col("level")).alias("share")
    )
    return (
        grid.filter(col("days_back") == 0)
        .join(intraday_profile, ["source", *SERIES_KEYS, "slot"], "left")
        .join(_forecast_level(history), "source", "left")
        .select(
            *SERIES_KEYS,
            "bucket",
            col("count").alias("actual"),
            coalesce(col("level") * col("share"), lit(0.0)).alias("forecast"),
        )
    )


def _build_count_grid(
    feed: DataFrame,
    messages: DataFrame,
    day: date,
    systems: Sequence[str],
    lookback_days: int,
) -> DataFrame:
    """Build a dense grid of counts per series and bucket through ``day``, filling gaps with 0.

    The grid size depends only on the date range and systems, not on traffic volume.
    """
    period = Period(day - timedelta(days=lookback_days), day)
    expected_series = [
        (source, os, metric)
        for metric, source in SOURCE_OF_METRIC.items()
        for os in systems
    ]
    midnight = date_sub(lit(day), "days_back").cast("timestamp_ntz")
    counts = build_metric_series(during(feed, period), during(messages, period))
    return (
        create_parameter_table(
            feed.sparkSession,
            expected_series,
            dict.fromkeys(["source", *SERIES_KEYS], "string"),
        )
        .withColumn("days_back", explode(sequence(lit(0), lit(lookback_days))))
        .withColumn("slot", explode(sequence(lit(0), lit(BUCKETS_PER_DAY - 1))))
        .withColumn("bucket", midnight + lit(BUCKET) * col("slot"))
        .join(counts.filter(col("os").isin(*systems)), [*SERIES_KEYS, "bucket"], "left")
        .withColumn("count", coalesce("value", lit(0)).cast("long"))
        .drop("value")
    )


def _with_levels(history: DataFrame) -> DataFrame:
    """Add the daily ``level``, imputing the median count for incidents, and drop empty days."""
    daily_window = Window.partitionBy("source", "days_back")
    count, median = col("count"), col("usual")
    is_incident = F.abs(count - median) > _INCIDENT_SHARE * median + _NOISE_SDS * sqrt(
        median + 1
    )
    return (
        history.repartition("source")
        .withColumn("level", F.sum(count).over(daily_window))
        .filter(col("level") > 0)
        .withColumn(
            "usual",
            F.median(count).over(Window.partitionBy("source", *SERIES_KEYS, "slot")),
        )
        .withColumn(
            "level",
            F.sum(when(is_incident, median).otherwise(count)).over(daily_window),
        )
        .filter(col("level") > 0)
    )


def _forecast_level(history: DataFrame) -> DataFrame:
    """Forecast each source's level by extrapolating same-weekday levels at median weekly growth.

    Falls back to the median level across all days if there is less than a week of history.
    """
    week_lag_window = (
        Window.partitionBy("source").orderBy("days_back").rangeBetween(7, 7)
    )
    growth = coalesce(F.median("growth").over(Window.partitionBy("source")), lit(1.0))
    weeks_back = when(col("days_back") % 7 == 0, col("days_back") / 7)
    return (
        history.select("source", "days_back", "level")
        .distinct()
        .withColumn("growth", col("level") / F.max("level").over(week_lag_window))
        .withColumn("carried", col("level") * F.pow(growth, weeks_back))
        .groupBy("source")
        .agg(coalesce(F.median("carried"), F.median("level")).alias("level"))
    )
