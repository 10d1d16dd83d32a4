"""Data quality checks on the raw event tables, to run before reports and tests rely on them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from feedgauge.functions.clock import epoch_seconds, event_day
from feedgauge.functions.metrics import COUNTED_ACTIONS
from feedgauge.operators.shapes import union_by_source

KNOWN_SYSTEMS = ("Android", "iOS")
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
WAIT_MINUTES = (1, 5, 30, 60, 3 * 60, 12 * 60, 24 * 60, 3 * 24 * 60, 7 * 24 * 60)

# Up to this many partitions, Spark by default writes a shuffle without buffering rows in memory.
_DEFAULT_TASKS = 200
_SMALL_TASK_ROWS = 250_000
_MAX_TASK_ROWS = 3_000_000
_SAMPLES_PER_TASK = 100


def compute_arrival_quality(
    feed: DataFrame, messages: DataFrame, known_systems: Sequence[str] = KNOWN_SYSTEMS
) -> DataFrame:
    """Count total, duplicate, null, unknown, late and future rows per source and load date."""
    common_checks = {
        "null_user": isnull("user_id"),
        "null_time": isnull("time"),
        "unknown_os": _is_null_or_unknown("os", known_systems),
        "unknown_action": lit(False),
        "null_group": lit(False),
        "null_receiver": lit(False),
        "late_rows": col("loaded_at") - col("time") > lit(LATE_ARRIVAL_THRESHOLD),
        "future_rows": col("time") > col("loaded_at"),
    }
    feed_checks = {
        "unknown_action": _is_null_or_unknown("action", list(COUNTED_ACTIONS.values())),
        "null_group": isnull("exp_group"),
    }
    message_checks = {"null_receiver": isnull("receiver_id")}
    return union_by_source(
        _count_defects(feed, common_checks | feed_checks),
        _count_defects(messages, common_checks | message_checks),
    )


def compute_arrival_delays(
    feed: DataFrame, messages: DataFrame, wait_minutes: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """Compute, per source, the share of events loaded within each wait time after they occurred.

    Shows how much data a report misses by running early, and what a longer grace period would add.
    """
    delay_seconds = epoch_seconds("loaded_at") - epoch_seconds("time")
    arrival_counts = [
        struct(
            lit(wait).alias("wait_minutes"),
            count_if(delay_seconds <= 60 * wait).alias("arrived"),
        )
        for wait in wait_minutes
    ]
    return (
        union_by_source(feed, messages)
        .filter(col("time").isNotNull())
        .groupBy("source")
        .agg(array(*arrival_counts).alias("waits"), count("*").alias("row_count"))
        .select("source", inline("waits"), "row_count")
        .withColumn("share", col("arrived") / col("row_count"))
    )


def summarize_daily_partitions(events: DataFrame) -> DataFrame:
    """Return the row count, distinct users and time range of each ``event_date`` partition."""
    return events.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def _is_null_or_unknown(column: str, known_values: Sequence[str]) -> Column:
    return isnull(column) | ~col(column).isin(*known_values)


def _count_defects(events: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Count total rows, duplicates and rows flagged by each check per load date.

    Events have no id, so finding duplicates requires shuffling the full event payload. Defects are
    counted in a separate scan, which is cheaper than carrying their counts through that shuffle.
    """
    arrivals = events.withColumn("load_date", event_day("loaded_at"))
    distinct_counts = (
        _deduplicate(arrivals.drop("loaded_at", "event_date"))
        .groupBy("load_date")
        .count()
    )
    defect_counts = [
        count_if(condition).alias(name) for name, condition in checks.items()
    ]
    duplicate_count = (col("row_count") - col("count")).alias("repeated_rows")
    return (
        arrivals.groupBy("load_date")
        .agg(count("*").alias("row_count"), *defect_counts)
        .join(distinct_counts, "load_date")
        .select("load_date", "row_count", duplicate_count, *checks)
    )


def _deduplicate(df: DataFrame) -> DataFrame:
    """Return the same rows as ``df.distinct()``, bounding the rows each task holds in memory.

    By default, Spark deduplicates map-side before the shuffle, so each task holds its entire input.
    To avoid that, repartition first, scaling the partition count with the row count. Only hot rows,
    with enough duplicates to skew a partition, are still deduplicated map-side.
    """
    num_rows = df.count()
    num_partitions = max(
        min(num_rows // _SMALL_TASK_ROWS + 1, _DEFAULT_TASKS),
        num_rows // _MAX_TASK_ROWS + 1,
    )
    hot_hashes = (
        _find_hot_row_hashes(df, num_rows / num_partitions)
        if num_partitions > 1
        else []
    )
    is_hot = xxhash64(*df.columns).isin(hot_hashes)
    repartitioned = df.filter(~is_hot).repartition(num_partitions, *df.columns)
    return repartitioned.distinct().unionByName(df.filter(is_hot).distinct())


def _find_hot_row_hashes(df: DataFrame, rows_per_partition: float) -> list[int]:
    """Return hashes of rows whose duplicates are estimated to fill over half a partition.

    This yields at most about two hashes per partition. The estimate only determines where a row is
    deduplicated; it does not affect the result.
    """
    sampled = df.sample(fraction=_SAMPLES_PER_TASK / rows_per_partition, seed=0)
    hash_counts = sampled.groupBy(xxhash64(*df.columns)).count()
    return [
        row[0]
        for row in hash_counts.filter(col("count") > _SAMPLES_PER_TASK / 2).collect()
    ]
