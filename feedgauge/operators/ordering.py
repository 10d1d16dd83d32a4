"""Running totals over ordered values, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p, signum

from feedgauge.session import materialize

_BUCKETS_PER_LOG_UNIT = 1024


def value_bucket(value_col: str) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value_col``.

    Buckets widen with magnitude. Rates from 0 to 1 span 710 buckets and counts up to 1e12 span
    about 28,000, so a table with one row per bucket stays small regardless of data volume.
    """
    return floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)


def sum_before(weight_col: str, by: Sequence[str], order: str) -> Column:
    """Return the running sum of ``weight_col``, excluding the current row."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight_col).over(preceding_window), lit(0))


def with_running_count(
    frequencies: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``below``, the number of ``users`` with a smaller value, and the group's ``total``.

    ``frequencies`` must have one row per ``by`` key and value, with no nulls in either. Running
    sums are computed within each :func:`value_bucket` and offset by the preceding buckets' totals.
    """
    bucketed = materialize(frequencies).withColumn("_range", value_bucket(value_col))
    offsets = (
        bucketed.groupBy(*by, "_range")
        .agg(F.sum("users").alias("users"))
        .select(
            *by,
            "_range",
            sum_before("users", by, "_range").alias("_offset"),
            F.sum("users").over(Window.partitionBy(*by)).alias("total"),
        )
    )
    return (
        bucketed.withColumn("_inside", sum_before("users", [*by, "_range"], value_col))
        .join(offsets, [*by, "_range"])
        .select(
            *frequencies.columns,
            (col("_offset") + col("_inside")).alias("below"),
            "total",
        )
    )


def with_shares(
    frequencies: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``p``, each value's share of ``users``, and ``cumulative_p``, the empirical CDF."""
    users, total = col("users"), col("total")
    return with_running_count(frequencies, value_col, by).select(
        *frequencies.columns,
        (users / total).alias("p"),
        ((col("below") + users) / total).alias("cumulative_p"),
    )
