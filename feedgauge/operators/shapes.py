"""Reshaping helpers for computing several metrics, sources or periods in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, count_if, inline, lit, struct

from feedgauge.functions.metrics import COUNTED_ACTIONS, is_action
from feedgauge.periods import Period, with_event_date, during

SOURCES = ("feed", "messages")


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to long format: the keys, ``metric`` and a double ``value``. Nulls are kept."""
    metric_cols = [col(metric).cast("double").alias(metric) for metric in metrics]
    return df.select(*keys, *metric_cols).unpivot(
        list(keys), list(metrics), "metric", "value"
    )


def union_by_source(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union results from the two event tables, adding a ``source`` column.

    Columns missing from either input are filled with nulls.
    """
    tagged_feed, tagged_messages = (
        df.select(lit(source).alias("source"), "*")
        for source, df in zip(SOURCES, (feed, messages))
    )
    return tagged_feed.unionByName(tagged_messages, allowMissingColumns=True)


def is_feed() -> Column:
    """Check whether a row of :func:`union_by_source` came from the feed."""
    return col("source") == SOURCES[0]


def combine_single_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    subqueries = {
        f"_{i}": other.select(struct("*")).scalar() for i, other in enumerate(others)
    }
    return first.withColumns(subqueries).select(
        *first.columns, *[f"{name}.*" for name in subqueries]
    )


def count_by_period(
    feed: DataFrame, keys: Sequence[str], periods: Mapping[str, Period]
) -> DataFrame:
    """Count ``views`` and ``likes`` per key and named ``period`` in which the key has feed rows.

    Periods may overlap. Events are scanned and shuffled once for all periods.
    """
    period_aggs = [
        struct(
            lit(name).alias("period"),
            bool_or(period.holds_day()).alias("_present"),
            *[
                count_if(period.holds_day() & is_action(c)).alias(c)
                for c in COUNTED_ACTIONS
            ],
        )
        for name, period in periods.items()
    ]
    return (
        with_event_date(during(feed, Period.covering(*periods.values())))
        .groupBy(*keys)
        .agg(array(*period_aggs).alias("_periods"))
        .select(*keys, inline("_periods"))
        .filter("_present")
        .drop("_present")
    )
