"""Comparison tables: pairs of groups, and plans that add a period and a control group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from feedgauge.functions.metrics import click_through_rate, sum_columns
from feedgauge.operators.experiments.units import UNIT_KEYS, compute_daily_unit_counts
from feedgauge.operators.joins import skew_aware_join
from feedgauge.periods import Period, during
from feedgauge.sources.tables import create_parameter_table

Pair = tuple[int, int]

PAIR = ["group_a", "group_b"]
PLAN_PERIOD = ["start_date", "end_date"]
SIDES = ("a", "b")


def create_pairs_df(spark: SparkSession, pairs: Sequence[Pair]) -> DataFrame:
    """Create a DataFrame with one comparison per distinct pair of groups."""
    distinct_pairs = list(dict.fromkeys(map(tuple, pairs)))
    return create_parameter_table(spark, distinct_pairs, dict.fromkeys(PAIR, "int"))


def get_distinct_groups(pairs: Sequence[Pair]) -> list[int]:
    """Return the sorted, distinct groups that occur in any pair."""
    return sorted({group for pair in pairs for group in pair})


def expand_comparisons(
    comparisons: DataFrame, column: str, values: Sequence
) -> DataFrame:
    """Repeat every comparison for each value in a small list, such as metrics or days."""
    return comparisons.withColumn(column, explode(lit(list(values))))


def arms(comparisons: DataFrame) -> DataFrame:
    """Explode each comparison into two rows, with ``side`` (a or b) and its ``exp_group``."""
    side_structs = [
        struct(lit(side).alias("side"), col(f"group_{side}").alias("exp_group"))
        for side in SIDES
    ]
    return comparisons.select("*", inline(array(*side_structs)))


def with_sides(df: DataFrame, pair: Pair) -> DataFrame:
    """Filter to the groups in ``pair`` and label each row with its ``side``."""
    side_labels = [
        when(col("exp_group") == group, side) for side, group in zip(SIDES, pair)
    ]
    return df.withColumn("side", explode(array(*side_labels))).filter(
        col("side").isNotNull()
    )


def when_side(side: str, value: Column | str) -> Column:
    """Return ``value`` for rows of ``side`` and null otherwise, for conditional aggregates."""
    return when(col("side") == side, col(value) if isinstance(value, str) else value)


def join_group_stats(
    comparisons: DataFrame, group_stats: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Add the statistics of each comparison's two groups, as ``<name>_a`` and ``<name>_b``.

    ``group_stats`` has one row per ``on`` key and ``exp_group``. It is joined once, not once per
    side, so its source data is also scanned once.
    """
    join_keys = [*on, "exp_group"]
    stat_columns = [
        F.max(when_side(side, name)).alias(f"{name}_{side}")
        for side in SIDES
        for name in group_stats.columns
        if name not in join_keys
    ]
    return (
        arms(comparisons)
        .join(group_stats, join_keys, "left")
        .groupBy(*comparisons.columns)
        .agg(*stat_columns)
    )


def rate_difference() -> Column:
    """Return ``ctr_diff``: side b's rate minus side a's."""
    return (col("ctr_b") - col("ctr_a")).alias("ctr_diff")


def in_plan_period() -> Column:
    """Return whether ``event_date`` falls within the joined plan's period."""
    return col("event_date").between(col("start_date"), col("end_date"))


def get_overall_plan_period(plans: DataFrame) -> Period | None:
    """Return the period from the earliest plan start to the latest end, or None if it is empty."""
    start_date, end_date = plans.agg(F.min("start_date"), F.max("end_date")).first()
    return (
        Period(start_date, end_date) if start_date and start_date <= end_date else None
    )


def filter_to_plan_period(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Filter events to :func:`get_overall_plan_period`, so that no other days are scanned."""
    period = get_overall_plan_period(plans)
    return during(events, period) if period else events.filter(lit(False))


def aggregate_plan_periods(
    daily_counts: DataFrame,
    plans: DataFrame,
    group_columns: Sequence[str] = tuple(PAIR),
    by: Sequence[str] = (),
) -> DataFrame:
    """Roll up ``compute_daily_unit_counts`` into unit metrics per ``by`` key, plan period and group.

    Plans with the same period and group share their units, so duplicates add no computation.
    """
    plan_groups = plans.select(
        *PLAN_PERIOD, explode(array(*group_columns)).alias("exp_group")
    )
    return (
        skew_aware_join(daily_counts, plan_groups.distinct(), ["exp_group"])
        .filter(in_plan_period())
        .groupBy(*by, *PLAN_PERIOD, *UNIT_KEYS)
        .agg(*sum_columns("likes", "views"))
        .select("*", click_through_rate())
    )


def compute_plan_units(
    feed: DataFrame, plans: DataFrame, group_columns: Sequence[str] = tuple(PAIR)
) -> DataFrame:
    """Compute unit metrics for all plans in one scan of the feed, even if their periods overlap."""
    return aggregate_plan_periods(
        compute_daily_unit_counts(filter_to_plan_period(feed, plans)),
        plans,
        group_columns,
    )
