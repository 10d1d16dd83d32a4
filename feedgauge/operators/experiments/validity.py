"""Experiment validity checks: A/A tests and group assignment audits."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from feedgauge.functions.metrics import deterministic_sum, total, sum_columns
from feedgauge.functions.special import normal_p_value
from feedgauge.operators.experiments.comparisons import (
    PAIR,
    SIDES,
    arms,
    filter_to_plan_period,
    in_plan_period,
)
from feedgauge.operators.experiments.units import (
    UNIT_KEYS,
    filter_enrolled,
    compute_daily_unit_counts,
)
from feedgauge.operators.experiments.welch import (
    SIGNIFICANCE,
    compare_moments,
    compute_group_moments,
    moments_from_sums,
    rejected_percent,
    with_welch_statistics,
)
from feedgauge.operators.joins import skew_aware_join
from feedgauge.operators.replicates import CELLS_PER_BLOCK, Arrays, Blocks, Chunk
from feedgauge.session import materialize

SPLIT_REPLICATES = 1000

_SIDE_SUM_TYPES = {
    "n": "bigint",
    "values": "bigint",
    "sum": "double",
    "squares": "double",
}
_SPLIT_SUM_TYPES = {
    f"{name}_{side}": dtype for side in SIDES for name, dtype in _SIDE_SUM_TYPES.items()
}


def run_pairwise_tests(units: DataFrame, value_col: str = "ctr") -> DataFrame:
    """Run Welch's t-test on every pair of groups, joining group moments rather than user rows."""
    group_moments = materialize(compute_group_moments(units, value=value_col))
    pairs = (
        group_moments.agg(collect_list("exp_group").alias("groups"))
        .withColumn("group_a", explode("groups"))
        .withColumn("group_b", explode("groups"))
        .filter(col("group_a") < col("group_b"))
    )
    return compare_moments(pairs.select(*PAIR), group_moments)


def run_random_split_tests(
    units: DataFrame,
    seed: int,
    value_col: str = "ctr",
    replicates: int = SPLIT_REPLICATES,
    significance: float = SIGNIFICANCE,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Run A/A tests on repeated random splits of the units.

    There is no true effect, so ``rejected_pct`` estimates the false positive rate on this data.
    Of ``m`` units with the same value, Binomial(m, 1/2) are assigned to side a.
    """
    cells = (
        units.dropna(subset=[value_col])
        .groupBy(col(value_col).cast("double").alias("value"))
        .agg(count("*").alias("users"))
    )
    blocks = Blocks.pack(cells, cells_per_block=cells_per_block)
    partial_sums = blocks.draw(_make_split_sampler, _SPLIT_SUM_TYPES, replicates, seed)
    replicate_ids = units.sparkSession.range(1, replicates + 1, numPartitions=1).select(
        col("id").cast("int").alias("replicate")
    )
    sum_exprs = [
        (deterministic_sum if dtype == "double" else total)(col(name)).alias(name)
        for name, dtype in _SPLIT_SUM_TYPES.items()
    ]
    padded_sums = partial_sums.unionByName(replicate_ids, allowMissingColumns=True)
    split_stats = padded_sums.groupBy("replicate").agg(*sum_exprs)
    for side in SIDES:
        has_variance = col(f"values_{side}") > 1
        split_stats = split_stats.withColumns(moments_from_sums(side)).withColumn(
            f"var_{side}", when(has_variance, col(f"var_{side}")).otherwise(0.0)
        )
    user_count = (col("n_a") + col("n_b")).alias("users")
    tests = materialize(
        with_welch_statistics(split_stats).select(
            "replicate", user_count, "n_a", "n_b", "mean_a", "mean_b", "p_value"
        )
    )
    return tests.withColumn(
        "rejected_pct", tests.agg(rejected_percent(significance)).scalar()
    )


def with_adjusted_p_values(tests: DataFrame, family: Sequence[str]) -> DataFrame:
    """Add p-values corrected for multiple testing within each ``family``, ignoring null p-values.

    ``holm_p`` controls the family-wise error rate (Holm 1979) and ``fdr_p`` the false discovery
    rate (Benjamini and Hochberg 1995). Window partitions contain only one row per test.
    """
    p = col("p_value")
    family_window = Window.partitionBy(*family)
    asc_window = family_window.orderBy(p.asc_nulls_last())
    desc_window = family_window.orderBy(p.desc_nulls_last())
    scaled = {
        "holm_p": p * count(p).over(desc_window),
        "fdr_p": try_divide(
            p * count(p).over(family_window), count(p).over(asc_window)
        ),
    }
    monotone = {
        "holm_p": F.max("holm_p").over(asc_window),
        "fdr_p": F.min("fdr_p").over(desc_window),
    }
    capped = {name: when(p.isNotNull(), least(name, lit(1.0))) for name in scaled}
    return tests.withColumns(scaled).withColumns(monotone).withColumns(capped)


def find_multi_group_users(feed: DataFrame) -> DataFrame:
    """Return one row per user and group for users in multiple groups, flagging the earliest."""
    user_window = Window.partitionBy("user_id")
    return (
        _get_group_memberships(feed)
        .select(
            *UNIT_KEYS,
            count("*").over(user_window).alias("group_count"),
            "row_count",
            "first_time",
            "last_time",
            "is_first",
        )
        .filter(col("group_count") > 1)
    )


def check_sample_ratios(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each plan's group sizes, overlap and chi-square sample ratio mismatch test (50/50)."""
    daily_units = compute_daily_unit_counts(filter_to_plan_period(feed, plans)).select(
        "event_date", *UNIT_KEYS
    )
    group_sizes = (
        skew_aware_join(daily_units, arms(plans), ["exp_group"])
        .filter(in_plan_period())
        .groupBy("plan_id", "user_id")
        .agg(*[bool_or(col("side") == side).alias(f"in_{side}") for side in SIDES])
        .groupBy("plan_id")
        .agg(
            count_if("in_a").alias("n_a"),
            count_if("in_b").alias("n_b"),
            count_if(col("in_a") & col("in_b")).alias("n_both"),
        )
    )
    n_a, n_b = col("n_a"), col("n_b")
    return (
        plans.select("plan_id")
        .join(group_sizes, "plan_id", "left")
        .fillna(0)
        .withColumn("chi_square", try_divide((n_a - n_b) ** 2, n_a + n_b))
        .withColumn("p_value", normal_p_value(sqrt("chi_square")))
    )


def count_cross_group_messages(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count messages by sender and receiver group to detect possible treatment spillover.

    Users are assigned to their earliest group, or null if they have none. The sender join is
    skew-aware because a sender can have any number of contacts. A plain join is enough for
    receivers, since pre-aggregating by sender group leaves only a few rows per receiver.
    """
    first_groups = materialize(
        _get_group_memberships(feed).filter("is_first").select(*UNIT_KEYS)
    )
    contacts = messages.groupBy("user_id", "receiver_id").agg(
        count("*").alias("messages")
    )
    has_both_ids = col("user_id").isNotNull() & col("receiver_id").isNotNull()
    sender_group_total = F.sum("messages").over(Window.partitionBy("sender_group"))
    return (
        skew_aware_join(contacts, first_groups, ["user_id"], "left")
        .groupBy(col("exp_group").alias("sender_group"), "receiver_id")
        .agg(*sum_columns("messages"), count_if(has_both_ids).alias("pairs"))
        .join(first_groups.toDF("receiver_id", "receiver_group"), "receiver_id", "left")
        .groupBy("sender_group", "receiver_group")
        .agg(*sum_columns("messages", "pairs"))
        .withColumn("share", col("messages") / sender_group_total)
    )


def _get_group_memberships(feed: DataFrame) -> DataFrame:
    first_seen_window = Window.partitionBy("user_id").orderBy("first_time", "exp_group")
    return (
        filter_enrolled(feed)
        .groupBy(*UNIT_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .withColumn("is_first", row_number().over(first_seen_window) == 1)
    )


def _make_split_sampler(cells: Arrays) -> Callable[[Chunk], Iterator[Arrays]]:
    user_counts = cells["users"]
    values = cells["value"]

    def sample_splits(chunk: Chunk) -> Iterator[Arrays]:
        counts_a = chunk.own_stream().binomial(
            user_counts, 0.5, (chunk.size, len(user_counts))
        )
        sums = {}
        for side, counts in (("a", counts_a), ("b", user_counts - counts_a)):
            sums[f"n_{side}"] = counts.sum(axis=1)
            sums[f"values_{side}"] = np.count_nonzero(counts, axis=1)
            sums[f"sum_{side}"] = (counts * values).sum(axis=1)
            sums[f"squares_{side}"] = (counts * values**2).sum(axis=1)
        yield sums

    return sample_splits
