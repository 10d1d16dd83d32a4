"""Heterogeneous treatment effect estimation with an honest causal tree.

The tree (Athey and Imbens 2016) is trained on a random half of the users and its leaves are tested
on the held-out half. Selecting and testing splits on the same users would produce spurious effects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    desc,
    inline,
    least,
    lit,
    row_number,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedgauge.functions.draws import random_key, uniform
from feedgauge.functions.metrics import (
    action_counts,
    click_through_rate,
    deterministic_sum,
    sum_columns,
)
from feedgauge.functions.segments import AGE_BANDS, DIMENSIONS, FEMALE, MALE, profile
from feedgauge.operators.experiments.comparisons import SIDES, Pair
from feedgauge.operators.experiments.units import UNIT_KEYS, filter_enrolled
from feedgauge.operators.experiments.welch import (
    SIGNIFICANCE,
    WELCH_RESULT,
    mean_and_variance,
    moments_from_sums,
    with_welch_statistics,
)
from feedgauge.periods import Period, during
from feedgauge.session import materialize

EVERYONE = "everyone"

_SIDE_SUM_TYPES = {"n": "bigint", "sum": "double", "squares": "double"}
_SUM_TYPES = {
    f"{name}_{side}": dtype for side in SIDES for name, dtype in _SIDE_SUM_TYPES.items()
}


def discover_subgroups(
    feed: DataFrame,
    period: Period,
    pair: Pair,
    seed: int,
    max_depth: int = 3,
    min_users: int = 8,
    min_z: float = 2.5,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Split users into subgroups with different treatment effects on click-through rate.

    Group b is the treatment group. A node is split if its children's effects differ by at least
    ``min_z`` standard errors and each child has at least ``min_users`` in both groups. Returns one
    row per leaf with its rule, its ``effect`` (b minus a) on the held-out half, and a ``verdict``
    of helped, hurt or unclear, Bonferroni-corrected for the number of leaves.
    """
    profiles = materialize(_compute_profile_sums(feed, period, pair, seed))
    profiles = profiles.withColumn("rules", array().cast("array<string>"))
    for _ in range(max_depth):
        splits = _find_best_splits(profiles, min_users, min_z).collect()
        if not splits:
            break
        profiles = profiles.withColumn("rules", _extend_rules(splits))

    leaves = (
        profiles.groupBy("rules")
        .agg(*_conditional_sums(col("held_out")))
        .withColumns({**moments_from_sums("a"), **moments_from_sums("b")})
    )
    leaf_count = profiles.agg(count_distinct("rules")).scalar()
    effect = col("mean_b") - col("mean_a")
    is_significant = col("p_value") * leaf_count < significance
    verdict = when(
        is_significant, when(effect > 0, "helped").otherwise("hurt")
    ).otherwise("unclear")
    rule = when(size("rules") > 0, array_join("rules", " and ")).otherwise(EVERYONE)
    return with_welch_statistics(leaves).select(
        rule.alias("subgroup"),
        *WELCH_RESULT,
        effect.alias("effect"),
        verdict.alias("verdict"),
    )


def _compute_profile_sums(
    feed: DataFrame, period: Period, pair: Pair, seed: int
) -> DataFrame:
    """Compute both sides' sufficient statistics for CTR by holdout flag and profile.

    Each unit is assigned to the profile under which it has the most views.
    """
    sum_exprs = []
    for side, group in zip(SIDES, pair):
        rate = when(col("exp_group") == group, col("ctr"))
        sum_exprs += [
            count(rate),
            deterministic_sum(rate),
            deterministic_sum(rate * rate),
        ]
    is_holdout = uniform(random_key(seed, "holdout", "user_id")) < 0.5
    return (
        filter_enrolled(during(feed, period), pair)
        .groupBy(*UNIT_KEYS, *profile())
        .agg(*action_counts())
        .groupBy(*UNIT_KEYS)
        .agg(
            F.max(struct("views", *DIMENSIONS)).alias("main"),
            *sum_columns("likes", "views"),
        )
        .select("*", click_through_rate())
        .groupBy(is_holdout.alias("held_out"), *[f"main.{name}" for name in DIMENSIONS])
        .agg(*[column.alias(name) for column, name in zip(sum_exprs, _SUM_TYPES)])
    )


def _conditional_sums(condition: Column) -> list[Column]:
    """Return aggregates that sum the sufficient statistics of profiles matching ``condition``."""
    sums = {name: deterministic_sum(when(condition, col(name))) for name in _SUM_TYPES}
    return [sums[name].cast(dtype).alias(name) for name, dtype in _SUM_TYPES.items()]


def _split_conditions() -> Column:
    """Return an array of the candidate splits a profile matches, each as a rule and its negation."""

    def build_split(
        predicate: Column, rule: Column | str, negation: Column | str
    ) -> Column:
        return when(
            predicate, struct(lit(rule).alias("rule"), lit(negation).alias("opposite"))
        )

    os = col("os")
    labels = [label for _, label in AGE_BANDS]
    return array_compact(
        array(
            build_split(
                col("gender") == FEMALE, f"gender = {FEMALE}", f"gender = {MALE}"
            ),
            build_split(
                os.isNotNull(), concat(lit("os = "), os), concat(lit("os != "), os)
            ),
            *[
                build_split(
                    col("age").isin(labels[: band + 1]), f"age <= {age}", f"age > {age}"
                )
                for band, (age, _) in enumerate(AGE_BANDS)
            ],
        )
    )


def _find_best_splits(profiles: DataFrame, min_users: int, min_z: float) -> DataFrame:
    """Return the eligible split with the highest z-score for each current leaf, if there is one."""

    def compute_effect_and_variance(sums: dict[str, Column]) -> tuple[Column, Column]:
        means, variances = [], []
        for side in SIDES:
            mean, variance = mean_and_variance(
                *[sums[f"{name}_{side}"] for name in _SIDE_SUM_TYPES]
            )
            means.append(mean)
            variances.append(try_divide(variance, sums[f"n_{side}"]))
        return means[1] - means[0], variances[0] + variances[1]

    left_sums = {name: col(name) for name in _SUM_TYPES}
    right_sums = {name: col(f"leaf.{name}") - col(name) for name in _SUM_TYPES}
    left_effect, left_variance = compute_effect_and_variance(left_sums)
    right_effect, right_variance = compute_effect_and_variance(right_sums)
    z = try_divide(
        F.abs(left_effect - right_effect), sqrt(left_variance + right_variance)
    )
    smallest_sample_size = least(
        *[child[f"n_{side}"] for child in (left_sums, right_sums) for side in SIDES]
    )
    is_training = ~col("held_out")
    leaves = profiles.groupBy("rules").agg(
        struct(*_conditional_sums(is_training)).alias("leaf")
    )
    rank_window = Window.partitionBy("rules").orderBy(desc("z"), "rule")
    return (
        profiles.select("*", inline(_split_conditions()))
        .groupBy("rules", "rule", "opposite")
        .agg(*_conditional_sums(is_training))
        .join(leaves, "rules")
        .withColumn("z", z)
        .filter((smallest_sample_size >= min_users) & (col("z") >= min_z))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .select("rules", "rule", "opposite")
    )


def _extend_rules(splits: list[Row]) -> Column:
    """Append the matching branch's rule to each profile's ``rules`` if its leaf was split."""
    matched_rules = _split_conditions()["rule"]
    branch_rules = [
        when(
            col("rules") == lit(split.rules).cast("array<string>"),
            when(array_contains(matched_rules, split.rule), split.rule).otherwise(
                split.opposite
            ),
        )
        for split in splits
    ]
    return concat("rules", array_compact(array(*branch_rules)))
