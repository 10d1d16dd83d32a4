"""Estimate the statistical power of a planned experiment by resampling historical data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from feedgauge.operators.experiments.comparisons import SIDES
from feedgauge.operators.experiments.units import MIN_ACTIVE_VIEWS
from feedgauge.operators.experiments.welch import (
    SIGNIFICANCE,
    moments_from_sums,
    rejected_percent,
    with_welch_statistics,
)
from feedgauge.operators.power.arm_totals import SUMS, make_arm_sampler
from feedgauge.operators.power.history import (
    ACTIVE_USERS,
    ALL_USERS,
    TARGET_POWER,
    Pools,
    compute_mde_multiplier,
)
from feedgauge.operators.power.members import PLANNED_UPLIFT, Uplift
from feedgauge.operators.replicates import CELLS_PER_BLOCK, Arrays, Blocks
from feedgauge.sources.tables import create_parameter_table

POWER_REPLICATES = 20_000
CURVE_REPLICATES = 2_000

# Member counts are stored as doubles, which represent integers exactly up to this value.
_MAX_EXACT_COUNT = 2**53
_SIZES_PER_STEP = 9
_DESIGN_TYPES = {"treatment": "int", "arm_size": "bigint", "active_only": "boolean"}
_ARM_SUM_TYPES = {f"{name}_{side}": "double" for side in SIDES for name in SUMS}
_SEARCH_RESULT_TYPES = {
    "scenario": "string",
    "target_pct": "double",
    "arm_size": "bigint",
    "power_pct": "double",
    "too_small": "bigint",
    "too_small_pct": "double",
    "sizes_tried": "int",
}


def estimate_power(
    pools: Pools,
    arm_sizes: Sequence[int],
    uplifts: Sequence[Uplift],
    seed: int,
    replicates: int = POWER_REPLICATES,
    significance: float = SIGNIFICANCE,
    min_active_views: int = MIN_ACTIVE_VIEWS,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Estimate power per ``scenario``, uplift and ``arm_size``; ``treatment`` is the uplift index.

    Each replicate samples a treatment arm (a) and a control arm (b) and runs a Welch test on their
    likes, once for all members and once for active members only. ``power_pct`` is the percentage of
    tests that reject the null; ``likes_a`` and ``likes_b`` are the tested members' mean likes.
    """
    sizes = sorted(set(arm_sizes))
    blocks = Blocks.pack(pools.rates, cells_per_block=cells_per_block)
    control = _collect_views_pool(pools)
    treatments = [_apply_uplift(control, uplift) for uplift in uplifts]
    sampler = make_arm_sampler(
        control, treatments, sizes, _count_users_per_block(blocks), min_active_views
    )
    arm_stats = (
        blocks.draw(sampler, {**_DESIGN_TYPES, **_ARM_SUM_TYPES}, replicates, seed)
        .groupBy(*_DESIGN_TYPES, "replicate")
        .agg(*[F.sum(name).alias(name) for name in _ARM_SUM_TYPES])
        .withColumns({**moments_from_sums("a"), **moments_from_sums("b")})
    )
    mean_likes = [
        try_divide(F.sum(f"sum_{side}"), F.sum(f"n_{side}")).alias(f"likes_{side}")
        for side in SIDES
    ]
    power = (
        with_welch_statistics(arm_stats)
        .groupBy(*_DESIGN_TYPES)
        .agg(rejected_percent(significance).alias("power_pct"), *mean_likes)
    )
    designs = [
        (treatment, size, scenario == ACTIVE_USERS, scenario, uplift.views)
        for treatment, uplift in enumerate(uplifts)
        for size in sizes
        for scenario in (ALL_USERS, ACTIVE_USERS)
    ]
    design_schema = {**_DESIGN_TYPES, "scenario": "string", "uplift": "int"}
    return (
        create_parameter_table(pools.views.sparkSession, designs, design_schema)
        .join(power, list(_DESIGN_TYPES), "left")
        .fillna(0.0, ["power_pct"])
        .select(
            "scenario",
            "treatment",
            "uplift",
            "arm_size",
            "power_pct",
            "likes_a",
            "likes_b",
        )
    )


def power_curve(
    pools: Pools,
    size_percents: Sequence[int],
    uplifts: Sequence[Uplift],
    seed: int,
    replicates: int = CURVE_REPLICATES,
) -> DataFrame:
    """Estimate power for all members, with arms sized as percentages of the historical users."""
    total_users = pools.views.agg(F.sum("users")).first()[0] or 0
    size_by_percent = {
        percent: total_users * percent // 100 for percent in size_percents
    }
    size_lookup = create_parameter_table(
        pools.views.sparkSession,
        list(size_by_percent.items()),
        {"size_pct": "int", "arm_size": "bigint"},
    )
    return (
        estimate_power(pools, list(size_by_percent.values()), uplifts, seed, replicates)
        .filter(col("scenario") == ALL_USERS)
        .join(size_lookup, "arm_size")
        .select("size_pct", "uplift", "arm_size", "power_pct")
    )


def find_required_arm_size(
    pools: Pools,
    seed: int,
    uplift: Uplift = PLANNED_UPLIFT,
    power: float = TARGET_POWER,
    replicates: int = CURVE_REPLICATES,
    rel_tol: float = 0.025,
) -> DataFrame:
    """Search for the smallest arm size that reaches ``power`` per scenario, within ``rel_tol``.

    The search starts from a normal approximation, and each iteration evaluates a geometric grid of
    sizes in one job. ``too_small`` is the next smaller evaluated size, which was underpowered. The
    search has no preset upper bound: ``arm_size`` is null only if there is no effect to detect, and
    a size too large to represent exactly raises an ``OverflowError``.
    """
    target_pct = 100 * power
    initial_size = _approximate_arm_size(pools, uplift, power)
    has_active_users = not pools.views.filter(
        col("views") >= MIN_ACTIVE_VIEWS
    ).isEmpty()
    scenarios = [ALL_USERS, ACTIVE_USERS] if has_active_users else [ALL_USERS]
    estimates: dict[str, dict[int, float]] = {ALL_USERS: {}, ACTIVE_USERS: {}}
    sizes = (
        _build_size_grid(initial_size / 2, initial_size * 2)
        if initial_size < math.inf
        else set()
    )
    while sizes:
        for row in estimate_power(
            pools, list(sizes), [uplift], seed, replicates
        ).collect():
            estimates[row.scenario][row.arm_size] = row.power_pct
        candidate_sizes = [
            _choose_next_sizes(estimates[scenario], target_pct, rel_tol)
            for scenario in scenarios
        ]
        sizes = set().union(*candidate_sizes) - set(estimates[ALL_USERS])

    rows = []
    for scenario, power_by_size in estimates.items():
        lower, upper = _find_bracket(power_by_size, target_pct)
        bracket_fields = (
            upper,
            power_by_size.get(upper),
            lower,
            power_by_size.get(lower),
        )
        rows.append((scenario, target_pct, *bracket_fields, len(power_by_size)))
    return create_parameter_table(pools.views.sparkSession, rows, _SEARCH_RESULT_TYPES)


def _collect_views_pool(pools: Pools) -> Arrays:
    """Collect the views pool to the driver as arrays to send to every task.

    ``k`` distinct view counts require at least k(k - 1)/2 events, so even 1e13 events produce at
    most 4.5 million rows. Real traffic produces thousands.
    """
    pool = pools.views.toArrow().sort_by("views")
    return {name: pool[name].to_numpy() for name in ("views", "users")}


def _count_users_per_block(blocks: Blocks) -> np.ndarray:
    user_counts = blocks.rows.select("block", "users").toArrow()
    return np.bincount(
        user_counts["block"].to_numpy(),
        user_counts["users"].to_numpy(),
        blocks.per_sample,
    )


def _apply_uplift(pool: Arrays, uplift: Uplift) -> Arrays:
    """Return the views pool with the treatment uplift applied."""
    is_eligible = pool["views"] >= uplift.min_views
    gains = [(gain, prob) for gain, prob in uplift.gains() if prob > 0]
    shifted_views = np.concatenate(
        [pool["views"] + gain * is_eligible for gain, _ in gains]
    )
    weights = np.concatenate([pool["users"] * prob for _, prob in gains])
    views, inverse_indices = np.unique(shifted_views, return_inverse=True)
    return {"views": views, "users": np.bincount(inverse_indices, weights)}


def _approximate_arm_size(pools: Pools, uplift: Uplift, power: float) -> float:
    """Estimate the arm size by normal approximation, returning infinity if there is no effect."""

    def compute_weighted_means(pool: DataFrame, *columns: Column) -> list[float]:
        mean_exprs = [
            try_divide(F.sum(column * col("users")), F.sum("users"))
            for column in columns
        ]
        return [mean or 0.0 for mean in pool.agg(*mean_exprs).first()]

    views = col("views").cast("double")
    ctr = col("ctr")
    is_eligible = (views >= uplift.min_views).cast("double")
    mean_views, mean_sq_views, eligible_share = compute_weighted_means(
        pools.views, views, views**2, is_eligible
    )
    mean_rate, mean_sq_rate = compute_weighted_means(pools.rates, ctr, ctr**2)
    effect = (
        mean_rate * eligible_share * sum(gain * prob for gain, prob in uplift.gains())
    )
    mean_sq_likes = (
        mean_views * (mean_rate - mean_sq_rate) + mean_sq_views * mean_sq_rate
    )
    variance = mean_sq_likes - (mean_views * mean_rate) ** 2
    return (
        2 * variance * (compute_mde_multiplier(power) / effect) ** 2
        if effect
        else math.inf
    )


def _build_size_grid(low: float, high: float) -> set[int]:
    if high > _MAX_EXACT_COUNT:
        raise OverflowError(f"Arms of {high:.3g} members are too large to count")
    sizes = np.geomspace(max(low, 2), max(high, 2), _SIZES_PER_STEP)
    return set(map(round, sizes))


def _find_bracket(
    power_by_size: Mapping[int, float], target_pct: float
) -> tuple[int | None, int | None]:
    """Return the ``(lower, upper)`` evaluated sizes that bracket the target power.

    ``upper`` is the smallest size that reached the target; ``lower`` is the largest size below it.
    """
    upper = min(
        (size for size, power in power_by_size.items() if power >= target_pct),
        default=None,
    )
    return (
        max(
            (size for size in power_by_size if size < (upper or math.inf)), default=None
        ),
        upper,
    )


def _choose_next_sizes(
    power_by_size: Mapping[int, float], target_pct: float, rel_tol: float
) -> set[int]:
    lower, upper = _find_bracket(power_by_size, target_pct)
    if upper is None:
        return _build_size_grid(lower, lower * 4)
    if lower is None:
        return _build_size_grid(upper / 4, upper)
    return _build_size_grid(lower, upper) if upper > lower * (1 + rel_tol) else set()
