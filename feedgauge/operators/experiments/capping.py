"""Tests on capped (winsorized) counts, so an outlier like a shared account cannot mask an effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, when

from feedgauge.operators.experiments.comparisons import (
    PAIR,
    Pair,
    expand_comparisons,
    get_distinct_groups,
    create_pairs_df,
    join_group_stats,
)
from feedgauge.operators.experiments.units import (
    control_rate,
    linearized_metric_columns,
)
from feedgauge.operators.experiments.welch import (
    WELCH_RESULT,
    compute_group_moments,
    unpivot_test_metrics,
    with_welch_statistics,
)
from feedgauge.operators.ordering import with_running_count
from feedgauge.operators.power.history import TARGET_POWER, compute_mde_multiplier
from feedgauge.session import materialize

CAP_PERCENT = 99

_COUNTS = ["views", "likes"]
_METRICS = [*_COUNTS, "linearized_likes"]


def compute_count_caps(
    units: DataFrame, percentile: int = CAP_PERCENT
) -> dict[str, int]:
    """Return the nearest-rank ``percentile`` (0-100) of views and of likes across units.

    The result is exact and is computed from a frequency table to avoid sorting the units.
    """
    counts = units.unpivot([], _COUNTS, "metric", "value")
    frequencies = counts.groupBy("metric", "value").agg(count("*").alias("users"))
    reaches_percentile = 100 * (col("below") + col("users")) >= percentile * col(
        "total"
    )
    candidate_caps = with_running_count(frequencies, "value", ["metric"]).filter(
        reaches_percentile
    )
    return dict(candidate_caps.groupBy("metric").min("value").collect())


def run_capped_tests(
    units: DataFrame,
    pairs: Sequence[Pair],
    control: int,
    percentile: int = CAP_PERCENT,
    power: float = TARGET_POWER,
) -> DataFrame:
    """Run Welch tests on views, likes and linearized likes, with both raw and ``capped`` counts.

    Caps are computed over all groups to avoid bias toward any one, and likes are linearized at the
    control group's uncapped mean rate. ``detectable_effect`` is each test's minimum detectable
    effect at the given ``power``.
    """
    units = materialize(units.drop("user_id"))
    cap_values = compute_count_caps(units, percentile)
    caps = {name: lit(cap_values.get(name)).cast("long") for name in _COUNTS}
    capped_columns = {
        name: least(name, when(col("capped"), cap)) for name, cap in caps.items()
    }
    samples = (
        expand_comparisons(
            units.filter(col("exp_group").isin(get_distinct_groups(pairs))),
            "capped",
            [False, True],
        )
        .withColumns(capped_columns)
        .withColumns(linearized_metric_columns(control_rate(units, control)))
    )

    join_keys = ["metric", "capped"]
    group_stats = compute_group_moments(
        unpivot_test_metrics(samples, ["exp_group", "capped"], _METRICS), join_keys
    )
    comparisons = expand_comparisons(
        create_pairs_df(units.sparkSession, pairs), "metric", _METRICS
    )
    comparison_stats = join_group_stats(
        expand_comparisons(comparisons, "capped", [False, True]), group_stats, join_keys
    )
    return with_welch_statistics(comparison_stats.fillna(0, ["n_a", "n_b"])).select(
        *PAIR,
        *join_keys,
        *[cap.alias(f"{name}_cap") for name, cap in caps.items()],
        *WELCH_RESULT,
        (compute_mde_multiplier(power) * col("standard_error")).alias(
            "detectable_effect"
        ),
    )
