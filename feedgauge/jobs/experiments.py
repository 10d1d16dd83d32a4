"""Readouts for completed experiments and power analysis for planned ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedgauge.operators.experiments import bootstrap, readouts
from feedgauge.operators.experiments.comparisons import Pair, with_sides
from feedgauge.operators.experiments.distributions import histograms
from feedgauge.operators.experiments.ranks import mann_whitney_test
from feedgauge.operators.experiments.units import (
    unpivot_rates,
    to_cells,
    compute_unit_metrics,
)
from feedgauge.operators.experiments.welch import welch_test
from feedgauge.operators.power.estimate import POWER_REPLICATES, estimate_power
from feedgauge.operators.power.history import build_pools_and_audience
from feedgauge.operators.power.members import PLANNED_UPLIFT, Uplift
from feedgauge.operators.shapes import combine_single_rows
from feedgauge.periods import Period
from feedgauge.session import materialize
from feedgauge.sources.dataset import Dataset
from feedgauge.sources.schemas import Schema
from feedgauge.sources.tables import PartitionedTable

HISTOGRAM_SCHEMA: Schema = {
    "experiment": "string",
    "metric": "string",
    "exp_group": "int",
    "bin": "int",
    "bin_low": "double",
    "bin_high": "double",
    "count": "bigint",
}


def run_ctr_test(
    data: Dataset,
    period: Period,
    pair: Pair,
    seed: int,
    histogram_path: str,
    replicates: int = bootstrap.BOOTSTRAP_REPLICATES,
) -> DataFrame:
    """Compare two groups' click-through rates by four methods in one scan, returning one row.

    The methods disagree when a treatment helps some users and hurts others: means stay flat while
    ranks and the pooled rate shift. To expose such effects, histograms are written for per-user
    ``ctr`` and ``smoothed_ctr``, and for the bootstrap's ``replicate_ctr`` and ``replicate_diff``
    (which has a null group).
    """
    cells = materialize(to_cells(compute_unit_metrics(data.feed(), period, pair)))
    rates = materialize(unpivot_rates(cells, listed_keys=True))
    resampled = materialize(
        bootstrap.poisson_bootstrap(cells, seed, replicates=replicates)
    )
    differences = materialize(
        bootstrap.compute_replicate_differences(with_sides(resampled, pair))
    )

    name = f"{period.start}_{period.end}_{pair[0]}_vs_{pair[1]}"
    bins = _build_histograms(rates, resampled, differences).withColumn(
        "experiment", lit(name)
    )
    PartitionedTable(
        data.spark, histogram_path, HISTOGRAM_SCHEMA, "experiment"
    ).create().replace(bins)

    samples = with_sides(rates, pair)
    is_raw = col("metric") == "ctr"
    rank_aggs = [
        F.max(when(metric_filter, col(column))).alias(f"{test}_{statistic}")
        for test, metric_filter in (("rank", is_raw), ("smoothed", ~is_raw))
        for statistic, column in (("u", "u"), ("p", "p_value"))
    ]
    return combine_single_rows(
        welch_test(samples.filter(is_raw))
        .select("t", "p_value")
        .toDF("welch_t", "welch_p"),
        mann_whitney_test(samples, ["metric"]).agg(*rank_aggs),
        bootstrap.observed_difference(with_sides(cells, pair)).select("ctr_diff"),
        differences.agg(*bootstrap.percentile_interval_bounds()),
    )


def run_linearized_test(
    data: Dataset,
    period: Period,
    pre_period: Period,
    control: int,
    pairs: Sequence[Pair],
    pre_groups: Sequence[int] | None = None,
) -> DataFrame:
    """Test each pair on click-through rate and on likes linearized at the control group's rate.

    The result also includes the mean rate of ``pre_groups`` in ``pre_period``. ``pre_groups``
    defaults to the first (untreated) group of each pair.
    """
    pre_groups = pre_groups or [group_a for group_a, _ in pairs]
    return readouts.run_linearized_tests(
        data.feed(), period, pre_period, control, pairs, pre_groups
    )


def run_power_analysis(
    data: Dataset,
    history_period: Period,
    audience_period: Period,
    seed: int,
    uplift: Uplift = PLANNED_UPLIFT,
    replicates: int = POWER_REPLICATES,
    arm_size: int | None = None,
) -> DataFrame:
    """Estimate the statistical power to detect ``uplift``, for all users and for active users.

    Simulated users are resampled from ``history_period``. ``arm_size`` defaults to half the number
    of users in ``audience_period``, which should be as long as the planned experiment.
    """
    pools, audience_size = build_pools_and_audience(
        data.feed(), history_period, audience_period
    )
    if arm_size is None:
        arm_size = audience_size.first()[0] // 2
    return estimate_power(pools, [arm_size], [uplift], seed, replicates).select(
        "scenario",
        "arm_size",
        lit(replicates).alias("replicates"),
        "power_pct",
        "likes_a",
        "likes_b",
    )


def _build_histograms(
    rates: DataFrame, resampled: DataFrame, differences: DataFrame
) -> DataFrame:
    values = rates
    for metric, df, column in (
        ("replicate_ctr", resampled, "ctr"),
        ("replicate_diff", differences, "ctr_diff"),
    ):
        metric_columns = {"metric": lit(metric), "value": col(column), "users": lit(1)}
        values = values.unionByName(
            df.withColumns(metric_columns), allowMissingColumns=True
        )
    bins = histograms(values.select(*rates.columns), listed_keys=True)
    return bins.withColumnRenamed("users", "count")
