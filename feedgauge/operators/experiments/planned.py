"""Run tests for a table of plans, each with its own period and groups, in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    lit,
    struct,
    zeroifnull,
)

from feedgauge.operators.activity import USER_DAY_KEY
from feedgauge.operators.experiments.bootstrap import (
    BOOTSTRAP_REPLICATES,
    percentile_interval_bounds,
    poisson_bootstrap,
    compute_replicate_differences,
)
from feedgauge.operators.experiments.comparisons import (
    PAIR,
    PLAN_PERIOD,
    arms,
    filter_to_plan_period,
    expand_comparisons,
    compute_plan_units,
    rate_difference,
    join_group_stats,
)
from feedgauge.operators.experiments.delta import DELTA_RESULT, compare_pooled_rates
from feedgauge.operators.experiments.ranks import RANK_RESULT, compare_ranks
from feedgauge.operators.experiments.units import (
    RATE_METRICS,
    linearized_metric_columns,
    pooled_rate,
    unpivot_rates,
    to_cells,
)
from feedgauge.operators.experiments.welch import (
    WELCH_RESULT,
    compare_means,
    unpivot_test_metrics,
)
from feedgauge.operators.joins import skew_aware_join
from feedgauge.periods import with_event_date
from feedgauge.session import materialize

_COMPARISON_KEYS = ["plan_id", *PLAN_PERIOD, *PAIR]
_SAMPLE_KEYS = [*PLAN_PERIOD, "exp_group"]


def run_mean_tests(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Run Welch tests per plan on CTR, likes and likes linearized at the control's mean CTR."""
    metrics = ["ctr", "likes", "linearized_likes"]
    control_keys = [*PLAN_PERIOD, "control_group"]
    units = materialize(
        compute_plan_units(feed, plans, [*PAIR, "control_group"]).drop("user_id")
    )
    rates = (
        units.groupBy(*_SAMPLE_KEYS).agg(avg("ctr").alias("k")).toDF(*control_keys, "k")
    )
    rate_per_sample = (
        arms(plans)
        .select(*control_keys, "exp_group")
        .distinct()
        .join(rates, control_keys, "left")
    )
    linearized = skew_aware_join(units, rate_per_sample, _SAMPLE_KEYS).withColumns(
        linearized_metric_columns(col("k"))
    )
    values = unpivot_test_metrics(linearized, [*control_keys, "exp_group"], metrics)
    comparisons = expand_comparisons(
        plans.select(*_COMPARISON_KEYS, "control_group"), "metric", metrics
    )
    results = compare_means(comparisons, values, on=[*control_keys, "metric"])
    return results.select("plan_id", "metric", *WELCH_RESULT)


def run_rank_tests(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Run Mann-Whitney tests on the raw and smoothed click-through rates."""
    values = unpivot_rates(_compute_plan_cells(feed, plans), _SAMPLE_KEYS)
    comparisons = expand_comparisons(
        plans.select(*_COMPARISON_KEYS), "metric", RATE_METRICS
    )
    results = compare_ranks(comparisons, values, on=[*PLAN_PERIOD, "metric"])
    return results.select("plan_id", "metric", *RANK_RESULT)


def compute_bootstrap_intervals(
    feed: DataFrame, plans: DataFrame, seed: int, replicates: int = BOOTSTRAP_REPLICATES
) -> DataFrame:
    """Compute the pooled CTR difference (b minus a) and its 95% bootstrap confidence interval."""
    cells = _compute_plan_cells(feed, plans)
    comparisons = plans.select(*_COMPARISON_KEYS)
    rates = cells.groupBy(*_SAMPLE_KEYS).agg(pooled_rate(col("users")).alias("ctr"))
    resampled = poisson_bootstrap(cells, seed, _SAMPLE_KEYS, replicates)
    differences = compute_replicate_differences(
        resampled.join(arms(comparisons), _SAMPLE_KEYS), ["plan_id"]
    )
    return (
        join_group_stats(comparisons, rates, PLAN_PERIOD)
        .select("plan_id", "ctr_a", "ctr_b", rate_difference())
        .join(
            differences.groupBy("plan_id").agg(*percentile_interval_bounds()),
            "plan_id",
            "left",
        )
    )


def run_pooled_rate_tests(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute the pooled CTR difference with a delta method standard error and p-value."""
    units = compute_plan_units(feed, plans)
    results = compare_pooled_rates(
        plans.select(*_COMPARISON_KEYS), units, on=PLAN_PERIOD
    )
    return results.select("plan_id", *DELTA_RESULT)


def run_message_guardrail_tests(
    feed: DataFrame, messages: DataFrame, plans: DataFrame
) -> DataFrame:
    """Run Welch tests on messages sent per unit to check if a feed change affected messaging."""
    # One row per sender, with at most one array element per day of the overall plan period.
    sender_counts = (
        with_event_date(filter_to_plan_period(messages, plans))
        .groupBy(*USER_DAY_KEY)
        .count()
        .groupBy("user_id")
        .agg(collect_list(struct("event_date", "count")).alias("days"))
    )
    days_in_period = F.filter(
        "days", lambda day: day.event_date.between(*map(col, PLAN_PERIOD))
    )
    message_count = aggregate(
        days_in_period["count"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    units = compute_plan_units(feed, plans).join(sender_counts, "user_id", "left")
    values = units.withColumn("value", zeroifnull(message_count))
    results = compare_means(plans.select(*_COMPARISON_KEYS), values, on=PLAN_PERIOD)
    return results.select("plan_id", *WELCH_RESULT)


def _compute_plan_cells(feed: DataFrame, plans: DataFrame) -> DataFrame:
    return materialize(to_cells(compute_plan_units(feed, plans), _SAMPLE_KEYS))
