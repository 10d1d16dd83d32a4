"""Midranks and the Mann-Whitney U test (Mann and Whitney 1947), without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, sqrt, when

from feedgauge.functions.metrics import total, sum_columns
from feedgauge.functions.special import normal_p_value
from feedgauge.operators.experiments.comparisons import SIDES, arms, when_side
from feedgauge.operators.experiments.units import user_weight
from feedgauge.operators.joins import skew_aware_join
from feedgauge.operators.ordering import sum_before, value_bucket, with_running_count
from feedgauge.session import materialize

RANK_RESULT = ["n_a", "n_b", "u", "z", "p_value"]


def with_midranks(units: DataFrame, value: str) -> DataFrame:
    """Rank rows with a non-null value, adding ``ties`` (tie count) and ``midrank`` (mean rank)."""
    units = materialize(units.filter(col(value).isNotNull()))
    frequencies = units.groupBy(value).agg(count("*").alias("users"))
    ranks = with_running_count(frequencies, value).select(
        value,
        col("users").alias("ties"),
        (col("below") + (col("users") + 1) / 2).alias("midrank"),
    )
    return skew_aware_join(units, ranks, [value]).select(
        *units.columns, "ties", "midrank"
    )


def mann_whitney_test(
    samples: DataFrame, by: Sequence[str] = (), value: str = "value"
) -> DataFrame:
    """Run a two-sided test per ``by`` key on units or cells with a ``side`` column.

    ``u`` counts the pairs in which a's value exceeds b's, with ties as 0.5. ``z`` and ``p_value``
    use the normal approximation with tie and continuity corrections. All three are null if a side
    is empty; ``z`` and ``p_value`` are also null if all values are equal.
    """
    n_a = col("n_a").cast("double")
    n_b = col("n_b").cast("double")
    n_total, n_pairs = n_a + n_b, n_a * n_b
    weight = when(col(value).isNotNull() & ~isnan(value), user_weight(samples))
    value_stats = (
        samples.groupBy(*by, value)
        .agg(*[total(when_side(side, weight)).alias(f"n_{side}") for side in SIDES])
        .withColumns(
            {
                "u": n_pairs / 2,
                "tied": n_total**3 - n_total,
                "values": (n_total > 0).cast("int"),
            }
        )
        .withColumn("range", value_bucket(value))
    )
    test_stats = _merge_runs(
        _merge_runs(value_stats, [*by, "range"], value), by, "range"
    )
    variance = n_pairs / 12 * (n_total + 1 - col("tied") / (n_total * (n_total - 1)))
    z = (F.abs(col("u") - n_pairs / 2) - 0.5) / sqrt(variance)
    return (
        test_stats.withColumn("z", when((n_pairs > 0) & (col("values") > 1), z))
        .withColumns(
            {"u": when(n_pairs > 0, col("u")), "p_value": normal_p_value(col("z"))}
        )
        .select(*by, *RANK_RESULT)
    )


def compare_ranks(
    comparisons: DataFrame, values: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Add a Mann-Whitney test to each comparison, using the ``value`` rows matching its ``on`` keys.

    All columns of ``comparisons`` are used as join keys and must not be null.
    """
    keys = comparisons.columns
    results = mann_whitney_test(
        skew_aware_join(values, arms(comparisons), [*on, "exp_group"]), keys
    )
    return comparisons.join(results, keys, "left").fillna(0, ["n_a", "n_b"])


def _merge_runs(runs: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Merge the partial statistics of consecutive value runs into one row per ``by`` key.

    The merged ``u`` is the sum over runs of ``u`` plus ``n_a`` times the total ``n_b`` of all
    preceding runs. This allows a two-stage aggregation: within narrow value buckets in parallel,
    then across the small number of buckets.
    """
    cross_run_pairs = col("n_a").cast("double") * sum_before("n_b", by, order)
    return (
        runs.withColumn("u", col("u") + cross_run_pairs)
        .groupBy(*by)
        .agg(*sum_columns("n_a", "n_b", "u", "tied", "values"))
    )
