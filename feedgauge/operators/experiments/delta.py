"""Delta method tests for pooled click-through rates (Deng, Knoblich and Lu 2018).

A closed-form alternative to the bootstrap that gives a p-value from one aggregation, with no
resampling. It uses a normal approximation, so prefer the bootstrap if a few accounts dominate views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from feedgauge.functions.metrics import monitoring_ctr
from feedgauge.functions.special import normal_p_value
from feedgauge.operators.experiments.comparisons import (
    rate_difference,
    join_group_stats,
)
from feedgauge.operators.experiments.units import pooled_rate

DELTA_RESULT = ["ctr_a", "ctr_b", "ctr_diff", "standard_error", "z", "p_value"]


def compare_pooled_rates(
    comparisons: DataFrame, units: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Add a two-sided z-test of ``ctr_diff`` (b minus a) to each comparison.

    The standard error treats users, not views, as independent. It is null if a side has no views
    or fewer than two units. ``z`` and ``p_value`` are null if the standard error is null or 0.
    """
    group_rate = pooled_rate()
    unit_rate = monitoring_ctr()
    sample_size = count("*")
    residual_var = (
        var_samp("likes")
        - 2 * group_rate * covar_samp("likes", "views")
        + group_rate**2 * var_samp("views")
    )
    residual_var = when(
        F.min(unit_rate) < F.max(unit_rate), F.abs(residual_var)
    ).otherwise(0.0)
    rate_var = when(
        sample_size > 1, try_divide(residual_var, sample_size * avg("views") ** 2)
    )
    group_stats = units.groupBy(*on, "exp_group").agg(
        group_rate.alias("ctr"), rate_var.alias("var")
    )
    return (
        join_group_stats(comparisons, group_stats, on)
        .withColumn("ctr_diff", rate_difference())
        .withColumn("standard_error", sqrt(col("var_a") + col("var_b")))
        .withColumn("z", try_divide("ctr_diff", "standard_error"))
        .withColumn("p_value", normal_p_value(F.abs("z")))
        .select(*comparisons.columns, *DELTA_RESULT)
    )
