"""Estimation of the prior strength used to smooth click-through rates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from feedgauge.functions.metrics import clamp
from feedgauge.functions.special import beta_binomial_log_likelihood
from feedgauge.operators.experiments.units import with_group_rate
from feedgauge.operators.models.trials import FITTED_DIGITS, to_binomial_cells

# A grid spacing of 4% keeps the mean log-likelihood within about 0.0002 of its maximum.
_CANDIDATES_PER_DECADE = 60


def fit_smoothing_strength(
    units: DataFrame, min_alpha: float = 0.1, max_alpha: float = 10_000.0
) -> DataFrame:
    """Estimate each group's beta prior strength ``alpha`` by maximum marginal likelihood.

    The prior is centred on the group's pooled rate. A fine, single-pass grid search is cheaper on
    Spark than iterative optimization and cannot get stuck in a local maximum. ``alpha`` and
    ``log_likelihood`` are null where the pooled rate is 0 or 1.
    """
    num_steps = math.ceil(math.log10(max_alpha / min_alpha) * _CANDIDATES_PER_DECADE)
    alpha = min_alpha * F.pow(lit(10.0), col("step") / _CANDIDATES_PER_DECADE)
    rate, users = col("group_ctr"), col("users")
    log_likelihood = beta_binomial_log_likelihood(rate, col("alpha"))
    has_prior = (rate > 0) & (rate < 1)
    return (
        with_group_rate(to_binomial_cells(units))
        .withColumn("step", explode(sequence(lit(0), lit(num_steps))))
        .withColumn("alpha", when(has_prior, clamp(alpha, min_alpha, max_alpha)))
        .groupBy("exp_group", "group_ctr", "step", "alpha")
        .agg(
            F.sum(users).alias("users"),
            F.round(F.sum(users * log_likelihood) / F.sum(users), FITTED_DIGITS).alias(
                "log_likelihood"
            ),
        )
        .groupBy("exp_group", "users", "group_ctr")
        .agg(F.max(struct("log_likelihood", "alpha")).alias("best"))
        .select("exp_group", "users", "group_ctr", "best.alpha", "best.log_likelihood")
    )
