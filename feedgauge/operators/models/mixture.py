"""Two-component binomial mixtures fitted by expectation-maximization (Dempster et al. 1977)."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    ln,
    log1p,
)

from feedgauge.functions.metrics import clamp
from feedgauge.operators.experiments.units import pooled_rate
from feedgauge.operators.models.trials import FITTED_DIGITS, to_binomial_cells
from feedgauge.sources.tables import create_parameter_table

# Keep rates and mixing weights this far from 0 and 1 so their logarithms are finite.
_EPSILON = 1e-10
# Counts below 2**63 keep log-odds within [-45, 45], so a group has at most 720 initializations.
_STARTS_PER_LOG_ODDS = 8
# Prune a candidate if this many more steps at its latest gain would not reach the best fit.
_PATIENCE = 10


class _Mixture(NamedTuple):
    share_high: float
    ctr_low: float
    ctr_high: float

    def in_order(self) -> _Mixture:
        if self.ctr_low <= self.ctr_high:
            return self
        return _Mixture(1 - self.share_high, self.ctr_high, self.ctr_low)


class _CandidateKey(NamedTuple):
    exp_group: int
    start: int


class _EMStep(NamedTuple):
    """Result of one EM step: a mixture, its mean log-likelihood and its updated parameters."""

    log_likelihood: float
    mixture: _Mixture
    improved: _Mixture
    users: int


_MIXTURE_TYPES = dict.fromkeys(_Mixture._fields, "double")
_CANDIDATE_TYPES = {"exp_group": "int", "start": "bigint", **_MIXTURE_TYPES}
_RESULT_TYPES = {
    "exp_group": "int",
    "users": "bigint",
    **_MIXTURE_TYPES,
    "log_likelihood": "double",
}


def fit_binomial_mixture(
    units: DataFrame,
    groups: Sequence[int],
    tolerance: float = 1e-3,
    max_steps: int = 10_000,
) -> DataFrame:
    """Estimate both component rates and the high-rate component's weight for each of ``groups``.

    Each EM step is one aggregation over the cells. The likelihood has local maxima, especially when
    a few accounts have many views, so multiple initializations are updated in the same pass.
    Iteration stops once none is projected to beat the best mean log-likelihood by ``tolerance``.
    Raises ``RuntimeError`` if the fit has not converged after ``max_steps``.
    """
    cells = to_binomial_cells(units.filter(col("exp_group").isin(*groups)))
    candidates = _initialize_mixtures(cells)
    run_em_step = _make_em_step(cells)
    prev_log_likelihoods: dict[_CandidateKey, float] = {}
    best_by_group: dict[int, _EMStep] = {}
    for _ in range(max_steps):
        if not candidates:
            break
        steps, candidates = run_em_step(candidates), {}
        for key, step in steps.items():
            best_by_group[key.exp_group] = max(
                step, best_by_group.get(key.exp_group, step)
            )
        for key, step in steps.items():
            gain = step.log_likelihood - prev_log_likelihoods.get(key, -math.inf)
            prev_log_likelihoods[key] = step.log_likelihood
            gap_to_best = (
                best_by_group[key.exp_group].log_likelihood - step.log_likelihood
            )
            if _PATIENCE * gain > gap_to_best + tolerance:
                candidates[key] = step.improved
    if candidates:
        raise RuntimeError(f"The mixture fit has not settled after {max_steps} steps")
    rows = [
        (group, step.users, *step.mixture.in_order(), step.log_likelihood)
        for group, step in best_by_group.items()
    ]
    return create_parameter_table(units.sparkSession, rows, _RESULT_TYPES)


def _initialize_mixtures(cells: DataFrame) -> dict[_CandidateKey, _Mixture]:
    """Build one initial mixture per log-odds threshold by splitting users into low and high CTR."""
    log_odds = ln((col("likes") + 0.5) / (col("views") - col("likes") + 0.5))
    low_window = Window.partitionBy("exp_group").orderBy("start")
    high_window = low_window.rowsBetween(1, Window.unboundedFollowing)
    high_users = coalesce(F.sum("users").over(high_window), lit(0))
    weighted_sums = [
        F.sum(col("users") * col(name)).alias(name) for name in ("likes", "views")
    ]
    ctr_low = F.sum("likes").over(low_window) / F.sum("views").over(low_window)
    ctr_high = coalesce(
        F.sum("likes").over(high_window) / F.sum("views").over(high_window), ctr_low
    )
    share_high = high_users / (high_users + F.sum("users").over(low_window))
    initial_params = (
        cells.groupBy(
            "exp_group", floor(log_odds * _STARTS_PER_LOG_ODDS).alias("start")
        )
        .agg(F.sum("users").alias("users"), *weighted_sums)
        .select(
            *_CandidateKey._fields,
            *map(_clamp_parameter, (share_high, ctr_low, ctr_high)),
        )
    )
    return {
        _CandidateKey(*row[:2]): _Mixture(*row[2:]) for row in initial_params.collect()
    }


def _make_em_step(
    cells: DataFrame,
) -> Callable[[Mapping[_CandidateKey, _Mixture]], dict[_CandidateKey, _EMStep]]:
    """Return a function that scores and updates all given mixtures in one pass over the cells."""
    likes = col("likes")
    views = col("views")
    users = col("users")

    def log_joint(weight: Column, rate: Column) -> Column:
        return ln(weight) + likes * ln(rate) + (views - likes) * log1p(-rate)

    log_p_low = log_joint(1 - col("share_high"), col("ctr_low"))
    log_p_high = log_joint(col("share_high"), col("ctr_high"))
    e_step_cols = {
        "low": users / (1 + exp(log_p_high - log_p_low)),
        "high": users / (1 + exp(log_p_low - log_p_high)),
        "fit": users
        * (
            greatest(log_p_low, log_p_high) + log1p(exp(-F.abs(log_p_high - log_p_low)))
        ),
    }
    m_step_exprs = [
        F.sum("high") / F.sum(users),
        pooled_rate(col("low")),
        pooled_rate(col("high")),
    ]
    agg_exprs = [F.sum(users), F.round(F.sum("fit") / F.sum(users), FITTED_DIGITS)]
    agg_exprs += map(_clamp_parameter, m_step_exprs)

    def run_em_step(
        mixtures: Mapping[_CandidateKey, _Mixture],
    ) -> dict[_CandidateKey, _EMStep]:
        rows = [(*key, *mixture) for key, mixture in mixtures.items()]
        params_df = broadcast(
            create_parameter_table(cells.sparkSession, rows, _CANDIDATE_TYPES)
        )
        grouped = (
            cells.join(params_df, "exp_group")
            .withColumns(e_step_cols)
            .groupBy(*_CandidateKey._fields)
        )
        return {
            _CandidateKey(group, start): _EMStep(
                log_likelihood,
                mixtures[group, start],
                _Mixture(*new_params),
                user_count,
            )
            for group, start, user_count, log_likelihood, *new_params in grouped.agg(
                *agg_exprs
            ).collect()
        }

    return run_em_step


def _clamp_parameter(value: Column) -> Column:
    return clamp(F.round(value, FITTED_DIGITS), _EPSILON, 1 - _EPSILON)
