"""Brute-force reference implementations used to verify the distributed statistics."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from collections.abc import Sequence

import numpy as np


def student_t_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value, integrating the density from 0 to ``|t|`` with Simpson's rule."""
    x = np.linspace(0, abs(t), 4001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    density = scale * (1 + x * x / dof) ** (-(dof + 1) / 2)
    area = (density[:-1:2] + 4 * density[1::2] + density[2::2]).sum() * x[1] / 3
    return float(1 - 2 * area)


def welch_t_test(a: Sequence[float], b: Sequence[float]) -> tuple[float | None, ...]:
    """Return the t-statistic, degrees of freedom and p-value."""
    if min(len(a), len(b)) < 2 or len(set(a)) == len(set(b)) == 1:
        return None, None, None
    squared_std_errors = [
        float(np.var(sample, ddof=1)) / len(sample) for sample in (a, b)
    ]
    t = (statistics.fmean(a) - statistics.fmean(b)) / math.sqrt(sum(squared_std_errors))
    dof = sum(squared_std_errors) ** 2 / sum(
        e * e / (len(sample) - 1) for e, sample in zip(squared_std_errors, (a, b))
    )
    return t, dof, student_t_p_value(t, dof)


def mann_whitney_u_test(
    a: Sequence[float], b: Sequence[float]
) -> tuple[float | None, ...]:
    """Return the U statistic (computed by comparing all pairs), z-score and p-value."""
    if not a or not b:
        return None, None, None
    u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    tie_counts = Counter([*a, *b]).values()
    n = len(a) + len(b)
    if len(tie_counts) == 1:
        return u, None, None
    variance = (
        len(a) * len(b) / 12 * (n + 1 - sum(t**3 - t for t in tie_counts) / (n**2 - n))
    )
    z = (abs(u - len(a) * len(b) / 2) - 0.5) / math.sqrt(variance)
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def bootstrap_differences(a: np.ndarray, b: np.ndarray, replicates: int) -> np.ndarray:
    """Return pooled rate differences (b minus a) from a Poisson bootstrap of (likes, views) rows."""
    rng, rates = np.random.default_rng(1), []
    for sample in (a, b):
        likes, views = (rng.poisson(1, (replicates, len(sample))) @ sample).T
        rates.append(likes / np.where(views > 0, views, np.nan))
    differences = rates[1] - rates[0]
    return differences[~np.isnan(differences)]


def binomial_pmf(trials: int, probability: float, successes: int) -> float:
    if probability in (0, 1):
        return float(successes == trials * probability)
    log_coefficient = math.log(math.comb(trials, successes))
    failures = trials - successes
    return math.exp(
        log_coefficient
        + successes * math.log(probability)
        + failures * math.log1p(-probability)
    )


def log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
