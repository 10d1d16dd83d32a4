"""Tail probabilities and the log-gamma function, which Spark SQL lacks.

Tail probabilities run once per test and call Apache Commons Math, which ships with Spark. Log-gamma
runs once per row and candidate during model fitting, so it uses arithmetic that Spark can compile.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, ln, reflect, when

_COMMONS_MATH = "org.apache.commons.math3.special"
_STIRLING_SHIFT = 8


def _call_commons_math(class_name: str, method: str, *args: Column) -> Column:
    """Call a static Commons Math method on doubles. Return null if the first argument is null."""
    result = reflect(lit(f"{_COMMONS_MATH}.{class_name}"), lit(method), *args)
    return when(args[0].isNotNull(), result.cast("double"))


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for a Student's t statistic with ``dof`` degrees of freedom."""
    return _call_commons_math(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, lit(0.5)
    )


def normal_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return when(z <= 0, 1.0).otherwise(
        _call_commons_math("Erf", "erfc", z / math.sqrt(2))
    )


def log_gamma(x: Column) -> Column:
    """Compute ln Gamma(x) for positive ``x``, accurate to about 1e-11.

    Evaluates Stirling's series at a larger argument, where it is accurate, then undoes the shift
    with the recurrence Gamma(x + 1) = x * Gamma(x).
    """
    y = x + float(_STIRLING_SHIFT)
    y_sq = y * y
    correction = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / y_sq) / y_sq) / y_sq) / y
    rising_factorial = math.prod(
        (x + float(i) for i in range(1, _STIRLING_SHIFT)), start=x
    )
    return (
        (y - 0.5) * ln(y)
        - y
        + math.log(2 * math.pi) / 2
        + correction
        - ln(rising_factorial)
    )


def beta_binomial_log_likelihood(rate: Column, strength: Column) -> Column:
    """Return the log-likelihood of one sequence with ``likes`` successes in ``views`` trials.

    Each user's latent rate follows a beta prior with mean ``rate`` and concentration ``strength``,
    measured in pseudo-views.
    """
    likes, views = col("likes"), col("views")
    alpha = strength * rate
    beta = strength * (1 - rate)
    return (
        (log_gamma(alpha + likes) - log_gamma(alpha))
        + (log_gamma(beta + (views - likes)) - log_gamma(beta))
        - (log_gamma(strength + views) - log_gamma(strength))
    )
