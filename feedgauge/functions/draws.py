"""Deterministic random sampling based on row keys.

``rand(seed)`` depends on a row's position in its partition, so its result changes when the input is
repartitioned or a task is retried. A hash of the seed and the key is stable in both cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

_FRACTION_BITS = 52

# Up to this limit, it is cheapest to sample each Bernoulli trial and count the successes.
_MAX_BERNOULLI_TRIALS = 2000

# Outcomes further from the mean than this many standard deviations, plus the margin, have a total
# probability below 1e-17.
_BINOMIAL_SDS = 9
_BINOMIAL_MARGIN = 30


def random_key(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to 64 pseudorandom bits. Different salts give independent samples."""
    return xxhash64(lit(seed).cast("long"), lit(salt), *keys)


def uniform(key: Column) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(key, 64 - _FRACTION_BITS) + 0.5) / 2.0**_FRACTION_BITS


def binomial(trials: Column, prob: Column, key: Column) -> Column:
    """Sample from Binomial(trials, prob) for any number of trials.

    The arguments are evaluated many times per row, so they should be plain column references.
    """
    successes = F.filter(
        sequence(lit(1), trials), lambda trial: uniform(xxhash64(key, trial)) < prob
    )
    return (
        when(trials.isNull() | prob.isNull(), None)
        .when((trials == 0) | (prob == 0), 0)
        .when(prob == 1, trials)
        .when(trials <= _MAX_BERNOULLI_TRIALS, size(successes))
        .when(prob <= 0.5, _sample_binomial_by_enumeration(trials, prob, key))
        .otherwise(trials - _sample_binomial_by_enumeration(trials, 1 - prob, key))
    )


def _sample_binomial_by_enumeration(
    trials: Column, prob: Column, key: Column
) -> Column:
    """Sample from a binomial distribution with ``prob`` <= 0.5 in O(sqrt(trials)) time.

    Uses weighted reservoir sampling over the plausible outcomes in order: each replaces the current
    sample with probability equal to its share of the cumulative mass. That share is derived from
    the ratio of consecutive probabilities, which avoids factorials and overflow.
    """
    mean = trials * prob
    half_width = _BINOMIAL_SDS * sqrt(mean) + _BINOMIAL_MARGIN
    lower = greatest(floor(mean - half_width), lit(0))
    upper = least(ceil(mean + half_width), trials)

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        odds = acc["share"] * (trials - outcome + 1) / outcome * prob / (1 - prob)
        share = odds / (1 + odds)
        is_selected = uniform(xxhash64(key, outcome)) < share
        choice = when(is_selected, outcome).otherwise(acc["choice"])
        return struct(choice.alias("choice"), share.alias("share"))

    initial_state = struct(lower.alias("choice"), lit(1.0).alias("share"))
    return aggregate(sequence(lower + 1, upper), initial_state, update_reservoir)[
        "choice"
    ]
