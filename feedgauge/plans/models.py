"""Queries that fit models to the feed experiment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators.experiments.units import compute_unit_metrics
from feedgauge.operators.models.like_rate import predict_rates
from feedgauge.operators.models.mixture import fit_binomial_mixture
from feedgauge.operators.models.prior import fit_smoothing_strength
from feedgauge.operators.models.subgroups import discover_subgroups
from feedgauge.periods import Period
from feedgauge.plans.settings import EXPERIMENT_WEEK, RANKING_TEST_GROUPS, SEED
from feedgauge.sources.dataset import Dataset

HISTORY_PERIOD = Period.before(EXPERIMENT_WEEK.start, days=14)
TRAINING_PERIOD = Period(EXPERIMENT_WEEK.start, date(2024, 9, 30))
HOLDOUT_PERIOD = Period(date(2024, 10, 1), EXPERIMENT_WEEK.end)


def ctr_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights and rates of a two-component binomial mixture per ranking test group."""
    user_metrics = compute_unit_metrics(
        Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK
    )
    return fit_binomial_mixture(user_metrics, RANKING_TEST_GROUPS)


def smoothing_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's CTR smoothing strength as an alternative to the fixed five-view prior."""
    return fit_smoothing_strength(
        compute_unit_metrics(Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK)
    )


def like_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's like rate in the experiment's last three days from earlier data."""
    return predict_rates(
        Dataset(spark, data_dir).feed(), HISTORY_PERIOD, TRAINING_PERIOD, HOLDOUT_PERIOD
    )


def effect_subgroup_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gender, age and OS subgroups with positive or negative ranking treatment effects."""
    return discover_subgroups(
        Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK, RANKING_TEST_GROUPS, SEED
    )
