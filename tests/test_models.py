from __future__ import annotations

import random
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedgauge import Dataset, Period
from feedgauge.operators.models.like_rate import predict_rates
from feedgauge.operators.models.mixture import fit_binomial_mixture
from feedgauge.operators.models.prior import fit_smoothing_strength
from feedgauge.operators.models.subgroups import discover_subgroups
from feedgauge.plans import models, sql
from feedgauge.plans.settings import EXPERIMENT_WEEK
from tests import brute_force
from tests.support import (
    make_actions,
    assert_same_rows,
    rows_of,
    run_sql,
    get_sample_data_dir,
)

UNIT_SCHEMA = "exp_group int, likes bigint, views bigint"


@pytest.fixture(params=["messy", "sf0.001", "sf0.01", "sf0.1"])
def folder(request, messy_data) -> str:
    return (
        messy_data if request.param == "messy" else get_sample_data_dir(request.param)
    )


def load_trials(data_dir: str, period: Period = EXPERIMENT_WEEK):
    query = f"""SELECT user_id, exp_group, views, least(likes, views) AS likes
        FROM {sql.build_user_metrics_sql(period)} WHERE views > 0"""
    return run_sql(query, data_dir).to_pandas()


class TestMixture:
    @staticmethod
    def assert_is_best(fit, likes: np.ndarray, views: np.ndarray) -> None:
        """Assert the reported log-likelihood is correct and a dense grid search cannot materially improve it."""

        def log_prob(rate):
            return likes * np.log(rate) + (views - likes) * np.log1p(-rate)

        def mean_log_likelihood(weight, log_prob_low, log_prob_high):
            return np.logaddexp(
                np.log1p(-weight) + log_prob_low, np.log(weight) + log_prob_high
            ).mean(axis=-1)

        assert fit.users == len(views) and 0 <= fit.ctr_low <= fit.ctr_high <= 1
        expected = mean_log_likelihood(
            fit.share_high, log_prob(fit.ctr_low), log_prob(fit.ctr_high)
        )
        assert fit.log_likelihood == pytest.approx(expected, abs=1e-8)
        rates = [1e-9, *np.arange(0.02, 0.5, 0.01), 0.6, 0.8, 1 - 1e-9]
        log_probs = np.array([log_prob(rate) for rate in rates])
        weights = (0.01, 0.05, *np.arange(0.1, 0.95, 0.1), 0.95, 0.99)
        grid_max = max(
            mean_log_likelihood(weight, log_prob_low, log_probs[low_index:]).max()
            for weight in weights
            for low_index, log_prob_low in enumerate(log_probs)
        )
        assert fit.log_likelihood >= grid_max - 0.002

    def test_fit_is_no_worse_than_grid_search(self, spark, folder):
        trials = load_trials(folder)
        fits = models.ctr_mixture_fit(spark, folder).collect()
        assert sorted(fit.exp_group for fit in fits) == [1, 2]
        for fit in fits:
            group_trials = trials[trials.exp_group == fit.exp_group]
            self.assert_is_best(
                fit, group_trials.likes.to_numpy(), group_trials.views.to_numpy()
            )

    def test_raises_when_fit_does_not_converge(self, frame):
        users_df = frame([(1, likes, 20) for likes in (1, 2, 3, 9, 11)], UNIT_SCHEMA)
        with pytest.raises(RuntimeError, match="has not settled"):
            fit_binomial_mixture(users_df, [1], max_steps=1)

    def test_fits_simulated_and_degenerate_groups(self, frame):
        rng = np.random.default_rng(2)
        views = rng.integers(1, 80, 3000)
        likes = rng.binomial(views, np.where(rng.random(3000) < 0.3, 0.35, 0.1))
        groups = {
            1: list(zip(likes.tolist(), views.tolist())),
            2: [(3, 10)],
            3: [(0, 5), (0, 9)],
            4: [(0, 50), (0, 60), (7, 7)],
            5: [(200_000, 1_000_000), (1, 30), (2, 40), (20, 40), (25, 45)],
        }
        rows = [
            (group, *counts)
            for group, user_counts in groups.items()
            for counts in user_counts
        ]
        users_df = frame([*rows, (6, 2, 0)], UNIT_SCHEMA)
        fits = {
            fit.exp_group: fit
            for fit in fit_binomial_mixture(users_df, range(1, 8)).collect()
        }
        assert fits.keys() == groups.keys()
        assert fits[1][2:5] == pytest.approx((0.3, 0.1, 0.35), abs=0.02)
        for group, user_counts in groups.items():
            self.assert_is_best(fits[group], *np.array(user_counts).T)
        assert rows_of(
            fit_binomial_mixture(users_df.repartition(5), range(1, 8))
        ) == rows_of(fits.values())


class TestSmoothingStrength:
    def test_fit_is_no_worse_than_grid_search(self, spark, folder):
        trials = load_trials(folder)
        fits = models.smoothing_prior_fit(spark, folder).collect()
        assert sorted(fit.exp_group for fit in fits) == sorted(set(trials.exp_group))
        for fit in fits:
            group_trials = trials[trials.exp_group == fit.exp_group]
            rate = group_trials.likes.sum() / group_trials.views.sum()

            def mean_log_likelihood(alpha, group_trials=group_trials, rate=rate):
                a, b = alpha * rate, alpha * (1 - rate)
                log_betas = map(
                    brute_force.log_beta,
                    a + group_trials.likes,
                    b + group_trials.views - group_trials.likes,
                )
                return statistics.fmean(log_betas) - brute_force.log_beta(a, b)

            assert (fit.users, fit.group_ctr) == (len(group_trials), rate)
            assert fit.log_likelihood == pytest.approx(
                mean_log_likelihood(fit.alpha), abs=1e-8
            )
            assert (
                fit.log_likelihood
                > max(map(mean_log_likelihood, np.geomspace(0.1, 1e4, 437))) - 3e-4
            )

    def test_alpha_is_at_bounds_or_null_for_degenerate_groups(self, frame):
        rows = [(1, 0, 5), (2, 9, 5), (3, 0, 50), (3, 50, 50), (4, 10, 50), (4, 10, 50)]
        fits_df = fit_smoothing_strength(frame(rows, UNIT_SCHEMA)).drop(
            "log_likelihood"
        )
        expected = [
            (1, 1, 0.0, None),
            (2, 1, 1.0, None),
            (3, 2, 0.5, 0.1),
            (4, 2, 0.2, 1e4),
        ]
        assert_same_rows(fits_df, expected)


class TestLikeRate:
    def test_holdout_log_loss_is_no_worse_than_smoothing_baseline(self, spark, folder):
        join_keys = ["user_id", "exp_group"]
        predictions = models.like_rate_model(spark, folder).toPandas()
        holdout = load_trials(folder, models.HOLDOUT_PERIOD)
        training = load_trials(folder, models.TRAINING_PERIOD)
        assert_same_rows(
            *[
                pdf[holdout.columns].itertuples(index=False)
                for pdf in (predictions, holdout)
            ]
        )
        training_counts = (
            predictions[join_keys].merge(training, on=join_keys, how="left").fillna(0)
        )
        global_ctr = training.likes.sum() / training.views.sum()
        smoothed_ctr = (training_counts.likes + 5 * global_ctr) / (
            training_counts.views + 5
        )

        def log_loss(p):
            return -(
                predictions.likes * np.log(p)
                + (predictions.views - predictions.likes) * np.log1p(-p)
            ).sum()

        assert predictions.predicted_ctr.between(0, 1, inclusive="neither").all()
        max_loss_ratio = 1.0 if predictions.views.sum() >= 10_000 else 1.03
        assert log_loss(predictions.predicted_ctr) <= max_loss_ratio * log_loss(
            smoothed_ctr
        )

    def test_holdout_likes_do_not_leak_into_predictions(self, spark, messy_data):
        feed_df = Dataset(spark, messy_data).feed()
        filtered_df = feed_df.where(
            ~(models.HOLDOUT_PERIOD.holds() & col("action").eqNullSafe("like"))
        )
        periods = (models.HISTORY_PERIOD, models.TRAINING_PERIOD, models.HOLDOUT_PERIOD)
        with_likes_df, without_likes_df = (
            predict_rates(df, *periods).drop("likes") for df in (feed_df, filtered_df)
        )
        assert rows_of(with_likes_df) == rows_of(without_likes_df)


class TestSubgroups:
    DAY = date(2024, 9, 27)

    def discover(self, dataset, effect_fn) -> dict[str, str]:
        rng, feed = random.Random(6), []
        for user_id in range(2400):
            group = rng.choice([1, 2])
            gender = rng.choice([0, 1])
            age = rng.choice([15, 25, 40, 60])
            os = rng.choice(["iOS", "Android", "Android", None])
            rate = 0.3 + (effect_fn(age, os) if group == 2 else 0)
            likes = sum(rng.random() < rate for _ in range(20))
            profile = {"group": group, "gender": gender, "age": age, "os": os}
            feed += make_actions(user_id, str(self.DAY), likes, 20, **profile)
        events_df = dataset(feed_actions=feed).feed()
        leaves_df = discover_subgroups(
            events_df, Period(self.DAY, self.DAY), (1, 2), seed=1, min_z=3.5
        )
        return {leaf.subgroup: leaf.verdict for leaf in leaves_df.collect()}

    def test_default_settings_find_os_split(self, spark):
        leaves = models.effect_subgroup_discovery(
            spark, get_sample_data_dir("sf0.1")
        ).collect()
        verdicts = {(leaf.subgroup.split(" and ")[0], leaf.verdict) for leaf in leaves}
        assert {pair for pair in verdicts if pair[1] != "unclear"} == {
            ("os = iOS", "helped"),
            ("os != iOS", "hurt"),
        }

    def test_recovers_simulated_interaction_effect(self, dataset):
        def treatment_effect(age, os):
            return -0.15 if os != "iOS" else 0.2 if age <= 30 else 0.0

        assert self.discover(dataset, treatment_effect) == {
            "os != iOS": "hurt",
            "os = iOS and age <= 30": "helped",
            "os = iOS and age > 30": "unclear",
        }

    @pytest.mark.parametrize(("effect", "verdict"), [(0.0, "unclear"), (0.1, "helped")])
    def test_uniform_effect_produces_no_splits(self, dataset, effect, verdict):
        assert self.discover(dataset, lambda age, os: effect) == {"everyone": verdict}
