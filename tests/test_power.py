from __future__ import annotations

import math
from collections import Counter
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from feedgauge import Dataset, Period
from feedgauge.jobs.experiments import run_power_analysis
from feedgauge.operators.experiments.welch import rejected_percent, welch_test
from feedgauge.operators.joins import BROADCAST_SETTING
from feedgauge.operators.power import estimate, history, members
from feedgauge.operators.power.arm_totals import compute_likes_distribution
from feedgauge.operators.power.history import Pools
from feedgauge.operators.power.members import MEMBER_KEYS, Uplift
from feedgauge.plans import power, sql
from feedgauge.plans.settings import BOTH_WEEKS, HISTORY_WEEK
from tests import brute_force
from tests.support import (
    action,
    make_actions,
    assert_same_rows,
    rows_of,
    run_sql,
    get_sample_data_dir,
)

VIEWS_HISTOGRAM = {0: 5, 3: 20, 29: 15, 30: 25, 60: 30, 400: 1}
CTR_HISTOGRAM = {0.0: 8, 0.1: 30, 0.2: 35, 0.25: 20, 0.5: 5, 1.0: 2}


@pytest.fixture
def pools_of(frame):
    def build_pools(
        views: dict[int, int] = VIEWS_HISTOGRAM, rates: dict[float, int] = CTR_HISTOGRAM
    ) -> Pools:
        return Pools(
            frame(list(views.items()), "views bigint, users bigint"),
            frame(list(rates.items()), "ctr double, users bigint"),
        )

    return build_pools


def simulate_reference_power(
    views: dict, rates: dict, size: int, gain: int, replicates: int
) -> dict:
    """Simulate every user and return, per scenario, the rejection rate and each arm's tested likes."""
    rng = np.random.default_rng(4)
    shape = (2, replicates, size)
    sampled_views = rng.choice(np.repeat([*views], [*views.values()]), shape)
    sampled_views[0] += (sampled_views[0] >= 30) * rng.choice(
        [0, gain, 2 * gain], shape[1:], p=[0.1, 0.45, 0.45]
    )
    likes = rng.binomial(
        sampled_views, rng.choice(np.repeat([*rates], [*rates.values()]), shape)
    )
    results = {}
    for scenario, mask in (
        ("all", sampled_views >= 0),
        ("active", sampled_views >= 30),
    ):
        p_values = [
            brute_force.welch_t_test(
                *[likes[arm, r][mask[arm, r]].tolist() for arm in (0, 1)]
            )[2]
            for r in range(replicates)
        ]
        rejection_rate = sum(p is not None and p < 0.05 for p in p_values) / replicates
        results[scenario] = (rejection_rate, likes[0][mask[0]], likes[1][mask[1]])
    return results


def assert_matches_reference(rows, reference: dict, replicates: int) -> None:
    assert sorted(row.scenario for row in rows) == ["active", "all"]
    for row in rows:
        rejection_rate, *arms = reference[row.scenario]
        standard_error = math.sqrt(rejection_rate * (1 - rejection_rate) / replicates)
        assert abs(row.power_pct / 100 - rejection_rate) < 4.5 * standard_error
        for mean, likes in zip((row.likes_a, row.likes_b), arms):
            assert abs(mean - likes.mean()) < 4.5 * likes.std() / math.sqrt(len(likes))


def test_pools_keep_zero_views_and_cap_rates(dataset):
    feed_rows = [
        *make_actions(1, "2024-09-20", likes=1, views=5),
        *make_actions(1, "2024-09-21", likes=2, views=10, group=3),
        *make_actions(2, "2024-09-20", likes=3, views=2),
        *make_actions(2, "2024-09-21", likes=1, views=0),
        *make_actions(None, "2024-09-20", likes=1, views=9),
        action(3, "2024-09-21", "share"),
        action(4, "2024-09-22"),
    ]
    period = Period(date(2024, 9, 20), date(2024, 9, 21))
    pools = history.build_history_pools(dataset(feed_actions=feed_rows).feed(), period)
    assert_same_rows(pools.views, [(15, 1), (2, 1), (0, 1)])
    assert_same_rows(pools.rates, [(0.2, 2), (1.0, 1)])


class TestMembers:
    def test_views_and_rates_are_sampled_independently_by_weight(self, pools_of):
        sampled_rows = rows_of(
            members.resample_members(pools_of(), replicates=300, seed=1)
        )
        size = sum(VIEWS_HISTOGRAM.values())
        num_user_days = sum(CTR_HISTOGRAM.values())
        expected_keys = [
            (replicate, draw)
            for replicate in range(1, 301)
            for draw in range(1, size + 1)
        ]
        assert sorted(row[:2] for row in sampled_rows) == expected_keys
        counts = Counter(row[2:] for row in sampled_rows)
        expected = {
            (v, r): 300 * VIEWS_HISTOGRAM[v] * CTR_HISTOGRAM[r] / num_user_days
            for v in VIEWS_HISTOGRAM
            for r in CTR_HISTOGRAM
        }
        assert set(counts) <= set(expected)
        assert all(
            abs(counts[pair] - n) < 4 * math.sqrt(n) + 1 for pair, n in expected.items()
        )

    def test_sampling_is_independent_of_partitioning_and_join_strategy(
        self, pools_of, setting
    ):
        pools = pools_of()
        expected = rows_of(members.resample_members(pools, replicates=3, seed=1))
        setting(BROADCAST_SETTING, "0")
        shuffled_pools = Pools(
            pools.views.repartition(3), pools.rates.orderBy(desc("ctr"))
        )
        assert (
            rows_of(members.resample_members(shuffled_pools, replicates=3, seed=1))
            == expected
        )

    def test_empty_pool_returns_no_members(self, pools_of):
        assert members.resample_members(
            pools_of(rates={}), replicates=3, seed=1
        ).isEmpty()

    def test_only_active_users_gain_views(self, spark):
        users_df = spark.range(40_000).select(
            col("id").alias("user_id"),
            (29 + col("id") % 2).alias("views"),
            lit([0.0, 2.5, None, 0.3, 0.3])[(col("id") % 5).cast("int")].alias("ctr"),
        )
        treated_pdf = members.apply_treatment(users_df, seed=1).toPandas()
        assert set(treated_pdf[treated_pdf.views == 29].extra_views) == {0}
        uplift_shares = treated_pdf[treated_pdf.views == 30].extra_views.value_counts(
            normalize=True
        )
        assert dict(uplift_shares) == pytest.approx(
            {0: 0.1, 1: 0.45, 2: 0.45}, abs=0.012
        )
        expected = treated_pdf.ctr * (treated_pdf.views + treated_pdf.extra_views)
        is_deterministic = treated_pdf.ctr.isin([0, 1])
        assert (
            is_deterministic.mean() == 0.6
            and (treated_pdf.drawn_likes == expected)[is_deterministic].all()
        )
        assert (treated_pdf.drawn_likes - expected)[
            ~is_deterministic
        ].var() == pytest.approx(6.33, rel=0.05)

    def test_applies_treatment_to_observed_users(self, spark, messy_data):
        treated_df = power.uplifted_user_likes(spark, messy_data)
        query = f"""
            SELECT user_id, views, least(coalesce(ctr, 0), 1) FROM (
                SELECT user_id, {sql.COUNTS_AND_CTR} FROM feed_actions
                WHERE {sql.build_period_filter(HISTORY_WEEK)} AND user_id IS NOT NULL GROUP BY ALL)"""
        assert_same_rows(
            treated_df.select("user_id", "views", "ctr"), run_sql(query, messy_data)
        )
        treated_pdf = treated_df.toPandas()
        expected = (
            (treated_pdf.views + treated_pdf.extra_views) * treated_pdf.ctr
        ).sum()
        assert abs(treated_pdf.drawn_likes.sum() - expected) < 4 * math.sqrt(expected)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    views=st.dictionaries(
        st.integers(0, 60), st.floats(0.01, 1), min_size=1, max_size=5
    ),
    rates=st.dictionaries(st.floats(0, 1), st.floats(0.01, 1), min_size=1, max_size=5),
)
def test_likes_distribution_matches_binomial_mixture(views, rates):
    columns = (views, views.values(), rates, rates.values())
    actual = compute_likes_distribution(*[np.array(list(column)) for column in columns])
    expected = [
        sum(
            view_weight
            * rate_weight
            * brute_force.binomial_pmf(view_count, rate, likes)
            for view_count, view_weight in views.items()
            for rate, rate_weight in rates.items()
            if likes <= view_count
        )
        for likes in range(max(views) + 1)
    ]
    assert actual == pytest.approx(expected, abs=1e-11)


class TestPower:
    @pytest.mark.parametrize(
        ("views", "size", "block_size"),
        [
            (VIEWS_HISTOGRAM, 150, 100),
            (VIEWS_HISTOGRAM, 150, 2),
            (VIEWS_HISTOGRAM, 5, 100),
            ({**VIEWS_HISTOGRAM, 20_000: 1}, 60, 3),
        ],
    )
    def test_matches_per_user_simulation(self, pools_of, views, size, block_size):
        result_df = estimate.estimate_power(
            pools_of(views), [size, 3], [Uplift(20)], seed=1, cells_per_block=block_size
        )
        reference = simulate_reference_power(
            views, CTR_HISTOGRAM, size, gain=20, replicates=4000
        )
        assert_matches_reference(
            result_df.where(col("arm_size") == size).collect(), reference, 4000
        )

    def test_matches_row_level_operators(self, pools_of):
        def simulate_arm(side: str, seed: int, uplift: Uplift):
            sampled_df = members.resample_members(pools_of(), 1000, seed, size=100)
            treated_df = members.with_extra_views(sampled_df, MEMBER_KEYS, seed, uplift)
            return members.with_drawn_likes(treated_df, MEMBER_KEYS, seed).withColumn(
                "side", lit(side)
            )

        arms_df = simulate_arm("a", 1, Uplift(20)).union(
            simulate_arm("b", 2, Uplift(0))
        )
        row_level_power = (
            welch_test(arms_df, ["replicate"], "drawn_likes")
            .agg(rejected_percent())
            .first()[0]
        )
        power_df = estimate.estimate_power(pools_of(), [100], [Uplift(20)], seed=1)
        all_users_row = power_df.where("scenario = 'all'").first()
        assert all_users_row.power_pct == pytest.approx(row_level_power, abs=6)

    def test_job_is_deterministic_and_matches_reference_on_messy_data(
        self, spark, messy_data
    ):
        data = Dataset(spark, messy_data)
        runs = [
            run_power_analysis(data, HISTORY_WEEK, BOTH_WEEKS, 7, Uplift(500))
            for _ in range(2)
        ]
        assert rows_of(runs[0]) == rows_of(runs[1])
        arm_size_query = f"""
            SELECT count(DISTINCT user_id) // 2 FROM feed_actions WHERE {sql.build_period_filter(BOTH_WEEKS)}"""
        ((size,),) = rows_of(run_sql(arm_size_query, messy_data))
        pools = history.build_history_pools(data.feed(), HISTORY_WEEK)
        views = dict(rows_of(pools.views))
        rates = dict(rows_of(pools.rates))
        reference = simulate_reference_power(
            views, rates, size, gain=500, replicates=8000
        )
        rows = runs[0].collect()
        assert {(row.arm_size, row.replicates) for row in rows} == {(size, 20_000)}
        assert_matches_reference(rows, reference, 8000)

    def test_billion_user_arms_keep_nominal_false_positive_rate(self, pools_of):
        result_df = estimate.estimate_power(
            pools_of(), [10**9], [Uplift(0), Uplift(1)], 1, 4000
        )
        actual = {
            (row.scenario, row.uplift): row.power_pct for row in result_df.collect()
        }
        expected = {
            (s, gain): p for s in ("all", "active") for gain, p in ((0, 5), (1, 100))
        }
        assert actual == pytest.approx(expected, abs=1.3)

    def test_undefined_tests_never_reject(self, pools_of):
        zero_variance_df = estimate.estimate_power(
            pools_of({30: 4}, {1.0: 4}),
            [0, 1, 50],
            [Uplift(3, chance=1, double_chance=0)],
            1,
            100,
        )
        expected = [(0, 0.0, None, None), (1, 0.0, 33.0, 30.0), (50, 0.0, 33.0, 30.0)]
        result_df = zero_variance_df.select(
            "arm_size", "power_pct", "likes_a", "likes_b"
        )
        assert_same_rows(result_df, expected * 2)

    def test_power_increases_with_arm_size_and_effect_size(self, spark):
        points = power.power_curve(spark, get_sample_data_dir("sf0.01")).collect()
        curve = {point[:2]: point[2:] for point in points}
        assert curve[50, 0][0] == curve[100, 0][0] // 2
        assert curve[25, 30][1] < curve[50, 30][1] < curve[100, 30][1]
        assert curve[100, 0][1] < 6.5 < curve[100, 10][1] < curve[100, 30][1]


class TestArmSizeSearch:
    def test_arm_size_matches_normal_approximation(self, pools_of):
        result_df = estimate.find_required_arm_size(
            pools_of({10: 3, 100: 1}, {0.5: 1}), seed=1
        )
        z = NormalDist().inv_cdf(0.975) + NormalDist().inv_cdf(0.8)
        effect = 1.35 * 0.5
        # A quarter of the users are active. The variance of likes is 393 overall and 25.2 for active users.
        expected = {
            "all": 2 * 393 * (z / (effect / 4)) ** 2,
            "active": 4 * 2 * 25.2 * (z / effect) ** 2,
        }
        rows = result_df.collect()
        assert {row.scenario: row.arm_size for row in rows} == pytest.approx(
            expected, rel=0.1
        )
        for row in rows:
            assert row.too_small_pct < 80 <= row.power_pct
            assert row.too_small < row.arm_size <= 1.025 * row.too_small

    def test_arm_size_is_null_when_no_users_are_affected(self, pools_of):
        result_df = estimate.find_required_arm_size(
            pools_of({10: 3, 20: 1}), seed=1, replicates=200
        )
        assert_same_rows(result_df.select("arm_size", "too_small"), [(None, None)] * 2)

    def test_finds_arm_sizes_above_ten_billion(self, pools_of):
        small_uplift = Uplift(chance=1e-4, double_chance=0.0)
        result_df = estimate.find_required_arm_size(
            pools_of({100: 1}, {0.5: 1}), seed=1, uplift=small_uplift
        )
        # The variance of likes is 25. One user in 10,000 gets an extra view, adding 0.5 expected likes.
        expected_size = 2 * 25 * (2.801585 / 0.5e-4) ** 2
        assert expected_size > 1e11
        assert [row.arm_size for row in result_df.collect()] == pytest.approx(
            [expected_size] * 2, rel=0.1
        )

    def test_raises_when_arm_size_overflows(self, pools_of):
        with pytest.raises(OverflowError):
            estimate.find_required_arm_size(
                pools_of(), seed=1, uplift=Uplift(chance=1e-9)
            )
