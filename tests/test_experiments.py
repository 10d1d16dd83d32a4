from __future__ import annotations

import bisect
import itertools
import math
import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import array, collect_list, sort_array

from feedgauge import Period
from feedgauge.operators.experiments import readouts, units
from feedgauge.operators.experiments.comparisons import (
    expand_comparisons,
    create_pairs_df,
)
from feedgauge.operators.experiments.distributions import histograms
from feedgauge.operators.experiments.ranks import (
    compare_ranks,
    mann_whitney_test,
    with_midranks,
)
from feedgauge.operators.experiments.welch import welch_test
from feedgauge.plans import experiments
from tests import brute_force
from tests.support import (
    make_actions,
    assert_same_rows,
    rows_of,
    run_sql,
    get_sample_data_dir,
)

DAY = date(2024, 9, 27)
# (likes, views) per user, keyed by experiment group.
GROUPS = {
    1: [(1, 10), (2, 10), (4, 20), (3, 10), (10, 40)],
    2: [(2, 10), (6, 20), (4, 10), (15, 30), (3, 5), (12, 40)],
}
SAMPLE_SCHEMA = "test int, side string, value double"


@pytest.fixture
def users(dataset):
    feed = [
        row
        for group, user_counts in GROUPS.items()
        for index, (likes, views) in enumerate(user_counts)
        for row in make_actions(10 * group + index, str(DAY), likes, views, group=group)
    ]
    return units.compute_unit_metrics(
        dataset(feed_actions=feed).feed(), Period(DAY, DAY)
    )


def collect_in_user_order(df, column: str) -> list[float]:
    return [row[column] for row in df.orderBy("user_id").collect()]


class TestWorkedExample:
    def test_mean_and_pooled_rates(self, users):
        rates_df = units.summarize_groups(users).select(
            "exp_group", "mean_ctr", "pooled_ctr"
        )
        assert_same_rows(rates_df, [(1, 0.21, 0.222222), (2, 0.383333, 0.365217)], 1e-6)

    def test_smoothing(self, users):
        group_1 = [0.140741, 0.207407, 0.204444, 0.274074, 0.246914]
        group_2 = [0.255072, 0.313043, 0.388406, 0.480745, 0.482609, 0.307246]
        smoothed = collect_in_user_order(
            units.with_smoothed_rate(users), "smoothed_ctr"
        )
        assert smoothed == pytest.approx(group_1 + group_2, abs=1e-6)
        unsmoothed = collect_in_user_order(
            units.with_smoothed_rate(users, strength=0), "smoothed_ctr"
        )
        assert unsmoothed == collect_in_user_order(users, "ctr")

    def test_linearization(self, users):
        linearized_df = units.with_linearized_likes(users, control=1)
        expected = [-1.1, -0.1, -0.2, 0.9, 1.6, -0.1, 1.8, 1.9, 8.7, 1.95, 3.6]
        assert collect_in_user_order(linearized_df, "linearized") == pytest.approx(
            expected
        )
        assert sum(
            collect_in_user_order(linearized_df, "linearized_pooled")[:5]
        ) == pytest.approx(0)

    def test_welch(self, users):
        expected = {
            "ctr": (-2.525343, 7.625624, 0.036872),
            "linearized": (-2.076841, 6.364439, 0.080427),
            "linearized_pooled": (-2.152855, 6.199290, 0.073348),
        }
        linearized_df = units.with_linearized_likes(users, control=1)
        result_df = readouts.run_metric_tests(
            linearized_df, [(1, 2), (2, 1), (1, 2)], list(expected)
        )
        assert_same_rows(
            result_df.select("group_a", "metric", "t", "dof", "p_value"),
            [
                (group_a, metric, sign * t, dof, p)
                for group_a, sign in ((1, 1), (2, -1))
                for metric, (t, dof, p) in expected.items()
            ],
            1e-6,
        )

    def test_mann_whitney(self, spark, users):
        comparisons_df = expand_comparisons(
            create_pairs_df(spark, [(1, 2), (2, 1)]), "metric", units.RATE_METRICS
        )
        result_df = compare_ranks(
            comparisons_df, units.unpivot_rates(units.to_cells(users)), on=["metric"]
        )
        expected = [
            (1, 2, "ctr", 5, 6, 4.0, 1.952864, 0.050836),
            (2, 1, "ctr", 6, 5, 26.0, 1.952864, 0.050836),
            (1, 2, "smoothed_ctr", 5, 6, 1.0, 2.464752, 0.013711),
            (2, 1, "smoothed_ctr", 6, 5, 29.0, 2.464752, 0.013711),
        ]
        assert_same_rows(result_df, expected, 1e-6)

    def test_midranks_average_ties_and_preserve_rank_sum(self, users):
        ranks = collect_in_user_order(with_midranks(users, "ctr"), "midrank")
        assert ranks[:5] == [1, 3, 3, 7, 5]
        assert sum(ranks) == 11 * 12 / 2


@pytest.mark.parametrize(
    ("test", "columns", "literal"),
    [
        (welch_test, ["t", "dof", "p_value"], brute_force.welch_t_test),
        (mann_whitney_test, ["u", "z", "p_value"], brute_force.mann_whitney_u_test),
    ],
)
def test_small_random_samples_match_reference_implementation(
    frame, test, columns, literal
):
    """The 300 pairs cover empty, single-value, constant and heavily tied samples."""
    rng, rows, expected = random.Random(8), [], []
    for test_id in range(300):
        choices = rng.sample([-2.5, -0.0, 0.0, 0.1, 0.3, 0.7, 3.0], rng.randint(1, 5))
        a, b = (rng.choices(choices, k=rng.randint(0, 9)) for _ in "ab")
        rows += [(test_id, "a", value) for value in [*a, None]] + [
            (test_id, "b", v) for v in b
        ]
        expected.append((test_id, len(a), len(b), *literal(a, b)))
    result_df = test(frame(rows, SAMPLE_SCHEMA).repartition(5), ["test"])
    assert_same_rows(result_df.select("test", "n_a", "n_b", *columns), expected, 1e-8)


def test_welch_is_numerically_stable_for_large_values(frame):
    a = [1e9 + x for x in (0, 1, 2, 4)]
    b = [1e9 + x for x in (3, 5, 6)]
    samples_df = frame(
        [(1, "a", x) for x in a] + [(1, "b", x) for x in b], SAMPLE_SCHEMA
    )
    assert welch_test(samples_df).first()[-3:] == pytest.approx(
        brute_force.welch_t_test(a, b), rel=1e-6
    )


def test_mann_whitney_does_not_overflow_with_billions_of_ties(frame):
    tie_count = 4 * 10**9
    cells = [
        ("a", 0.0, tie_count),
        ("a", 1.0, tie_count + 10**5),
        ("b", 0.0, tie_count),
        ("b", 1.0, tie_count),
    ]
    result = mann_whitney_test(
        frame(cells, "side string, value double, users bigint")
    ).first()
    # With only two distinct values, Mann-Whitney reduces to a two-proportion z-test.
    assert result.z == pytest.approx(
        10**5 / (4 * tie_count) / math.sqrt(0.25 / tie_count), rel=1e-3
    )


def test_histograms_share_edges_and_keep_empty_bins(frame):
    rows = [
        ("x", 1, 0.0),
        ("x", 1, 0.1),
        ("x", 2, 0.3),
        ("x", 2, math.inf),
        ("x", 3, None),
    ]
    metrics_df = frame(
        [*rows, ("flat", 1, 2.0)], "metric string, exp_group int, value double"
    )
    bins = (
        histograms(metrics_df, bins=3).orderBy("metric", "exp_group", "bin").collect()
    )
    assert [row.users for row in bins] == [1, 0, 0, 1, 1, 0, 0, 0, 1]
    assert [row.bin_high for row in bins] == pytest.approx(
        [2, 2, 2] + [0.1, 0.2, 0.3] * 2
    )


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, messy_data, tables
):
    data_dir = messy_data if tables == "messy" else get_sample_data_dir("sf0.1")
    user_metrics = run_sql(
        experiments.EXPERIMENT_USER_METRICS_SQL, data_dir
    ).to_pylist()
    quantiles_df = experiments.approx_user_quantiles(spark, data_dir)
    grouped_df = quantiles_df.groupBy("exp_group", "metric", "users").agg(
        sort_array(collect_list(array("pct", "value")))
    )
    samples = defaultdict(list)
    for user, metric in itertools.product(user_metrics, ("views", "likes", "ctr")):
        if user[metric] is not None:
            samples[user["exp_group"], metric].append(user[metric])
    assert {row[:2] for row in rows_of(grouped_df)} == samples.keys()
    for group, metric, count, quantiles in rows_of(grouped_df):
        values = sorted(samples[group, metric])
        assert count == len(values)
        assert [pct for pct, _ in quantiles] == [5, 25, 50, 75, 95, 99]
        assert [value for _, value in quantiles] == sorted(
            value for _, value in quantiles
        )
        for pct, value in quantiles:
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
            )
