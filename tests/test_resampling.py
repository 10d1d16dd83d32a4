from __future__ import annotations

import itertools
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, size

from feedgauge import Dataset
from feedgauge.jobs.experiments import run_ctr_test
from feedgauge.operators.experiments.bootstrap import poisson_bootstrap
from feedgauge.operators.experiments.comparisons import create_pairs_df
from feedgauge.operators.experiments.delta import compare_pooled_rates
from feedgauge.operators.experiments.units import to_cells, compute_unit_metrics
from feedgauge.operators.experiments.validity import run_random_split_tests
from feedgauge.operators.replicates import CELLS_PER_BLOCK, Blocks
from feedgauge.plans import comparisons, experiments
from feedgauge.plans.settings import EXPERIMENT_WEEK, HISTORY_WEEK
from feedgauge.session import materialize
from tests import brute_force
from tests.support import assert_same_rows, rows_of, run_sql, get_sample_data_dir

CELL_SCHEMA = "exp_group int, likes bigint, views bigint, users bigint"
ONE_OR_MANY_BLOCKS = pytest.mark.parametrize("block_size", [CELLS_PER_BLOCK, 10])


@pytest.fixture(scope="module")
def feed(spark):
    return Dataset(spark, get_sample_data_dir("sf0.01")).feed()


def assert_near_percentile(value: float, sample: np.ndarray, percentile: float) -> None:
    low, high = np.percentile(sample, [percentile - 2, percentile + 2])
    assert low - 1e-12 <= value <= high + 1e-12


def test_block_size_is_bounded_for_skewed_groups(spark):
    cells_df = spark.range(5000).withColumns({"rare": col("id") < 10, "users": lit(1)})
    blocks = Blocks.pack(cells_df, ["rare"], cells_per_block=500)
    sizes = [row[0] for row in blocks.rows.select(size("cells")).collect()]
    assert sum(sizes) == 5000 and max(sizes) < 600


@ONE_OR_MANY_BLOCKS
def test_weighted_sum_moments_match_per_user_poisson_weights(feed, block_size):
    users_df = materialize(compute_unit_metrics(feed, EXPERIMENT_WEEK))
    replicates_pdf = poisson_bootstrap(
        to_cells(users_df), seed=1, cells_per_block=block_size
    ).toPandas()
    for group, group_users in users_df.toPandas().groupby("exp_group"):
        group_replicates = replicates_pdf[replicates_pdf.exp_group == group]
        assert sorted(group_replicates.replicate) == list(range(1, 2001))
        for like_weight, view_weight in ((1, 0), (0, 1), (-1, 1)):
            x = like_weight * group_users.likes + view_weight * group_users.views
            sums = (
                like_weight * group_replicates.weighted_likes
                + view_weight * group_replicates.weighted_views
            )
            assert abs(sums.mean() - x.sum()) < 4 * math.sqrt((x**2).sum() / 2000)
            assert sums.var() == pytest.approx((x**2).sum(), rel=0.15)


def test_replicates_depend_on_seed_but_not_partitioning(feed):
    def collect_replicates(events_df, seed):
        cells_df = to_cells(compute_unit_metrics(events_df, EXPERIMENT_WEEK))
        return rows_of(
            poisson_bootstrap(cells_df, seed, replicates=301, cells_per_block=30)
        )

    assert collect_replicates(feed, 1) == collect_replicates(
        feed.orderBy(desc("time")).repartition(7), 1
    )
    assert collect_replicates(feed, 1) != collect_replicates(feed, -2)


def test_identical_users_yield_constant_or_null_ctr(frame):
    cells_df = frame([(1, 2, 10, 2), (2, 3, 0, 1)], CELL_SCHEMA)
    ctr_df = (
        poisson_bootstrap(cells_df, seed=1, replicates=200)
        .select("exp_group", "ctr")
        .distinct()
    )
    assert_same_rows(ctr_df, [(1, 0.2), (1, None), (2, None)])


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_plan_intervals_match_per_user_bootstrap(spark, messy_data, tables):
    data_dir = messy_data if tables == "messy" else get_sample_data_dir("sf0.01")
    users_pdf = run_sql(comparisons.PLAN_UNITS_SQL, data_dir).to_pandas()
    plans = run_sql("SELECT plan_id, group_a = group_b FROM experiment_plans", data_dir)
    is_self_comparison = dict(rows_of(plans))
    rows = rows_of(comparisons.plan_bootstrap_intervals(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(is_self_comparison)
    for plan_id, *rates, difference, low, high in rows:
        plan_users = users_pdf[users_pdf.plan_id == plan_id]
        a, b = (
            plan_users[plan_users.side == side][["likes", "views"]].to_numpy()
            for side in "ab"
        )
        pooled_rates = [
            likes / views if views else None for likes, views in (a.sum(0), b.sum(0))
        ]
        assert rates == pytest.approx(pooled_rates)
        if None in pooled_rates:
            assert (difference, low, high) == (None, None, None)
        elif is_self_comparison[plan_id]:
            assert (difference, low, high) == (0, 0, 0)
        else:
            assert difference == pytest.approx(pooled_rates[1] - pooled_rates[0])
            reference_diffs = brute_force.bootstrap_differences(a, b, 20_000)
            assert_near_percentile(low, reference_diffs, 2.5)
            assert_near_percentile(high, reference_diffs, 97.5)


def test_bootstrap_differences_match_delta_method(spark):
    data_dir = get_sample_data_dir("sf0.1")
    differences_pdf = experiments.bootstrap_ctr_difference(spark, data_dir).toPandas()
    assert sorted(differences_pdf.replicate) == list(range(1, 2001))
    users_df = compute_unit_metrics(Dataset(spark, data_dir).feed(), EXPERIMENT_WEEK)
    expected = compare_pooled_rates(create_pairs_df(spark, [(1, 2)]), users_df).first()
    assert differences_pdf.ctr_diff.mean() == pytest.approx(
        expected.ctr_diff, abs=0.001
    )
    assert differences_pdf.ctr_diff.std() == pytest.approx(
        expected.standard_error, rel=0.07
    )


def test_ctr_job_matches_reference_and_writes_histograms(spark, messy_data, tmp_path):
    histograms_path = str(tmp_path / "histograms")
    runs = [
        run_ctr_test(
            Dataset(spark, messy_data), EXPERIMENT_WEEK, (1, 2), 3, histograms_path
        ).collect()
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    (actual,) = runs[0]

    query = f"""FROM ({experiments.EXPERIMENT_USER_METRICS_SQL})
        JOIN (SELECT * EXCLUDE ctr FROM ({experiments.SMOOTHED_CTR_SQL}))
        USING (user_id, exp_group)"""
    users_pdf = run_sql(query, messy_data).to_pandas()
    a, b = (users_pdf[users_pdf.exp_group == group] for group in (1, 2))
    raw, smoothed = (
        [list(arm[c].dropna()) for arm in (a, b)] for c in ("ctr", "smoothed_ctr")
    )
    test_results = [
        brute_force.welch_t_test(*raw),
        *(brute_force.mann_whitney_u_test(*x) for x in (raw, smoothed)),
    ]
    assert actual[:6] == pytest.approx(
        [value for result in test_results for value in result[::2]]
    )
    assert actual.ctr_diff == pytest.approx(b.group_ctr.max() - a.group_ctr.max())
    counts = [arm[["likes", "views"]].to_numpy() for arm in (a, b)]
    reference_diffs = brute_force.bootstrap_differences(*counts, 20_000)
    assert_near_percentile(actual.diff_low, reference_diffs, 2.5)
    assert_near_percentile(actual.diff_high, reference_diffs, 97.5)

    histograms = spark.read.parquet(histograms_path).groupBy("metric", "exp_group")
    totals_df = histograms.agg(count("*"), F.sum("count"))
    samples = {"ctr": raw, "smoothed_ctr": smoothed, "replicate_ctr": [range(2000)] * 2}
    expected = [
        (metric, group, 50, len(values))
        for metric, arms in samples.items()
        for group, values in zip((1, 2), arms)
    ]
    assert_same_rows(totals_df, [*expected, ("replicate_diff", None, 50, 2000)])


@ONE_OR_MANY_BLOCKS
def test_random_splits_have_nominal_false_positive_rate(feed, block_size):
    users_df = materialize(compute_unit_metrics(feed, HISTORY_WEEK))
    rates = [row.ctr for row in users_df.collect() if row.ctr is not None]
    result_df = run_random_split_tests(users_df, seed=1, cells_per_block=block_size)
    splits_pdf = result_df.toPandas()
    assert sorted(splits_pdf.replicate) == list(range(1, 1001))
    assert set(splits_pdf.users) == {len(rates)}
    assert np.allclose(
        splits_pdf.n_a * splits_pdf.mean_a + splits_pdf.n_b * splits_pdf.mean_b,
        sum(rates),
    )
    assert splits_pdf.n_a.var() == pytest.approx(len(rates) / 4, rel=0.2)
    assert np.allclose(
        splits_pdf.rejected_pct, 100 * (splits_pdf.p_value < 0.05).mean()
    )
    assert 2.5 < splits_pdf.rejected_pct[0] < 7.5
    rerun_df = run_random_split_tests(
        users_df.repartition(5), seed=1, cells_per_block=block_size
    )
    assert rows_of(rerun_df) == rows_of(result_df)


def test_random_splits_match_exhaustive_enumeration(frame):
    rates = [0.1, 0.1, 0.1, 0.7, 0.7]

    def summarize_split(n_a, *stats):
        return n_a, *(None if stat is None else round(stat, 7) for stat in stats)

    expected = set()
    for assignment in itertools.product("ab", repeat=len(rates)):
        a, b = (
            [rate for rate, s in zip(rates, assignment) if s == side] for side in "ab"
        )
        mean_a = statistics.fmean(a) if a else None
        expected.add(summarize_split(len(a), mean_a, brute_force.welch_t_test(a, b)[2]))
    splits_df = run_random_split_tests(
        frame([(rate,) for rate in [*rates, None]], "ctr double"), seed=1
    )
    assert {
        summarize_split(row.n_a, row.mean_a, row.p_value) for row in splits_df.collect()
    } == expected
