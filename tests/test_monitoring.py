from __future__ import annotations

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from feedgauge import Dataset, Period
from feedgauge.functions.clock import BUCKET
from feedgauge.jobs import monitor
from feedgauge.operators.monitoring import incidents, limits, series
from feedgauge.operators.monitoring.forecast import forecast_day
from feedgauge.periods import during
from feedgauge.plans import monitoring, sql
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.tables import PartitionedTable
from tests.support import (
    action,
    make_actions,
    assert_same_rows,
    at,
    rows_of,
    run_sql,
    get_sample_data_dir,
    inject_failure,
)

RUN_DATE = date(2024, 10, 4)
NOON = at("2024-10-01 12:00")
BASELINE_ROW = (1, "iOS", "views", 10.0, 2.0, None)
SERIES_SCHEMA = "os string, metric string, bucket timestamp_ntz, value double"


@pytest.fixture
def views_series(frame):
    def build_series(values: dict[int, float | None]):
        rows = [
            ("iOS", "views", NOON + offset * BUCKET, value)
            for offset, value in values.items()
        ]
        return frame(rows, SERIES_SCHEMA)

    return build_series


def test_only_values_strictly_outside_the_outer_limits_are_outliers(
    dataset, views_series
):
    values = [4.0, 14.0, 16.0, math.nan, None, 3.5, 16.5, math.inf]
    baselines_df = dataset(metric_baselines=[BASELINE_ROW]).baselines()
    bands_df = limits.control_bands(views_series(dict(enumerate(values))), baselines_df)
    rows = bands_df.orderBy("bucket").collect()
    assert [row.status for row in rows] == ["ok"] * 5 + ["outlier"] * 3
    assert rows[0][5:9] == pytest.approx((4, 6.08, 13.92, 16))


def test_breach_episode_ends_on_gap_normal_value_or_direction_change(
    dataset, views_series
):
    values = {0: 20.0, 1: 30.0, 2: 1.0, 3: 0.0, 5: 2.0, 6: 10.0, 7: 3.0}
    episodes_df = incidents.find_breach_episodes(
        views_series(values), dataset(metric_baselines=[BASELINE_ROW]).baselines()
    )
    expected = [
        (0, "high", 2, 30.0),
        (2, "low", 2, 0.0),
        (5, "low", 1, 2.0),
        (7, "low", 1, 3.0),
    ]
    assert_same_rows(
        episodes_df,
        [
            (
                1,
                NOON + start * BUCKET,
                NOON + (start + length) * BUCKET,
                direction,
                length,
                extreme,
            )
            for start, direction, length, extreme in expected
        ],
    )


def test_outlier_timestamp_produces_single_long_outage(dataset):
    outlier_time = at("0001-01-01 00:00")
    feed = [
        action(1, outlier_time, os="other"),
        action(1, NOON),
        action(1, NOON + BUCKET, os=None),
    ]
    data = dataset(
        feed_actions=feed, metric_baselines=[BASELINE_ROW, (2, *BASELINE_ROW[1:])]
    )
    assert_same_rows(
        incidents.detect_outages(data.feed(), data.messages(), data.baselines()),
        [
            ("feed", "iOS", outlier_time, NOON, (NOON - outlier_time) // BUCKET),
            ("feed", "iOS", NOON + BUCKET, NOON + 2 * BUCKET, 1),
        ],
    )


def test_monitor_window_can_be_extended(dataset):
    times = [
        "2024-09-26 23:59:59",
        "2024-09-27",
        "2024-10-03 00:29:59",
        "2024-10-03 00:30:00",
    ]
    feed_df = dataset(
        feed_actions=[action(n, time) for n, time in enumerate(times)]
    ).feed()
    for end, expected_user_ids in ((None, [1, 2]), (at("2024-10-03 00:31"), [1, 2, 3])):
        filtered_df = series.filter_to_monitor_window(feed_df, RUN_DATE, end)
        assert sorted(row.user_id for row in filtered_df.collect()) == expected_user_ids


def test_monitor_posts_one_digest_per_check_across_retries(spark, dataset, tmp_path):
    data = dataset(
        feed_actions=[
            *make_actions(1, NOON, 0, 17),
            *make_actions(1, NOON + BUCKET, 0, 10),
        ],
        metric_baselines=[
            BASELINE_ROW,
            (2, *BASELINE_ROW[1:]),
            (3, "Web", "ctr", 0.2, 0.1, "web-team"),
        ],
    )
    outbox_dir = str(tmp_path / "outbox")
    chart_dir = str(tmp_path / "chart")
    with inject_failure(PartitionedTable, "append", after=True):
        monitor.run_monitor(data, RUN_DATE, data.baselines(), outbox_dir, chart_dir)
    monitor.run_monitor(data, RUN_DATE, data.baselines(), outbox_dir, chart_dir)
    expected_text = "Latest views on iOS: 10\nOutliers: 1 [2024-10-01 12:00:00]"
    assert_same_rows(
        Outbox(spark, outbox_dir).read().select("channel", "subject", "text"),
        [
            ("default", "1", expected_text),
            ("default", "2", expected_text),
            ("web-team", "3", "Latest ctr on Web: no data\nOutliers: 0 []"),
        ],
    )
    assert spark.read.parquet(chart_dir).count() == 4


def test_monitor_reads_latest_fitted_baselines(spark, dataset, tmp_path):
    view_counts = {
        "2024-09-20 10:00": 1,
        "2024-09-20 11:00": 3,
        "2024-09-21 10:00": 2,
        str(NOON): 9,
    }
    feed = [
        row
        for time, views in view_counts.items()
        for row in make_actions(1, time, 0, views)
    ]
    data = dataset(feed_actions=[*feed, action(1, "2024-09-20", os="seen once")])
    baselines_dir, outbox_dir, chart_dir = (
        str(tmp_path / name) for name in ("fitted", "outbox", "chart")
    )
    for last_day in (21, 20):
        monitor.refit_baselines(
            data, Period(date(2024, 9, 20), date(2024, 9, last_day)), baselines_dir
        )
    baselines_df = monitor.read_latest_baselines(spark, baselines_dir)
    views_baseline_df = baselines_df.filter("metric = 'views'")
    assert_same_rows(views_baseline_df.select("os", "mean", "sd"), [("iOS", 2.0, 1.0)])
    digests_df = monitor.run_monitor(
        data, RUN_DATE, baselines_df, outbox_dir, chart_dir
    )
    expected_outliers = [("active_users", 1), ("views", 1), ("likes", 0), ("ctr", 0)]
    assert_same_rows(digests_df.select("metric", "outliers"), expected_outliers)


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_clipped_baselines_match_reference_implementation(spark, messy_data, tables):
    data_dir = messy_data if tables == "messy" else get_sample_data_dir("sf0.01")
    query = f"""
        SELECT os, metric, list(value) FROM {sql.build_metric_series_sql()} WHERE isfinite(value) GROUP BY ALL"""
    expected = []
    for os, metric, values in rows_of(run_sql(query, data_dir)):
        inliers, iterations = values, 0
        while True:
            mean, sd = statistics.fmean(inliers), (
                statistics.stdev(inliers) if len(inliers) > 1 else None
            )
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * (sd or 0) + 1e-9
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        expected.append(
            (os, metric, len(inliers), len(values) - len(inliers), iterations, mean, sd)
        )
    assert max(row[4] for row in expected) > 1
    assert_same_rows(monitoring.clipped_baselines(spark, data_dir), expected)


class TestForecast:
    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
    def test_mae_is_within_tolerance_of_seasonal_naive_baseline(self, spark, scale):
        data_dir = get_sample_data_dir(scale)
        counts = {
            row[:3]: row[3]
            for row in rows_of(
                run_sql(f"FROM {sql.build_metric_series_sql()}", data_dir)
            )
        }
        errors = defaultdict(list)
        forecast_df = monitoring.traffic_forecast(spark, data_dir)
        for os, metric, bucket, actual, forecast in rows_of(forecast_df):
            assert actual == counts.get((os, bucket, metric), 0)
            naive_forecast = counts.get((os, bucket - timedelta(days=7), metric), 0)
            errors[os, metric].append(
                (abs(forecast - actual), abs(naive_forecast - actual))
            )
        assert [len(error_pairs) for error_pairs in errors.values()] == [48] * 6
        for error_pairs in errors.values():
            model_mae, naive_mae = map(statistics.fmean, zip(*error_pairs))
            assert model_mae <= 0.5 + 1.1 * naive_mae

    def test_target_day_does_not_leak_into_forecast(self, spark, messy_data):
        event_dfs = (
            Dataset(spark, messy_data).feed(),
            Dataset(spark, messy_data).messages(),
        )
        history_dfs = [
            during(df, Period.before(RUN_DATE, days=100)) for df in event_dfs
        ]
        full_forecast_df = forecast_day(*event_dfs, RUN_DATE).drop("actual")
        history_forecast_df = forecast_day(*history_dfs, RUN_DATE).drop("actual")
        assert rows_of(full_forecast_df) == rows_of(history_forecast_df)

    def test_captures_trend_and_weekly_seasonality_but_ignores_incidents(
        self, spark, dataset
    ):
        def baseline_views(days_back: int, slot: int) -> int:
            weekday_factor = 1.25 if days_back % 7 == 0 else 1.0
            return round((100 + 5 * slot) * weekday_factor * 0.99**days_back)

        midnight = at(str(RUN_DATE))
        incident_factors = {(7, 20): 8, (7, 21): 8, (14, 30): 0, (3, 5): 10}
        view_counts = [
            (
                str(midnight - timedelta(days_back) + slot * BUCKET),
                baseline_views(days_back, slot)
                * incident_factors.get((days_back, slot), 1),
            )
            for days_back in range(1, 22)
            for slot in range(48)
        ]
        feed_df = spark.createDataFrame(view_counts, "start string, views int").select(
            explode(array_repeat(lit(1).cast("long"), "views")).alias("user_id"),
            col("start").cast("timestamp_ntz").alias("time"),
            lit("view").alias("action"),
            lit("iOS").alias("os"),
        )
        forecast_df = forecast_day(
            feed_df, dataset().messages(), RUN_DATE, systems=["iOS"]
        )
        sorted_df = forecast_df.filter("metric = 'views'").orderBy("bucket")
        forecast_views = [row.forecast for row in sorted_df.collect()]
        assert forecast_views == pytest.approx(
            [baseline_views(0, slot) for slot in range(48)], rel=0.02
        )
