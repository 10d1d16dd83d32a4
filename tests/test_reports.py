from __future__ import annotations

from datetime import date

import pytest

from feedgauge import Dataset, Period
from feedgauge.jobs import reports
from feedgauge.operators import audience, kpis
from feedgauge.plans import power, reporting, sql
from feedgauge.plans.settings import BOTH_WEEKS
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.tables import PartitionedTable
from tests.support import (
    action,
    make_actions,
    assert_same_rows,
    list_data_files,
    rows_of,
    run_sql,
    get_sample_data_dir,
    inject_failure,
)

RUN_DATE = date(2024, 3, 10)


@pytest.fixture
def data(dataset) -> Dataset:
    return dataset(
        feed_actions=[
            *make_actions(1, "2024-03-02 10:00", likes=1, views=5),
            *make_actions(1, "2024-03-05 10:00", likes=2, views=0),
            action(2, "2024-03-06 10:00", "share"),
            *make_actions(1, "2024-03-09 10:00", likes=20, views=30),
            *make_actions(None, "2024-03-09 10:00", likes=3, views=10),
        ]
    )


@pytest.fixture
def outbox(tmp_path) -> str:
    return str(tmp_path / "outbox")


def test_retry_posts_report_once_and_writes_chart(spark, data, outbox, tmp_path):
    chart_path = str(tmp_path / "chart")
    with inject_failure(PartitionedTable, "append", after=True):
        reports.post_daily_report(data, RUN_DATE, outbox, chart_path)
    posted_df = reports.post_daily_report(data, RUN_DATE, outbox, chart_path)
    expected_text = (
        "Отчет за 2024-03-09:\nDAU - 1\nПросмотры - 40\nЛайки - 23\nCTR - 0.57"
    )
    assert_same_rows(posted_df, [("default", RUN_DATE, "daily_report", expected_text)])
    ctr_df = (
        spark.read.parquet(chart_path).filter("metric = 'ctr'").select("day", "value")
    )
    days = [date(2024, 3, day) for day in (5, 6, 9)]
    assert_same_rows(ctr_df, zip(days, [None, None, 0.575]))


def test_each_channel_gets_its_own_report(spark, data, outbox, tmp_path):
    chart_path = str(tmp_path / "chart")
    reports.post_daily_report(data, RUN_DATE, outbox, chart_path)
    posted_df = reports.post_daily_report(
        data, RUN_DATE, outbox, chart_path, "board", kpis.ENGLISH_LABELS
    )
    assert posted_df.first().text.startswith(
        "Report for 2024-03-09:\nDAU - 1\nViews - 40\nLikes - 23"
    )
    assert Outbox(spark, outbox).read().count() == 2


def test_backfill_adds_only_missing_reports(data, dataset, outbox):
    reports.backfill_reports(data, Period(date(2024, 3, 1), date(2024, 3, 4)), outbox)
    files_before = list_data_files(outbox)
    dataset(feed_actions=make_actions(3, "2024-03-02 11:00", likes=4, views=0))
    posted_df = reports.backfill_reports(
        data, Period(date(2024, 3, 1), RUN_DATE), outbox
    )
    rates = [(row.as_of.day, row.text.split()[-1]) for row in posted_df.collect()]
    assert sorted(rates) == [(3, "0.2"), (6, "inf"), (7, "nan"), (10, "0.57")]
    assert files_before < list_data_files(outbox)


def test_rolling_users_exclude_visits_outside_seven_day_window(dataset):
    visits = [(1, 1), (1, 2), (2, 2), (3, 8), (3, 9), (1, 20)]
    feed_df = dataset(
        feed_actions=[action(user_id, f"2024-03-{day:02}") for user_id, day in visits]
    ).feed()
    result_df = audience.count_rolling_users(feed_df).selectExpr(
        "day(day)", "dau", "wau", "new_users"
    )
    assert_same_rows(
        result_df,
        [(1, 1, 1, 1), (2, 2, 2, 1), (8, 1, 3, 1), (9, 1, 1, 0), (20, 1, 1, 0)],
    )


class TestEstimates:
    @pytest.fixture(params=["sample", "messy"])
    def folder(self, request, messy_data) -> str:
        return messy_data if request.param == "messy" else get_sample_data_dir("sf0.1")

    @staticmethod
    def assert_close(estimated, exact) -> None:
        """Assert that keys match and counts (the last column) are within 5% or 2, whichever is larger."""
        estimated, exact = (
            {row[:-1]: row[-1] for row in rows_of(result)}
            for result in (estimated, exact)
        )
        assert estimated.keys() == exact.keys()
        for key, count in exact.items():
            assert abs(estimated[key] - count) <= max(2, 0.05 * count)

    def test_daily_users(self, spark, folder):
        columns = ["day", "views", "likes", "ctr", "dau"]
        exact = run_sql(reporting.DAILY_KPIS_SQL, folder).select(columns)
        self.assert_close(
            reporting.approx_daily_kpis(spark, folder).select(columns), exact
        )

    def test_weekly_users_are_estimated_from_stored_sketches(self, spark, folder):
        estimated_df = reporting.approx_weekly_active_users(spark, folder)
        assert not [
            file for file in estimated_df.inputFiles() if "feed_actions" in file
        ]
        exact_query = """
            WITH visits AS (SELECT DISTINCT time::DATE AS visit, os, user_id FROM feed_actions
                            WHERE user_id IS NOT NULL)
            SELECT day, os, count(DISTINCT user_id)
            FROM (SELECT DISTINCT visit AS day FROM visits) JOIN visits
                ON visit BETWEEN day - 6 AND day
            GROUP BY day, ROLLUP (os) HAVING grouping(os) = 1 OR os IS NOT NULL"""
        self.assert_close(estimated_df, run_sql(exact_query, folder))

    def test_users_per_arm(self, spark, folder):
        num_users, num_arms, users_per_arm = power.users_per_arm(spark, folder).first()
        exact_query = f"SELECT count(DISTINCT user_id) FROM feed_actions WHERE {sql.build_period_filter(BOTH_WEEKS)}"
        self.assert_close([(num_users,)], run_sql(exact_query, folder))
        assert (num_arms, users_per_arm) == (2, num_users / 2)
