from __future__ import annotations

import shutil
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, dayofmonth

from feedgauge import Dataset, Period
from feedgauge.jobs import summary
from feedgauge.jobs.late_events import refresh_incrementally
from feedgauge.jobs.user_days import merge_delivery
from feedgauge.operators import activity
from feedgauge.sources.schemas import SUMMARY_SCHEMA, SchemaError
from feedgauge.sources.storage import StoragePath
from feedgauge.sources.tables import PartitionedTable
from tests.support import (
    action,
    assert_same_rows,
    at,
    list_data_files,
    make_message,
    inject_failure,
)

DAY = date(2024, 1, 10)
RUN_DATE = date(2024, 1, 11)
FEED_ROWS = [
    action(1, "2024-01-10 00:00:00", age=17),
    action(1, "2024-01-10 00:29:59", age=17),
    action(1, "2024-01-10 00:30:00", "like", age=17),
    action(2, "2024-01-10 09:00:00", gender=1, age=18, os="Android"),
    action(3, "2024-01-10 10:00:00", "like", gender=1, age=50, os="Android"),
    action(4, "2024-01-10 23:59:59", age=51),
    action(4, "2024-01-11 00:00:00", age=51),
    action(6, "2024-01-10 12:00:00", gender=2, age=30, os="Android"),
    action(7, "2024-01-10 13:00:00", age=31),
]
MESSAGE_ROWS = [
    make_message(sender, receiver, "2024-01-10 08:00:00")
    for sender, receiver in [(1, 2), (1, 2), (1, 3), (2, 1), (5, 1), (5, 2)]
]
EXPECTED_TOTALS = [
    (DAY, "gender", "female", 4, 1, 2, 3, 2, 2),
    (DAY, "gender", "male", 2, 1, 3, 1, 2, 1),
    (DAY, "os", "Android", 2, 1, 3, 1, 2, 1),
    (DAY, "os", "iOS", 4, 1, 2, 3, 2, 2),
    (DAY, "age", "до 18", 2, 1, 2, 3, 2, 2),
    (DAY, "age", "18-30", 2, 0, 3, 1, 2, 1),
    (DAY, "age", "31-50", 1, 1, 0, 0, 0, 0),
    (DAY, "age", "50+", 1, 0, 0, 0, 0, 0),
]
OTHER_DAY_ROW = (date(2023, 12, 1), "os", "iOS", 1, 1, 1, 1, 1, 1)
STALE_ROW = (DAY, "os", "Retired", 9, 9, 9, 9, 9, 9)


@pytest.fixture
def data(dataset) -> Dataset:
    history_rows = [OTHER_DAY_ROW, OTHER_DAY_ROW, STALE_ROW]
    return dataset(
        feed_actions=FEED_ROWS,
        message_actions=MESSAGE_ROWS,
        summary_history=history_rows,
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "summary")


@pytest.fixture
def old_table(data, target) -> str:
    summary.import_history(data.summary_history(), target)
    return target


def test_daily_load_is_idempotent(data, target):
    with inject_failure(PartitionedTable, "replace", after=True):
        summary.load_daily_summary(data, RUN_DATE, target)
    assert_same_rows(
        summary.load_daily_summary(data, RUN_DATE, target), EXPECTED_TOTALS
    )


def test_summary_can_be_queried_by_name(spark, data, target):
    summary.load_daily_summary(data, RUN_DATE, target, sql_name="nightly_summary")
    assert_same_rows(
        spark.table("nightly_summary").select(*SUMMARY_SCHEMA), EXPECTED_TOTALS
    )


def test_messages_are_double_counted_for_user_on_two_operating_systems(data, dataset):
    dataset(feed_actions=[action(1, "2024-01-10 05:00", age=17, os="Android")])
    totals_df = activity.build_segment_summary(data.feed(), data.messages())
    female_df = totals_df.filter(
        (col("dimension_value") == "female") & (col("event_date") == DAY)
    )
    assert female_df.first().messages_sent == 6
    assert_same_rows(
        activity.reconcile_message_counts(data.feed(), data.messages()),
        [(DAY, 6, 2, 3, 1, 2)],
    )


def test_message_counts_reconcile_with_summary(spark, messy_data):
    feed_df = Dataset(spark, messy_data).feed()
    messages_df = Dataset(spark, messy_data).messages()
    by_gender_df = activity.build_segment_summary(feed_df, messages_df).filter(
        "dimension = 'gender'"
    )
    totals_df = by_gender_df.groupBy("event_date").sum(
        "messages_sent", "messages_received"
    )
    reconciled_df = activity.reconcile_message_counts(feed_df, messages_df).selectExpr(
        "event_date",
        "messages - sent_lost + sent_extra",
        "messages - received_lost + received_extra",
    )
    assert_same_rows(*[df.filter(df[1] > 0) for df in (reconciled_df, totals_df)])


def test_append_preserves_existing_files(data, old_table):
    files_before = list_data_files(old_table)
    stored_df = summary.load_daily_summary(data, RUN_DATE, old_table, append=True)
    assert_same_rows(
        stored_df, [OTHER_DAY_ROW, OTHER_DAY_ROW, STALE_ROW, *EXPECTED_TOTALS]
    )
    assert files_before < list_data_files(old_table)


def test_reload_without_feed_rows_clears_partition(data, old_table):
    for _ in range(2):
        assert_same_rows(
            summary.load_daily_summary(data, date(2023, 12, 2), old_table), [STALE_ROW]
        )


def test_load_handles_partition_without_data_files(data, target):
    Path(target, f"event_date={DAY}", "_temporary").mkdir(parents=True)
    assert_same_rows(
        summary.load_daily_summary(data, RUN_DATE, target), EXPECTED_TOTALS
    )


@pytest.mark.parametrize("likes", ["likes AS loves", "CAST(likes AS INT) AS likes"])
def test_append_rejects_existing_partition_with_schema_mismatch(data, old_table, likes):
    other_columns = [
        name for name in SUMMARY_SCHEMA if name not in ("event_date", "likes")
    ]
    malformed_df = data.summary_history().selectExpr(*other_columns, likes)
    malformed_df.write.parquet(f"{old_table}/event_date=2023-12-15")
    files_before = list_data_files(old_table)
    with pytest.raises(SchemaError, match="likes is missing|disagree on the type"):
        summary.load_daily_summary(data, RUN_DATE, old_table, append=True)
    assert list_data_files(old_table) == files_before


def test_append_accepts_unpartitioned_history_file(data, target):
    shutil.copy(next(Path(data.path("summary_history")).iterdir()), target)
    with inject_failure(StoragePath, "move_to", call=2):
        summary.load_daily_summary(data, RUN_DATE, target, append=True)
    for num_loads in (1, 2):
        stored_df = summary.load_daily_summary(data, RUN_DATE, target, append=True)
        assert_same_rows(
            stored_df,
            [OTHER_DAY_ROW, OTHER_DAY_ROW, STALE_ROW, *EXPECTED_TOTALS * num_loads],
        )


def test_backfill_overwrites_only_requested_partitions(data, old_table):
    for _ in range(2):
        stored_df = summary.backfill(data, old_table, Period(date(2023, 1, 1), DAY))
    assert_same_rows(stored_df, [OTHER_DAY_ROW, OTHER_DAY_ROW, *EXPECTED_TOTALS])


def test_repair_deduplicates_keeping_greatest_row_per_key(dataset, target, tmp_path):
    key = (DAY, "os", "iOS")
    smaller_row = (*key, 5, 1, 9, 9, 9, 9)
    greater_row = (*key, 5, 2, 0, 0, 0, 0)
    data = dataset(
        summary_history=[
            smaller_row,
            greater_row,
            greater_row,
            smaller_row,
            smaller_row,
            OTHER_DAY_ROW,
        ]
    )
    table = summary.get_or_create_summary_table(data.spark, target)
    table.append(data.summary_history())
    removed_table = PartitionedTable(
        data.spark, str(tmp_path / "removed"), summary.REMOVED_ROWS_SCHEMA
    )

    deduplicated_df = summary.repair(table.read(), target, removed_table.path)
    assert_same_rows(deduplicated_df, [(*greater_row, 5, 2), (*OTHER_DAY_ROW, 1, 1)])
    rerun_df = summary.repair(table.read(), target, removed_table.path)
    assert_same_rows(rerun_df, [(*greater_row, 1, 1), (*OTHER_DAY_ROW, 1, 1)])
    assert_same_rows(table.read(), [greater_row, OTHER_DAY_ROW])
    assert_same_rows(removed_table.read(), [(*smaller_row, 3), (*greater_row, 1)])


class TestRefresh:
    @staticmethod
    def revisions(data: Dataset, target: str) -> dict[date, int]:
        stored_df = refresh_incrementally(data, target)
        full_refresh_df = activity.build_segment_summary(data.feed(), data.messages())
        assert_same_rows(stored_df.drop("revision"), full_refresh_df)
        return dict(stored_df.select("event_date", "revision").collect())

    def test_rewrites_only_partitions_with_new_events(self, data, dataset, target):
        assert self.revisions(data, target) == {DAY: 1, RUN_DATE: 1}
        files_before = list_data_files(target)
        assert self.revisions(data, target) == {DAY: 1, RUN_DATE: 1}
        assert list_data_files(target) == files_before
        dataset(
            message_actions=[
                make_message(3, 1, "2024-01-10 08:00", loaded_at="2024-01-14")
            ]
        )
        assert self.revisions(data, target) == {DAY: 3, RUN_DATE: 1}
        assert len(list_data_files(target) & files_before) == 1

    def test_detects_new_rows_loaded_at_watermark(self, data, dataset, target):
        refresh_incrementally(data, target)
        dataset(
            feed_actions=[action(9, "2024-01-10 20:00", loaded_at="2024-01-11 00:01")]
        )
        assert self.revisions(data, target)[DAY] == 2

    def test_recovers_from_failure_before_watermark_commit(self, data, target):
        refresh_incrementally(data, target, through=at("2024-01-10 09:30"))
        with inject_failure(PartitionedTable, "replace", call=2):
            refresh_incrementally(data, target)
        assert self.revisions(data, target) == {DAY: 2, RUN_DATE: 2}

    def test_empty_run_increments_revision(self, data, target):
        assert refresh_incrementally(data, target, through=at("2020-01-01")).isEmpty()
        assert self.revisions(data, target) == {DAY: 2, RUN_DATE: 2}

    def test_rejects_cutoff_before_watermark(self, data, target):
        refresh_incrementally(data, target)
        with pytest.raises(ValueError, match="already holds"):
            refresh_incrementally(data, target, through=at("2024-01-10 09:30"))


def test_merged_batches_match_full_load(spark, messy_data, target):
    feed_df = Dataset(spark, messy_data).feed()
    messages_df = Dataset(spark, messy_data).messages()
    for batch_id in (2, 0, 2, 1):
        in_batch = dayofmonth("loaded_at") % 3 == batch_id
        batch_dfs = feed_df.filter(in_batch), messages_df.filter(in_batch)
        stored_df = merge_delivery(f"part {batch_id}", *batch_dfs, target)
    assert_same_rows(stored_df, activity.aggregate_user_days(feed_df, messages_df))


def test_user_day_totals_include_feed_and_messages(data):
    totals_df = activity.aggregate_user_days(data.feed(), data.messages()).filter(
        "user_id IN (1, 5)"
    )
    first_event_at = at("2024-01-10 00:00")
    sent_at = at("2024-01-10 08:00")
    assert_same_rows(
        totals_df,
        [
            (DAY, 1, 2, 1, 3, first_event_at, sent_at),
            (DAY, 5, 0, 0, 2, sent_at, sent_at),
        ],
    )
