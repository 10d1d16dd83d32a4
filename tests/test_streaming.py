from __future__ import annotations

import random
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from feedgauge.sources.tables import PartitionedTable
from feedgauge.streaming.alerts import raise_alerts
from feedgauge.streaming.buckets import update_message_buckets
from feedgauge.streaming.daily import update_daily_kpis
from tests.support import (
    action,
    make_actions,
    assert_same_rows,
    at,
    list_data_files,
    make_message,
    inject_failure,
)

NOON = at("2024-10-01 12:00")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def cut(rows: list[tuple], num_batches: int, in_load_order: bool) -> list[list[tuple]]:
    rng = random.Random(len(rows))
    rows = sorted(rows, key=lambda row: row[-1] if in_load_order else rng.random())
    boundaries = [0, *sorted(rng.sample(range(len(rows)), num_batches - 1)), len(rows)]
    return [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]


def test_late_event_rewrites_only_its_partition(dataset, folder):
    on_time_rows = [action(1, "2024-09-16"), action(1, "2024-09-17")]
    update_daily_kpis(dataset(feed_actions=on_time_rows), folder)
    files_before = list_data_files(f"{folder}/kpis")
    late_rows = [
        action(1, "2024-09-16", "like", loaded_at="2024-12-01"),
        action(None, "2024-09-16"),
    ]
    kpis_df = update_daily_kpis(dataset(feed_actions=late_rows), folder)
    assert_same_rows(
        kpis_df, [(date(2024, 9, 16), 1, 2, 1, 0.5), (date(2024, 9, 17), 1, 1, 0, 0.0)]
    )
    assert [name[:14] for name in files_before & list_data_files(f"{folder}/kpis")] == [
        "day=2024-09-17"
    ]


def test_message_buckets_are_final_after_window_closes(spark, dataset, folder):
    boundary_row = make_message(1, 2, NOON, loaded_at="2024-10-01 13:30")
    on_time_rows = [make_message(1, 2, NOON), make_message(None, 2, NOON), boundary_row]
    assert update_message_buckets(
        dataset(message_actions=on_time_rows), folder
    ).isEmpty()
    late_row = make_message(None, 2, NOON, loaded_at="2024-10-01 13:31")
    null_time_row = make_message(1, 2, None)
    closed_buckets_df = update_message_buckets(
        dataset(message_actions=[late_row, null_time_row] * 2), folder
    )
    assert_same_rows(closed_buckets_df, [(NOON, "iOS", 2, 2)])
    quarantined_df = spark.read.parquet(f"{folder}/set_aside").drop("batch")
    assert_same_rows(
        quarantined_df, [(*late_row, "late"), (*null_time_row, "no_time")] * 2
    )


def test_alerts_fire_only_after_window_closes(dataset, folder):
    def ingest_and_alert(**rows_by_table):
        data = dataset(**rows_by_table)
        return raise_alerts(data, data.baselines(), folder)

    baseline_row = (1, "iOS", "views", 10.0, 1.0, None)
    assert ingest_and_alert(
        metric_baselines=[baseline_row], feed_actions=make_actions(1, NOON, 0, 2)
    ).isEmpty()
    clock_skewed_row = action(2, "2030-01-01", loaded_at="2024-10-01 12:40")
    other_source_row = make_message(1, 2, "2024-10-01 18:00")
    assert ingest_and_alert(
        feed_actions=[clock_skewed_row], message_actions=[other_source_row]
    ).isEmpty()
    assert ingest_and_alert(
        feed_actions=[action(1, NOON, loaded_at="2024-10-01 13:30")]
    ).isEmpty()
    with inject_failure(PartitionedTable, "append", after=True):
        ingest_and_alert(
            feed_actions=[action(1, NOON, loaded_at="2024-10-01 13:30:00.5")]
        )
    assert_same_rows(ingest_and_alert(), [(1, NOON, "iOS", "views", "default", 3.0)])
