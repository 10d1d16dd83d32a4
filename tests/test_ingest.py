from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import broadcast, col, when

from feedgauge import Dataset, Period
from feedgauge.jobs import ingest
from feedgauge.jobs.late_events import refresh_incrementally
from feedgauge.operators.quality import compute_arrival_quality
from feedgauge.periods import during
from feedgauge.sources.tables import PartitionedTable
from feedgauge.sources.text_files import read_lines
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    action,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    make_message,
    count_rows_read,
    inject_failure,
    collect_task_metrics,
)

# Synthetic dump lines, some deliberately malformed.
LINES = [
    (1, "a.tsv", "user_id\ttime\taction\texp_group\tgender\tage\tos"),
    (2, "a.tsv", '007\t2024-09-16 10:00:00\t\t\\N\t0\t-1\t"iOS '),
    (3, "a.tsv", '007\t2024-09-16 10:00:00\t\t\\N\t0\t-1\t"iOS '),
    (4, "a.tsv", "1\t2024-02-30 10:00:00\tview\t1\t0\t+5\tiOS"),
    (5, "a.tsv", "1\t2024-09-16"),
    (6, "b.tsv", "\\N\t\\N\tlike\t1\t0\t20\t\\N"),
]
EVENT = (7, at("2024-09-16 10:00"), "", None, 0, -1, '"iOS ')
UNDATED_EVENT = (None, None, "like", 1, 0, 20, None)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "events"), str(tmp_path / "quarantine")


def test_loads_valid_lines_and_quarantines_malformed_lines(spark, dataset, folders):
    loaded_df = ingest.load_dumps(dataset(feed_export=LINES).dump_lines(), *folders)
    statuses = ["header", "ok", "ok", "bad_value", "bad_shape", "ok"]
    assert_same_rows(
        loaded_df.select("line_id", "status"), enumerate(statuses, start=1)
    )
    day = date(2024, 9, 16)
    assert_same_rows(
        spark.read.parquet(folders[0]),
        [
            (2, "a.tsv", *EVENT, day),
            (3, "a.tsv", *EVENT, day),
            (6, "b.tsv", *UNDATED_EVENT, None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(folders[1]).drop("shelf"),
        [
            (*LINES[3], "unreadable time, age", "bad_value"),
            (*LINES[4], "2 fields instead of 7", "bad_shape"),
        ],
    )


def test_reloading_files_appends_only_missing_rows(spark, dataset, folders):
    lines_df = dataset(feed_export=LINES).dump_lines()
    with inject_failure(PartitionedTable, "append", call=2):
        ingest.load_dumps(lines_df.filter("file_name = 'a.tsv'"), *folders)
    assert ingest.load_dumps(lines_df, *folders).count() == len(LINES)
    files_before = [list_data_files(path) for path in folders]
    assert (
        ingest.load_dumps(lines_df.filter("file_name = 'a.tsv'"), *folders).count() == 5
    )
    assert [list_data_files(path) for path in folders] == files_before
    assert [spark.read.parquet(path).count() for path in folders] == [3, 2]


@pytest.mark.parametrize("split_bytes", ["100", "1000000"])
def test_line_numbers_are_independent_of_input_splits(
    spark, setting, tmp_path, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = [line for _, _, line in LINES] * 5 + ["", "carriage\rreturn"]
    files = [tmp_path / "one.tsv", tmp_path / "collector" / "two.tsv"]
    files[1].parent.mkdir()
    for file in files:
        file.write_text("\n".join(lines))
    expected = [
        (n, f"file:{file}", line) for file in files for n, line in enumerate(lines, 1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_load_scans_dump_once_and_skips_previously_quarantined_rows(
    spark, frame, folders
):
    schema = "line_id bigint, file_name string, line string"
    ingest.load_dumps(
        frame([(n, "old.tsv", "noise") for n in range(1000)], schema), *folders
    )
    scan_count = spark.sparkContext.accumulator(0)
    lines_df = frame(LINES, schema).coalesce(1)
    lines_df = lines_df.mapInArrow(lambda batches: scan_count.add(1) or batches, schema)
    assert (
        0
        < count_rows_read(
            spark, lambda: ingest.load_dumps(lines_df, *folders).collect()
        )
        < 50
    )
    assert scan_count.value == 1


def test_load_raises_on_reconciliation_mismatch(dataset, folders, monkeypatch):
    monkeypatch.setattr(PartitionedTable, "append", lambda table, df: None)
    with pytest.raises(ingest.ReconciliationError):
        ingest.load_dumps(dataset(feed_export=LINES).dump_lines(), *folders)


@pytest.fixture(scope="module")
def stored(spark, messy_data, tmp_path_factory) -> Dataset:
    """Return the messy dataset partitioned by day, written by a job that failed midway and was rerun."""
    output_dir = str(tmp_path_factory.mktemp("by-day"))
    with inject_failure(PartitionedTable, "replace", call=2):
        ingest.store_by_day(Dataset(spark, messy_data), output_dir)
    ingest.store_by_day(Dataset(spark, messy_data), output_dir)
    for table in ("experiment_plans.parquet", "metric_baselines.parquet"):
        Path(output_dir, table).symlink_to(Path(messy_data, table))
    return Dataset(spark, output_dir)


class TestStoredByDay:
    def test_partitioned_tables_match_source_rows(self, spark, messy_data, stored):
        source = Dataset(spark, messy_data)
        assert_same_rows(stored.feed().drop("event_date"), source.feed())
        assert_same_rows(stored.messages().drop("event_date"), source.messages())

    def test_period_query_prunes_partitions_and_columns(self, stored):
        one_day_df = during(stored.feed(), Period.before(date(2024, 10, 4))).select(
            "action"
        )
        one_day_df.collect()
        scan = one_day_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numPartitions").value() == 1
        assert "ReadSchema: struct<action:string>" in scan.toString()

    @pytest.mark.parametrize(
        "name",
        [
            "event_quality_report",
            "summary_late_refresh",
            "report_outbox_catchup",
            "control_bands",
            "group_ctr_summary",
            "message_guardrail_tests",
            "sql_template_extract",
        ],
    )
    def test_queries_on_partitioned_tables_match_reference_sql(
        self, spark, messy_data, stored, name
    ):
        assert_matches_sql(
            QUERIES[name](spark, stored.folder), REFERENCE_SQL[name], messy_data
        )

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name.startswith("stream_")]
    )
    def test_streams_reject_partitioned_tables_to_avoid_double_counting(
        self, spark, stored, name
    ):
        with pytest.raises(ValueError, match="get rewritten"):
            QUERIES[name](spark, stored.folder)


def test_store_by_day_can_overwrite_selected_partitions(dataset, tmp_path):
    events = [action(1, "2024-09-16"), action(1, "2024-09-17")]
    output_dir = str(tmp_path / "by-day")
    ingest.store_by_day(dataset(feed_actions=events), output_dir)
    undated_event = action(2, None)
    data = dataset(feed_actions=[*events, undated_event])
    ingest.store_by_day(data, output_dir, Period.before(date(2024, 9, 18)))
    stored_df = Dataset(data.spark, output_dir).feed().drop("event_date")
    assert_same_rows(stored_df, [*events, events[1], undated_event])


def test_incremental_refresh_on_partitioned_table_skips_old_load_dates(
    spark, dataset, tmp_path
):
    events = [
        *[action(user_id, "2024-09-16") for user_id in range(1000)],
        action(1, "2024-09-20"),
    ]
    partitioned = Dataset(spark, str(tmp_path / "by-day"))
    summary_dir = str(tmp_path / "summary")
    ingest.store_by_day(dataset(feed_actions=events), partitioned.folder)
    refresh_incrementally(partitioned, summary_dir)
    assert (
        0
        < count_rows_read(
            spark, lambda: refresh_incrementally(partitioned, summary_dir)
        )
        < 50
    )


def test_quality_report_counts_all_defects_including_in_duplicates(dataset):
    noon = "2024-09-16 12:00:00"
    one_pm = "2024-09-16 13:00:00"
    data = dataset(
        feed_actions=[
            action(None, noon, "View", group=None, os="ios", loaded_at=one_pm),
            action(
                None, noon, "View", group=None, os="ios", loaded_at="2024-09-16 13:01"
            ),
            action(1, one_pm, loaded_at=noon),
            action(1, None, None, os=None, loaded_at=noon),
        ],
        message_actions=[make_message(1, None, noon)],
    )
    day = date(2024, 9, 16)
    assert_same_rows(
        compute_arrival_quality(data.feed(), data.messages()),
        [
            ("feed", day, 4, 1, 2, 1, 3, 3, 2, 0, 1, 1),
            ("messages", day, 1, 0, 0, 0, 0, 0, 0, 1, 0, 0),
        ],
    )


class TestQualityOfManyRows:
    @pytest.fixture
    def tasks(self, spark, dataset):
        """Provide a helper that checks duplicate counts on a single-partition feed and returns task metrics."""
        noon = "2024-09-16 12:00:00"
        data = dataset(
            feed_actions=[action(1, noon)], message_actions=[make_message(1, 2, noon)]
        )

        def profile_report(row_count: int, expected_duplicates: int, **columns) -> list:
            numbered_df = spark.range(0, row_count, numPartitions=1).crossJoin(
                broadcast(data.feed())
            )
            feed_df = numbered_df.withColumns(columns).drop("id")

            def assert_counts() -> None:
                report_df = compute_arrival_quality(feed_df, data.messages())
                assert_same_rows(
                    report_df.select("source", "row_count", "repeated_rows"),
                    [("feed", row_count, expected_duplicates), ("messages", 1, 0)],
                )

            return collect_task_metrics(spark, assert_counts)

        return profile_report

    def test_peak_task_memory_does_not_scale_with_input_size(self, tasks):
        peak_memory = []
        for row_count in (400_000, 2_000_000):
            task_metrics = tasks(
                row_count, 1000, user_id=col("id") % (row_count - 1000)
            )
            peak_memory.append(max(task.peakExecutionMemory() for task in task_metrics))
        assert 0 < peak_memory[1] < 1.5 * peak_memory[0]

    def test_heavy_duplication_is_counted_exactly_without_shuffle_skew(self, tasks):
        # The hot key covers two events that differ only in which column is null, so their hashes collide.
        task_metrics = tasks(
            600_000,
            500_000 - 2,
            user_id=when(col("id") >= 500_000, col("id")),
            gender=when(col("id") == 0, 1),
            age=when(col("id") > 0, 1),
        )
        assert (
            0
            < max(task.shuffleReadMetrics().recordsRead() for task in task_metrics)
            < 50_000
        )
