"""Tests for jobs that read their input from catalog tables."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from feedgauge import CatalogDataset
from feedgauge.cli import main
from feedgauge.jobs.monitor import run_monitor
from feedgauge.jobs.morning import METRICS_SCHEMA, run_morning
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.tables import PartitionedTable
from tests.support import (
    QUERIES,
    make_actions,
    assert_same_rows,
    get_sample_data_dir,
    inject_failure,
)

RUN_DATE = date(2024, 10, 4)


@pytest.fixture
def database(spark, dataset, tmp_path) -> str:
    """Create a database with three small managed tables and return its name."""
    feed = [
        *make_actions(1, "2024-10-01 09:10", 0, 9),
        *make_actions(2, "2024-10-03 00:10", 1, 4),
    ]
    checks = [
        (1, "iOS", "views", 3.0, 1.0, None),
        (2, "Android", "messages", 1.0, 1.0, "ops"),
    ]
    data = dataset(feed_actions=feed, metric_baselines=checks)
    db_name = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {db_name} LOCATION '{tmp_path / 'warehouse'}'")
    for table in ("feed_actions", "message_actions", "metric_baselines"):
        spark.read.parquet(data.path(table)).write.saveAsTable(f"{db_name}.{table}")
    return db_name


@pytest.fixture
def outbox(tmp_path) -> str:
    return str(tmp_path / "outbox")


def test_morning_run_posts_each_message_exactly_once(spark, database, outbox):
    template = "{{{os}}} {metric}={latest_value}, 100% of {outliers}: {ascending_outlier_starts}"
    with inject_failure(PartitionedTable, "append", after=True):
        run_morning(spark, database, RUN_DATE, outbox, template, approximate=True)
    data = CatalogDataset(spark, database)
    run_monitor(data, RUN_DATE, data.baselines(), outbox, f"{outbox}-charts")
    posted_df = run_morning(
        spark, database, RUN_DATE, outbox, template, approximate=True
    )
    report = "Отчет за 2024-10-03:\nDAU - 1\nПросмотры - 4\nЛайки - 1\nCTR - 0.25"
    expected = [
        ("daily_report", None, 1, None, None, report),
        ("digest", 1, None, 4.0, 1, "{iOS} views=4, 100% of 1: 2024-10-01 09:00:00"),
        ("digest", 2, None, None, 0, "{Android} messages=no data, 100% of 0: "),
    ]
    assert_same_rows(posted_df.select("kind", *METRICS_SCHEMA, "text"), expected)


def test_posts_nothing_on_invalid_template_or_missing_table_or_column(
    spark, database, outbox
):
    with pytest.raises(ValueError, match="{system}"):
        run_morning(spark, database, RUN_DATE, outbox, "{system}")
    spark.sql(f"ALTER TABLE {database}.metric_baselines RENAME TO {database}.checks")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_morning(spark, database, RUN_DATE, outbox)
    spark.sql(
        f"CREATE VIEW {database}.metric_baselines AS SELECT os FROM {database}.checks"
    )
    with pytest.raises(SchemaError, match="check_id is missing"):
        run_morning(spark, database, RUN_DATE, outbox)
    assert not Path(outbox).exists()


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("report --data catalog:{db} --charts {outbox}-charts --estimate", "DAU - 1"),
        (
            "monitor --data catalog:{db} --charts {outbox}-charts --wording ru",
            "Выбросы : 1",
        ),
        ("morning --database {db} --wording en --language en", "Latest views on iOS"),
    ],
)
def test_commands_accept_catalog_database(
    spark, database, outbox, capsys, command, printed
):
    args = command.format(db=database, outbox=outbox).split()
    main([*args, "--outbox", outbox, "--as-of", str(RUN_DATE)], spark)
    assert printed in capsys.readouterr().out


def test_catalog_morning_run_matches_standalone_jobs(spark):
    data_dir = get_sample_data_dir("sf0.01")
    posted_df = QUERIES["catalog_morning_run"](spark, data_dir)
    digest_columns = ["check_id", "latest_value", "outliers"]
    digests_df = QUERIES["metric_monitor_job"](spark, data_dir).select(*digest_columns)
    assert_same_rows(
        posted_df.filter("kind = 'digest'").select(*digest_columns), digests_df
    )
    exact_dau = QUERIES["weekly_kpis"](spark, data_dir).collect()[-1].dau
    assert posted_df.filter("kind = 'daily_report'").first().dau == pytest.approx(
        exact_dau, rel=0.03
    )
