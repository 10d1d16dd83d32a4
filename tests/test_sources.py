from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from feedgauge import Dataset
from feedgauge.functions.metrics import sum_columns
from feedgauge.session import CHECKPOINT_DIR_KEY, make_temp_path, get_checkpoint_dir
from feedgauge.sources import schemas
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.tables import PartitionedTable
from feedgauge.sources.templates import TemplateError, register_table, run_template
from tests.support import action, to_arrow_table, assert_same_rows, list_data_files

MONDAY = date(2024, 9, 16)
TUESDAY = date(2024, 9, 17)
SCHEMA_DDL = "event_date date, os string, views bigint"
SCHEMA = {"event_date": "date", "os": "string", "views": "bigint"}


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    return PartitionedTable(spark, str(tmp_path / "table"), SCHEMA)


@pytest.mark.parametrize("reader", ["feed", "feed_stream"])
def test_readers_report_all_missing_columns_and_type_mismatches(
    spark, tmp_path, reader
):
    invalid_schema = {
        name: dtype for name, dtype in schemas.FEED_SCHEMA.items() if name != "os"
    } | {"age": "string"}
    pq.write_table(
        to_arrow_table([], invalid_schema), tmp_path / "feed_actions.parquet"
    )
    with pytest.raises(SchemaError, match="age is string, expected int; os is missing"):
        getattr(Dataset(spark, str(tmp_path)), reader)()


def test_stream_reader_accepts_empty_source_directory(spark, tmp_path):
    (tmp_path / "feed_actions.parquet").mkdir()
    assert Dataset(spark, str(tmp_path)).feed_stream().dtypes == list(
        schemas.FEED_SCHEMA.items()
    )


def stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_temp_paths_require_configured_checkpoint_dir():
    cluster_session = stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///scratch/"})
    assert make_temp_path(cluster_session, "report").startswith(
        "hdfs:///scratch/report-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(stub_session("yarn", {}))


def test_replace_overwrites_only_matching_partitions(table, frame):
    assert table.read().isEmpty()
    table.append(
        frame([(MONDAY, "a", 1), (TUESDAY, "a", 2), (None, "a", 3)], SCHEMA_DDL)
    )
    untouched_files = {
        name for name in list_data_files(table.path) if str(TUESDAY) not in name
    }
    for _ in range(2):
        table.create().replace(frame([(TUESDAY, "b", 5)], SCHEMA_DDL))
    assert_same_rows(
        table.read(), [(MONDAY, "a", 1), (TUESDAY, "b", 5), (None, "a", 3)]
    )
    assert_same_rows(table.read([None, date(2000, 1, 1)]), [(None, "a", 3)])
    assert untouched_files < list_data_files(table.path)


def test_failed_write_leaves_table_unchanged(table, frame):
    table.replace(frame([(MONDAY, "a", 1)], SCHEMA_DDL))
    failing_df = frame([(MONDAY, "a", 2), (MONDAY, "b", 0)], SCHEMA_DDL)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            failing_df.repartition(2).selectExpr(
                "event_date", "os", "4 div views AS views"
            )
        )
    assert_same_rows(table.read(), [(MONDAY, "a", 1)])


def test_append_missing_completes_a_partial_write(table, frame):
    table.append(frame([(MONDAY, "a", 1)], SCHEMA_DDL))
    incoming_df = frame([(MONDAY, "a", 9), (MONDAY, "b", 2)], SCHEMA_DDL)
    for _ in range(2):
        table.append_missing(incoming_df, ["event_date", "os"])
    assert_same_rows(table.read(), [(MONDAY, "a", 1), (MONDAY, "b", 2)])


@pytest.mark.parametrize(
    ("columns", "partition", "complaint"),
    [
        ("event_date date, os string, views int", ["event_date"], "views is int"),
        ("event_date date, os string, seen bigint", ["event_date"], "views is missing"),
        (
            "day date, event_date string, views bigint",
            ["event_date"],
            "holds event_date=a",
        ),
        (SCHEMA_DDL, [], "not divided"),
        (SCHEMA_DDL, ["os"], "not folders by event_date"),
    ],
)
def test_create_rejects_incompatible_schema_or_partitioning(
    table, frame, columns, partition, complaint
):
    frame([(MONDAY, "a", 1)], columns).write.parquet(
        table.path, partitionBy=partition or None
    )
    with pytest.raises(SchemaError, match=complaint):
        table.create()


class TestTemplates:
    QUERY = "SELECT user_id FROM {db}.feed_actions WHERE os = :os"

    @pytest.fixture(autouse=True)
    def exposed(self, spark, dataset):
        data = dataset(
            feed_actions=[action(1, "2024-09-16"), action(2, "2024-09-16", os="it's")]
        )
        register_table(
            spark,
            "analysts",
            "feed_actions",
            data.path("feed_actions"),
            schemas.FEED_SCHEMA,
        )

    def test_parameters_are_bound_as_literals(self, spark):
        assert_same_rows(
            run_template(spark, self.QUERY, "analysts", {"os": "it's"}), [(2,)]
        )
        # Simulate a SQL injection attempt.
        assert run_template(
            spark, self.QUERY, "analysts", {"os": "x' OR '{db}' <> '"}
        ).isEmpty()

    def test_rejects_unbound_parameters_and_placeholders(self, spark):
        with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
            run_template(spark, self.QUERY, "analysts")
        with pytest.raises(TemplateError, match="table"):
            run_template(spark, "SELECT * FROM {db}.{table}", "analysts")

    def test_rejects_invalid_database_identifier(self, spark):
        with pytest.raises(TemplateError, match="letters, digits"):
            run_template(spark, self.QUERY, "analysts.feed_actions --", {"os": "iOS"})
