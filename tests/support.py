"""Helpers to build small input tables and to compare results."""

from __future__ import annotations

import inspect
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from feedgauge.plans import get_all_queries
from feedgauge.sources import schemas

QUERIES = get_all_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
TABLE_SCHEMAS = {
    "feed_actions": schemas.FEED_SCHEMA,
    "message_actions": schemas.MESSAGES_SCHEMA,
    "feed_export": schemas.DUMP_LINES_SCHEMA,
    "metric_baselines": schemas.BASELINES_SCHEMA,
    "experiment_plans": schemas.PLANS_SCHEMA,
    "summary_history": schemas.SUMMARY_SCHEMA,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(root_dir) / scale_factor)


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def _resolve_loaded_at(
    time: datetime | None, loaded_at: str | datetime | None
) -> datetime:
    return at(loaded_at) or (time or datetime(2024, 10, 1)) + timedelta(minutes=1)


def action(
    user_id, time, kind="view", group=0, gender=0, age=25, os="iOS", loaded_at=None
) -> tuple:
    """Build a feed row. ``loaded_at`` defaults to one minute after the event time."""
    return (
        user_id,
        at(time),
        kind,
        group,
        gender,
        age,
        os,
        _resolve_loaded_at(at(time), loaded_at),
    )


def make_actions(user_id, time, likes: int, views: int, **fields) -> list[tuple]:
    """Build like and view rows for one user, all with the same event time."""
    like, view = (action(user_id, time, kind, **fields) for kind in ("like", "view"))
    return [like] * likes + [view] * views


def make_message(sender_id, receiver_id, time, os="iOS", loaded_at=None) -> tuple:
    return (
        sender_id,
        receiver_id,
        at(time),
        os,
        _resolve_loaded_at(at(time), loaded_at),
    )


def to_arrow_table(rows: Sequence[tuple], schema: schemas.Schema) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each given input table and create any other missing ones empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_number = len(list(table_dir.iterdir()))
            file = table_dir / f"part-{part_number:05}.parquet"
            pq.write_table(to_arrow_table(tables.get(name, []), schema), file)
            # The streaming file source orders files by modification time, so avoid ties.
            os.utime(file, (file.stat().st_mtime + part_number,) * 2)
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_row_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match as multisets, with a relative or absolute tolerance for doubles."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result."""
    expected = run_sql(statement, data_dir)
    actual_schema = [(name, ARROW_TYPES[dtype]) for name, dtype in df.dtypes]
    expected_schema = [(field.name, field.type) for field in expected.schema]
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    try:
        assert_same_rows(df, expected)
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, func: Callable[[], object]) -> int:
    """Run ``func`` and return the number of rows its Spark tasks read from files."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, func))


def collect_task_metrics(spark: SparkSession, func: Callable[[], object]) -> list:
    """Run ``func`` and return the metrics of each of its Spark tasks."""
    status_store, task_metrics = spark.sparkContext._jsc.sc().statusStore(), []
    for stage in _collect_stages(spark, func):
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        task_metrics += [
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        ]
    return [metrics.get() for metrics in task_metrics if metrics.isDefined()]


def _collect_stages(spark: SparkSession, func: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        func()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def list_data_files(folder: Path | str) -> set[str]:
    """Return the relative paths of a table's Parquet files. Every write creates new file names."""
    return {
        str(file.relative_to(folder)) for file in Path(folder).glob("*=*/*.parquet")
    }


@contextmanager
def inject_failure(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Make the enclosed job fail just before, or after, its n-th call of a method."""
    original, calls = getattr(owner, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        result = original(*args, **kwargs) if after or len(calls) != call else None
        if len(calls) == call:
            raise RuntimeError("stopped by the test")
        return result

    with mock.patch.object(owner, method, fail_on_nth_call):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
