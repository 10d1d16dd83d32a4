from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from feedgauge import Dataset, get_session
from tests import messy
from tests.support import to_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone has a half-hour UTC offset and a DST gap on 2024-10-06."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Tests inspect their stages, and beyond 1,000 Spark evicts even the newest skipped stages.
        "spark.ui.retainedStages": "100000",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(spark, tmp_path) -> Callable[..., Dataset]:
    """Return a Dataset factory that appends rows to the test's input tables, one new file per call."""
    return lambda **tables: Dataset(spark, write_tables(tmp_path / "input", **tables))


@pytest.fixture
def frame(spark) -> Callable[[Sequence[tuple], str], DataFrame]:
    """Return a DataFrame factory that takes rows and a DDL schema such as ``"id bigint, os string"``."""

    def create_dataframe(rows: Sequence[tuple], ddl: str) -> DataFrame:
        schema = dict(column.split() for column in ddl.split(","))
        return spark.createDataFrame(to_arrow_table(rows, schema), ddl)

    return create_dataframe


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a setter for session config, and restore the original values after the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
