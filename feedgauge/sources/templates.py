"""Run analyst-written SQL templates against the event tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedgauge.session import make_temp_path
from feedgauge.sources.dataset import read_table
from feedgauge.sources.schemas import Schema


class TemplateError(ValueError):
    """Raised when a SQL template cannot be rendered."""


def register_table(
    spark: SparkSession, database: str, table: str, path: str, schema: Schema
) -> None:
    """Register the table at ``path`` as the view ``database.table``.

    The view reads the files in place: no data is copied, and new partitions are picked up
    automatically. Event tables always expose ``event_date``; filter on it to get partition pruning
    on date-partitioned tables.
    """
    columns = read_table(spark, path, schema).columns
    needs_event_date = "time" in columns and "event_date" not in columns
    derived_columns = ["CAST(time AS DATE) AS event_date"] if needs_event_date else []
    select_list = ", ".join([*map(_quote_identifier, columns), *derived_columns])
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_catalog_name(database)} LOCATION :location",
        args={"location": make_temp_path(spark, "database")},
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_catalog_name(database)}.{_quote_catalog_name(table)}"
        f" AS SELECT {select_list} FROM parquet.{_quote_identifier(path)}"
    )


def run_template(
    spark: SparkSession,
    sql: str,
    database: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL template in which ``{db}`` is the database and ``:name`` a named parameter.

    Spark binds the parameters as values, which prevents SQL injection. A placeholder or parameter
    without a value raises an error. Escape literal braces by doubling them.
    """
    try:
        statement = sql.format(db=_quote_catalog_name(database))
    except (KeyError, IndexError) as error:
        raise TemplateError(f"No value for the placeholder {error}") from error
    return spark.sql(statement, args=dict(parameters or {}))


def _quote_catalog_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name, flags=re.ASCII):
        raise TemplateError(
            f"{name!r} is not a name of letters, digits and underscores"
        )
    return _quote_identifier(name)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
