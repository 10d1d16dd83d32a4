"""Batch and streaming readers that validate the input tables against their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgauge.functions.clock import date_lit, timestamp_ntz_lit
from feedgauge.sources import schemas
from feedgauge.sources.schemas import Schema
from feedgauge.sources.storage import StoragePath

FEED_TABLE = "feed_actions"
MESSAGE_TABLE = "message_actions"
BASELINE_TABLE = "metric_baselines"

# Empty marker file that flags a table whose existing rows are rewritten under new file names.
REWRITE_MARKER = "_days_are_rewritten"


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared columns from a Parquet path, raising ``SchemaError`` on a mismatch."""
    return conform_and_filter(spark.read.parquet(path), schema, path)


def conform_and_filter(
    df: DataFrame, schema: Schema, source_name: str, loaded_from: datetime | None = None
) -> DataFrame:
    """Enforce ``schema`` and optionally keep only rows loaded at or after ``loaded_from``.

    A date-partitioned event table retains ``event_date`` so that period filters can prune
    partitions. The ``load_date`` filter is pushed down to Parquet to skip earlier loads.
    """
    if ("event_date", "date") in df.dtypes:
        schema = {**schema, "event_date": "date"}
    if loaded_from and ("load_date", "date") in df.dtypes:
        df = df.filter(col("load_date") >= date_lit(loaded_from.date()))
    conformed_df = schemas.enforce_schema(df, schema, source_name)
    return (
        conformed_df.filter(col("loaded_at") >= timestamp_ntz_lit(loaded_from))
        if loaded_from
        else conformed_df
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest first.

    Existing files must have the declared columns. A path to a single file is read as a one-file
    stream. Tables whose partitions get rewritten are rejected, since rewritten rows would be
    double-counted.
    """
    if StoragePath(spark, path).last_match(REWRITE_MARKER):
        raise ValueError(
            f"The days of {path} get rewritten; stream the folder where files arrive"
        )
    try:
        read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if StoragePath(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schemas.to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*schema)


@dataclass(frozen=True)
class Dataset:
    """Input tables under one root directory, each a ``<table>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def feed(self, loaded_from: datetime | None = None) -> DataFrame:
        """Read feed events, one row per action on a post."""
        return self._read(FEED_TABLE, schemas.FEED_SCHEMA, loaded_from)

    def messages(self, loaded_from: datetime | None = None) -> DataFrame:
        """Read message events, one row per message."""
        return self._read(MESSAGE_TABLE, schemas.MESSAGES_SCHEMA, loaded_from)

    def feed_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return read_table_stream(
            self.spark, self.path(FEED_TABLE), schemas.FEED_SCHEMA, files_per_batch
        )

    def message_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return read_table_stream(
            self.spark,
            self.path(MESSAGE_TABLE),
            schemas.MESSAGES_SCHEMA,
            files_per_batch,
        )

    def dump_lines(self) -> DataFrame:
        """Read the tab-separated feed dumps awaiting ingestion, one row per line."""
        return self._read("feed_export", schemas.DUMP_LINES_SCHEMA)

    def baselines(self) -> DataFrame:
        """Read each monitoring check's metric series, expected mean and standard deviation."""
        return self._read(BASELINE_TABLE, schemas.BASELINES_SCHEMA)

    def plans(self) -> DataFrame:
        """Read experiment plans, one row per comparison of two groups over a period."""
        return self._read("experiment_plans", schemas.PLANS_SCHEMA)

    def summary_history(self) -> DataFrame:
        """Read previously loaded daily segment summaries, including duplicate loads."""
        return self._read("summary_history", schemas.SUMMARY_SCHEMA)

    def _read(
        self, table: str, schema: Schema, loaded_from: datetime | None = None
    ) -> DataFrame:
        path = self.path(table)
        return conform_and_filter(
            self.spark.read.parquet(path), schema, path, loaded_from
        )


class CatalogDataset(Dataset):
    """A batch-only dataset backed by the tables or views of a Spark catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)

    def path(self, table: str) -> str:
        raise ValueError(
            f"{self.folder} is a database; this job needs a folder of files"
        )

    def _read(
        self, table: str, schema: Schema, loaded_from: datetime | None = None
    ) -> DataFrame:
        qualified_name = f"{self.folder}.{table}"
        return conform_and_filter(
            self.spark.table(qualified_name), schema, qualified_name, loaded_from
        )
