"""Jobs that load and maintain the daily summary table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import activity
from feedgauge.periods import Period, during
from feedgauge.session import materialize
from feedgauge.sources.dataset import Dataset, read_table
from feedgauge.sources.schemas import SUMMARY_SCHEMA, Schema
from feedgauge.sources.storage import StoragePath
from feedgauge.sources.tables import PartitionedTable, validate_file_schemas

REMOVED_ROWS_SCHEMA: Schema = {**SUMMARY_SCHEMA, "copies": "bigint"}


def get_or_create_summary_table(
    spark: SparkSession, path: str, schema: Schema = SUMMARY_SCHEMA
) -> PartitionedTable:
    """Return the summary table at ``path``, creating it if missing or else validating it in full."""
    return (
        PartitionedTable(spark, path, schema, small_partitions=True).create().verify()
    )


def load_daily_summary(
    data: Dataset,
    as_of: date,
    target_path: str,
    append: bool = False,
    sql_name: str | None = None,
) -> DataFrame:
    """Summarize the day before ``as_of`` into ``target_path`` and return the full table.

    The day's partition is overwritten, or cleared if the day has no feed rows, so the load is
    idempotent. With ``append``, existing rows are kept, every run appends the day again, and the
    target may also be an unpartitioned Parquet file or directory. ``sql_name`` registers the
    date-partitioned table in the catalog.
    """
    day = Period.before(as_of)
    summary = _summarize(data, day)
    location = StoragePath(data.spark, target_path)
    if append and not sql_name:
        if location.holds_plain_files():
            validate_file_schemas(data.spark, target_path, SUMMARY_SCHEMA)
        location.enclose_file()
        if location.holds_plain_files():
            summary.hint("rebalance").write.parquet(target_path, mode="append")
            return read_table(data.spark, target_path, SUMMARY_SCHEMA)

    table = get_or_create_summary_table(data.spark, target_path)
    if append:
        table.append(summary)
    else:
        table.replace_partition(day.start, summary)
    if sql_name:
        table.register(sql_name)
    return table.read()


def import_history(history: DataFrame, target_path: str) -> DataFrame:
    """Import an existing summary, duplicates included, partitioned by day so all jobs can update it."""
    table = get_or_create_summary_table(history.sparkSession, target_path)
    table.replace(history)
    return table.read()


def backfill(data: Dataset, target_path: str, days: Period | None = None) -> DataFrame:
    """Rebuild every day with feed rows, optionally only within ``days``, and return the full table."""
    summary = _summarize(data, days)
    table = get_or_create_summary_table(data.spark, target_path)
    table.replace(summary)
    return table.read()


def repair(summary: DataFrame, target_path: str, removed_rows_path: str) -> DataFrame:
    """Deduplicate by key into ``target_path`` and write the dropped rows to ``removed_rows_path``.

    Returns the deduplicated rows with each key's ``copies`` and ``versions``. ``target_path`` should
    differ from the table being repaired so that the input is still intact on a retry.
    """
    spark = summary.sparkSession
    ranked_versions = materialize(activity.rank_summary_versions(summary))
    latest_rows = activity.get_latest_summary_rows(ranked_versions)
    duplicate_rows = activity.get_duplicate_summary_rows(ranked_versions)
    get_or_create_summary_table(spark, removed_rows_path, REMOVED_ROWS_SCHEMA).replace(
        duplicate_rows
    )
    get_or_create_summary_table(spark, target_path).replace(latest_rows)
    return latest_rows


def _summarize(data: Dataset, days: Period | None) -> DataFrame:
    return activity.build_segment_summary(
        during(data.feed(), days), during(data.messages(), days)
    )
