"""Event ingestion into date-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from feedgauge.functions.clock import event_day
from feedgauge.operators import dumps
from feedgauge.operators.joins import fits_broadcast
from feedgauge.operators.quality import summarize_daily_partitions
from feedgauge.operators.shapes import union_by_source
from feedgauge.periods import Period
from feedgauge.session import materialize
from feedgauge.sources import schemas
from feedgauge.sources.dataset import FEED_TABLE, MESSAGE_TABLE, REWRITE_MARKER, Dataset
from feedgauge.sources.schemas import Schema
from feedgauge.sources.storage import StoragePath
from feedgauge.sources.tables import PartitionedTable, temporary_table

LINE_KEY_SCHEMA: Schema = {"line_id": "bigint", "file_name": "string"}
LOADED_EVENTS_SCHEMA: Schema = {
    **LINE_KEY_SCHEMA,
    **schemas.FEED_FIELDS,
    "event_date": "date",
}
QUARANTINE_SCHEMA: Schema = {
    **schemas.DUMP_LINES_SCHEMA,
    "reason": "string",
    "status": "string",
    "shelf": "int",
}

# The quarantine table is hash-partitioned by file name, so a load reads only its own partitions.
_QUARANTINE_PARTITIONS = 2**16


class ReconciliationError(RuntimeError):
    """Raised when target row counts do not match the source."""


def store_by_day(
    data: Dataset, output_dir: str, days: Period | None = None
) -> DataFrame:
    """Copy both event tables into daily partitions, reconcile counts and return partition stats.

    ``output_dir`` can then be read as a ``Dataset`` with partition pruning for batch jobs. Rows
    with a null time go to the null partition. Partitions are fully overwritten, so reruns are
    idempotent. After the first run, use ``days`` to limit the copy to the null partition and dates
    that can still receive late events. A ``load_date`` column is added because Parquet predicate
    pushdown does not support ``timestamp_ntz``.
    """
    target = Dataset(data.spark, output_dir)
    sources = [
        (FEED_TABLE, schemas.FEED_SCHEMA, data.feed()),
        (MESSAGE_TABLE, schemas.MESSAGES_SCHEMA, data.messages()),
    ]
    date_columns = {"load_date": event_day("loaded_at"), "event_date": event_day()}
    date_filter = days.holds() | isnull("time") if days else lit(True)
    partition_stats = []
    for name, schema, events in sources:
        events = events.filter(date_filter).withColumns(date_columns)
        target_schema = {**schema, **dict.fromkeys(date_columns, "date")}
        table = PartitionedTable(data.spark, target.path(name), target_schema).create()
        location = StoragePath(data.spark, table.path)
        if not (location / REWRITE_MARKER).exists():
            (location / REWRITE_MARKER).touch()
        table.replace(events)
        if not location.last_match("*=*"):
            # Readers infer the schema from a data file, so even an empty table needs one.
            table.write_empty(None)
        expected = _count_rows_by_key(events, "event_date")
        stats = materialize(
            summarize_daily_partitions(table.read(table.partitions_of(expected)))
        )
        _reconcile_row_counts(expected, stats, table.path)
        partition_stats.append(stats)
    return union_by_source(*partition_stats)


def load_dumps(lines: DataFrame, events_path: str, quarantine_path: str) -> DataFrame:
    """Load valid dump lines as typed events and quarantine invalid ones with a reason.

    ``lines`` must contain complete files. Lines are keyed by file name and line number, so
    reloading a file is idempotent and duplicate lines within it are preserved. Returns every input
    line with its ``status``, as read back from the tables.
    """
    spark = lines.sparkSession
    status = col("status")
    key = list(LINE_KEY_SCHEMA)
    events = PartitionedTable(spark, events_path, LOADED_EVENTS_SCHEMA).create()
    quarantine = PartitionedTable(
        spark, quarantine_path, QUARANTINE_SCHEMA, "shelf", small_partitions=True
    ).create()
    parsed = dumps.parse_lines(lines).withColumns(
        {
            "event_date": event_day(),
            "line": when(status != dumps.OK, col("line")),
            "shelf": when(
                isnotnull("reason"), pmod(F.hash("file_name"), _QUARANTINE_PARTITIONS)
            ),
        }
    )
    with temporary_table(parsed, by="status") as staged:
        counts = materialize(
            staged.groupBy("file_name", "status", "event_date", "shelf").count()
        )
        valid, invalid = (
            table.append_missing(
                staged.filter(predicate),
                key,
                table.partitions_of(counts.filter(predicate)),
            )
            for table, predicate in (
                (events, status == dumps.OK),
                (quarantine, status.isin(*dumps.INVALID_STATUSES)),
            )
        )
        headers = materialize(
            staged.filter(status == dumps.HEADER).select(*key, "status")
        )

    file_counts = materialize(
        counts.groupBy("file_name").agg(F.sum("count").alias("row_count"))
    )
    stored = valid.withColumn("status", lit(dumps.OK)).unionByName(
        invalid, allowMissingColumns=True
    )
    loaded = (
        stored.join(
            broadcast(file_counts) if fits_broadcast(file_counts) else file_counts,
            "file_name",
            "semi",
        )
        .unionByName(headers, allowMissingColumns=True)
        .select(*key, "status", *schemas.FEED_FIELDS)
    )
    _reconcile_row_counts(
        file_counts, _count_rows_by_key(loaded, "file_name"), events_path
    )
    return loaded


def _count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    return materialize(df.groupBy(key).agg(count("*").alias("row_count")))


def _reconcile_row_counts(expected: DataFrame, actual: DataFrame, target: str) -> None:
    """Raise ``ReconciliationError`` if any expected ``row_count`` has no match in ``actual``."""
    if mismatch := expected.subtract(actual.select(*expected.columns)).first():
        raise ReconciliationError(
            f"{target} does not hold what was read: {mismatch.asDict()}"
        )
