"""Incremental refresh of the daily summary, handling late events without a full rebuild."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from feedgauge.functions.clock import timestamp_ntz_lit
from feedgauge.functions.metrics import total
from feedgauge.jobs.summary import get_or_create_summary_table
from feedgauge.operators.activity import build_segment_summary
from feedgauge.periods import with_event_date, filter_to_days
from feedgauge.sources.dataset import Dataset
from feedgauge.sources.schemas import SUMMARY_SCHEMA, Schema
from feedgauge.sources.tables import PartitionedTable, create_parameter_table

REVISED_SUMMARY_SCHEMA: Schema = {**SUMMARY_SCHEMA, "revision": "int"}
WATERMARK_SCHEMA: Schema = {
    "revision": "int",
    "source": "string",
    "loaded_at": "timestamp_ntz",
    "row_count": "bigint",
}


class Watermark(NamedTuple):
    """A source's latest processed ``loaded_at`` and the number of rows with that timestamp.

    Timestamps have minute precision, so more rows can arrive with the same timestamp after a run
    has read the source. The row count detects this.
    """

    loaded_at: datetime = datetime.min
    row_count: int = 0


def refresh_incrementally(
    data: Dataset, target: str, through: datetime | None = None
) -> DataFrame:
    """Overwrite the partitions affected by events loaded since the last run and return the table.

    Events loaded after ``through`` are ignored. Each row's ``revision`` identifies the run that
    wrote it. Watermarks are committed last, so after an earlier failure the next run rebuilds the
    same partitions. On the output of ``store_by_day``, earlier load dates are not scanned.
    """
    sources = {"feed": data.feed, "messages": data.messages}
    table = get_or_create_summary_table(data.spark, target, REVISED_SUMMARY_SCHEMA)
    watermark_table = PartitionedTable(
        data.spark, f"{target}/_progress/marks", WATERMARK_SCHEMA, "revision"
    )
    last_run = watermark_table.read_newest().collect()
    revision = 1 + max((row.revision for row in last_run), default=0)
    watermarks = {
        row.source: Watermark(row.loaded_at, row.row_count) for row in last_run
    }

    if through and any(
        watermark.loaded_at > through for watermark in watermarks.values()
    ):
        raise ValueError(f"{target} already holds arrivals after {through}")
    cutoff_filter = (
        col("loaded_at") <= timestamp_ntz_lit(through) if through else lit(True)
    )

    affected_days: set[date] = set()
    for name, read in sources.items():
        watermark = watermarks.get(name, Watermark())
        days, watermarks[name] = _find_affected_days(
            read(watermark.loaded_at).filter(cutoff_filter), watermark
        )
        affected_days |= days
    if affected_days:
        events = [
            filter_to_days(read().filter(cutoff_filter), affected_days)
            for read in sources.values()
        ]
        summary = build_segment_summary(*events)
        table.replace(summary.withColumn("revision", lit(revision)))
    watermark_rows = [
        (revision, name, *watermark) for name, watermark in watermarks.items()
    ]
    watermark_table.replace(
        create_parameter_table(data.spark, watermark_rows, WATERMARK_SCHEMA)
    )
    return table.read()


def _find_affected_days(
    events: DataFrame, watermark: Watermark
) -> tuple[set[date], Watermark]:
    """Return the dates with new events loaded at or after ``watermark``, and the new watermark."""
    loaded_at = col("loaded_at")
    watermark_ts = timestamp_ntz_lit(watermark.loaded_at)
    daily_stats = (
        with_event_date(events)
        .groupBy("event_date", "loaded_at")
        .agg(count("*").alias("rows"))
        .groupBy("event_date")
        .agg(
            total(when(loaded_at == watermark_ts, col("rows"))).alias("rows_at_mark"),
            F.max(loaded_at).alias("last"),
            max_by("rows", loaded_at).alias("rows_at_last"),
        )
        .collect()
    )
    if not daily_stats:
        return set(), watermark
    count_changed = sum(row.rows_at_mark for row in daily_stats) != watermark.row_count
    affected_days = {
        row.event_date
        for row in daily_stats
        if count_changed or row.last > watermark.loaded_at
    }
    latest_ts = max(row.last for row in daily_stats)
    return affected_days, Watermark(
        latest_ts, sum(row.rows_at_last for row in daily_stats if row.last == latest_ts)
    )
