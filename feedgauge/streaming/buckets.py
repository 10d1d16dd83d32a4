"""Aggregate the event streams into metrics per 30-minute bucket and OS."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    extract,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from feedgauge.functions.clock import (
    BUCKET,
    BUCKET_SECONDS,
    bucket_number,
    epoch_seconds,
    event_day,
)
from feedgauge.functions.metrics import monitoring_ctr, sum_columns
from feedgauge.operators.monitoring.series import (
    FEED_COUNTS,
    feed_buckets,
    group_by_bucket,
)
from feedgauge.sources.dataset import Dataset
from feedgauge.sources.deliveries import DeliveryTarget, accumulate
from feedgauge.sources.schemas import MESSAGES_SCHEMA, Schema
from feedgauge.sources.tables import PartitionedTable, temporary_table
from feedgauge.streaming.runner import CATCH_UP, Pace, delivery_name

# Allowed lateness: a bucket closes this long after it ends.
GRACE_PERIOD = timedelta(hours=1)

BUCKET_KEY_SCHEMA: Schema = {"bucket": "timestamp_ntz", "os": "string"}
FEED_BUCKETS_SCHEMA: Schema = {
    **BUCKET_KEY_SCHEMA,
    **dict.fromkeys(["active_users", "views", "likes"], "bigint"),
    "ctr": "double",
    "event_date": "date",
}
MESSAGE_BUCKETS_SCHEMA: Schema = {
    **BUCKET_KEY_SCHEMA,
    "messages": "bigint",
    "late_rows": "bigint",
    "last_loaded_at": "timestamp_ntz",
    "event_date": "date",
}
QUARANTINE_SCHEMA: Schema = {**MESSAGES_SCHEMA, "reason": "string", "batch": "bigint"}


def is_late(grace: timedelta = GRACE_PERIOD) -> Column:
    """Return whether a row was loaded after its bucket closed; null if it has no event time.

    Unlike a watermark, which depends on previously seen rows, this uses only the row's own event
    and load times, so the result is independent of micro-batch boundaries.
    """
    closes_at = (bucket_number("time") + 1) * BUCKET_SECONDS + int(
        grace.total_seconds()
    )
    seconds_late = epoch_seconds("loaded_at") - closes_at
    return (seconds_late > 0) | (
        (seconds_late == 0) & (extract(lit("SECOND"), "loaded_at") % 1 > 0)
    )


def with_event_date(buckets: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column, derived from ``bucket``."""
    return buckets.withColumn("event_date", event_day("bucket"))


def max_loaded_at(column: str) -> Column:
    return F.max(column).alias("last_loaded_at")


def update_feed_buckets(data: Dataset, folder: str, pace: Pace = CATCH_UP) -> DataFrame:
    """Incrementally update ``<folder>/buckets`` with one row of feed metrics per bucket and OS."""
    feed = data.feed_stream(pace.files_per_batch).select(
        "user_id", "time", "action", "os"
    )
    merge_counts = accumulate(
        ["event_date", *BUCKET_KEY_SCHEMA],
        *sum_columns(*FEED_COUNTS),
        then=lambda buckets: buckets.select("*", monitoring_ctr()),
    )
    target = DeliveryTarget(
        _get_bucket_table(data.spark, folder, FEED_BUCKETS_SCHEMA).create(),
        merge_counts,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.merge(delivery_name(batch_id), with_event_date(feed_buckets(batch_df)))

    pace.run(feed, process_batch, folder)
    return target.table.read().drop("event_date")


def update_message_buckets(
    data: Dataset,
    folder: str,
    pace: Pace = CATCH_UP,
    grace: timedelta = GRACE_PERIOD,
    input_ended: bool = False,
) -> DataFrame:
    """Count on-time messages and late rows per bucket and OS, and return the closed buckets.

    Counts are written to ``<folder>/buckets``. Late rows and rows without an event time are
    quarantined in full in ``<folder>/set_aside``, so ``messages`` is final once its bucket closes.
    With ``input_ended``, the remaining open buckets are treated as closed.
    """
    messages = data.message_stream(pace.files_per_batch)
    quarantine_table = PartitionedTable(
        data.spark, f"{folder}/set_aside", QUARANTINE_SCHEMA, "batch"
    ).create()
    aggregations = [
        *sum_columns("messages", "late_rows"),
        max_loaded_at("last_loaded_at"),
    ]
    target = DeliveryTarget(
        _get_bucket_table(data.spark, folder, MESSAGE_BUCKETS_SCHEMA).create(),
        accumulate(["event_date", *BUCKET_KEY_SCHEMA], *aggregations),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(_count_or_quarantine(batch_df, grace)) as aggregated_df:
            quarantined_df = aggregated_df.filter(col("aside").isNotNull()).select(
                "aside.*"
            )
            quarantine_table.replace(
                quarantined_df.withColumn("batch", lit(batch_id).cast("long"))
            )
            target.merge(
                delivery_name(batch_id),
                with_event_date(aggregated_df.filter(col("late").isNotNull())),
            )

    pace.run(messages, process_batch, folder)
    return read_closed_message_buckets(data.spark, folder, grace, input_ended)


def read_closed_message_buckets(
    spark: SparkSession,
    folder: str,
    grace: timedelta = GRACE_PERIOD,
    input_ended: bool = False,
) -> DataFrame:
    """Read the counts finalized by :func:`update_message_buckets`, which may still be running."""
    buckets = _get_bucket_table(spark, folder, MESSAGE_BUCKETS_SCHEMA).read()
    if not input_ended:
        latest_load_time = buckets.agg(F.max("last_loaded_at")).scalar()
        buckets = buckets.filter(col("bucket") + lit(BUCKET + grace) < latest_load_time)
    return buckets.drop("last_loaded_at", "event_date")


def _get_bucket_table(
    spark: SparkSession, folder: str, schema: Schema
) -> PartitionedTable:
    return PartitionedTable(spark, f"{folder}/buckets", schema, small_partitions=True)


def _count_or_quarantine(messages: DataFrame, grace: timedelta) -> DataFrame:
    """Count messages per bucket, preserving each quarantined row in the ``aside`` struct.

    Each quarantined row forms its own group, so a single pass over the batch produces both outputs.
    ``late`` is null for rows without an event time.
    """
    late = col("late")
    reason = when(late, "late").when(late.isNull(), "no_time")
    quarantine_record = struct(
        *MESSAGES_SCHEMA, reason.alias("reason"), monotonically_increasing_id()
    )
    flagged_df = messages.withColumn("late", is_late(grace)).withColumns(
        {
            "aside": when(reason.isNotNull(), quarantine_record),
            "time": coalesce("time", "loaded_at"),
        }
    )
    return group_by_bucket(flagged_df, "late", "aside").agg(
        count_if(~late & col("user_id").isNotNull()).alias("messages"),
        count_if(late).alias("late_rows"),
        max_loaded_at("loaded_at"),
    )
