"""Incremental load of the daily user activity table from event deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.metrics import sum_columns
from feedgauge.operators.activity import USER_DAY_KEY, aggregate_user_days
from feedgauge.sources.deliveries import DeliveryTarget, accumulate
from feedgauge.sources.schemas import Schema
from feedgauge.sources.tables import PartitionedTable

USER_DAYS_SCHEMA: Schema = {
    "event_date": "date",
    "user_id": "bigint",
    "views": "bigint",
    "likes": "bigint",
    "messages_sent": "bigint",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
}


def merge_delivery(
    delivery_id: str, feed: DataFrame, messages: DataFrame, target_path: str
) -> DataFrame:
    """Upsert a delivery's activity into the table at ``target_path`` and return the full table.

    Existing user-days are updated and new ones inserted; partitions without new events are not
    rewritten. An already merged ``delivery_id`` is skipped and an interrupted merge is completed,
    so each delivery is applied exactly once.
    """
    table = PartitionedTable(feed.sparkSession, target_path, USER_DAYS_SCHEMA).create()
    merge_fn = accumulate(
        USER_DAY_KEY,
        *sum_columns("views", "likes", "messages_sent"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    DeliveryTarget(table, merge_fn).merge(
        delivery_id, aggregate_user_days(feed, messages)
    )
    return table.read()
