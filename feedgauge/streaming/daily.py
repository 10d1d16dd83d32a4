"""Incrementally update the daily KPIs and the daily summary from the event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from feedgauge.functions.metrics import (
    action_counts,
    click_through_rate,
    total,
    sum_columns,
)
from feedgauge.functions.segments import DIMENSIONS, profile
from feedgauge.jobs.summary import get_or_create_summary_table
from feedgauge.operators.activity import (
    USER_DAY_KEY,
    aggregate_daily_messages,
    has_sent,
    aggregate_by_segment,
)
from feedgauge.operators.shapes import union_by_source, is_feed
from feedgauge.periods import with_event_date
from feedgauge.sources.dataset import Dataset
from feedgauge.sources.deliveries import DeliveryTarget, accumulate
from feedgauge.sources.ledger import Ledger
from feedgauge.sources.schemas import SUMMARY_KEY_SCHEMA, SUMMARY_TOTALS_SCHEMA, Schema
from feedgauge.sources.tables import PartitionedTable, temporary_table
from feedgauge.streaming.runner import CATCH_UP, Pace, delivery_name

_FEED_COUNT_COLUMNS = ["views", "likes"]
_MESSAGE_COUNT_COLUMNS = [
    name for name in SUMMARY_TOTALS_SCHEMA if name not in _FEED_COUNT_COLUMNS
]

DAILY_KPIS_SCHEMA: Schema = {
    "day": "date",
    **dict.fromkeys(["dau", *_FEED_COUNT_COLUMNS], "bigint"),
    "ctr": "double",
}
_USER_DAY_SCHEMA: Schema = {"event_date": "date", "user_id": "bigint"}
_CONTACT_SCHEMA: Schema = {**_USER_DAY_SCHEMA, "receiver_id": "bigint"}
_ACTIVITY_KEY_SCHEMA: Schema = {
    "source": "string",
    **_USER_DAY_SCHEMA,
    **dict.fromkeys(DIMENSIONS, "string"),
}


def update_daily_kpis(data: Dataset, folder: str, pace: Pace = CATCH_UP) -> DataFrame:
    """Update and return ``<folder>/kpis``, which has one row per day with an exact active user count.

    Each micro-batch adds its views and likes, and counts only users not already seen on that day.
    """
    feed = data.feed_stream(pace.files_per_batch).select("user_id", "time", "action")
    user_days = Ledger(
        data.spark, f"{folder}/user_days", _USER_DAY_SCHEMA, _FEED_COUNT_COLUMNS
    )
    kpis = DeliveryTarget(
        PartitionedTable(
            data.spark,
            f"{folder}/kpis",
            DAILY_KPIS_SCHEMA,
            "day",
            small_partitions=True,
        ).create(),
        accumulate(["day"], *sum_columns("dau", *_FEED_COUNT_COLUMNS), then=_with_ctr),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with user_days.add(
            batch_id,
            with_event_date(batch_df).groupBy(*USER_DAY_KEY).agg(*action_counts()),
        ) as entry:
            new_user_days = entry.new_rows(
                user_days.before(batch_id, entry.days), USER_DAY_KEY
            )
            kpi_deltas = (
                entry.added.drop("user_id")
                .unionByName(
                    new_user_days.select(*USER_DAY_KEY), allowMissingColumns=True
                )
                .groupBy(col("event_date").alias("day"))
                .agg(count("user_id").alias("dau"), *sum_columns(*_FEED_COUNT_COLUMNS))
            )
            kpis.merge(delivery_name(batch_id), _with_ctr(kpi_deltas))

    pace.run(feed, process_batch, folder)
    return kpis.table.read()


def update_daily_summary(
    data: Dataset, folder: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Update and return the nine-column summary in ``<folder>/summary``.

    A new feed row or a first sent message can make all of a user's earlier messages that day count
    toward the summary. So instead of a stream-stream join, both streams add to stored per-user totals,
    and the summary is adjusted by the current minus the previous contribution of the batch's users.
    """
    events = union_by_source(
        data.feed_stream(pace.files_per_batch).drop("exp_group", "loaded_at"),
        data.message_stream(pace.files_per_batch).drop("os", "loaded_at"),
    )
    contacts = Ledger(data.spark, f"{folder}/contacts", _CONTACT_SCHEMA, ["messages"])
    activity = Ledger(
        data.spark,
        f"{folder}/activity",
        _ACTIVITY_KEY_SCHEMA,
        list(SUMMARY_TOTALS_SCHEMA),
    )
    summary = DeliveryTarget(
        get_or_create_summary_table(data.spark, f"{folder}/summary"),
        accumulate(list(SUMMARY_KEY_SCHEMA), *sum_columns(*SUMMARY_TOTALS_SCHEMA)),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = with_event_date(batch_df).groupBy(
            "source", *_CONTACT_SCHEMA, *profile()
        )
        with (
            temporary_table(
                grouped.agg(*action_counts(), count("*").alias("messages"))
            ) as batch_counts,
            contacts.add(batch_id, batch_counts.filter(~is_feed())) as contact_entry,
        ):
            new_pairs = contact_entry.new_rows(
                contacts.before(batch_id, contact_entry.days), list(_CONTACT_SCHEMA)
            )
            feed_deltas = batch_counts.filter(is_feed()).drop("source")
            activity_deltas = union_by_source(
                feed_deltas, _compute_message_deltas(contact_entry.added, new_pairs)
            )
            with activity.add(batch_id, activity_deltas) as activity_entry:
                versions = activity_entry.both_versions(
                    activity.before(batch_id, activity_entry.days), USER_DAY_KEY
                )
                summary.merge(
                    delivery_name(batch_id), _compute_summary_deltas(versions)
                )

    pace.run(events, process_batch, folder)
    return summary.table.read()


def _with_ctr(days: DataFrame) -> DataFrame:
    return days.select("*", click_through_rate())


def _compute_message_deltas(pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Count messages for both sender and receiver, and contacts only for pairs not already seen that day."""
    message_counts = aggregate_daily_messages(pairs).drop(
        "users_sent", "users_received"
    )
    contact_counts = aggregate_daily_messages(new_pairs).drop(
        "messages_sent", "messages_received"
    )
    combined = message_counts.unionByName(contact_counts, allowMissingColumns=True)
    return combined.groupBy(*USER_DAY_KEY).agg(*sum_columns(*_MESSAGE_COUNT_COLUMNS))


def _compute_summary_deltas(versions: DataFrame) -> DataFrame:
    totals = versions.groupBy("sign", *_ACTIVITY_KEY_SCHEMA).agg(
        *sum_columns(*SUMMARY_TOTALS_SCHEMA)
    )
    daily_feed = totals.filter(is_feed()).drop(*_MESSAGE_COUNT_COLUMNS)
    senders = totals.filter(has_sent()).select(
        "sign", *USER_DAY_KEY, *_MESSAGE_COUNT_COLUMNS
    )
    signed_sums = [
        total(col("sign") * col(name)).alias(name) for name in SUMMARY_TOTALS_SCHEMA
    ]
    return (
        aggregate_by_segment(daily_feed, senders, by=["sign"])
        .groupBy(*SUMMARY_KEY_SCHEMA)
        .agg(*signed_sums)
    )
