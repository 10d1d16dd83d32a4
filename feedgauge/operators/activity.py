"""Daily user activity aggregates and their summary by audience segment.

Both event tables are pre-aggregated by user and day before joining to avoid skew: even an account
with a third of all events contributes only a few rows to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from feedgauge.functions.metrics import action_counts, total, sum_columns
from feedgauge.functions.segments import DIMENSIONS, each_dimension, profile
from feedgauge.operators.shapes import union_by_source, is_feed
from feedgauge.periods import with_event_date
from feedgauge.sources.schemas import (
    SUMMARY_SCHEMA,
    SUMMARY_KEY_SCHEMA,
    SUMMARY_TOTALS_SCHEMA,
)

USER_DAY_KEY = ["event_date", "user_id"]


def aggregate_daily_feed(feed: DataFrame) -> DataFrame:
    """Count views and likes per day, user and profile. A user gets a separate row for each OS."""
    return (
        with_event_date(feed).groupBy(*USER_DAY_KEY, *profile()).agg(*action_counts())
    )


def aggregate_daily_contacts(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per day, sender and receiver."""
    return (
        with_event_date(messages)
        .groupBy(*USER_DAY_KEY, "receiver_id")
        .agg(count("*").alias("messages"))
    )


def explode_participants() -> Column:
    """Return a generator column that explodes a message into a sender row and a receiver row.

    Each row has ``user_id``, ``contact`` (the other participant) and an ``outgoing`` flag.
    """
    directions = [("user_id", "receiver_id", True), ("receiver_id", "user_id", False)]
    return inline(
        array(
            *[
                struct(
                    col(user_col).alias("user_id"),
                    col(contact_col).alias("contact"),
                    lit(is_outgoing).alias("outgoing"),
                )
                for user_col, contact_col, is_outgoing in directions
            ]
        )
    )


def aggregate_daily_messages(contacts: DataFrame) -> DataFrame:
    """Count messages and distinct non-null contacts, sent and received, per day and user.

    Null users are included. :func:`aggregate_daily_contacts` returns one row per pair and day, so
    row counts equal distinct contact counts. Aggregating both directions at once avoids joining
    senders to receivers.
    """
    is_outgoing = col("outgoing")
    has_contact = col("contact").isNotNull()
    return (
        contacts.select("event_date", "messages", explode_participants())
        .groupBy(*USER_DAY_KEY)
        .agg(
            total(when(is_outgoing, col("messages"))).alias("messages_sent"),
            count_if(is_outgoing & has_contact).alias("users_sent"),
            total(when(~is_outgoing, col("messages"))).alias("messages_received"),
            count_if(~is_outgoing & has_contact).alias("users_received"),
        )
    )


def has_sent() -> Column:
    """Return a filter on :func:`aggregate_daily_messages` for non-null users who sent a message."""
    return col("user_id").isNotNull() & (col("messages_sent") > 0)


def aggregate_daily_senders(contacts: DataFrame) -> DataFrame:
    """Return :func:`aggregate_daily_messages` for non-null users who sent a message that day."""
    return aggregate_daily_messages(contacts).filter(has_sent())


def join_daily_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Full outer join daily feed activity to daily sender activity."""
    return aggregate_daily_feed(feed).join(
        aggregate_daily_senders(aggregate_daily_contacts(messages)),
        USER_DAY_KEY,
        "full",
    )


def summarize_segments(
    daily_feed: DataFrame, contacts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Build the nine-column segment summary.

    The inputs come from :func:`aggregate_daily_feed` and :func:`aggregate_daily_contacts`.

    Profiles come only from the feed, which has three consequences: messages of users without feed
    rows are dropped, those of a user with two profiles are double-counted, and received messages
    count only for users who also sent one. :func:`reconcile_message_counts` measures all three.
    ``users_sent`` and ``users_received`` sum each user's distinct contacts, so they count pairs
    rather than unique users.
    """
    return aggregate_by_segment(
        daily_feed, aggregate_daily_senders(contacts), dimensions
    )


def aggregate_by_segment(
    daily_feed: DataFrame,
    senders: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the segment summary from precomputed :func:`aggregate_daily_senders` output.

    Equivalent to :func:`summarize_segments`, with ``by`` as additional join and grouping keys.
    """
    return (
        daily_feed.join(senders, [*by, *USER_DAY_KEY], "left")
        .select(*by, "event_date", each_dimension(dimensions), *SUMMARY_TOTALS_SCHEMA)
        .filter(col("dimension_value").isNotNull())
        .groupBy(*by, *SUMMARY_KEY_SCHEMA)
        .agg(*sum_columns(*SUMMARY_TOTALS_SCHEMA))
    )


def build_segment_summary(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute daily feed and message totals for each gender, OS and age band."""
    return summarize_segments(
        aggregate_daily_feed(feed), aggregate_daily_contacts(messages)
    )


def reconcile_message_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the messages that the segment summary drops or overcounts each day.

    In each direction, ``messages`` minus lost plus extra equals the summary's total.
    """
    profile_counts = (
        aggregate_daily_feed(feed)
        .groupBy(*USER_DAY_KEY)
        .agg(count("*").alias("profiles"))
    )
    message_counts = (
        with_event_date(messages)
        .select("event_date", explode_participants())
        .groupBy(*USER_DAY_KEY)
        .agg(
            count_if("outgoing").alias("sent"),
            count_if(~col("outgoing")).alias("received"),
        )
    )
    in_summary = col("profiles").isNotNull() & (col("sent") > 0)
    aggs = [F.sum("sent").alias("messages")]
    for direction in ("sent", "received"):
        overcount = col(direction) * (col("profiles") - 1)
        aggs.append(total(when(~in_summary, col(direction))).alias(f"{direction}_lost"))
        aggs.append(total(when(in_summary, overcount)).alias(f"{direction}_extra"))
    return (
        message_counts.join(profile_counts, USER_DAY_KEY, "left")
        .groupBy("event_date")
        .agg(*aggs)
    )


def aggregate_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate views, likes, sent messages and first/last event time per day and non-null user."""
    return (
        union_by_source(with_event_date(feed), with_event_date(messages))
        .filter(col("user_id").isNotNull())
        .groupBy(*USER_DAY_KEY)
        .agg(
            *action_counts(),
            count_if(~is_feed()).alias("messages_sent"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def rank_summary_versions(summary: DataFrame) -> DataFrame:
    """Return distinct summary rows with a ``copies`` count and a per-key ``is_latest`` flag.

    Late-arriving events only increase totals, so the row with the highest totals was loaded last.
    """
    version_window = Window.partitionBy(*SUMMARY_KEY_SCHEMA).orderBy(
        *map(desc, SUMMARY_TOTALS_SCHEMA)
    )
    return (
        summary.groupBy(*SUMMARY_SCHEMA)
        .agg(count("*").alias("copies"))
        .withColumn("is_latest", row_number().over(version_window) == 1)
    )


def get_latest_summary_rows(versions: DataFrame) -> DataFrame:
    """Return the latest row per key from :func:`rank_summary_versions`.

    Each row includes the key's total number of ``copies`` and ``versions``.
    """
    return versions.groupBy(*SUMMARY_KEY_SCHEMA).agg(
        *[
            max_by(column, "is_latest").alias(column)
            for column in SUMMARY_TOTALS_SCHEMA
        ],
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
    )


def get_duplicate_summary_rows(versions: DataFrame) -> DataFrame:
    """Return the rows dropped by :func:`get_latest_summary_rows`, with their ``copies`` count."""
    duplicate_count = col("copies") - col("is_latest").cast("long")
    return versions.select(*SUMMARY_SCHEMA, duplicate_count.alias("copies")).filter(
        col("copies") > 0
    )
