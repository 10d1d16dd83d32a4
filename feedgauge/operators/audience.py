"""Active user counts by week and by service, computed exactly or estimated from HLL sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hll_union_agg,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from feedgauge.functions.metrics import total
from feedgauge.functions.sketches import (
    count_distinct_users,
    estimate_cardinality,
    user_sketch,
)
from feedgauge.operators.activity import USER_DAY_KEY
from feedgauge.operators.shapes import union_by_source, is_feed
from feedgauge.periods import with_event_date

WEEK_DAYS = 7


def _known_user_events(events: DataFrame) -> DataFrame:
    return with_event_date(events).filter(col("user_id").isNotNull())


def _explode_window_days(window_days: Column | int) -> Column:
    """Explode ``event_date`` into ``window_days`` consecutive ``day`` rows, starting on that date."""
    return explode(
        sequence("event_date", date_add("event_date", window_days - 1))
    ).alias("day")


def service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily users of the feed only, the messenger only (as senders), and both services."""
    in_feed = col("in_feed")
    in_messenger = col("in_messenger")
    return (
        union_by_source(
            _known_user_events(feed).select(*USER_DAY_KEY),
            _known_user_events(messages).select(*USER_DAY_KEY),
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            bool_or(is_feed()).alias("in_feed"),
            bool_or(~is_feed()).alias("in_messenger"),
        )
        .groupBy(col("event_date").alias("day"))
        .agg(
            count_if(~in_messenger).alias("feed_only"),
            count_if(~in_feed).alias("messenger_only"),
            count_if(in_feed & in_messenger).alias("both_services"),
            count("*").alias("total_users"),
        )
    )


def count_rolling_users(feed: DataFrame, window_days: int = WEEK_DAYS) -> DataFrame:
    """Compute exact DAU, rolling active users, new users and stickiness for each day with users.

    A visit counts toward the rolling total for ``window_days`` days or until the user's next visit,
    whichever is sooner. A user's spans never overlap, so they can be counted without further
    deduplication, and only the aggregated counts are exploded over the days they cover.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next_visit = datediff(lead("event_date").over(user_window), "event_date")
    span_counts = (
        _known_user_events(feed)
        .select(*USER_DAY_KEY)
        .distinct()
        .withColumn("span", least(days_to_next_visit, lit(window_days)))
        .withColumn("is_first", row_number().over(user_window) == 1)
        .groupBy("event_date", "span")
        .agg(count("*").alias("users"), count_if("is_first").alias("newcomers"))
    )
    is_event_day = col("day") == col("event_date")
    return (
        span_counts.select("*", _explode_window_days(col("span")))
        .groupBy("day")
        .agg(
            total(when(is_event_day, col("users"))).alias("dau"),
            F.sum("users").alias("wau"),
            total(when(is_event_day, col("newcomers"))).alias("new_users"),
        )
        .filter(col("dau") > 0)
        .withColumn("stickiness", col("dau") / col("wau"))
    )


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Build one bounded-size HLL ``sketch`` of users per day and OS, including null ``os``."""
    return (
        _known_user_events(feed)
        .groupBy("event_date", "os")
        .agg(user_sketch().alias("sketch"))
    )


def estimate_rolling_users(
    sketches: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Estimate rolling active users per day and OS; a null ``os`` marks the overall total."""
    os_rollup_keys = array_distinct(array("os", lit(None)))
    return (
        sketches.withColumn("os", explode(os_rollup_keys))
        .select("*", _explode_window_days(window_days))
        .groupBy("day", "os")
        .agg(estimate_cardinality(hll_union_agg("sketch")).alias("wau"))
        .join(sketches.select(col("event_date").alias("day")), "day", "left_semi")
    )


def users_per_arm(
    feed: DataFrame, num_arms: int = 2, approximate: bool = False
) -> DataFrame:
    """Return one row with the distinct ``users`` count and the size of ``num_arms`` equal arms."""
    return feed.agg(count_distinct_users(approximate).alias("users")).select(
        "users", lit(num_arms).alias("arms"), (col("users") / num_arms).alias("per_arm")
    )
