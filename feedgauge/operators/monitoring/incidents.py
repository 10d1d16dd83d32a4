"""Incident analysis: breach episodes, outages and top contributors to spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    row_number,
    when,
)

from feedgauge.functions.clock import BUCKET, bucket_number
from feedgauge.operators.joins import fits_broadcast
from feedgauge.operators.monitoring.limits import HIGH, find_breaches
from feedgauge.operators.monitoring.series import (
    FEED_COUNTS,
    MESSAGE_METRICS,
    SERIES_KEYS,
    feed_counts,
    message_counts,
    build_metric_series,
    group_by_bucket,
    with_bucket,
)
from feedgauge.operators.shapes import unpivot_metrics, union_by_source
from feedgauge.session import materialize


def find_breach_episodes(series: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return one row per check and run of consecutive buckets breaching in the same direction."""
    breach_window = Window.partitionBy("check_id", "direction").orderBy("bucket")
    extreme_value = when(col("direction") == HIGH, F.max("value")).otherwise(
        F.min("value")
    )
    return (
        find_breaches(series, baselines)
        # Gaps and islands: bucket number minus row number is constant within a consecutive run.
        .withColumn("run", bucket_number() - row_number().over(breach_window))
        .groupBy("check_id", "direction", "run")
        .agg(
            F.min("bucket").alias("started"),
            (F.max("bucket") + lit(BUCKET)).alias("ended"),
            count("*").alias("buckets"),
            extreme_value.alias("extreme_value"),
        )
        .select("check_id", "started", "ended", "direction", "buckets", "extreme_value")
    )


def detect_outages(
    feed: DataFrame, messages: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Find runs of consecutive buckets in which a monitored OS has no events in a source.

    Limit checks miss outages because they produce no rows. Outages are detected as gaps between an
    OS's active buckets, padded with a sentinel bucket at each end of the source's time range. This
    avoids generating a time spine, so a far out-of-range timestamp adds no cost.
    """
    events = union_by_source(with_bucket(feed), with_bucket(messages))
    active_buckets = materialize(events.select("source", "os", "bucket").distinct())
    step = lit(BUCKET)
    source_bounds = active_buckets.groupBy("source").agg(
        array(F.min("bucket") - step, F.max("bucket") + step).alias("edges")
    )
    systems = baselines.select("os")
    sentinel_buckets = (
        union_by_source(systems, systems)
        .join(source_bounds, "source")
        .select("source", "os", explode("edges").alias("bucket"))
    )
    next_bucket = lead("bucket").over(
        Window.partitionBy("source", "os").orderBy("bucket")
    )
    return (
        active_buckets.join(systems, "os", "left_semi")
        .unionByName(sentinel_buckets)
        .select(
            "source",
            "os",
            (col("bucket") + step).alias("silent_from"),
            next_bucket.alias("silent_until"),
        )
        .withColumn(
            "buckets", bucket_number("silent_until") - bucket_number("silent_from")
        )
        .filter(col("buckets") > 0)
    )


def find_spike_contributors(
    feed: DataFrame, messages: DataFrame, baselines: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` users for each bucket whose count exceeds a check's upper limit.

    The first pass finds spikes from bucket totals. If they are small enough to broadcast, the
    second pass aggregates only those buckets, which avoids shuffling every user-bucket pair.
    """
    spikes = materialize(
        find_breaches(build_metric_series(feed, messages), baselines)
        .filter((col("direction") == HIGH) & (col("metric") != "ctr"))
        .select("check_id", "bucket", *SERIES_KEYS, col("value").alias("spike_rows"))
    )
    can_broadcast = fits_broadcast(spikes)
    # The join probes once per event, and a single numeric join key is by far the cheapest.
    spike_buckets = spikes.select(bucket_number().alias("spike"))

    def count_per_user(
        events: DataFrame, count_exprs: Sequence[Column], metrics: Sequence[str]
    ) -> DataFrame:
        if can_broadcast:
            in_spike = bucket_number("time") == col("spike")
            events = events.join(broadcast(spike_buckets), in_spike, "left_semi")
        user_counts = group_by_bucket(
            events.filter(col("user_id").isNotNull()), "user_id"
        ).agg(*count_exprs)
        return unpivot_metrics(user_counts, ["bucket", "os", "user_id"], metrics)

    # Spark keeps only the top rows per spike in each partition before shuffling them for ranking.
    rank_window = Window.partitionBy("bucket", *SERIES_KEYS).orderBy(
        desc("value"), "user_id"
    )
    return (
        count_per_user(feed, feed_counts(), FEED_COUNTS)
        .unionByName(count_per_user(messages, message_counts(), MESSAGE_METRICS))
        .filter(col("value") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(spikes, ["bucket", *SERIES_KEYS])
        .select(
            "check_id",
            "bucket",
            "place",
            "user_id",
            col("value").cast("long").alias("user_rows"),
            (col("value") / col("spike_rows")).alias("share"),
        )
    )
