"""Feed and messenger KPIs, and the daily report built from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from feedgauge.functions.metrics import (
    action_counts,
    click_through_rate,
    monitoring_ctr,
    total,
    sum_columns,
)
from feedgauge.functions.segments import DIMENSIONS
from feedgauge.functions.sketches import count_distinct_users
from feedgauge.functions.text import format_decimal, round_scaled
from feedgauge.operators.activity import (
    USER_DAY_KEY,
    aggregate_daily_contacts,
    aggregate_daily_messages,
    aggregate_daily_feed,
)
from feedgauge.operators.shapes import unpivot_metrics
from feedgauge.periods import with_event_date

KPIS = ("dau", "views", "likes", "ctr")
REPORT_KIND = "daily_report"


@dataclass(frozen=True)
class ReportLabels:
    """Localized labels for the daily report."""

    heading: str = "Отчет за"
    dau: str = "DAU"
    views: str = "Просмотры"
    likes: str = "Лайки"
    ctr: str = "CTR"


RUSSIAN_LABELS = ReportLabels()
ENGLISH_LABELS = ReportLabels(heading="Report for", views="Views", likes="Likes")


def _day() -> Column:
    return col("event_date").alias("day")


def daily_kpis(feed: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute active users, views, likes and pooled CTR for each day with feed events."""
    return (
        with_event_date(feed)
        .groupBy(_day())
        .agg(count_distinct_users(approximate).alias("dau"), *action_counts())
        .select("*", click_through_rate())
    )


def with_day_number(kpis: DataFrame) -> DataFrame:
    """Sort :func:`daily_kpis` and number the days from 1. The global window has one row per day."""
    day_number = row_number().over(Window.orderBy("day"))
    return kpis.select("day", day_number.alias("day_number"), *KPIS).orderBy("day")


def build_chart_series(kpis: DataFrame) -> DataFrame:
    """Unpivot :func:`daily_kpis` to one row per day and metric for the report's four-panel chart."""
    return unpivot_metrics(kpis, ["day"], KPIS)


def compute_period_change(series: DataFrame) -> DataFrame:
    """Add day-over-day and week-over-week comparisons to :func:`build_chart_series` output."""
    metric_window = Window.partitionBy("metric").orderBy(unix_date("day"))
    lags = {"day": 1, "week": 7}
    lagged_values = {
        f"{name}_before": F.max("value").over(metric_window.rangeBetween(-days, -days))
        for name, days in lags.items()
    }
    ratios = {f"{name}_ratio": try_divide("value", f"{name}_before") for name in lags}
    return series.withColumns(lagged_values).withColumns(ratios)


def build_segment_cube(feed: DataFrame) -> DataFrame:
    """Compute :func:`daily_kpis` for every combination of gender, age band and OS.

    A null dimension means all values. Rows with a null OS count only where OS is rolled up.

    ``cube`` with a distinct count would shuffle eight copies of every user-day, but only users with
    multiple profiles in a day need deduplication. All other users are pre-aggregated by profile,
    and only those totals are exploded across the grouping sets.
    """
    grouping_sets = []
    for mask in product((True, False), repeat=len(DIMENSIONS)):
        dim_flags = dict(zip(DIMENSIONS, mask))
        grouping_set = struct(
            *[when(lit(keep), col(dim)).alias(dim) for dim, keep in dim_flags.items()]
        )
        grouping_sets.append(
            when(col("os").isNotNull(), grouping_set)
            if dim_flags["os"]
            else grouping_set
        )
    has_multiple_profiles = count("*").over(Window.partitionBy(*USER_DAY_KEY)) > 1
    deduplicated_dau = when(isnull("switcher"), F.sum("dau")).otherwise(1)
    return (
        aggregate_daily_feed(feed)
        .withColumn("switcher", when(has_multiple_profiles, col("user_id")))
        .groupBy(_day(), "switcher", *DIMENSIONS)
        .agg(count("user_id").alias("dau"), *sum_columns("views", "likes"))
        .withColumn("cell", explode(array_compact(array(*grouping_sets))))
        .groupBy(
            "day", "switcher", *[col("cell")[name].alias(name) for name in DIMENSIONS]
        )
        .agg(deduplicated_dau.alias("dau"), *sum_columns("views", "likes"))
        .groupBy("day", *DIMENSIONS)
        .agg(*sum_columns("dau", "views", "likes"))
        .select("*", click_through_rate())
    )


def compute_messaging_kpis(messages: DataFrame) -> DataFrame:
    """Count messages, senders, receivers and contact pairs per day.

    Aggregating by pair and then by user gives all three exact distinct counts, and avoids Spark's
    Expand step, which would duplicate every event for each count.
    """
    has_user_id = col("user_id").isNotNull()
    senders = count_if(has_user_id & (col("messages_sent") > 0))
    messages_with_sender = total(when(has_user_id, col("messages_sent")))
    return (
        aggregate_daily_messages(aggregate_daily_contacts(messages))
        .groupBy(_day())
        .agg(
            F.sum("messages_sent").alias("messages"),
            senders.alias("senders"),
            count_if(has_user_id & (col("messages_received") > 0)).alias("receivers"),
            total(when(has_user_id, col("users_sent"))).alias("pairs"),
            try_divide(messages_with_sender, senders).alias("messages_per_sender"),
        )
    )


def build_report_messages(
    kpis: DataFrame,
    channel: str,
    labels: ReportLabels = RUSSIAN_LABELS,
    figures: Sequence[str] = (),
) -> DataFrame:
    """Build a five-line outbox message for each :func:`daily_kpis` row, dated the following day.

    Columns listed in ``figures`` are passed through to the output.
    """
    labeled_values = [
        (labels.dau, col("dau").cast("string")),
        (labels.views, col("views").cast("string")),
        (labels.likes, col("likes").cast("string")),
        (labels.ctr, format_decimal(round_scaled(monitoring_ctr(), 2), "0.0#")),
    ]
    heading = concat(lit(f"{labels.heading} "), col("day").cast("string"), lit(":"))
    lines = [concat(lit(f"{label} - "), value) for label, value in labeled_values]
    return kpis.select(
        lit(channel).alias("channel"),
        date_add("day", 1).alias("as_of"),
        lit(REPORT_KIND).alias("kind"),
        lit("feed").alias("subject"),
        concat_ws("\n", heading, *lines).alias("text"),
        *figures,
    )
