"""Jobs that post the daily report and store the audience sketches used for weekly metrics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedgauge.operators import audience, kpis
from feedgauge.operators.kpis import RUSSIAN_LABELS, ReportLabels
from feedgauge.periods import Period, during, filter_to_days
from feedgauge.session import materialize
from feedgauge.sources.dataset import Dataset
from feedgauge.sources.outbox import DEFAULT_CHANNEL, Outbox
from feedgauge.sources.schemas import Schema
from feedgauge.sources.tables import PartitionedTable

KPI_CHART_SCHEMA: Schema = {
    "as_of": "date",
    "day": "date",
    "metric": "string",
    "value": "double",
}
SKETCH_SCHEMA: Schema = {"event_date": "date", "os": "string", "sketch": "binary"}


def post_daily_report(
    data: Dataset,
    as_of: date,
    outbox_path: str,
    chart_path: str,
    channel: str = DEFAULT_CHANNEL,
    labels: ReportLabels = RUSSIAN_LABELS,
    approximate: bool = False,
) -> DataFrame:
    """Post yesterday's KPIs, store the past week's chart data, and return the run's report.

    The chart data is written first so that it is available when the message is consumed. Days
    without events get no report, and retries do not post duplicates. With ``approximate``, active
    users are estimated.
    """
    feed = during(data.feed(), Period.before(as_of, audience.WEEK_DAYS))
    week_kpis = materialize(kpis.daily_kpis(feed, approximate))
    chart_table = PartitionedTable(
        data.spark, chart_path, KPI_CHART_SCHEMA, "as_of", small_partitions=True
    ).create()
    chart_table.replace(
        kpis.build_chart_series(week_kpis).withColumn("as_of", lit(as_of))
    )

    outbox = Outbox(data.spark, outbox_path)
    outbox.post(
        kpis.build_report_messages(week_kpis, channel, labels).filter(
            col("as_of") == as_of
        )
    )
    return _read_reports(outbox, Period(as_of, as_of), channel)


def backfill_reports(
    data: Dataset,
    run_dates: Period,
    outbox_path: str,
    channel: str = DEFAULT_CHANNEL,
    labels: ReportLabels = RUSSIAN_LABELS,
) -> DataFrame:
    """Post the missing reports for ``run_dates`` and return all reports in that range.

    Only the missing days are read, and they are computed in a single pass.
    """
    feed = data.feed()
    outbox = Outbox(data.spark, outbox_path)
    posted_dates = {
        row.as_of
        for row in _read_reports(outbox, run_dates, channel).select("as_of").collect()
    }
    missing_days = [
        as_of - timedelta(days=1)
        for as_of in run_dates.days()
        if as_of not in posted_dates
    ]
    outbox.post(
        kpis.build_report_messages(
            kpis.daily_kpis(filter_to_days(feed, missing_days)), channel, labels
        )
    )
    return _read_reports(outbox, run_dates, channel)


def store_audience_sketches(
    data: Dataset, target_path: str, days: Period | None = None
) -> DataFrame:
    """Store a user sketch per day and OS, optionally only for ``days``, and return all sketches."""
    feed = during(data.feed(), days)
    table = PartitionedTable(
        data.spark, target_path, SKETCH_SCHEMA, small_partitions=True
    ).create()
    table.replace(audience.build_daily_sketches(feed))
    return table.read()


def _read_reports(outbox: Outbox, run_dates: Period, channel: str) -> DataFrame:
    is_report = (col("channel") == channel) & (col("kind") == kpis.REPORT_KIND)
    return outbox.read(run_dates).filter(is_report).drop("subject")
