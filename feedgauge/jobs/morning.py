"""Morning job that posts the daily report and monitoring digests from catalog tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import kpis
from feedgauge.operators.kpis import RUSSIAN_LABELS, ReportLabels
from feedgauge.operators.monitoring import limits
from feedgauge.operators.monitoring.series import (
    filter_to_monitor_window,
    build_metric_series,
)
from feedgauge.periods import Period, during
from feedgauge.sources.dataset import CatalogDataset
from feedgauge.sources.outbox import DEFAULT_CHANNEL, Outbox
from feedgauge.sources.schemas import Schema

# Stored with each message so that outbox consumers do not have to parse its text.
METRICS_SCHEMA: Schema = {
    "check_id": "bigint",
    "dau": "bigint",
    "latest_value": "double",
    "outliers": "bigint",
}


def run_morning(
    spark: SparkSession,
    database: str,
    as_of: date,
    outbox_path: str,
    template: str = limits.RUSSIAN_DIGEST,
    approximate: bool = False,
    channel: str = DEFAULT_CHANNEL,
    labels: ReportLabels = RUSSIAN_LABELS,
) -> DataFrame:
    """Post yesterday's report and one digest per check, and return the run date's messages.

    ``database`` must contain both event tables and ``metric_baselines``; all three are validated
    before any write. With ``approximate``, active users are estimated to avoid shuffling user ids.
    Neither a retry nor a later ``post_daily_report`` or ``run_monitor`` posts duplicate messages.
    """
    data = CatalogDataset(spark, database)
    feed = data.feed()
    messages = data.messages()
    baselines = data.baselines()
    yesterday_kpis = kpis.daily_kpis(during(feed, Period.before(as_of)), approximate)
    report = kpis.build_report_messages(
        yesterday_kpis, channel, labels, figures=["dau"]
    )

    series = build_metric_series(
        filter_to_monitor_window(feed, as_of), filter_to_monitor_window(messages, as_of)
    )
    bands = limits.control_bands(series, baselines)
    digests = limits.to_outbox_messages(
        limits.build_check_digests(bands, baselines, channel, template), as_of
    )

    outbox = Outbox(spark, outbox_path, METRICS_SCHEMA)
    outbox.post(report.unionByName(digests, allowMissingColumns=True))
    return outbox.read(Period(as_of, as_of))
