"""Jobs for daily metric monitoring and for refitting its baselines."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedgauge.operators.monitoring import baselines as fitting
from feedgauge.operators.monitoring import limits
from feedgauge.operators.monitoring.series import (
    filter_to_monitor_window,
    build_metric_series,
)
from feedgauge.periods import Period, during
from feedgauge.session import materialize
from feedgauge.sources.dataset import Dataset
from feedgauge.sources.outbox import DEFAULT_CHANNEL, Outbox
from feedgauge.sources.schemas import BASELINES_SCHEMA, Schema, enforce_schema
from feedgauge.sources.tables import PartitionedTable

CONTROL_CHART_SCHEMA: Schema = {
    "as_of": "date",
    "check_id": "bigint",
    "bucket": "timestamp_ntz",
    "os": "string",
    "metric": "string",
    **dict.fromkeys(
        ["value", "outer_low", "inner_low", "inner_high", "outer_high"], "double"
    ),
    "status": "string",
}
FITTED_BASELINES_SCHEMA: Schema = {**BASELINES_SCHEMA, "fitted_through": "date"}


def run_monitor(
    data: Dataset,
    as_of: date,
    baselines: DataFrame,
    outbox_path: str,
    chart_path: str,
    window_end: datetime | None = None,
    channel: str = DEFAULT_CHANNEL,
    template: str = limits.ENGLISH_DIGEST,
) -> DataFrame:
    """Check the past week against the baselines, post a digest per check and return the digests.

    Each check's series and control limits are written to the chart table first. ``window_end``
    selects the last half-hour bucket to check, ``channel`` is the default for checks without one,
    and ``template`` formats the digest text. Retries do not post duplicate messages.
    """
    baselines = enforce_schema(baselines, BASELINES_SCHEMA, "Baselines")
    events = [
        filter_to_monitor_window(df, as_of, window_end)
        for df in (data.feed(), data.messages())
    ]
    bands = materialize(limits.control_bands(build_metric_series(*events), baselines))
    chart_table = PartitionedTable(
        data.spark, chart_path, CONTROL_CHART_SCHEMA, "as_of"
    ).create()
    chart_table.replace(bands.withColumn("as_of", lit(as_of)))

    digests = materialize(
        limits.build_check_digests(bands, baselines, channel, template)
    )
    Outbox(data.spark, outbox_path).post(limits.to_outbox_messages(digests, as_of))
    return digests


def refit_baselines(data: Dataset, history: Period, target_path: str) -> DataFrame:
    """Fit every series on ``history``, store the usable fits as checks, and return all fits.

    The table is partitioned by the last day of ``history``, so earlier fits are retained.
    """
    series = build_metric_series(
        during(data.feed(), history), during(data.messages(), history)
    )
    fitted = materialize(fitting.fit_baselines(series))
    checks = fitting.as_checks(fitted).withColumn("fitted_through", lit(history.end))
    _get_baselines_table(data.spark, target_path).create().replace(checks)
    return fitted


def read_latest_baselines(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest baselines from :func:`refit_baselines`, for use in :func:`run_monitor`."""
    return _get_baselines_table(spark, path).read_newest().select(*BASELINES_SCHEMA)


def _get_baselines_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, FITTED_BASELINES_SCHEMA, "fitted_through")
