"""Streaming alerts: check each closed 30-minute bucket against the baselines."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from feedgauge.functions.clock import BUCKET, date_lit, timestamp_ntz_lit
from feedgauge.functions.metrics import action_counts, monitoring_ctr, sum_columns
from feedgauge.operators.monitoring.limits import alert_channel, find_breaches
from feedgauge.operators.monitoring.series import (
    FEED_METRICS,
    MESSAGE_METRICS,
    group_by_bucket,
)
from feedgauge.operators.shapes import (
    SOURCES,
    unpivot_metrics,
    union_by_source,
    is_feed,
)
from feedgauge.session import materialize
from feedgauge.sources.dataset import Dataset
from feedgauge.sources.deliveries import DeliveryTarget, accumulate
from feedgauge.sources.schemas import BASELINES_SCHEMA, Schema, enforce_schema
from feedgauge.sources.tables import PartitionedTable, create_parameter_table
from feedgauge.streaming.buckets import (
    BUCKET_KEY_SCHEMA,
    GRACE_PERIOD,
    is_late,
    max_loaded_at,
    with_event_date,
)
from feedgauge.streaming.runner import CATCH_UP, Pace, delivery_name

ALERTS_SCHEMA: Schema = {
    "check_id": "bigint",
    "bucket": "timestamp_ntz",
    "os": "string",
    "metric": "string",
    "channel": "string",
    "value": "double",
    "event_date": "date",
}
_COUNT_KEY_SCHEMA: Schema = {"source": "string", **BUCKET_KEY_SCHEMA}
_COUNT_COLUMNS = ("user_rows", "views", "likes")
_COUNTS_SCHEMA: Schema = {
    **_COUNT_KEY_SCHEMA,
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "last_loaded_at": "timestamp_ntz",
    "event_date": "date",
}
_PROGRESS_SCHEMA: Schema = {
    "source": "string",
    **dict.fromkeys(["unchecked_from", "open_from"], "timestamp_ntz"),
}


class OutOfOrderError(RuntimeError):
    """Raised when a file has on-time rows for a bucket already closed by files loaded later."""


def raise_alerts(
    data: Dataset,
    baselines: DataFrame,
    folder: str,
    pace: Pace = CATCH_UP,
    grace: timedelta = GRACE_PERIOD,
    input_ended: bool = False,
    recheck: bool = False,
) -> DataFrame:
    """Write an alert to ``<folder>/outbox`` for each check that a closed bucket breaches.

    Each table's files must arrive in ``loaded_at`` order. That timestamp drives the watermark,
    because device clocks can run fast: a bucket closes when its source delivers a row loaded more
    than ``grace`` after the bucket ends, and later rows are ignored. With ``input_ended``, buckets
    that are still open are checked too. Returns the outbox.

    A delayed file with on-time rows for closed buckets fails the job with ``OutOfOrderError``
    before anything is written. Rerun with ``recheck`` to count those rows and re-evaluate their
    buckets; alerts already posted from the incomplete counts are retained.
    """
    spark = data.spark
    checker = _BucketChecker(
        baselines=enforce_schema(baselines, BASELINES_SCHEMA, "Baselines"),
        counts=PartitionedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, small_partitions=True
        ).create(),
        progress=PartitionedTable(
            spark, f"{folder}/progress", _PROGRESS_SCHEMA, "source"
        ).create(),
        outbox=PartitionedTable(
            spark, f"{folder}/outbox", ALERTS_SCHEMA, small_partitions=True
        ).create(),
        open_for=BUCKET + grace,
        recheck=recheck,
    )
    events = union_by_source(
        data.feed_stream(pace.files_per_batch).drop("exp_group", "gender", "age"),
        data.message_stream(pace.files_per_batch).drop("receiver_id"),
    )
    target = DeliveryTarget(checker.counts, checker.add_up, on_change=checker.advance)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.merge(delivery_name(batch_id), _count_on_time_events(batch_df, grace))

    pace.run(events, process_batch, folder)
    if input_ended:
        checker.close_all()
    return checker.outbox.read().drop("event_date")


def _count_on_time_events(events: DataFrame, grace: timedelta) -> DataFrame:
    """Count on-time events per source, bucket and OS.

    Late rows and rows without an event time must not affect the metrics but still advance the
    watermark, so they are bucketed by load time with a null OS.
    """
    is_on_time = ~is_late(grace)
    column_overrides = {
        "time": when(is_on_time, col("time")).otherwise(col("loaded_at")),
        "os": when(is_on_time, col("os")),
    }
    aggregations = [
        count("user_id").alias("user_rows"),
        *action_counts(),
        max_loaded_at("loaded_at"),
    ]
    return with_event_date(
        group_by_bucket(events.withColumns(column_overrides), "source").agg(
            *aggregations
        )
    )


@dataclass(frozen=True)
class _BucketChecker:
    """Checks buckets against the baselines as they close.

    ``progress`` stores two watermarks per source: the start of its open buckets and the start of
    its unchecked buckets. They differ only during a recheck.
    """

    baselines: DataFrame
    counts: PartitionedTable
    progress: PartitionedTable
    outbox: PartitionedTable
    open_for: timedelta
    recheck: bool

    def add_up(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge a batch into the counts, after ensuring that all its buckets will be checked."""
        open_from = self._marks("open_from")
        out_of_order_df = batch_df.filter(
            col("os").isNotNull() & _starts_before(open_from)
        )
        if earliest_buckets := dict(
            out_of_order_df.groupBy("source").agg(F.min("bucket")).collect()
        ):
            if not self.recheck:
                details = ", ".join(
                    f"{source} at {bucket}"
                    for source, bucket in earliest_buckets.items()
                )
                raise OutOfOrderError(
                    f"Files came out of load order ({details}); use recheck"
                )
            self._store_marks(earliest_buckets, open_from)
        aggregations = [*sum_columns(*_COUNT_COLUMNS), max_loaded_at("last_loaded_at")]
        return accumulate(["event_date", *_COUNT_KEY_SCHEMA], *aggregations)(
            existing_df, batch_df
        )

    def advance(self, updated_counts: DataFrame) -> None:
        """Check newly closed buckets, and only then commit the new watermarks."""
        previous_watermarks = self._marks("open_from")
        latest_load_times = (
            updated_counts.groupBy("source").agg(F.max("last_loaded_at")).collect()
        )
        new_watermarks = {
            source: max(
                loaded_at - self.open_for, previous_watermarks.get(source, datetime.min)
            )
            for source, loaded_at in latest_load_times
        }
        self._post(self._marks("unchecked_from"), _starts_before(new_watermarks))
        self._store_marks(new_watermarks, new_watermarks)

    def close_all(self) -> None:
        self._post(self._marks("unchecked_from"), lit(True))

    def _marks(self, column: str) -> dict[str, datetime]:
        return dict(self.progress.read().select("source", column).collect())

    def _store_marks(
        self, unchecked_from: Mapping[str, datetime], open_from: Mapping[str, datetime]
    ) -> None:
        rows = [
            (source, start, open_from[source])
            for source, start in unchecked_from.items()
        ]
        self.progress.replace(
            create_parameter_table(self.progress.spark, rows, _PROGRESS_SCHEMA)
        )

    def _post(self, unchecked_from: Mapping[str, datetime], is_closed: Column) -> None:
        """Post alerts for closed buckets that have not been checked yet.

        This is idempotent, because alerts already in the outbox for a check and bucket are skipped.
        """
        unchecked_buckets = self.counts.read().filter(~_starts_before(unchecked_from))
        min_watermark = min(
            unchecked_from.get(source, datetime.min) for source in SOURCES
        )
        closed_buckets = (
            unchecked_buckets.filter(
                is_closed & (col("event_date") >= date_lit(min_watermark.date()))
            )
            .withColumns(
                {name: col("user_rows") for name in ("active_users", "messages")}
            )
            .select("*", monitoring_ctr())
        )
        metrics = unpivot_metrics(
            closed_buckets,
            ["source", *BUCKET_KEY_SCHEMA],
            [*FEED_METRICS, *MESSAGE_METRICS],
        )
        series = metrics.filter(is_feed() == col("metric").isin(*FEED_METRICS))
        alerts = with_event_date(find_breaches(series, self.baselines)).withColumn(
            "channel", alert_channel()
        )
        self.outbox.append_missing(
            materialize(alerts.select(*ALERTS_SCHEMA)), ["check_id", "bucket"]
        )


def _starts_before(watermarks: Mapping[str, datetime]) -> Column:
    """Return whether a bucket starts before its source's watermark; false if there is none."""
    conditions = [
        when(col("source") == source, col("bucket") < timestamp_ntz_lit(watermark))
        for source, watermark in watermarks.items()
    ]
    return coalesce(*conditions, lit(False))
