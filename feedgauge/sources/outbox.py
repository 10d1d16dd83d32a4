"""The outbox: a table of messages that a chat bot or mailer reads and sends."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedgauge.periods import Period
from feedgauge.session import materialize
from feedgauge.sources.schemas import Schema
from feedgauge.sources.tables import PartitionedTable

DEFAULT_CHANNEL = "default"

# ``as_of`` is the run date; ``subject`` distinguishes messages of the same kind within a run.
MESSAGE_KEY_SCHEMA: Schema = {
    "channel": "string",
    "as_of": "date",
    "kind": "string",
    "subject": "string",
}
OUTBOX_SCHEMA: Schema = {**MESSAGE_KEY_SCHEMA, "text": "string"}


class Outbox:
    """A message table that is append-only, because stored messages may already have been sent.

    ``figures`` declares additional columns to write and read. They are null for messages posted
    without them.
    """

    def __init__(self, spark: SparkSession, path: str, figures: Schema | None = None):
        self._required = PartitionedTable(
            spark, path, OUTBOX_SCHEMA, "as_of", small_partitions=True
        )
        self._table = replace(
            self._required, schema={**OUTBOX_SCHEMA, **(figures or {})}
        )

    def post(self, messages: DataFrame) -> None:
        """Append the messages whose key is not already in the outbox."""
        self._required.create()
        self._table.append_missing(materialize(messages), list(MESSAGE_KEY_SCHEMA))

    def read(self, run_dates: Period | None = None) -> DataFrame:
        """Read the messages, optionally filtered to ``run_dates``."""
        return self._table.read(run_dates.days() if run_dates else None)
