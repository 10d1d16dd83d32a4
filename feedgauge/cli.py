"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs import (
    database,
    experiments,
    ingest,
    monitor,
    reports,
    summary,
    user_days,
)
from feedgauge.jobs.late_events import refresh_incrementally
from feedgauge.jobs.morning import run_morning
from feedgauge.operators.kpis import ENGLISH_LABELS, RUSSIAN_LABELS
from feedgauge.operators.monitoring.limits import ENGLISH_DIGEST, RUSSIAN_DIGEST
from feedgauge.operators.power.estimate import POWER_REPLICATES
from feedgauge.operators.power.members import Uplift
from feedgauge.periods import Period
from feedgauge.plans import get_all_queries
from feedgauge.session import get_session
from feedgauge.sources import schemas
from feedgauge.sources.dataset import FEED_TABLE, MESSAGE_TABLE, CatalogDataset, Dataset
from feedgauge.sources.jdbc import Database
from feedgauge.sources.outbox import DEFAULT_CHANNEL
from feedgauge.sources.templates import register_table, run_template
from feedgauge.sources.text_files import read_lines
from feedgauge.streaming.alerts import raise_alerts
from feedgauge.streaming.buckets import update_feed_buckets, update_message_buckets
from feedgauge.streaming.daily import update_daily_kpis, update_daily_summary
from feedgauge.streaming.experiments import keep_readouts
from feedgauge.streaming.runner import Pace

Handler = Callable[[Dataset, Namespace], DataFrame]
Option = tuple[str, dict[str, Any]]

LABELS = {"ru": RUSSIAN_LABELS, "en": ENGLISH_LABELS}
DIGEST_TEMPLATES = {"ru": RUSSIAN_DIGEST, "en": ENGLISH_DIGEST}
CATALOG_PREFIX = "catalog:"
STREAMS = {
    "feed-buckets": update_feed_buckets,
    "message-buckets": update_message_buckets,
    "daily-kpis": update_daily_kpis,
    "daily-summary": update_daily_summary,
    "alerts": lambda data, folder, pace: raise_alerts(
        data, data.baselines(), folder, pace
    ),
    "alerts-recheck": lambda data, folder, pace: raise_alerts(
        data, data.baselines(), folder, pace, recheck=True
    ),
    "readouts": lambda data, folder, pace: keep_readouts(
        data, data.plans(), folder, pace
    ),
}

_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def period(text: str) -> Period:
    """Reads ``2024-09-20..2024-09-26``, or a single day."""
    start, _, end = text.partition("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end or start))


def _option(name: str, description: str, **kwargs: Any) -> Option:
    required = name.startswith("--") and not {"default", "action"} & set(kwargs)
    return name, {
        "help": description,
        **({"required": True} if required else {}),
        **kwargs,
    }


def _date_range_option(name: str, description: str, **kwargs: Any) -> Option:
    return _option(name, description, type=period, metavar="FIRST..LAST", **kwargs)


def _template_option(default: str) -> Option:
    description = (
        f"text of a digest: ru, en or your own with {{names}} (default: {default})"
    )
    return _option(
        "--wording",
        description,
        type=lambda s: DIGEST_TEMPLATES.get(s, s),
        default=default,
    )


def _command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


DATA = _option(
    "--data", f"folder that holds the input tables, or {CATALOG_PREFIX}DATABASE"
)
TARGET = _option("--target", "folder of the table to write")
OUTBOX = _option("--outbox", "folder of the outbox table")
CHARTS = _option("--charts", "folder of the chart data table")
AS_OF = _option(
    "--as-of", "run date (default: today, UTC)", type=date.fromisoformat, default=None
)
DAYS = _date_range_option("--days", "days to write (default: all)", default=None)
CHANNEL = _option("--channel", "where messages go", default=DEFAULT_CHANNEL)
LANGUAGE = _option("--language", "language of the report", choices=LABELS, default="ru")
ESTIMATE = _option(
    "--estimate", "estimate active users, to shuffle less", action="store_true"
)
SEED = _option("--seed", "seed of the random draws", type=int, default=0)


def _get_run_date(args: Namespace) -> date:
    return args.as_of or datetime.now(UTC).date()


@_command("store-by-day", DATA, TARGET, DAYS)
def _partition_by_day(data: Dataset, args: Namespace) -> DataFrame:
    """Copy both event tables into daily partitions."""
    return ingest.store_by_day(data, args.target, args.days)


@_command(
    "load-dumps",
    DATA,
    TARGET,
    _option("--quarantine", "folder for the bad lines"),
    _option("--text", "--data holds the dump files themselves", action="store_true"),
)
def _load_dumps(data: Dataset, args: Namespace) -> DataFrame:
    """Load tab-separated feed dumps into a typed table."""
    lines = read_lines(data.spark, data.folder) if args.text else data.dump_lines()
    return ingest.load_dumps(lines, args.target, args.quarantine)


@_command(
    "summary",
    DATA,
    TARGET,
    AS_OF,
    _option("--append", "keep the day's earlier rows", action="store_true"),
    _option("--sql-name", "also register the table under this name", default=None),
)
def _summary(data: Dataset, args: Namespace) -> DataFrame:
    """Load yesterday's totals by segment into the summary table."""
    return summary.load_daily_summary(
        data, _get_run_date(args), args.target, args.append, args.sql_name
    )


@_command("import-summary", DATA, TARGET)
def _import_summary(data: Dataset, args: Namespace) -> DataFrame:
    """Initialize the summary table from the summary history."""
    return summary.import_history(data.summary_history(), args.target)


@_command("backfill", DATA, TARGET, DAYS)
def _backfill(data: Dataset, args: Namespace) -> DataFrame:
    """Backfill daily partitions of the summary table."""
    return summary.backfill(data, args.target, args.days)


@_command("refresh", DATA, TARGET)
def _refresh(data: Dataset, args: Namespace) -> DataFrame:
    """Overwrite summary partitions affected by new or late events."""
    return refresh_incrementally(data, args.target)


@_command("repair", DATA, TARGET, _option("--removed", "folder for the removed rows"))
def _repair(data: Dataset, args: Namespace) -> DataFrame:
    """Remove duplicate loads from the summary history."""
    return summary.repair(data.summary_history(), args.target, args.removed)


@_command(
    "sync",
    _option(
        "--source",
        "JSON file with the url and properties of the event database",
        type=Path,
    ),
    _option("--target", "the same for the database that takes the summary", type=Path),
    _option("--table", "name of the summary table", default=database.SUMMARY_TABLE),
    AS_OF,
)
def _sync(data: Dataset, args: Namespace) -> DataFrame:
    """Load yesterday's summary from one database into another."""
    source, target = (
        Database(data.spark, **json.loads(file.read_text()))
        for file in (args.source, args.target)
    )
    return database.sync_summary(source, target, _get_run_date(args), args.table)


@_command(
    "merge-delivery",
    DATA,
    TARGET,
    _option("--name", "a name that only this delivery has"),
)
def _merge_delivery(data: Dataset, args: Namespace) -> DataFrame:
    """Merge a batch of events into the user-day table."""
    return user_days.merge_delivery(
        args.name, data.feed(), data.messages(), args.target
    )


@_command("report", DATA, OUTBOX, CHARTS, AS_OF, CHANNEL, LANGUAGE, ESTIMATE)
def _report(data: Dataset, args: Namespace) -> DataFrame:
    """Post yesterday's report and store the week's chart data."""
    labels = LABELS[args.language]
    return reports.post_daily_report(
        data,
        _get_run_date(args),
        args.outbox,
        args.charts,
        args.channel,
        labels,
        args.estimate,
    )


@_command(
    "catch-up",
    DATA,
    OUTBOX,
    _date_range_option("--run-dates", "missed run dates"),
    CHANNEL,
    LANGUAGE,
)
def _catch_up(data: Dataset, args: Namespace) -> DataFrame:
    """Backfill missing daily reports."""
    labels = LABELS[args.language]
    return reports.backfill_reports(
        data, args.run_dates, args.outbox, args.channel, labels
    )


@_command(
    "monitor",
    DATA,
    OUTBOX,
    CHARTS,
    AS_OF,
    CHANNEL,
    _template_option("en"),
    _option(
        "--fitted", "use the baselines that fit-baselines stored here", default=None
    ),
    _option(
        "--window-end",
        "last half hour to check",
        type=datetime.fromisoformat,
        default=None,
    ),
)
def _monitor(data: Dataset, args: Namespace) -> DataFrame:
    """Check the half-hourly metrics and post one digest per check."""
    checks = (
        monitor.read_latest_baselines(data.spark, args.fitted)
        if args.fitted
        else data.baselines()
    )
    options = (args.window_end, args.channel, args.wording)
    return monitor.run_monitor(
        data, _get_run_date(args), checks, args.outbox, args.charts, *options
    )


@_command(
    "morning",
    _option("--database", "database that holds the event tables and the baselines"),
    OUTBOX,
    AS_OF,
    CHANNEL,
    LANGUAGE,
    ESTIMATE,
    _template_option("ru"),
)
def _morning(data: Dataset, args: Namespace) -> DataFrame:
    """Post the report and all digests from a database's catalog tables."""
    options = (args.wording, args.estimate, args.channel, LABELS[args.language])
    return run_morning(
        data.spark, args.database, _get_run_date(args), args.outbox, *options
    )


@_command(
    "fit-baselines", DATA, TARGET, _date_range_option("--history", "days to learn from")
)
def _fit_baselines(data: Dataset, args: Namespace) -> DataFrame:
    """Fit monitoring baselines to historical traffic."""
    return monitor.refit_baselines(data, args.history, args.target)


@_command(
    "ctr-test",
    DATA,
    CHARTS,
    _date_range_option("--period", "days of the experiment"),
    _option("--pair", "the two groups", type=int, nargs=2),
    SEED,
)
def _ctr_test(data: Dataset, args: Namespace) -> DataFrame:
    """Compare two groups' click-through rates by four methods."""
    return experiments.run_ctr_test(
        data, args.period, tuple(args.pair), args.seed, args.charts
    )


@_command(
    "linearized-test",
    DATA,
    _date_range_option("--period", "days of the experiment"),
    _date_range_option("--before", "days before the experiment"),
    _option("--control", "the control group", type=int),
    _option(
        "--pair",
        "two groups; repeatable",
        type=int,
        nargs=2,
        action="append",
        required=True,
    ),
)
def _linearized_test(data: Dataset, args: Namespace) -> DataFrame:
    """Test pairs of groups on click-through rate and linearized likes."""
    return experiments.run_linearized_test(
        data, args.period, args.before, args.control, args.pair
    )


@_command(
    "power",
    DATA,
    _date_range_option("--history", "days whose users are resampled"),
    _date_range_option("--audience", "days whose users would fill the two arms"),
    _option("--extra-views", "views that an active user gains", type=int, default=1),
    _option(
        "--replicates",
        "number of imagined experiments",
        type=int,
        default=POWER_REPLICATES,
    ),
    SEED,
)
def _power(data: Dataset, args: Namespace) -> DataFrame:
    """Estimate the power of a planned experiment."""
    uplift = Uplift(args.extra_views)
    return experiments.run_power_analysis(
        data, args.history, args.audience, args.seed, uplift, args.replicates
    )


@_command(
    "stream",
    _option("table", "the table to keep current", choices=STREAMS),
    DATA,
    _option("--folder", "folder for the job's tables and checkpoint"),
    _option(
        "--every", "keep running at this interval, such as '10 minutes'", default=None
    ),
    _option(
        "--files-per-batch", "most files in one micro-batch", type=int, default=None
    ),
)
def _stream(data: Dataset, args: Namespace) -> DataFrame:
    """Update a table from a stream of event files."""
    return STREAMS[args.table](
        data, args.folder, Pace(args.every, args.files_per_batch)
    )


@_command(
    "sql",
    _option("file", "SQL text with {db} and :name parameters", type=Path),
    DATA,
    _option("--database", "name under which the event tables appear", default="events"),
    _option("--parameters", "values as a JSON object", type=json.loads, default={}),
)
def _sql(data: Dataset, args: Namespace) -> DataFrame:
    """Run an SQL template against the event tables."""
    for table, schema in (
        (FEED_TABLE, schemas.FEED_SCHEMA),
        (MESSAGE_TABLE, schemas.MESSAGES_SCHEMA),
    ):
        register_table(data.spark, args.database, table, data.path(table), schema)
    return run_template(
        data.spark, args.file.read_text(), args.database, args.parameters
    )


@_command(
    "query",
    _option("name", "see below", choices=get_all_queries(), metavar="NAME"),
    DATA,
)
def _query(data: Dataset, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    return get_all_queries()[args.name](data.spark, data.folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedgauge", description="Run a feedgauge job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            command.add_argument(flag, **kwargs)
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        command.set_defaults(handler=handler)
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {fn.__doc__}" for name, fn in get_all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or get_session()
    location = getattr(args, "data", "")
    dataset_cls = CatalogDataset if location.startswith(CATALOG_PREFIX) else Dataset
    result = args.handler(
        dataset_cls(spark, location.removeprefix(CATALOG_PREFIX)), args
    )
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=80)
