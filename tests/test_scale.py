"""Check physical plan properties that do not affect results but determine performance at scale."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pytest

from feedgauge.sources.dataset import FEED_TABLE, MESSAGE_TABLE
from tests.support import QUERIES

# Queries that reuse the same aggregated events in several steps and so risk a duplicate scan.
BRANCHING_QUERIES = [
    "aa_pair_tests",
    "capped_user_tests",
    "cross_group_messages",
    "ctr_change_attribution",
    "ctr_experiment_job",
    "ctr_midranks",
    "like_rate_model",
    "linearized_experiment_job",
    "linearized_likes",
    "message_guardrail_tests",
    "metric_monitor_job",
    "plan_bootstrap_intervals",
    "plan_mann_whitney_tests",
    "plan_welch_tests",
    "power_estimate_job",
    "preperiod_adjusted_tests",
    "resample_users",
    "retention_cohorts",
    "segment_kpi_cube",
    "silent_buckets",
    "summary_message_loss",
    "traffic_forecast",
    "user_day_activity",
    "user_sessions",
    "views_distribution",
]


def find_event_scans(node, is_shuffled: bool = False) -> Iterator[tuple[str, bool]]:
    """Yield the table name of each event scan and whether its rows are shuffled before aggregation."""
    node_name = node.nodeName()
    if node_name == "AdaptiveSparkPlan":
        yield from find_event_scans(node.initialPlan())
    elif node_name.startswith("Scan parquet"):
        root_paths = node.relation().location().rootPaths().toString()
        yield from (
            (table, is_shuffled)
            for table in (FEED_TABLE, MESSAGE_TABLE)
            if table in root_paths
        )
    is_shuffled = node_name == "Exchange" or (
        is_shuffled and "Aggregate" not in node_name
    )
    for nodes in (node.children(), node.subqueries()):
        for index in range(nodes.size()):
            yield from find_event_scans(nodes.apply(index), is_shuffled)


@pytest.fixture
def scans(spark, monkeypatch) -> list[tuple[str, bool]]:
    """Record the event scans of every DataFrame checkpointed or collected during the test."""
    recorded_scans = []
    dataframe_class = type(spark.range(1))

    def record_scans(method):
        def wrapper(df, *args):
            recorded_scans.extend(
                find_event_scans(df._jdf.queryExecution().executedPlan())
            )
            return method(df, *args)

        return wrapper

    for method_name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_class,
            method_name,
            record_scans(getattr(dataframe_class, method_name)),
        )
    return recorded_scans


@pytest.mark.parametrize("name", BRANCHING_QUERIES)
def test_events_are_scanned_once_and_aggregated_before_shuffle(
    spark, messy_data, scans, name
):
    QUERIES[name](spark, messy_data).collect()
    assert set(Counter(table for table, _ in scans).values()) == {1}
    assert not any(is_shuffled for _, is_shuffled in scans)


def test_detects_duplicate_scan_and_unaggregated_shuffle(dataset, scans):
    feed_df = dataset().feed()
    feed_df.repartition("user_id").select(
        "age", feed_df.groupBy().max("age").scalar()
    ).collect()
    assert sorted(scans) == [(FEED_TABLE, False), (FEED_TABLE, True)]
