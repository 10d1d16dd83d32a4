from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from feedgauge.operators.joins import BROADCAST_SETTING, skew_aware_join
from feedgauge.operators.ordering import with_running_count
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)


@pytest.fixture
def no_broadcasts(setting):
    setting(BROADCAST_SETTING, "-1")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_salted_and_broadcast_joins_match_plain_join(frame, setting, how, limit):
    setting(BROADCAST_SETTING, limit)
    keys = [(1, "a")] * 40 + [(None, "a")] * 20 + [(1, None), (2, "a"), (3, "b")]
    skewed_df = frame(
        [(*key, n // 2) for n, key in enumerate(keys)], "k int, os string, n int"
    )
    lookup_rows = [(1, "a", 1), (1, "a", 2), (None, "a", 3), (3, "b", 4)]
    lookup_df = frame(lookup_rows, "k int, os string, v int")
    assert_same_rows(
        skew_aware_join(skewed_df, lookup_df, ["k", "os"], how),
        skewed_df.join(lookup_df, ["k", "os"], how),
    )


@pytest.mark.parametrize(("length", "is_salted"), [(10, False), (2000, True)])
def test_string_length_counts_toward_broadcast_threshold(
    frame, setting, length, is_salted
):
    setting(BROADCAST_SETTING, "1k")
    joined_df = skew_aware_join(
        frame([(1,)], "k int"), frame([(1, "x" * length)], "k int, os string"), ["k"]
    )
    assert ("_salt" in get_physical_plan(joined_df)) == is_salted


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_distributed_evenly_across_partitions(
    spark, no_broadcasts, setting, hot_key
):
    setting("spark.sql.adaptive.enabled", "false")
    join_key = when(col("id") < 30_000, hot_key).otherwise(col("id"))
    skewed_df = spark.range(90_000).withColumn("k", join_key)
    joined_df = skew_aware_join(skewed_df, spark.range(500).toDF("k"), ["k"], "left")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 1.2 * 90_000 / 8


@pytest.mark.parametrize(
    "name",
    [
        "smoothed_ctr",
        "ctr_midranks",
        "cross_group_messages",
        "outlier_top_users",
        "plan_welch_tests",
    ],
)
def test_queries_match_reference_sql_with_broadcast_disabled(
    spark, messy_data, no_broadcasts, name
):
    assert_matches_sql(
        QUERIES[name](spark, messy_data), REFERENCE_SQL[name], messy_data
    )


def test_running_count_accumulates_across_value_ranges_and_signs(frame):
    rng = random.Random(3)
    clustered_values = [0.2 + rng.random() / 500 for _ in range(50)]
    values = sorted(
        [*clustered_values, -1e300, -5.0, -1e-9, 0.0, 1e-300, 7.0, 1e15, float("inf")]
    )
    rows, expected = [], []
    for key in ("x", "y"):
        user_counts = [rng.randint(1, 9) for _ in values]
        rows += [(key, value, count) for value, count in zip(values, user_counts)]
        expected += [
            (key, value, count, running_total - count, sum(user_counts))
            for value, count, running_total in zip(
                values, user_counts, accumulate(user_counts)
            )
        ]
    rng.shuffle(rows)
    frequencies_df = frame(rows, "key string, value double, users bigint")
    assert_same_rows(with_running_count(frequencies_df, "value", ["key"]), expected)
