"""Check every built-in query against its reference SQL and the shared physical plan constraints."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    get_physical_plan,
    get_sample_data_dir,
)


def assert_no_slow_operators(df) -> None:
    slow_operator_pattern = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    assert not re.findall(slow_operator_pattern, get_physical_plan(df))


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_messy_and_empty_tables(
    spark, messy_data, empty_data, name
):
    def check_query(data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert_no_slow_operators(result_df)
        assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)

    # Tables this small leave most cores idle, so check the three datasets concurrently.
    with ThreadPoolExecutor() as executor:
        list(
            executor.map(
                check_query, [get_sample_data_dir("sf0.01"), messy_data, empty_data]
            )
        )


EMPTY_INPUT_ROW_COUNTS = {
    "aa_split_calibration": 1000,
    "ctr_experiment_job": 1,
    "power_curve": 12,
    "power_estimate_job": 2,
    "required_arm_size_search": 2,
    "traffic_forecast": 288,
    "users_per_arm": 1,
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_estimates_return_expected_row_counts_on_empty_tables(spark, empty_data, name):
    result_df = QUERIES[name](spark, empty_data)
    assert_no_slow_operators(result_df)
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
