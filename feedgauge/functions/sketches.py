"""HyperLogLog sketches of user ids: at most 16 KiB each, mergeable, about 0.8% standard error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
)

SKETCH_PRECISION = 14


def user_sketch(column: str = "user_id") -> Column:
    """Aggregate the non-null ids into a sketch."""
    return hll_sketch_agg(column, SKETCH_PRECISION)


def estimate_cardinality(sketch: Column) -> Column:
    """Estimate the number of distinct ids in a sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of ids.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def count_distinct_users(approximate: bool = False) -> Column:
    """Count distinct non-null users. The approximate count avoids shuffling user ids."""
    return (
        estimate_cardinality(user_sketch())
        if approximate
        else count_distinct("user_id")
    )
