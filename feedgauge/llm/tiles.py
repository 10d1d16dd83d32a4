"""Partitioning of exact pairwise comparisons within buckets into tasks of bounded size.

A skewed bucket is split into parts, and each pair of parts, including self-pairs, is a *tile*. Two
members of a bucket from different parts share exactly one tile; two from the same part are compared
in that part's diagonal tile. A bucket that is not skewed is a single tile.

Members may belong to a *clique*, within which no comparisons are needed. The largest clique of a
skewed bucket gets dedicated parts, which are paired only with the remaining parts. Its tile count
therefore grows linearly with its size rather than quadratically.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedgauge.operators.joins import skew_aware_join

TILE_KEY = ["bucket", "low_part", "high_part"]

# Approximate number of members sampled per full part when estimating bucket sizes.
_SAMPLED_PER_PART = 32


def assign_tiles(
    nodes: DataFrame, bucket_fn: Callable[[DataFrame], DataFrame], part_size: int
) -> DataFrame:
    """Replicate each row of ``bucket_fn(nodes)`` to its tiles, adding ``TILE_KEY`` and ``part``.

    ``bucket_fn`` must return one row per ``node`` and ``bucket`` it belongs to, including
    ``clique`` if ``nodes`` has that column. Bucket size estimates affect only how the work is
    partitioned.
    """
    sample_step = max(1, part_size // _SAMPLED_PER_PART)
    clique = col("clique") if "clique" in nodes.columns else lit(None).cast("int")

    def estimate_parts(sample_count: Column) -> Column:
        return ceil(sample_count * sample_step / part_size).cast("int")

    largest_clique = F.max(when(isnotnull("clique"), struct("count", "clique")))
    skewed_buckets = (
        bucket_fn(nodes.filter(pmod(F.hash("node"), sample_step) == 0))
        .groupBy("bucket", clique.alias("clique"))
        .count()
        .groupBy("bucket")
        .agg(
            largest_clique["clique"].alias("main_clique"),
            estimate_parts(zeroifnull(largest_clique["count"])).alias("clique_parts"),
            estimate_parts(F.sum("count") - zeroifnull(largest_clique["count"])).alias(
                "parts"
            ),
        )
        .filter("parts + clique_parts > 2")
    )
    num_parts = greatest("parts", lit(1))
    salt = xxhash64("node")
    in_main_clique = clique == col("main_clique")
    part = when(in_main_clique, num_parts + pmod(salt, "clique_parts")).otherwise(
        pmod(salt, num_parts)
    )
    num_tiles = when(in_main_clique, num_parts).otherwise(
        num_parts + zeroifnull("clique_parts")
    )
    return (
        skew_aware_join(bucket_fn(nodes), skewed_buckets, ["bucket"], "left")
        .withColumn("part", part.cast("int"))
        .withColumn("facing", explode(sequence(lit(0), num_tiles - 1)))
        .withColumn("low_part", least("part", "facing"))
        .withColumn("high_part", greatest("part", "facing"))
        .drop("main_clique", "clique_parts", "parts", "facing")
    )
