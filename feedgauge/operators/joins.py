"""Skew-aware joins using broadcasting or key salting."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from feedgauge.functions.metrics import total
from feedgauge.session import materialize

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# A key is hot if it accounts for more than 1 / _SKEW_SLICES of all rows.
_SKEW_SLICES = 10_000
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp_ntz")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    listed_keys: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    The lookup table is materialized and measured first. If it passes :func:`fits_broadcast`, it is
    broadcast to avoid shuffling ``df``. Otherwise hot keys are salted. Adaptive query execution is
    not enough: it needs a shuffle to learn sizes, and does not split a join that directly follows
    an aggregation.

    Set ``listed_keys`` when the caller's arguments enumerate every key, such as the two groups of a
    pair. The lookup table then cannot grow with the data, and is broadcast without a size check.
    """
    if listed_keys:
        return df.join(broadcast(lookup_df), list(on), how)
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return _salted_join(materialize(df), lookup_df, on, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within the session's broadcast threshold.

    Row size is estimated as 8 bytes, plus 8 per field, plus the size of variable-width fields cast
    to strings.
    """
    threshold = df.sparkSession.conf.get(BROADCAST_SETTING).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    threshold_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    variable_width_cols = [
        col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    row_bytes = 8 * (1 + len(df.columns)) + octet_length(
        concat_ws("", *variable_width_cols)
    )
    return df.agg(total(row_bytes)).first()[0] <= threshold_bytes


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted into evenly sized buckets, replicating lookup rows per bucket.

    By definition there are fewer than ``_SKEW_SLICES`` hot keys regardless of the size of ``df``,
    so they are safe to broadcast.
    """
    rows_per_bucket = df.count() // _SKEW_SLICES + 1
    hot_keys = (
        df.groupBy(*[col(key).alias(f"_hot_{key}") for key in on])
        .agg(ceil(count("*") / rows_per_bucket).alias("_slices"))
        .filter(col("_slices") > 1)
    )
    join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in on]
    num_buckets = coalesce("_slices", lit(1))
    salted_df = df.join(broadcast(hot_keys), join_condition, "left").select(
        *df.columns, pmod(xxhash64(*df.columns), num_buckets).alias("_salt")
    )
    replicated_df = lookup_df.join(broadcast(hot_keys), join_condition, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
