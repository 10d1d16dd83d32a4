"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, least, xxhash64

from feedgauge.session import materialize

ROW_KEY = ["row", "row_check"]

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch are held off-heap, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "14m",
}


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Return the ``ROW_KEY`` columns, a 96-bit document hash that tolerates null or duplicate ids.

    Only rows with the same id and text share a key, and those rows produce the same results.
    """
    return [
        xxhash64(id_col, text_col).alias("row"),
        F.hash(id_col, text_col).alias("row_check"),
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields to ``df`` as columns, replacing any with the same name.

    The fields are expanded by a generator, so a downstream filter does not re-evaluate the struct.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*[f"`{name}`" for name in other_cols], fields)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``agg_df``, just aggregated by those keys.

    AQE applies its skew join optimization only if both sides come directly from a shuffle. Wrapping
    the keys in a no-op expression hides the aggregate's partitioning, so it is shuffled too.
    """
    return df.join(
        agg_df.withColumns({key: least(key, key) for key in on}), list(on), how
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark clean up upstream shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _CHECKPOINT_CONF}
    try:
        for name, value in _CHECKPOINT_CONF.items():
            conf.set(name, value)
        # The shuffle cleanup setting is read when a DataFrame is created, not when it is executed.
        return materialize(df.select("*"))
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
