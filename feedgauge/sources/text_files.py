"""Read text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from feedgauge.session import materialize


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all lines under ``input_dir``, each with its ``file_name`` and 1-based ``line_id``.

    Large files are read in parallel splits. A line number is the line's position within its split
    plus the line count of the preceding splits, so it is independent of split boundaries and no
    file has to be processed by a single task.
    """
    text_df = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    lines = materialize(
        text_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .withColumn("offset", cumulative_lines - col("last"))
    )
    line_id = (col("position") + col("offset")).alias("line_id")
    return lines.join(split_offsets, ["file_name", "split"]).select(
        line_id, "file_name", "line"
    )
