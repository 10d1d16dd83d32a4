"""Bounded, class-balanced sampling of labelled texts for models that are fitted locally."""

from __future__ import annotations

from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)


def clean_binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one ``id`` and ``label`` per document, dropping null ids, labels other than 0 and 1,
    and ids with conflicting labels.
    """
    label = col(label_col).try_cast("double")
    return (
        labels.filter(col(id_col).isNotNull() & label.isin(0, 1))
        .groupBy(col(id_col).alias("id"))
        .agg(
            when(F.min(label) == F.max(label), F.min(label)).cast("int").alias("label")
        )
        .dropna()
    )


def get_text_metadata(docs: DataFrame, text_col: str, **extra_cols: str) -> DataFrame:
    """Select ``text_hash``, byte ``size`` and aliased ``extra_cols`` for each non-null text."""
    return docs.filter(col(text_col).isNotNull()).select(
        xxhash64(text_col).alias("text_hash"),
        octet_length(text_col).alias("size"),
        *[col(column).alias(alias) for alias, column in extra_cols.items()],
    )


def balanced_sample(
    docs: DataFrame, text_col: str, labelled: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_rows`` distinct texts and their labels, within a ``max_bytes`` budget.

    ``labelled`` is the output of :func:`get_text_metadata` with a ``label`` column; duplicate texts
    get their most frequent label. Classes are interleaved, and texts within a class are selected by
    hash, so the sample is independent of input order. Texts are never truncated, and those larger
    than a tenth of ``max_bytes`` are skipped. Only selected texts are shuffled and collected.
    """
    eligible = labelled.filter(col("size") <= max_bytes // 10).dropna(subset="label")
    deduplicated = (
        eligible.groupBy("text_hash", "size", "label")
        .count()
        .groupBy("text_hash", "size")
        .agg(F.max(struct("count", "label"))["label"].alias("label"))
        .withColumn("draw", pmod("text_hash", lit(2**32)) / 2**32)
    )
    class_stats = deduplicated.groupBy("label").agg(
        count("*").alias("texts"), F.min("draw").alias("first")
    )
    approx_rank = (col("draw") - col("first")) * col("texts")
    # Limit to the ``max_rows`` most frequent classes, since the sample cannot hold any more.
    top_classes = broadcast(class_stats.orderBy(desc("texts"), "label").limit(max_rows))
    candidates = (
        deduplicated.join(top_classes, "label")
        .orderBy(approx_rank, "text_hash")
        .limit(max_rows)
        .collect()
    )
    within_budget = takewhile(
        lambda total: total <= max_bytes, accumulate(row.size for row in candidates)
    )
    label_by_hash = {
        row.text_hash: row.label for row, _ in zip(candidates, within_budget)
    }

    keys = pa.table({"text_hash": pa.array([*label_by_hash], pa.int64())})
    sampled_hashes = docs.sparkSession.createDataFrame(keys)
    hashed = docs.select(
        xxhash64(text_col).alias("text_hash"), col(text_col).alias("text")
    )
    matched = (
        hashed.join(broadcast(sampled_hashes), "text_hash", "left_semi")
        .distinct()
        .toArrow()
    )
    index_by_hash = {key: i for i, key in enumerate(matched["text_hash"].to_pylist())}
    texts = matched["text"].take(
        pa.array([index_by_hash[key] for key in label_by_hash], pa.int64())
    )
    return pa.table({"text": texts, "label": list(label_by_hash.values())})
