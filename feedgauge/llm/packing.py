"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many maximum-length pieces as fit, and the remainder is split by the
binary representation of its length, longest piece first. Each piece is a separate sequence, so
sequences never cross document boundaries or need padding. Sequences are bucketed by length, and
each bucket is divided into batches with the same number of tokens.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from feedgauge.llm import runs
from feedgauge.llm.batches import Columns, map_chunks, share
from feedgauge.llm.frames import checkpoint_and_cleanup, get_shuffle_partitions
from feedgauge.llm.tokens import Encoder
from feedgauge.operators.joins import skew_aware_join

# Use large chunks, because each one requires a pass over the encoder's word cache.
_CHUNK_BYTES = 2**22


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents with :func:`tokenize_and_split`, then batch with :func:`bucket_by_length`."""
    pieces = tokenize_and_split(
        docs, tokenizer_file, end_id, max_length, id_col, text_col
    )
    return bucket_by_length(pieces, batch_tokens, id_col)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: document id, ``start``, ``length``, ``ids`` and ``doc_tokens``.

    ``end_id`` is appended to each document's tokens, so a null or blank text yields one
    single-token piece. ``ids`` holds little-endian uint32 token ids. All rows are processed,
    including those with null or duplicate ids. ``tokenizer_file`` only needs to exist on the driver.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = share(docs.sparkSession, Encoder(definition))
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    split_batch = partial(
        _tokenize_and_split_batch, encoder=encoder, end_id=end_id, max_length=max_length
    )
    schema = f"id {texts.dtypes[0][1]}, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_chunks(texts, split_batch, schema, size=_CHUNK_BYTES).withColumnRenamed(
        "id", id_col
    )


def bucket_by_length(
    pieces: DataFrame, batch_tokens: int = 2**19, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` within the sequence (always 0) and ``batch`` to ``pieces``.

    Sequence ids are consecutive from 0, longest sequences first. Each bucket is ordered by a hash
    that is independent of input partitioning, and ``batch`` starts at 0 and increments every
    ``batch_tokens`` tokens. Buckets are sharded to avoid numbering a whole bucket in one task.
    """
    num_shards = get_shuffle_partitions(pieces)
    sort_key = pmod(xxhash64(id_col, "start", "doc_tokens"), 2**32)
    pieces = pieces.drop("sequence_id", "offset", "batch")
    sharded = checkpoint_and_cleanup(pieces).select(
        "length",
        sort_key.alias("draw"),
        shiftright(sort_key * num_shards, 32).cast("int").alias("shard"),
        struct("*").alias("piece"),
    )
    # This table is small: one row per length and shuffle partition.
    shard_counts = sharded.groupBy("length", "shard").count()
    offset_cols = [
        (F.sum("count").over(window) - col("count")).alias(name)
        for name, window in [
            ("before", Window.orderBy(desc("length"), "shard")),
            ("before_in_bucket", Window.partitionBy("length").orderBy("shard")),
        ]
    ]
    rank = (
        row_number().over(
            Window.partitionBy("length", "shard").orderBy("draw", "piece")
        )
        - 1
    )
    joined = skew_aware_join(
        sharded,
        shard_counts.select("length", "shard", *offset_cols),
        ["length", "shard"],
    )
    return joined.repartitionById(num_shards, "shard").select(
        "piece.*",
        (col("before") + rank).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        floor((col("before_in_bucket") + rank) * col("length") / batch_tokens).alias(
            "batch"
        ),
    )


def _tokenize_and_split_batch(
    batch: pa.RecordBatch, encoder: Broadcast[Encoder], end_id: int, max_length: int
) -> Columns:
    token_ids, text_bounds = encoder.value.encode(batch["text"])
    token_ids = np.insert(token_ids, text_bounds[1:], end_id).astype("<u4", copy=False)
    doc_tokens = np.diff(text_bounds) + 1

    # Count the pieces of each length per document.
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(bucket_lengths, len(doc_tokens)), counts.ravel())
    doc_indices = runs.run_indices(runs.lengths_to_bounds(counts.sum(axis=1)))
    bounds = runs.lengths_to_bounds(lengths)
    return {
        "id": batch["id"].take(doc_indices),
        "start": bounds[:-1] - runs.lengths_to_bounds(doc_tokens)[doc_indices],
        "length": lengths,
        "ids": runs.to_binaries(token_ids, bounds),
        "doc_tokens": doc_tokens[doc_indices],
    }
