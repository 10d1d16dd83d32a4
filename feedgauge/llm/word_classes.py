"""Word counting, exchange clustering and encoding of texts as word class sequences.

Words are ASCII-lowercased. The most frequent ones, the *core* vocabulary, are clustered
sequentially with the exchange algorithm on a fixed-size bigram count matrix. All other words are
then assigned in parallel, using a single exchange step against the core's classes. All counts cover
the full corpus, and the vocabulary stays in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from feedgauge.llm import exchange, runs
from feedgauge.llm.batches import (
    Columns,
    map_batches,
    map_chunks,
    apply_text_udf,
    iter_chunks,
    share,
)
from feedgauge.llm.exchange import END, NUM_FIXED_SYMBOLS, RARE
from feedgauge.llm.frames import checkpoint_and_cleanup
from feedgauge.llm.text import Words, lookup_vocab_indices
from feedgauge.sources.tables import create_parameter_table

# Class ids are stored in one byte.
MAX_CLASSES = 256 - NUM_FIXED_SYMBOLS

# Word counts are pre-aggregated per chunk, so larger chunks emit fewer rows to Spark.
_CHUNK_BYTES = 2**23

# Maximum length of a word collected to the driver, which bounds the data sent to tasks.
_SHORT_WORD_BYTES = 64

_PARTIAL_ENCODING_SCHEMA = (
    "classes binary, known bigint, log_counts double,"
    " pending array<struct<word string, position int>>"
)


@dataclass(frozen=True)
class WordClasses:
    """A fitted mapping from words to classes.

    ``table`` holds each training ``word``, its ``count`` and a ``word_class`` less than ``size``.
    """

    table: DataFrame
    size: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classes: int = 48,
        core_words: int = 1024,
        min_count: int = 2,
        text_col: str = "text",
    ) -> WordClasses:
        """Cluster the words in ``docs``.

        Words seen fewer than ``min_count`` times share the ``RARE`` class with unseen words.
        """
        if not 1 <= classes <= MAX_CLASSES:
            raise ValueError(f"classes must be from 1 to {MAX_CLASSES}")
        size = NUM_FIXED_SYMBOLS + classes
        texts = docs.select(col(text_col).alias("text"))
        partial_counts = map_chunks(
            texts, _count_words, "word string, n bigint", size=_CHUNK_BYTES
        )
        core_rows = (
            partial_counts.groupBy("word")
            .agg(F.sum("n").alias("count"))
            .filter(
                (col("count") >= min_count)
                & (octet_length("word") <= _SHORT_WORD_BYTES)
            )
            .orderBy(desc("count"), "word")
            .limit(core_words)
            .collect()
        )
        core_vocab = pa.array([word for word, _ in core_rows], pa.string())

        num_symbols = NUM_FIXED_SYMBOLS + len(core_rows)
        index_fn = partial(_bigram_indices, core=core_vocab)
        bigram_counts = distributed_bincount(texts, index_fn, num_symbols**2).reshape(
            num_symbols, num_symbols
        )
        assigned = exchange.cluster_symbols(bigram_counts, classes)
        gains = exchange.marginal_gains(
            exchange.count_class_bigrams(bigram_counts, assigned, size)
        )

        count_fn = partial(
            _count_neighbours, core=core_vocab, assigned=assigned, size=size
        )
        neighbour_counts = map_chunks(
            texts, count_fn, "word string, cells binary", size=_CHUNK_BYTES
        )
        schema = {"word": "string", "count": "bigint", "word_class": "int"}
        non_core_classes = map_batches(
            neighbour_counts.repartition("word").sortWithinPartitions("word"),
            partial(_assign_best_classes, gains=gains, min_count=min_count),
            "word string, count bigint, word_class int",
        )
        core_classes = [
            (*row, int(class_id))
            for row, class_id in zip(
                core_rows, assigned[NUM_FIXED_SYMBOLS:], strict=True
            )
        ]
        return cls(
            checkpoint_and_cleanup(
                non_core_classes.union(
                    create_parameter_table(docs.sparkSession, core_classes, schema)
                )
            ),
            size,
        )

    def encode(
        self,
        docs: DataFrame,
        broadcast_words: int = 2**19,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Encode each document as a sequence of word classes.

        Returns the id, ``classes`` (one byte per word), ``known`` (the number of in-vocabulary
        words) and ``log_counts`` (the sum of log10(count + 1) over those words).

        Up to ``broadcast_words`` frequent words are resolved by a broadcast lookup and the rest by
        a join, so this setting affects performance but not the result.
        """
        texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        frequent = share(docs.sparkSession, self._most_frequent(broadcast_words))
        schema = f"id {texts.dtypes[0][1]}, {_PARTIAL_ENCODING_SCHEMA}"
        encode_fn = partial(_encode, frequent=frequent)
        partial_df = map_chunks(texts, encode_fn, schema, size=_CHUNK_BYTES)
        partial_df = checkpoint_and_cleanup(
            partial_df.withColumn("row", monotonically_increasing_id())
        )

        patch = col("position").cast("long") * 256 + col("word_class")
        patches_df = (
            partial_df.select("row", inline("pending"))
            .join(self.table, "word")
            .repartition("row")
            .groupBy("row")
            .agg(
                count("*").alias("more_known"),
                F.sum(log10(col("count") + 1)).alias("more_log_counts"),
                collect_list(patch).alias("patches"),
            )
        )
        encoded_df = (
            partial_df.drop("pending")
            .join(patches_df, "row", "left")
            .select(
                col("id").alias(id_col),
                apply_text_udf(_apply_patches, "classes binary", "classes", "patches")[
                    "classes"
                ].alias("classes"),
                *[
                    (col(c) + zeroifnull(f"more_{c}")).alias(c)
                    for c in ("known", "log_counts")
                ],
            )
        )
        return checkpoint_and_cleanup(encoded_df)

    def _most_frequent(self, limit: int) -> pa.Table:
        """Collect up to ``limit`` frequent words, using a count histogram to avoid a global sort."""
        count_bin = floor(8 * log2("count"))
        short_words = self.table.filter(octet_length("word") <= _SHORT_WORD_BYTES)
        histogram = sorted(
            short_words.groupBy(count_bin).count().collect(), reverse=True
        )
        running_totals = accumulate(num_words for _, num_words in histogram)
        top_bins = [
            row[0] for row, total in zip(histogram, running_totals) if total <= limit
        ]
        return short_words.filter(count_bin.isin(top_bins)).toArrow().combine_chunks()


def distributed_bincount(
    df: DataFrame, index_fn: Callable[[pa.Array], np.ndarray], num_bins: int
) -> np.ndarray:
    """Apply ``index_fn`` to a single-column DataFrame and count each index in ``[0, num_bins)``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch[0]):
                np.add.at(counts, index_fn(batch[0][chunk]), 1)
        yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = (
        map_batches(df, count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(num_bins)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, counts = (
        Words.of(pc.ascii_lower(batch["text"])).values.value_counts().flatten()
    )
    return {"word": words, "n": counts}


def _to_core_symbols(words: Words, core: pa.Array) -> np.ndarray:
    """Map words to symbol ids, inserting ``END`` before, between and after the texts."""
    indices = (
        pc.index_in(words.values, value_set=core)
        .fill_null(RARE - NUM_FIXED_SYMBOLS)
        .to_numpy()
    )
    return np.insert(indices.astype(np.int64) + NUM_FIXED_SYMBOLS, words.bounds, END)


def _bigram_indices(texts: pa.Array, core: pa.Array) -> np.ndarray:
    symbols = _to_core_symbols(Words.of(pc.ascii_lower(texts)), core)
    return symbols[:-1] * (NUM_FIXED_SYMBOLS + len(core)) + symbols[1:]


def _count_neighbours(
    batch: pa.RecordBatch, core: pa.Array, assigned: np.ndarray, size: int
) -> Columns:
    """Count each non-core word's neighbours by side and class, packed as (feature, count) pairs."""
    words = Words.of(pc.ascii_lower(batch["text"]))
    symbols = _to_core_symbols(words, core)
    non_core_words = words.values.filter(
        symbols[symbols != END] == RARE
    ).dictionary_encode()
    positions = np.flatnonzero(symbols == RARE)
    features = np.stack(
        [assigned[symbols[positions - 1]], size + assigned[symbols[positions + 1]]]
    )
    row_offsets = non_core_words.indices.to_numpy().astype(np.int64) * 2 * size
    flat_indices, counts = np.unique(row_offsets + features, return_counts=True)
    word_indices, feature_ids = np.divmod(flat_indices, 2 * size)
    packed = np.column_stack([feature_ids, counts]).astype(np.uint32).ravel()
    bounds = 2 * runs.find_group_bounds(word_indices)
    return {
        "word": non_core_words.dictionary,
        "cells": runs.to_binaries(packed, bounds),
    }


def _assign_best_classes(
    batches: Iterator[pa.RecordBatch], gains: np.ndarray, min_count: int
) -> Iterator[Columns]:
    """Sum each word's neighbour counts and assign it the best class.

    Input must be sorted by word. A word can span batches, so each batch's last word is carried over.
    """

    def assign_classes(words: pa.Array, neighbour_counts: np.ndarray) -> Columns:
        counts = neighbour_counts.sum(axis=1) // 2
        class_ids = np.where(
            counts >= min_count, np.argmax(neighbour_counts @ gains, axis=1), RARE
        )
        return {"word": words, "count": counts, "word_class": class_ids}

    last_word = pa.array([], pa.string())
    last_counts = np.zeros((0, len(gains)))
    for batch in batches:
        encoded = batch["word"].dictionary_encode()
        words = encoded.dictionary
        packed, bounds = runs.from_binaries(batch["cells"])
        feature_ids, counts = packed.view(np.uint32).reshape(-1, 2).T
        flat_indices = (
            np.repeat(encoded.indices.to_numpy(), np.diff(bounds) // 8) * len(gains)
            + feature_ids
        )
        neighbour_counts = np.bincount(
            flat_indices, counts, len(words) * len(gains)
        ).reshape(len(words), -1)
        if last_word.equals(words[:1]):
            neighbour_counts[:1] += last_counts
        else:
            yield assign_classes(last_word, last_counts)
        yield assign_classes(words[:-1], neighbour_counts[:-1])
        last_word = words[-1:]
        last_counts = neighbour_counts[-1:]
    yield assign_classes(last_word, last_counts)


def _encode(batch: pa.RecordBatch, frequent: Broadcast[pa.Table]) -> Columns:
    words = Words.of(pc.ascii_lower(batch["text"]))
    distinct_words, word_indices = words.distinct()
    # Words missing from the broadcast vocabulary get index -1, which selects the appended defaults.
    vocab_indices = lookup_vocab_indices(frequent.value["word"], distinct_words)
    counts = np.append(frequent.value["count"].to_numpy(), 0)[vocab_indices]
    classes = np.append(frequent.value["word_class"].to_numpy(), RARE).astype(np.uint8)[
        vocab_indices
    ]

    pending = np.flatnonzero((vocab_indices < 0)[word_indices])
    pending_bounds = np.searchsorted(pending, words.bounds)
    positions = pending - words.bounds[runs.run_indices(pending_bounds)]
    lookups = pa.record_batch(
        {"word": words.values.take(pending), "position": positions}
    )
    return {
        "id": batch["id"],
        "classes": runs.to_binaries(classes[word_indices], words.bounds),
        "known": words.counts - np.diff(pending_bounds),
        "log_counts": runs.sum_by_run(np.log10(counts + 1)[word_indices], words.bounds),
        "pending": runs.to_lists(lookups.to_struct_array(), pending_bounds),
    }


def _apply_patches(classes: pa.Array, patches: pa.ListArray) -> Columns:
    values, bounds = runs.from_binaries(classes)
    packed, patch_bounds = runs.from_lists(patches)
    positions, word_classes = np.divmod(packed.to_numpy(), 256)
    values = values.copy()
    values[bounds[runs.run_indices(patch_bounds)] + positions] = word_classes
    return {"classes": runs.to_binaries(values, bounds)}
