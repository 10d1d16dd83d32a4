"""Exact substring deduplication by compacting the corpus's de Bruijn graph.

Each window of ``k`` words is an edge, and each document is a walk over its windows. A walk that
enters a non-branching path follows it to the end, so the path can represent all of its edges. The
algorithm has three steps:

1. Filter. Consecutive edges with the same minimizer form a *segment*. Equal edges have equal
   minimizers, so the graph can branch only where a minimizer's segments differ (including one word
   of context on each side) or loop. A join marks these *candidate* segments, and the edges between
   two candidates form a single non-branching path of any length.
2. Compact. One *representative* of each distinct candidate is expanded into its edges, and every
   repeated edge is joined to its *source*: its position in the most frequent segment containing it.
   Consecutive edges whose sources are also consecutive, meaning the two walks do not diverge, are
   merged into one path. This avoids fragmenting a passage into single edges when many near
   duplicates diverge from it at different words. A cyclic walk is compacted against itself,
   regardless of how often the cycle repeats.
3. Verify. A path is a duplicate if its words have the same SHA-256 as those of another path.

Steps 1 and 2 use 64-bit hashes and only propose paths for verification. Every aggregation by
content uses map-side partial aggregation and every join can be split across tasks, so even a
passage that appears in a third of all documents does not cause task skew.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    dense_rank,
    floor,
    lit,
    struct,
    when,
)

from feedgauge.llm import runs
from feedgauge.llm.batches import Columns, map_chunks
from feedgauge.llm.frames import (
    ROW_KEY,
    join_aggregate,
    row_key,
    checkpoint_and_cleanup,
)
from feedgauge.llm.text import Words

_POSITION_SCHEMA = "row bigint, row_check int, start int"
_SEGMENTS_SCHEMA = (
    f"{_POSITION_SCHEMA}, end int, minimizer bigint, context bigint, loops boolean"
)
_EDGES_SCHEMA = f"{_POSITION_SCHEMA}, edge bigint, copies bigint"
_PATHS_SCHEMA = f"{_POSITION_SCHEMA}, end int, digest bigint, digest_rest bigint"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in ``docs``.

    All occurrences are removed, including repeats within a document, so duplicate rows lose all
    their windows. ``n_words`` is the original word count and ``n_removed`` is the number removed.
    Each word is removed with its trailing whitespace; the remaining text is preserved byte for
    byte. Null texts stay null, and texts shorter than the window are never changed.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    key = row_key(id_col, text_col)
    texts = docs.select(*key, col(text_col).alias("text"))
    candidates = checkpoint_and_cleanup(
        _with_representatives(
            checkpoint_and_cleanup(_find_candidate_segments(texts, window_words))
        )
    )

    # The three joins below project the same columns, so Spark shuffles the documents only once.
    passthrough = struct("*").withField(text_col, lit("")).alias("rest")
    keyed = docs.drop("n_words", "n_removed").select(
        *key, col(text_col).alias("text"), passthrough
    )
    with_candidates = keyed.join(candidates, ROW_KEY, "left")
    shared_paths = _find_shared_paths(with_candidates, window_words)
    spans = _find_repeated_paths(
        with_candidates.join(shared_paths, ROW_KEY, "left"), window_words
    )
    schema = f"{keyed.select('rest').schema.toNullable().toDDL()}, {_RESULT_SCHEMA}"
    return (
        map_chunks(keyed.join(spans, ROW_KEY, "left"), _remove_spans, schema)
        .withColumn("document", col("rest").withField(text_col, col("text")))
        .select("document.*", "n_words", "n_removed")
    )


def _collect_spans_by_row(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _find_candidate_segments(docs: DataFrame, k: int) -> DataFrame:
    """Return the segments in which the graph may branch."""
    segments = map_chunks(docs, partial(_extract_segments, k=k), _SEGMENTS_SCHEMA)
    may_branch = (F.min("context") != F.max("context")) | F.max("loops")
    candidate_minimizers = (
        segments.groupBy("minimizer").agg(may_branch.alias("mixed")).filter("mixed")
    )
    return join_aggregate(
        segments, candidate_minimizers, ["minimizer"], "left_semi"
    ).drop("minimizer", "loops")


def _with_representatives(segments: DataFrame) -> DataFrame:
    """Collect each document's candidate edge spans (``suspects``) and its representatives
    (``leaders``), the corpus-wide first occurrence of each distinct segment.
    """
    position = struct(*ROW_KEY, "start")
    representative = struct("start", "end", "copies")
    distinct_segments = segments.groupBy("context").agg(
        F.min(position).alias("first"), count("*").alias("copies")
    )
    return (
        join_aggregate(segments, distinct_segments, ["context"], "inner")
        .groupBy(*ROW_KEY)
        .agg(
            collect_set(struct("start", "end")).alias("suspects"),
            collect_set(when(position == col("first"), representative)).alias(
                "leaders"
            ),
        )
    )


def _find_shared_paths(docs: DataFrame, k: int) -> DataFrame:
    """Return each document's ``spans`` of representative edges shared with another document."""
    edges = map_chunks(docs, partial(_extract_edges, k=k), _EDGES_SCHEMA)
    occurrence = struct("copies", *ROW_KEY, "start")
    sources = edges.groupBy("edge").agg(
        F.max(occurrence).alias("source"), count("*").alias("n")
    )
    repeated_edges = join_aggregate(edges, sources.filter("n > 1"), ["edge"], "inner")
    # Also split paths at every k-th source edge to bound the number of spans per source.
    alignment_cols = {
        **{f"source_{name}": col("source")[name] for name in ROW_KEY},
        "shift": col("source.start") - col("start"),
        "block": floor(col("source.start") / k),
    }
    rank = dense_rank().over(
        Window.partitionBy(*ROW_KEY, *alignment_cols).orderBy("start")
    )
    paths = (
        repeated_edges.filter(occurrence != col("source"))
        .withColumns(alignment_cols)
        .withColumn("path", col("start") - rank)
        .groupBy(*ROW_KEY, *alignment_cols, "path")
        .agg(F.min("start").alias("head"), (F.max("start") + 1).alias("tail"))
    )
    return _collect_spans_by_row(
        paths.selectExpr(
            "stack(2, row, row_check, head, tail, source_row, source_row_check, head + shift,"
            " tail + shift) AS (row, row_check, start, end)"
        )
    )


def _find_repeated_paths(docs: DataFrame, k: int) -> DataFrame:
    """Return each document's word ``spans`` that are covered by repeated paths."""
    paths = map_chunks(docs, partial(_extract_paths, k=k), _PATHS_SCHEMA)
    digest_cols = ["digest", "digest_rest"]
    repeated_digests = paths.groupBy(*digest_cols).count().filter("count > 1")
    return _collect_spans_by_row(
        join_aggregate(paths, repeated_digests, digest_cols, "left_semi")
    )


class _HashedDocuments:
    """A batch's word hashes in one array, with a zero sentinel before and after each document."""

    def __init__(self, texts: pa.Array, k: int):
        words = Words.of(texts)
        self.hasher = runs.SliceHasher(np.insert(words.hashes(), words.bounds, 0))
        self.origins = words.bounds[:-1] + np.arange(len(texts)) + 1
        self.edge_counts = np.maximum(words.counts - k + 1, 0)


def _position_columns(
    batch: pa.RecordBatch, doc_indices: np.ndarray, starts: np.ndarray
) -> Columns:
    return {name: batch[name].take(doc_indices) for name in ROW_KEY} | {"start": starts}


def _propagate_nulls(source: pa.Array, values: pa.Array) -> pa.Array:
    """Return ``values`` with nulls wherever ``source`` is null."""
    is_null = source.is_null().to_numpy(zero_copy_only=False)
    return values.take(pa.array(np.arange(len(values)), mask=is_null))


def _flatten_spans(spans: pa.ListArray) -> np.ndarray:
    """Flatten spans into a 2D array: a row of document indices, then one row per span field."""
    values, bounds = runs.from_lists(spans)
    return np.stack([runs.run_indices(bounds), *values.flatten()])


def _extract_segments(batch: pa.RecordBatch, k: int) -> Columns:
    """Group consecutive edges by minimizer, the minimum hash of their ``ceil(k / 3)``-word seeds."""
    hashed_docs = _HashedDocuments(batch["text"], k)
    seed_words = -(-k // 3)
    seeds_per_edge = k - seed_words + 1
    rolling_min = seeds = hashed_docs.hasher.windows(seed_words)
    window_size = 1
    while step := min(window_size, seeds_per_edge - window_size):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size += step

    edges = runs.concat_ranges(hashed_docs.origins, hashed_docs.edge_counts)
    doc_indices = runs.run_indices(runs.lengths_to_bounds(hashed_docs.edge_counts))
    minimizers = rolling_min[edges]
    bounds = runs.find_group_bounds(doc_indices, minimizers)
    first_edges = bounds[:-1]
    # An edge can repeat within a segment only if the minimizer recurs as a later edge's last seed.
    minimizer_recurs = seeds[edges + seeds_per_edge - 1] == minimizers
    minimizer_recurs[first_edges] = False
    offsets = edges[first_edges]
    lengths = np.diff(bounds)
    starts = offsets - hashed_docs.origins[doc_indices[first_edges]]
    return _position_columns(batch, doc_indices[first_edges], starts) | {
        "end": starts + lengths,
        "minimizer": minimizers[first_edges].view(np.int64),
        "context": hashed_docs.hasher(offsets - 1, offsets + lengths + k).view(
            np.int64
        ),
        "loops": runs.sum_by_run(minimizer_recurs, bounds) > 0,
    }


class _RepresentativeEdges:
    """The edges of a batch's representative segments, sorted by document and position.

    ``periods`` holds each edge's distance to its previous occurrence in the same document, or 0 if
    there is none.
    """

    def __init__(self, batch: pa.RecordBatch, k: int):
        hashed_docs = _HashedDocuments(
            _propagate_nulls(batch["leaders"], batch["text"]), k
        )
        spans = _flatten_spans(batch["leaders"])
        doc_indices, starts, ends, copies = spans[:, np.lexsort([spans[1], spans[0]])]
        self.docs, self.copies = np.repeat([doc_indices, copies], ends - starts, axis=1)
        self.starts = runs.concat_ranges(starts, ends - starts)
        offsets = hashed_docs.origins[self.docs] + self.starts
        self.hashes = hashed_docs.hasher(offsets, offsets + k).view(np.int64)

        order = np.argsort(self.hashes, kind="stable")
        repeats = np.flatnonzero(
            ~runs.key_change_mask(self.hashes[order], self.docs[order])
        )
        self.periods = np.zeros_like(offsets)
        self.periods[order[repeats]] = (
            offsets[order[repeats]] - offsets[order[repeats - 1]]
        )

    def cycles(self) -> np.ndarray:
        """Return the document indices, starts and ends of paths that repeat within a document."""
        contiguous_run_keys = self.starts - np.arange(len(self.starts))
        bounds = runs.find_group_bounds(self.docs, self.periods, contiguous_run_keys)
        first_edges, last_edges = np.stack([bounds[:-1], bounds[1:] - 1])[
            :, self.periods[bounds[:-1]] > 0
        ]
        repeat_spans = np.stack(
            [
                self.docs[first_edges],
                self.starts[first_edges],
                self.starts[last_edges] + 1,
            ]
        )
        return np.hstack(
            [
                repeat_spans,
                repeat_spans - np.outer([0, 1, 1], self.periods[first_edges]),
            ]
        )


def _extract_edges(batch: pa.RecordBatch, k: int) -> Columns:
    """Return each document's distinct representative edges. Cycles are detected locally."""
    edges = _RepresentativeEdges(batch, k)
    is_first = edges.periods == 0
    edge_cols = {"edge": edges.hashes[is_first], "copies": edges.copies[is_first]}
    return (
        _position_columns(batch, edges.docs[is_first], edges.starts[is_first])
        | edge_cols
    )


def _extract_paths(batch: pa.RecordBatch, k: int) -> Columns:
    """Return each distinct path's word span and the first 128 bits of its SHA-256 digest.

    Paths include the candidate segments, the gaps between them, the shared ``spans`` and the
    cycles.
    """
    words = Words.of(batch["text"])

    def to_batch_offsets(spans: np.ndarray) -> np.ndarray:
        return spans[1:] + words.bounds[spans[0]]

    has_edges = words.counts >= k
    walk_ends = words.bounds[1:] - k + 1
    split_points = np.setdiff1d(
        to_batch_offsets(_flatten_spans(batch["suspects"])), walk_ends[has_edges]
    )
    starts = np.union1d(words.bounds[:-1][has_edges], split_points)
    max_ends = walk_ends[np.searchsorted(words.bounds, starts, side="right") - 1]
    split_spans = np.stack(
        [starts, np.minimum(np.append(starts, len(words.values))[1:], max_ends)]
    )
    repeat_spans = np.hstack(
        [_flatten_spans(batch["spans"]), _RepresentativeEdges(batch, k).cycles()]
    )
    starts, ends = np.unique(
        np.hstack([split_spans, to_batch_offsets(repeat_spans)]), axis=1
    )

    doc_indices, ends = (
        np.searchsorted(words.bounds, starts, side="right") - 1,
        ends + k - 1,
    )
    digests = b"".join(
        hashlib.sha256(path).digest() for path in words.phrases(starts, ends)
    )
    digest_parts = np.frombuffer(digests, "<i8")
    return _position_columns(batch, doc_indices, starts - words.bounds[doc_indices]) | {
        "end": ends - words.bounds[doc_indices],
        "digest": digest_parts[0::4],
        "digest_rest": digest_parts[1::4],
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"]
    data, text_bounds = runs.from_binaries(texts.fill_null(""))
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[text_bounds] = True
    word_starts = np.flatnonzero(~is_whitespace & follows_boundary[:-1])
    bounds = np.searchsorted(word_starts, text_bounds)

    doc_indices, starts, ends = _flatten_spans(batch["spans"])
    start_counts = np.bincount(bounds[doc_indices] + starts, minlength=bounds[-1] + 1)
    end_counts = np.bincount(bounds[doc_indices] + ends, minlength=bounds[-1] + 1)
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    # A word's byte range extends to the next word in the same text, or to the end of the text.
    word_ends = np.minimum(
        np.append(word_starts, len(data))[1:], text_bounds[runs.run_indices(bounds) + 1]
    )
    removed_lengths = np.where(is_removed, word_ends - word_starts, 0)
    kept_bytes = np.delete(data, runs.concat_ranges(word_starts, removed_lengths))
    cleaned_texts = runs.to_binaries(
        kept_bytes, text_bounds - runs.lengths_to_bounds(removed_lengths)[bounds]
    )
    return {
        "rest": batch["rest"],
        "text": _propagate_nulls(texts, cleaned_texts),
        "n_words": np.diff(bounds),
        "n_removed": runs.sum_by_run(is_removed, bounds),
    }
