"""Near-duplicate detection with SimHash, using Golay-code bucket keys to find similar fingerprints.

Each fingerprint is split into three segments. A *hash table* builds its keys by using each segment
exactly, mapping it to nearby Golay codewords (which tolerates two differing bits), or skipping it.
A *layout* is a set of tables in which every distribution of the allowed bit errors across segments
is tolerated by at least one table. Candidate pairs that share a bucket are verified by Hamming
distance, so the resulting links are exact.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import permutations, product, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct

from feedgauge.llm import golay, runs
from feedgauge.llm.batches import Columns, map_batches, map_groups, apply_text_udf
from feedgauge.llm.components import find_roots, merge_components, with_component_ids
from feedgauge.llm.frames import (
    ROW_KEY,
    row_key,
    checkpoint_and_cleanup,
    get_shuffle_partitions,
)
from feedgauge.llm.text import Words
from feedgauge.llm.tiles import TILE_KEY, assign_tiles

SEGMENT_BITS = (23, 23, 18)

# Segment match modes, each encoded as the number of differing bits it tolerates.
EXACT = 0
FUZZY = golay.ERROR_TOLERANCE
SKIPPED = 64

HashTableSpec = tuple[int, ...]

# Longer keys give fewer false positives per bucket, but more keys per fingerprint.
LAYOUTS: list[list[HashTableSpec]] = [
    sorted(set(permutations((FUZZY, SKIPPED, SKIPPED)))),
    sorted(set(permutations((FUZZY, FUZZY, SKIPPED)))),
    [
        (FUZZY, FUZZY, SKIPPED),
        (EXACT, SKIPPED, FUZZY),
        (FUZZY, SKIPPED, EXACT),
        (SKIPPED, EXACT, FUZZY),
        (SKIPPED, FUZZY, EXACT),
    ],
    [(FUZZY, FUZZY, FUZZY), *permutations((EXACT, FUZZY, SKIPPED))],
]

# Approximate cost of shuffling one key, measured in candidate comparisons.
_COMPARISONS_PER_KEY = 100
_SHINGLE_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: a strict per-bit majority vote over the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Shorter
    texts form a single shingle, and null or blank texts have a fingerprint of zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, width=shingle_words), "bits bigint", text
    )["bits"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, so all blank
    texts fall in one group. Rows with a null id are linked as usual but never supply the component
    id, and sharing an id does not link rows.
    """
    fingerprints = checkpoint_and_cleanup(
        docs.select(
            col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("node")
        )
    )
    groups = with_component_ids(
        fingerprints, link_similar_fingerprints(fingerprints, max_distance)
    )
    return groups.select("id", "node", "component_id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash,
    and arbitrarily among rows with the same id and text.
    """
    key = row_key(id_col, text_col)
    rank = struct(col(id_col).isNull(), col(id_col).alias("id"), *key).alias("rank")
    fingerprints = checkpoint_and_cleanup(
        docs.select(rank, fingerprint(text_col, shingle_words).alias("node"))
    )
    representatives = (
        fingerprints.join(
            find_roots(link_similar_fingerprints(fingerprints, max_distance)),
            "node",
            "left",
        )
        .groupBy(coalesce("root", "node"))
        .agg(F.min("rank").alias("rank"))
        .select("rank.*")
    )
    return (
        docs.select(*key, struct("*").alias("document"))
        .withColumn(
            "copy", row_number().over(Window.partitionBy(*ROW_KEY).orderBy("row"))
        )
        .filter("copy = 1")
        .join(representatives, ROW_KEY)
        .select("document.*")
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    layout: list[HashTableSpec] | None = None,
    part_size: int = 512,
) -> DataFrame:
    """Return ``(node, other)`` links that connect fingerprints within ``max_distance`` bits.

    Fingerprints are read from the ``node`` column and deduplicated before the search. Each bucket
    emits a spanning forest instead of all matching pairs, which preserves connected components.
    """
    nodes = checkpoint_and_cleanup(fingerprints.select("node").distinct())
    layout = layout or choose_cheapest_layout(max_distance, nodes.count())

    def assign_buckets(df: DataFrame) -> DataFrame:
        compute_keys = partial(map, partial(_compute_bucket_keys, layout=layout))
        return map_batches(df, compute_keys, "node bigint, bucket bigint")

    # Each fingerprint explodes into dozens of rows, so use more tasks than the input size suggests.
    tiled = assign_tiles(
        nodes.repartition(get_shuffle_partitions(nodes), "node"),
        assign_buckets,
        part_size,
    )
    find_links = partial(_find_spanning_links, max_distance=max_distance)
    return map_groups(tiled, TILE_KEY, find_links, "node bigint, other bigint")


def covers_distance(layout: list[HashTableSpec], max_distance: int) -> bool:
    """Check that each split of ``max_distance`` errors across segments is tolerated by a table."""
    error_distributions = product(range(max_distance + 1), repeat=len(SEGMENT_BITS))
    return all(
        any(all(np.less_equal(errors, table)) for table in layout)
        for errors in error_distributions
        if sum(errors) == max_distance
    )


def choose_cheapest_layout(
    max_distance: int, num_fingerprints: int
) -> list[HashTableSpec]:
    """Return the cheapest covering layout for ``num_fingerprints``. All have full recall.

    Single-segment keys have only 4,096 values, so they are used only when no other layout covers
    ``max_distance``.
    """

    def estimate_cost(table: HashTableSpec) -> float:
        num_keys = golay.MEAN_KEYS ** table.count(FUZZY)
        exact_bits = sum(
            bits for bits, mode in zip(SEGMENT_BITS, table) if mode == EXACT
        )
        num_buckets = 2 ** (exact_bits + golay.INDEX_BITS * table.count(FUZZY))
        return num_keys * (
            _COMPARISONS_PER_KEY + num_fingerprints * num_keys / num_buckets
        )

    covering_layouts = [
        layout for layout in LAYOUTS if covers_distance(layout, max_distance)
    ]
    if max_distance < 0 or not covering_layouts:
        raise ValueError("max_distance must be from 0 to 8")
    return min(
        covering_layouts[1:] or covering_layouts,
        key=lambda layout: math.fsum(map(estimate_cost, layout)),
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> Columns:
    words = Words.of(pc.ascii_lower(texts))
    shingle_widths = np.minimum(words.counts, width)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    starts = runs.concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(shingle_widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
    )

    # Build a per-text histogram for each hash byte, then convert it to per-bit vote counts.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return {
        "bits": np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    }


def _compute_bucket_keys(batch: pa.RecordBatch, layout: list[HashTableSpec]) -> Columns:
    fingerprints = batch["node"].to_numpy()
    all_nodes, all_keys = [], []
    for table_index, table in enumerate(layout):
        nodes = fingerprints
        keys = np.zeros_like(fingerprints)
        for mode, bits, shift in zip(
            table, SEGMENT_BITS, runs.lengths_to_bounds(SEGMENT_BITS)
        ):
            segments = nodes >> shift & (1 << bits) - 1
            if mode == EXACT:
                keys = keys << bits | segments
            elif mode == FUZZY:
                indices, counts = golay.find_nearby_codewords(segments)
                nodes = np.repeat(nodes, counts)
                keys = np.repeat(keys, counts) << golay.INDEX_BITS | indices
        all_nodes.append(nodes)
        all_keys.append(keys * len(layout) + table_index)
    return {"node": np.concatenate(all_nodes), "bucket": np.concatenate(all_keys)}


def _find_spanning_links(
    batch: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Columns:
    """Compare all pairs within each tile, one row offset at a time, vectorised across tiles."""
    fingerprints = batch["node"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(fingerprints))
    remaining_in_tile = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    for offset in range(1, remaining_in_tile.max() + 1):
        rows = rows[remaining_in_tile[rows] >= offset]
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
            <= max_distance
        ]
        merge_components(roots, node_indices[matches], node_indices[matches + offset])
    non_root = roots != np.arange(len(nodes))
    return {
        "node": nodes[non_root].view(np.int64),
        "other": nodes[roots[non_root]].view(np.int64),
    }
