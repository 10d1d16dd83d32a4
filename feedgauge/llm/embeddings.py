"""Near-duplicate vector detection with a random-projection forest.

Identical vectors are deduplicated before the search. Within each leaf, cosine similarity is
computed in double precision. Two vectors may share many leaves, but their link is counted only in
the first one. Each leaf can therefore emit link counts and a spanning forest instead of writing
out every pair.

The forest replicates each vector, and the replication factor grows with the table. It is searched
one section at a time, and each section's shuffle files are cleaned up before the next is written.

A large cluster of near-duplicates would skew one leaf of every tree. However, vectors within half
the maximum angle of a centroid are all linked to each other. Links within such a *clique* are
counted without pairwise comparison, and its members enter the forest only to match other vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from feedgauge.llm import runs
from feedgauge.llm.batches import Columns, map_batches, map_groups
from feedgauge.llm.components import merge_components, with_component_ids
from feedgauge.llm.forest import Forest, Section
from feedgauge.llm.frames import join_aggregate, checkpoint_and_cleanup
from feedgauge.llm.tiles import TILE_KEY, assign_tiles

# Number of vectors collected to the driver to choose the tree depth and find clique centroids.
SAMPLE_SIZE = 1024

# A cluster gets a clique if it would fill this many leaves and has this many sampled vectors.
_CLIQUE_LEAVES = _CLIQUE_SAMPLED = 3

# Replication factor of the table within one section of the forest.
_SECTION_COPIES = 2

# Similar pairs are buffered across tiles until there are this many, then processed together.
_PAIRS_PER_CHUNK = 2**16


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 256,
    spill: float = 0.08,
    seed: int = 0,
    section_rows: int = 2**18,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (minimum reachable id) and ``kept``.

    Pairs below ``min_cosine`` are never linked. Pairs at the threshold are found with probability
    ``recall``, and more similar pairs almost always. Vectors that are null, empty, zero or contain
    a null or non-finite element have no links, and vectors of different dimensions never match.
    Duplicate rows link to each other. ``kept`` is true when the id equals ``component_id``; a null
    id is never chosen to represent a component.

    Each shuffle holds twice the number of distinct vectors, or ``section_rows`` rows if that is
    larger. The result does not depend on how the forest is split into sections.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 0 <= spill <= 0.5):
        raise ValueError(
            "Needed: 0 < min_cosine <= 1, 0 < recall < 1 and 0 <= spill <= 0.5"
        )
    df = vectors.select(col(id_col).alias("id"), col(vector_col).alias("vector"))
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = coalesce(is_finite & exists("vector", lambda x: x != 0), lit(False))

    vector_counts = (
        df.filter(is_valid).groupBy("vector").agg(count("*").alias("copies"))
    )
    nodes = checkpoint_and_cleanup(
        vector_counts.withColumn("node", monotonically_increasing_id())
    )
    num_nodes = nodes.count()
    sample = _sample_unit_vectors(nodes, num_nodes)
    min_size = max(
        _CLIQUE_LEAVES * leaf_size * SAMPLE_SIZE / max(num_nodes, SAMPLE_SIZE),
        _CLIQUE_SAMPLED,
    )
    centroids = [
        centroid
        for matrix in sample
        for centroid in _find_centroids(matrix, min_cosine, min_size)
    ]
    nodes = _with_cliques(nodes, centroids, min_cosine)

    median_cosine = _median_cosine(sample)
    forest = Forest.plan(
        num_nodes / leaf_size, median_cosine, min_cosine, recall, spill, seed
    )
    sections = forest.sections(max(_SECTION_COPIES, section_rows / max(num_nodes, 1)))
    edge_dfs = [
        checkpoint_and_cleanup(
            _search_section(nodes, forest, section, leaf_size, min_cosine)
        )
        for section in sections
    ]
    if centroids:
        edge_dfs.append(checkpoint_and_cleanup(_link_within_cliques(nodes)))
    edges = reduce(DataFrame.union, edge_dfs)

    members = checkpoint_and_cleanup(_map_rows_to_nodes(df.filter(is_valid), nodes))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = join_aggregate(
        with_component_ids(members, edges), degrees, ["node"], "left"
    ).select("id", coalesce("links", lit(0)) + col("copies") - 1, "component_id")
    return (
        linked.union(df.filter(~is_valid).select("id", lit(0), "id"))
        .toDF(id_col, "n_links", "component_id")
        .withColumn("kept", col(id_col).eqNullSafe(col("component_id")))
    )


def _map_rows_to_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``id``, ``node`` and ``copies``, joined on a 96-bit hash to avoid shuffling vectors."""
    hash_cols = {"digest": xxhash64("vector"), "digest_check": F.hash("vector")}
    joined = df.withColumns(hash_cols).join(
        nodes.withColumns(hash_cols), list(hash_cols)
    )
    return joined.select("id", "node", "copies")


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Convert same-dimension vectors to a matrix of unit rows, prescaling to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield chunks of at most ``SAMPLE_SIZE`` rows that share a vector dimension."""
    dimensions = batch["vector"].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        group = batch.filter(dimensions == dimension)
        yield from (
            group.slice(start, SAMPLE_SIZE)
            for start in range(0, len(group), SAMPLE_SIZE)
        )


def _sample_unit_vectors(nodes: DataFrame, num_nodes: int) -> list[np.ndarray]:
    """Sample up to ``SAMPLE_SIZE`` unit vectors by hash and return one matrix per dimension."""
    hash_col = xxhash64("vector")
    sampled = nodes.select("vector").filter(
        pmod(hash_col, max(1, num_nodes // SAMPLE_SIZE // 2)) == 0
    )
    batches = (
        sampled.orderBy(hash_col)
        .limit(SAMPLE_SIZE)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    return [
        _l2_normalize(chunk["vector"])
        for batch in batches
        for chunk in _split_by_dimension(batch)
    ]


def _median_cosine(sample: list[np.ndarray]) -> float:
    cosines = [
        (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)] for matrix in sample
    ]
    return float(np.median(np.concatenate([[0.0], *cosines])))


def _find_centroids(
    unit_vectors: np.ndarray, min_cosine: float, min_size: float
) -> Iterator[np.ndarray]:
    """Yield unit centroids of neighbourhoods with at least ``min_size`` vectors, largest first."""
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    while (
        members := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= min_size:
        direction = unit_vectors[members].sum(axis=0)
        yield direction / np.linalg.norm(direction)
        adjacency[:, members] = False


def _with_cliques(
    nodes: DataFrame, centroids: list[np.ndarray], min_cosine: float
) -> DataFrame:
    """Add ``clique``: the index of a centroid within half the maximum angle, or null if none."""
    if not centroids:
        return nodes.withColumn("clique", lit(None).cast("int"))
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def assign_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (part for batch in batches for part in _split_by_dimension(batch)):
            unit_vectors = _l2_normalize(chunk["vector"])
            cliques = np.full(len(chunk), -1)
            for clique_id, centroid in reversed(list(enumerate(centroids))):
                if len(centroid) == unit_vectors.shape[1]:
                    cliques[unit_vectors @ centroid >= half_angle_cosine] = clique_id
            yield _batch_to_columns(chunk) | {
                "clique": pa.array(cliques, mask=cliques < 0)
            }

    return checkpoint_and_cleanup(
        map_batches(
            nodes, assign_cliques, f"{nodes.schema.toNullable().toDDL()}, clique int"
        )
    )


def _link_within_cliques(nodes: DataFrame) -> DataFrame:
    """Count each member's intra-clique ``links`` and set ``other`` to the clique's minimum node."""
    members = nodes.dropna(subset="clique")
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("all")
    )
    link_count = (col("all") - col("copies")).alias("links")
    return members.join(broadcast(cliques), "clique").select(
        "node", "other", link_count
    )


def _batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def _search_section(
    nodes: DataFrame,
    forest: Forest,
    section: Section,
    leaf_size: int,
    min_cosine: float,
) -> DataFrame:
    """Return each ``node``, its ``links`` count in the section and a connected node ``other``."""
    tiled = assign_tiles(
        nodes, partial(_assign_leaves, forest=forest, section=section), leaf_size
    )
    compare = partial(_compare_in_tiles, forest=forest, min_cosine=min_cosine)
    return map_groups(
        tiled, TILE_KEY, compare, "node bigint, other bigint, links bigint"
    )


def _assign_leaves(nodes: DataFrame, forest: Forest, section: Section) -> DataFrame:
    """Emit one row per node and leaf in the section, adding ``tree`` and ``bucket`` (leaf hash)."""

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (part for batch in batches for part in _split_by_dimension(batch)):
            unit_vectors = _l2_normalize(chunk["vector"])
            for tree in section.trees:
                rows, leaves = forest.descend(unit_vectors, tree)
                in_section = leaves % section.shares == section.share
                leaf_cols = {
                    "tree": np.full(in_section.sum(), tree),
                    "bucket": leaves[in_section],
                }
                yield _batch_to_columns(chunk.take(rows[in_section])) | leaf_cols

    schema = f"{nodes.schema.toNullable().toDDL()}, tree int, bucket bigint"
    return map_batches(nodes, route_to_leaves, schema)


def _compare_in_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, forest: Forest, min_cosine: float
) -> Columns:
    """Count links not covered by an earlier leaf and merge their endpoints' components."""
    nodes, copies, trees, leaves = (
        batch[name].to_numpy() for name in ("node", "copies", "tree", "bucket")
    )
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    dimensions = batch["vector"].value_lengths().to_numpy()
    tile_ids = runs.run_indices(bounds)
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        group = batch.take(rows)
        unit_vectors = _l2_normalize(group["vector"])
        for pairs in _find_similar_pairs(
            group, unit_vectors, runs.find_group_bounds(tile_ids[rows]), min_cosine
        ):
            edges = rows[pairs]
            left, right = edges[
                :,
                forest.meet_first(
                    unit_vectors, pairs, trees[edges[0]], leaves[edges[0]]
                ),
            ]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            merge_components(roots, left, right)
    has_links = degrees > 0
    return {
        "node": nodes[has_links],
        "other": nodes[roots[has_links]],
        "links": degrees[has_links],
    }


def _find_similar_pairs(
    batch: pa.RecordBatch,
    unit_vectors: np.ndarray,
    bounds: np.ndarray,
    min_cosine: float,
) -> Iterator[np.ndarray]:
    """Yield (2, n) chunks of similar row pairs not covered by a clique or another tile."""
    cliques = batch["clique"].fill_null(-1).to_numpy()
    parts = batch["part"].to_numpy()
    is_diagonal_tile = batch["low_part"].to_numpy() == batch["high_part"].to_numpy()
    buffer, num_pairs = [], 0
    for start, end in pairwise(bounds.tolist()):
        tile = unit_vectors[start:end]
        buffer.append(start + np.argwhere(tile @ tile.T >= min_cosine))
        num_pairs += len(buffer[-1])
        if num_pairs >= _PAIRS_PER_CHUNK or end == len(unit_vectors):
            left, right = pairs = np.concatenate(buffer).T
            same_clique = (cliques[left] == cliques[right]) & (cliques[left] >= 0)
            belongs_to_tile = is_diagonal_tile[left] | (parts[left] != parts[right])
            yield pairs[:, (left < right) & belongs_to_tile & ~same_clique]
            buffer, num_pairs = [], 0
