"""Test the random-projection forest against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm.embeddings import find_near_duplicate_vectors
from feedgauge.llm.forest import Forest
from tests.llm.support import find_connected_components
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def table(spark):
    def create_embeddings(vectors, ids=None, kind=pa.float64()):
        ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
        columns = {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(kind))}
        return spark.createDataFrame(
            pa.table(columns | dict.fromkeys(["node", "kept"], ids))
        )

    return create_embeddings


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def find_similar_pairs(vectors: np.ndarray) -> np.ndarray:
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    np.fill_diagonal(is_similar, False)
    return is_similar


@pytest.mark.parametrize("closeness", [0.95, 0.995], ids=["loose", "with a clique"])
def test_counts_links_once_in_cluster_of_near_and_exact_duplicates(table, closeness):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(200, 32)))
    cluster = generate_vectors_at_cosine(
        np.repeat(base_vectors[:1], 150, axis=0), closeness, rng
    )
    near_threshold = generate_vectors_at_cosine(
        np.repeat(base_vectors[:1], 30, axis=0), 0.905, rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            near_threshold,
            cluster[:20],
            cluster[:5],
            3 * base_vectors[5:9],
        ]
    )
    is_similar = find_similar_pairs(vectors)
    ids = rng.permutation(len(vectors)).tolist()
    components = find_connected_components(ids, lambda a, b: is_similar[a, b])
    expected = [
        (i, n, c, i == c)
        for i, n, c in zip(ids, is_similar.sum(axis=1).tolist(), components)
    ]
    actual = find_near_duplicate_vectors(
        table(vectors, ids), recall=1 - 1e-6, leaf_size=32
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("common_direction", [0.0, 0.8])
def test_recall_of_pairs_just_above_the_threshold(table, common_direction):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1500, 64)) + common_direction)
    above_threshold = generate_vectors_at_cosine(base_vectors[:1000], 0.9001, rng)
    below_threshold = generate_vectors_at_cosine(base_vectors[1000:], 0.8999, rng)
    vectors = np.vstack([base_vectors, above_threshold, below_threshold]).astype(
        np.float32
    )
    true_link_counts = find_similar_pairs(vectors.astype(np.float64)).sum(axis=1)
    actual = find_near_duplicate_vectors(
        table(vectors, kind=pa.float32()), leaf_size=64
    )
    link_counts = actual.orderBy("vec_id").toArrow()["n_links"].to_numpy()
    assert (link_counts <= true_link_counts).all()
    assert link_counts.sum() >= 0.97 * true_link_counts.sum() > 0


def test_billion_vector_forest_maintains_recall_and_counts_links_once():
    rng = np.random.default_rng(2)
    forest = Forest.plan(1e9 / 256, 0.0, 0.9, recall=0.99, spill=0.08, seed=0)
    base_vectors = l2_normalize(rng.normal(size=(200, 64)))
    sides = [base_vectors, generate_vectors_at_cosine(base_vectors, 0.9, rng)]
    collisions = sorted(
        (pair, tree, leaf)
        for tree in range(forest.trees)
        for pair, leaf in set.intersection(
            *(set(zip(*forest.descend(s, tree))) for s in sides)
        )
    )
    pairs, trees, leaves = np.array(collisions).T
    recalled_pairs, first_indices = np.unique(pairs, return_index=True)
    assert len(recalled_pairs) >= 0.96 * 200
    is_first_collision = forest.meet_first(
        np.vstack(sides), np.array([pairs, pairs + 200]), trees, leaves
    )
    assert np.flatnonzero(is_first_collision).tolist() == first_indices.tolist()


@pytest.mark.parametrize("vectors, copies", [(1e4, 5), (1e9, 2)])
def test_sections_cover_each_leaf_once_with_bounded_replication(vectors, copies):
    forest = Forest.plan(vectors / 256, 0.0, 0.9, recall=0.99, spill=0.08, seed=0)
    unit_vectors = l2_normalize(np.random.default_rng(3).normal(size=(1000, 64)))
    leaves = [forest.descend(unit_vectors, tree)[1] for tree in range(forest.trees)]
    section_sizes = [
        sum(
            (leaves[tree] % section.shares == section.share).sum()
            for tree in section.trees
        )
        for section in forest.sections(copies)
    ]
    assert sum(section_sizes) == sum(map(len, leaves))
    assert max(section_sizes) <= 1.25 * copies * len(unit_vectors)


def test_splitting_trees_into_sections_preserves_results(table):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.normal(size=(150, 16)))
    vectors = table(
        np.vstack([base_vectors, generate_vectors_at_cosine(base_vectors, 0.92, rng)])
    )
    expected = rows_of(find_near_duplicate_vectors(vectors, leaf_size=128, spill=0.3))
    assert sum(n_links for _, n_links, _, _ in expected) >= 290
    actual = find_near_duplicate_vectors(
        vectors, leaf_size=128, spill=0.3, section_rows=1
    )
    assert_same_rows(actual, expected)


def test_handles_edge_case_vectors_and_ids(table):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    valid = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-320, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    actual = find_near_duplicate_vectors(
        table(invalid + valid, [*range(12), 20, 20, None, 21, 22, None])
    )
    expected = [(20, 3, 20, True)] * 2 + [(None, 3, 20, False), (21, 3, 20, False)]
    expected += [
        (22, 0, 22, True),
        (None, 0, None, True),
        *[(i, 0, i, True) for i in range(12)],
    ]
    assert_same_rows(actual, expected)


def test_links_pair_exactly_at_the_threshold(table):
    actual = find_near_duplicate_vectors(
        table([[4.0, 3.0], [5.0, 0.0]]), min_cosine=0.8
    )
    assert_same_rows(actual, [(0, 1, 0, True), (1, 1, 0, False)])


def test_handles_empty_input(table):
    assert rows_of(find_near_duplicate_vectors(table([]))) == []
