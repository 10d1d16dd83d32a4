"""Random-projection spill trees: leaf assignment and forest sizing.

Each node splits on a random hyperplane through the origin, and vectors near it go to both children.
Hyperplanes are derived from the seed and the node's path, so trees are never built or stored, and
the probability that two vectors share a leaf depends only on their angle. A large cluster of
near-duplicates therefore cannot bias the splits and end up replicated at every level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np

from feedgauge.llm import runs

# Size of the hyperplane pool, large enough that a path rarely uses the same one twice.
_PLANES = 4096
_MIN_TREES = 8

# Above this typical similarity, the extra separation from deeper trees is not worth the cost.
_MAX_TYPICAL_COSINE = 0.5

# Quantization steps for vectors and hyperplanes. They make projections in up to 16,000 dimensions
# exact in single precision, so leaf assignment is deterministic across machines.
_VECTOR_GRID, _PLANE_GRID = 2**-12, 2**-5


@dataclass(frozen=True)
class Section:
    """The subset of leaves in ``trees`` for which ``leaf_hash % shares == share``."""

    trees: range
    share: int
    shares: int


@dataclass(frozen=True)
class Forest:
    """A spill-tree forest. ``spill`` is the mean fraction of vectors sent to both children."""

    trees: int
    depth: int
    spill: float
    seed: int
    _planes: dict[int, np.ndarray] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def plan(
        cls,
        num_leaves: float,
        typical_cosine: float,
        min_cosine: float,
        recall: float,
        spill: float,
        seed: int,
    ) -> Forest:
        """Size a forest so that about one in ``num_leaves`` typical pairs collides per tree, and a
        pair at exactly ``min_cosine`` collides in some tree with probability at least ``recall``.
        """
        typical_prob = _collision_probability(
            min(max(typical_cosine, 0.0), _MAX_TYPICAL_COSINE), spill
        )
        depth = max(
            1, math.ceil(math.log(max(num_leaves, 1)) / -math.log(typical_prob))
        )
        miss_prob = max(1 - _collision_probability(min_cosine, spill) ** depth, 1e-9)
        num_trees = math.ceil(math.log(1 - recall) / math.log(miss_prob))
        return cls(max(num_trees, _MIN_TREES), depth, spill, seed)

    def sections(self, max_copies: float) -> list[Section]:
        """Split the leaves into sections averaging at most ``max_copies`` copies of each vector."""
        copies_per_tree = (1 + self.spill) ** self.depth
        trees_per_section = max(1, int(max_copies / copies_per_tree))
        num_shards = math.ceil(copies_per_tree / max_copies)
        return [
            Section(
                range(self.trees)[start : start + trees_per_section], shard, num_shards
            )
            for start in range(0, self.trees, trees_per_section)
            for shard in range(num_shards)
        ]

    def descend(
        self, unit_vectors: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors through a tree and return sorted row indices and their leaf hashes."""
        num_vectors, dimension = unit_vectors.shape
        unit_vectors = _quantize(unit_vectors, _VECTOR_GRID)
        planes = self._normals(dimension)
        margin = _spill_margin(self.spill)
        rows = np.arange(num_vectors)
        nodes = runs.mix64(np.full(num_vectors, dimension << 32 | tree, np.uint64))
        for _ in range(self.depth):
            projections = np.einsum(
                "ij,ij->i", unit_vectors[rows], planes[nodes % _PLANES]
            )
            below = projections < margin
            above = projections >= -margin
            rows = np.concatenate([rows[below], rows[above]])
            nodes = runs.mix64(np.concatenate([nodes[below] + 1, nodes[above] + 2]))
        order = np.argsort(rows)
        return rows[order], nodes[order].view(np.int64)

    def meet_first(
        self,
        unit_vectors: np.ndarray,
        pairs: np.ndarray,
        trees: np.ndarray,
        leaves: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair's given leaf is its first collision, ordered by tree and hash.

        Each column of ``pairs`` holds two row indices into ``unit_vectors``. Pairs are routed
        through the trees again until they collide, which happens early for similar vectors.
        """
        is_first = np.ones(len(trees), bool)
        for tree in range(self.trees):
            pending = np.flatnonzero(is_first & (trees >= tree))
            if not len(pending):
                break
            unique_rows, inverse = np.unique(pairs[:, pending], return_inverse=True)
            left, right = inverse.reshape(2, -1)
            rows, leaf_hashes = self.descend(unit_vectors[unique_rows], tree)
            bounds = runs.find_group_bounds(rows)
            counts = np.diff(bounds)[left]
            left_leaves = leaf_hashes[runs.concat_ranges(bounds[left], counts)]
            pair_ids = np.repeat(pending, counts)
            # Leaf ids are hashes, so adding the row index gives a composite (leaf, row) key.
            is_shared = np.isin(
                left_leaves + np.repeat(right, counts), leaf_hashes + rows
            )
            is_earlier = (tree < trees[pair_ids]) | (left_leaves < leaves[pair_ids])
            is_first[pair_ids[is_shared & is_earlier]] = False
        return is_first

    def _normals(self, dimension: int) -> np.ndarray:
        """Return cached hyperplane normals that give unit vectors standard normal projections."""
        if dimension not in self._planes:
            rng = np.random.default_rng([self.seed, dimension])
            normals = rng.standard_normal((_PLANES, dimension), np.float32)
            self._planes[dimension] = _quantize(normals, _PLANE_GRID)
        return self._planes[dimension]


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    return (np.rint(values / step) * step).astype(np.float32)


def _spill_margin(spill: float) -> float:
    return NormalDist().inv_cdf((1 + spill) / 2)


def _collision_probability(cosine: float, spill: float) -> float:
    """Return the probability that two unit vectors with this cosine share a side of one split."""
    normal = NormalDist()
    margin = _spill_margin(spill)
    step = 0.002
    std = math.sqrt(max(1 - cosine**2, 1e-18))
    projections = np.arange(margin + step / 2, 8, step)
    miss_densities = (
        normal.pdf(x) * normal.cdf((-margin - cosine * x) / std) for x in projections
    )
    return 1 - 2 * step * math.fsum(miss_densities)
