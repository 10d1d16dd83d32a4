"""NumPy helpers for ragged arrays: short sequences (runs) stored contiguously in one flat array.

Run ``i`` is ``values[bounds[i]:bounds[i + 1]]``, as in an Arrow list array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio. The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sum_by_run(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run as float64. Empty runs sum to zero."""
    sums = np.zeros(len(bounds) - 1)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever a key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each group of consecutive elements with equal keys."""
    return np.append(np.flatnonzero(key_change_mask(*keys)), len(keys[0]))


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and bounds of an Arrow list array. Null lists become empty runs."""
    return lists.flatten(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each run as raw bytes, which Spark transfers much faster than a numeric array."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binaries(binaries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array, which must have no nulls."""
    binaries = binaries.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to uint64 values, so any subset of the bits is usable as a hash."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(32))


class SliceHasher:
    """Position-independent polynomial hash of any slice of an integer array, in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers(_HASH_BASE, len(values)), out=self._sums[1:])
        self._shifts = self._powers(pow(_HASH_BASE, -1, 2**64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` values, indexed by start position."""
        return mix64((self._sums[width:] - self._sums[:-width]) * self._shifts[:-width])

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))
