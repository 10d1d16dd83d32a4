"""Fuzzy hashing with the perfect binary Golay code, which has 4,096 codewords of 23 bits.

Every word is within Hamming distance 3 of exactly one codeword. A word's keys are the indices of
all codewords within distance *4*: one key, or six on the boundary of a Hamming sphere. Two words
that differ in at most two bits share a key: the nearest codeword to a word halfway between them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from feedgauge.llm import runs

WORD_BITS = 23
INDEX_BITS = 12
ERROR_TOLERANCE = 2

# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero for codewords."""
    for bit in range(WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _errors_by_syndrome() -> tuple[np.ndarray, np.ndarray]:
    """Return all error patterns of up to four bits, grouped by syndrome, and the group bounds."""
    bit_flips = [
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    ]
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_flips])
    syndromes = _syndromes(errors)
    return errors[np.argsort(syndromes, kind="stable")], runs.lengths_to_bounds(
        np.bincount(syndromes)
    )


_ERRORS, _ERROR_BOUNDS = _errors_by_syndrome()

MEAN_KEYS = len(_ERRORS) / 2**_CHECK_BITS


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys of all ``words`` and the number of keys per word."""
    syndromes = _syndromes(words)
    counts = np.diff(_ERROR_BOUNDS)[syndromes]
    codewords = (
        np.repeat(words, counts)
        ^ _ERRORS[runs.concat_ranges(_ERROR_BOUNDS[syndromes], counts)]
    )
    return codewords >> _CHECK_BITS, counts
