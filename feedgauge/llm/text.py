"""Vectorized tokenization of a batch of texts into words, terms or characters.

A *word* is a token delimited by ASCII whitespace, with no normalization. A *term* is a lowercased
run of letters, marks and digits, or a single character of a script that is written without spaces.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedgauge.llm import runs

# Marks a character that forms a term on its own. Sits above the 21 bits used by code points.
_STANDALONE_FLAG = 1 << 21


@dataclass(frozen=True)
class Words:
    """A flat array of the words in a batch of texts, with per-text offsets in ``bounds``."""

    values: pa.StringArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        tokens, bounds = runs.from_lists(pc.ascii_split_whitespace(texts))
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        if non_empty.all():
            return cls(tokens, bounds)
        return cls(tokens.filter(non_empty), runs.lengths_to_bounds(non_empty)[bounds])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        distinct_words, indices = self.distinct()
        word_bytes = distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            indices
        ]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, end)`` range as UTF-8, joined by single spaces."""
        data, offsets = runs.from_binaries(self.values)
        joined = np.insert(data, offsets[1:], ord(" ")).tobytes()
        byte_starts = offsets[starts] + starts
        byte_ends = np.maximum(offsets[ends] + ends - 1, byte_starts)
        return map(
            joined.__getitem__, map(slice, byte_starts.tolist(), byte_ends.tolist())
        )


@dataclass(frozen=True)
class Terms:
    """Term hashes for a batch of texts, with each term's character span within its text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        codes, text_bounds = encode_characters(texts, _term_code)
        in_term = codes > 0
        can_merge = (codes > 0) & (codes < _STANDALONE_FLAG)
        continues_term = np.zeros(len(codes) + 1, bool)
        continues_term[1:-1] = can_merge[1:] & can_merge[:-1]
        continues_term[text_bounds] = False
        starts = np.flatnonzero(in_term & ~continues_term[:-1])
        ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
        bounds = np.searchsorted(starts, text_bounds)
        offsets = np.repeat(text_bounds[:-1], np.diff(bounds))
        return cls(
            runs.SliceHasher(codes)(starts, ends),
            bounds,
            starts - offsets,
            ends - offsets,
        )


def lookup_vocab_indices(vocabulary: pa.Array, distinct_words: pa.Array) -> np.ndarray:
    """Return the vocabulary index of each distinct word, or -1 if it is out of vocabulary.

    The hash table is built on ``distinct_words`` to avoid the memory cost of building one on a
    large vocabulary.
    """
    query_indices = (
        pc.index_in(vocabulary, value_set=distinct_words).fill_null(-1).to_numpy()
    )
    vocab_indices = np.full(len(distinct_words), -1)
    vocab_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
        query_indices >= 0
    )
    return vocab_indices


def encode_characters(
    texts: pa.Array, encode_fn: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode every character, returning the codes and per-text offsets.

    ``encode_fn`` is called once per distinct character.
    """
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    observed = np.flatnonzero(lookup)
    lookup[observed] = [encode_fn(chr(code_point)) for code_point in observed.tolist()]
    return lookup[code_points], runs.lengths_to_bounds(
        [len(string) for string in strings]
    )


def fold_case(character: str) -> int:
    """Return a case-folded code point, shared by a letter's uppercase and lowercase forms."""
    upper = character.upper()
    return ord((upper if len(upper) == 1 else character).lower()[0])


def _term_code(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_wide = unicodedata.east_asian_width(character) == "W"
    return fold_case(character) | (_STANDALONE_FLAG if is_wide else 0)
