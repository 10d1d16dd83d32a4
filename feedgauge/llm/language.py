"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel of two texts is the number of distinct character n-grams they
share, up to a maximum length, divided by the geometric mean of their distinct n-gram counts. The
Nystroem method represents each text by its kernel values against a few *landmark* texts, and a
one-vs-rest ridge regression is fitted per language. The kernel is a product of presence matrices,
so the landmark weights can be converted to n-gram weights, and each batch is scored with a single
matrix product over the n-grams it contains.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feedgauge.llm import runs
from feedgauge.llm.batches import Columns, apply_text_udf, iter_chunks, share
from feedgauge.llm.frames import with_struct_fields
from feedgauge.llm.samples import balanced_sample, get_text_metadata
from feedgauge.llm.text import encode_characters, fold_case

UNDETERMINED = "und"

# Hash bits that identify an n-gram. The remaining bits of a 32-bit key hold the text index.
_GRAM_BITS = 20
_MULTIPLIER = np.uint32(0x9E3779B1)

# Cells per dense block of the landmark presence matrix, and texts per matrix product.
_BLOCK_CELLS = 2**22
_BATCH_TEXTS = 32

# Characters per sort, chosen so that their n-grams fit in the L1 cache.
_SORT_CHARACTERS = 2**11

_GAP = ord(" ")
_MARK = 1 << 21


@dataclass(frozen=True)
class NgramSets:
    """The distinct n-grams of each text in a batch. Texts without letters have none."""

    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, longest: int) -> NgramSets:
        """Extract case-insensitive n-grams, collapsing separators between words to one space."""
        chunks = [
            _extract_chunk_ngrams(texts[rows], longest) for rows in iter_chunks(texts)
        ]
        ngrams, counts = (np.concatenate(arrays) for arrays in zip(*chunks))
        return cls(ngrams, runs.lengths_to_bounds(counts))

    @property
    def scales(self) -> np.ndarray:
        """Per-text L2 normalization factors, so that dot products of rows are kernel values."""
        return (np.maximum(np.diff(self.bounds), 1) ** -0.5).astype(np.float32)

    def blocks(self, ngram_index: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield the transposed presence matrix in blocks. ``ngram_index`` maps n-grams to rows."""
        scales = self.scales
        texts_per_block = max(1, _BLOCK_CELLS // width)
        for start in range(0, len(scales), texts_per_block):
            bounds = self.bounds[start : start + texts_per_block + 1]
            text_indices = runs.run_indices(bounds)
            block = np.zeros((width, len(bounds) - 1), np.float32)
            block[ngram_index[self.grams[bounds[0] : bounds[-1]]], text_indices] = (
                scales[start + text_indices]
            )
            yield block

    def times(self, ngram_index: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply the presence matrix by ``weights``. ``ngram_index`` maps n-grams to weight rows.

        Each batch reads only the rows for its own n-grams, regardless of the model size.
        """
        products = []
        for start in range(0, len(self.bounds) - 1, _BATCH_TEXTS):
            bounds = self.bounds[start : start + _BATCH_TEXTS + 1]
            ngrams = self.grams[bounds[0] : bounds[-1]]
            unique_rows, inverse = _factorize(ngram_index.take(ngrams), len(weights))
            batch = np.zeros((len(bounds) - 1, len(unique_rows)), np.float32)
            batch.ravel()[runs.run_indices(bounds) * len(unique_rows) + inverse] = 1
            products.append(batch @ weights.take(unique_rows, axis=0))
        return np.vstack(products) * self.scales[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed character n-grams.

    ``weights`` has one column per language and one row per landmark n-gram, looked up through
    ``columns``. All other n-grams share a row of zeros, so there are at most about 2**20 rows.
    """

    languages: list[str]
    longest: int
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        longest: int = 4,
        landmarks: int = 256,
        ridge: float = 1e-3,
        max_rows: int = 4000,
        max_bytes: int = 2**24,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageModel:
        """Fit on a :func:`balanced_sample` limited by ``max_rows`` and ``max_bytes``.

        The first sampled rows are used as landmarks. Rows with a null language or no letters are
        excluded from training. If no rows remain, the model predicts ``und`` for every text.
        """
        docs_with_letters = docs.filter(_has_letter(col(text_col)))
        metadata = get_text_metadata(docs_with_letters, text_col, label=lang_col)
        sample = balanced_sample(docs, text_col, metadata, max_rows, max_bytes)
        if not sample.num_rows:
            return cls(
                [],
                longest,
                np.zeros(2**_GRAM_BITS, np.int32),
                np.zeros((1, 1), np.float32),
            )
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)

        landmark_ngrams = NgramSets.of(sample["text"][:landmarks], longest)
        vocab = np.unique(landmark_ngrams.grams)
        ngram_index = np.full(2**_GRAM_BITS, len(vocab), np.int32)
        ngram_index[vocab] = np.arange(len(vocab))
        sample_ngrams = NgramSets.of(sample["text"], longest)
        width = len(vocab) + 1
        kernel = np.hstack(
            [
                sample_ngrams.times(ngram_index, block)
                for block in landmark_ngrams.blocks(ngram_index, width)
            ]
        )
        dual_coefs = _fit_nystroem_ridge(
            kernel.astype(np.float64), np.eye(len(languages))[labels], ridge
        )

        weights = np.zeros((width, len(languages)), np.float32)
        for block in landmark_ngrams.blocks(ngram_index, width):
            block_coefs, dual_coefs = np.split(dual_coefs, [block.shape[1]])
            weights += block @ block_coefs.astype(np.float32)
        return cls(languages.tolist(), longest, ngram_index, weights)

    def identify(self, texts: pa.Array) -> Columns:
        ngrams = NgramSets.of(texts, self.longest)
        scores = ngrams.times(self.columns, self.weights).astype(np.float64)
        clipped_scores = np.maximum(scores, 1e-9)
        can_predict = (np.diff(ngrams.bounds) > 0) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(
                np.where(can_predict, scores.argmax(axis=1), len(self.languages))
            ),
            "score": np.where(
                can_predict, clipped_scores.max(axis=1) / clipped_scores.sum(axis=1), 0
            ),
        }

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, its fraction of the summed positive regression outputs.

        Ties go to the language that sorts first. Null texts and texts without letters get ``und``
        with a score of 0.
        """
        model = share(docs.sparkSession, self)
        schema = "lang_pred string, score double"
        return with_struct_fields(
            docs, apply_text_udf(lambda t: model.value.identify(t), schema, text_col)
        )


def _has_letter(text: Column) -> Column:
    """Check for a letter, trying a short prefix first because ``rlike`` decodes its whole input."""
    return text.substr(1, 32).rlike(r"\p{L}") | text.rlike(r"\p{L}")


def _fit_nystroem_ridge(
    kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit the landmark weights. ``kernel`` has shape (texts, landmarks), landmark rows first."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: kernel.shape[1]])
    above_cutoff = eigenvalues > 1e-5 * eigenvalues[-1]
    whitener = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    features = kernel @ whitener
    normal_matrix = features.T @ features + ridge * len(features) * np.eye(
        above_cutoff.sum()
    )
    return whitener @ np.linalg.solve(normal_matrix, features.T @ targets)


def _factorize(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in order of first appearance, and the inverse indices.

    Values are below ``size``, so they index a lookup table, which is faster than
    ``dictionary_encode``.
    """
    index = values.astype(np.intp)
    positions = np.arange(len(values), dtype=np.int32)
    # Only entries for these values are used: set to the first position, then to the inverse index.
    lookup = np.empty(size, np.int32)
    lookup[index] = len(values)
    np.minimum.at(lookup, index, positions)
    distinct = values.compress(lookup[index] == positions)
    lookup[distinct] = np.arange(len(distinct))
    return distinct, lookup[index]


def _letter_code(character: str) -> int:
    category = unicodedata.category(character)[0]
    return (
        fold_case(character)
        if category == "L"
        else ord(character) | _MARK if category == "M" else _GAP
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized character codes and per-text bounds. Texts without letters become empty."""
    # Pad each text with a separator at both ends, and collapse consecutive separators.
    empty, separator = pa.array(["", " "], texts.type)
    padded = pc.binary_join_element_wise(empty, texts.fill_null(""), empty, separator)
    codes, bounds = encode_characters(padded, _letter_code)
    has_letter = runs.sum_by_run((codes != _GAP) & (codes < _MARK), bounds) > 0
    keep_mask = runs.key_change_mask(codes) | (codes != _GAP)
    keep_mask[bounds[:-1]] = True
    keep_mask &= np.repeat(has_letter, np.diff(bounds))
    return codes[keep_mask], bounds - np.searchsorted(
        np.flatnonzero(~keep_mask), bounds
    )


def _hash_ngrams(codes: np.ndarray, bounds: np.ndarray, longest: int) -> np.ndarray:
    """Hash the n-grams starting at each character, returning one row per n-gram length.

    An n-gram that would overrun its text is replaced by the unigram, which adds no new feature.
    """
    ngrams = np.empty((longest, len(codes)), np.uint32)
    hashes = np.zeros_like(codes)
    for shift, row in enumerate(ngrams):
        hashes = hashes[: len(codes[shift:])]
        hashes ^= hashes >> 15
        hashes += codes[shift:]
        hashes *= _MULTIPLIER
        np.right_shift(hashes, 32 - _GRAM_BITS, out=row[: len(hashes)])
        tail_lengths = np.minimum(np.diff(bounds), shift)
        tail_indices = runs.concat_ranges(bounds[1:] - tail_lengths, tail_lengths)
        row[tail_indices] = ngrams[0, tail_indices]
    return ngrams


def _extract_chunk_ngrams(
    texts: pa.Array, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams and their count, for a chunk of at most 2,048 texts."""
    codes, bounds = _encode_words(texts)
    key_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _GRAM_BITS
    keys = _hash_ngrams(codes, bounds, longest)
    keys |= np.repeat(key_prefixes[:-1], np.diff(bounds))

    # Duplicates only matter within a text, so deduplicate a few whole texts at a time.
    distinct = []
    group_bounds = runs.find_group_bounds(bounds[:-1] // _SORT_CHARACTERS)
    for start, end in pairwise(bounds[group_bounds].tolist()):
        sorted_keys = np.sort(keys[:, start:end], axis=None)
        distinct.append(sorted_keys.compress(runs.key_change_mask(sorted_keys)))
    keys = np.concatenate(distinct)
    return keys & 2**_GRAM_BITS - 1, np.diff(np.searchsorted(keys, key_prefixes))
