"""Text quality classification with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a few features, transformed to be closer to normally distributed. Each class
is modelled as a Gaussian whose covariance is shrunk toward the pooled covariance and then toward
the diagonal of the overall covariance. The score is derived from the log-likelihood ratio. Moments
are computed as Spark aggregates over all labelled rows, without sampling.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from feedgauge.llm import runs
from feedgauge.llm.batches import Columns, apply_text_udf
from feedgauge.llm.frames import checkpoint_and_cleanup, with_struct_fields
from feedgauge.llm.samples import clean_binary_labels
from feedgauge.llm.text import Words, encode_characters
from feedgauge.operators.joins import fits_broadcast

FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "repeated_words",
    "top_word",
    "doubled_words",
    "repeated_triples",
)

_CHAR_CLASSES = _SPACE, _NEWLINE, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = (
    range(7)
)

# Punctuation expected in ordinary prose. Any other punctuation counts as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”«»¿。、，"

# Variance floor, so the Cholesky factorisation succeeds when a feature is constant in training.
_MIN_VARIANCE = 1e-4


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURE_NAMES`` per text, applying log1p to sizes and arcsine-sqrt to ratios."""
    num_texts = len(texts)
    char_classes, bounds = encode_characters(texts, _classify_char)
    bin_ids = runs.run_indices(bounds) * len(_CHAR_CLASSES) + char_classes
    char_counts = (
        np.bincount(bin_ids, minlength=num_texts * len(_CHAR_CLASSES))
        .reshape(num_texts, -1)
        .T
    )
    non_space_counts = char_counts[_SMALL:].sum(axis=0)

    words = Words.of(texts)
    vocab, word_ids = words.distinct()
    doc_indices = runs.run_indices(words.bounds)
    doc_word_keys = doc_indices * len(vocab) + word_ids
    unique_keys, term_counts = np.unique(doc_word_keys, return_counts=True)
    term_docs = unique_keys // max(len(vocab), 1)
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, term_docs, term_counts)
    doubled_word_docs = doc_indices[1:][doc_word_keys[1:] == doc_word_keys[:-1]]
    # Store the document index in the low bits of each trigram hash to recover it after sorting.
    trigrams = runs.SliceHasher(doc_word_keys.view(np.uint64)).windows(3).view(np.int64)
    mask = (1 << num_texts.bit_length()) - 1
    trigrams = np.sort(trigrams & ~mask | doc_indices[:-2])
    repeated_trigram_docs = trigrams[1:][trigrams[1:] == trigrams[:-1]] & mask

    def arcsine_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))

    features = {
        "words": np.log1p(words.counts),
        "word_length": np.log1p(non_space_counts / np.maximum(words.counts, 1)),
        "line_length": np.log1p(words.counts / (char_counts[_NEWLINE] + 1)),
        "capitals": arcsine_ratio(char_counts[_CAPITAL], non_space_counts),
        "digits": arcsine_ratio(char_counts[_DIGIT], non_space_counts),
        "punctuation": arcsine_ratio(char_counts[_PUNCTUATION], non_space_counts),
        "symbols": arcsine_ratio(char_counts[_SYMBOL], non_space_counts),
        "repeated_words": arcsine_ratio(
            np.bincount(term_docs, term_counts - 1, num_texts), words.counts
        ),
        "top_word": arcsine_ratio(np.maximum(max_term_counts - 1, 0), words.counts),
        "doubled_words": arcsine_ratio(
            np.bincount(doubled_word_docs, minlength=num_texts), words.counts
        ),
        "repeated_triples": arcsine_ratio(
            np.bincount(repeated_trigram_docs, minlength=num_texts), words.counts
        ),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal, stored as its mean and its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density at each point, up to an additive constant."""
        squared_mahalanobis = np.square((points - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitener)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional densities for labels 0 and 1, and the prior log odds of label 1."""

    bad: Gaussian
    good: Gaussian
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        shrinkage: float = 0.05,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> QualityModel:
        """Fit on every row of ``docs`` whose id has a label; see :func:`clean_binary_labels`.

        ``pooling`` weights the pooled covariance and ``shrinkage`` weights the diagonal target.
        If either class is missing, every text is scored with the Laplace-smoothed proportion of
        label 1, which is 0.5 when there are no labels.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("Needed: 0 <= pooling <= 1 and 0 < shrinkage <= 1")
        valid_labels = checkpoint_and_cleanup(
            clean_binary_labels(labels, id_col, label_col)
        )
        texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        if fits_broadcast(valid_labels):
            # Prefilter with a broadcast semi join to skip feature extraction for unlabelled texts.
            texts = texts.join(broadcast(valid_labels), "id", "left_semi")
        moments = _compute_moments(
            texts.select("id", _features_column("text")).join(valid_labels, "id")
        )
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        prior = math.log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            standard_normal = Gaussian.of(
                np.zeros(len(FEATURE_NAMES)), np.eye(len(FEATURE_NAMES))
            )
            return cls(standard_normal, standard_normal, prior)

        means = sums / counts[:, None]
        scatters = products - sums[:, :, None] * means[:, None, :]
        pooled_cov = scatters.sum(axis=0) / counts.sum()
        overall_var = (
            np.diag(products.sum(axis=0)) / counts.sum()
            - (sums.sum(axis=0) / counts.sum()) ** 2
        )
        blended_covs = (1 - pooling) * scatters / counts[
            :, None, None
        ] + pooling * pooled_cov
        shrunk_covs = (1 - shrinkage) * blended_covs + shrinkage * np.diag(
            overall_var + _MIN_VARIANCE
        )
        return cls(*map(Gaussian.of, means, shrunk_covs), prior)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability of label 1. Null and empty texts are scored
        on an all-zero feature vector.
        """
        score_fn = partial(_score_texts, bad=self.bad, good=self.good, prior=self.prior)
        return with_struct_fields(
            docs, apply_text_udf(score_fn, "score double", text_col)
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        wrapped = docs.select(
            col(text_col).alias("text"), struct("*").alias("document")
        )
        return (
            self.score(wrapped).filter(col("score") >= threshold).select("document.*")
        )


def _score_texts(
    texts: pa.Array, bad: Gaussian, good: Gaussian, prior: float
) -> Columns:
    features = extract_text_features(texts)
    log_odds = good.log_density(features) - bad.log_density(features) + prior
    return {"score": np.exp(-np.logaddexp(0, -log_odds))}


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if category[0] == "N":
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _features_column(text_col: str) -> Column:
    def extract_feature_lists(texts: pa.Array) -> Columns:
        bounds = len(FEATURE_NAMES) * np.arange(len(texts) + 1)
        return {"point": runs.to_lists(extract_text_features(texts).ravel(), bounds)}

    return apply_text_udf(extract_feature_lists, "point array<double>", text_col)[
        "point"
    ].alias("point")


def _compute_moments(labelled: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, *point)`` per label: count, sums and cross products."""
    terms = [lit(1.0), *[col("point")[i] for i in range(len(FEATURE_NAMES))]]
    rows, columns = np.triu_indices(len(terms))
    products = [F.sum(terms[row] * terms[column]) for row, column in zip(rows, columns)]
    moments = np.zeros((2, len(terms), len(terms)))
    for label, *sums in labelled.groupBy("label").agg(*products).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return moments
