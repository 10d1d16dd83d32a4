"""A small convolutional text classifier (Kim, 2014), implemented and trained in NumPy.

A term's embedding is the sum of two hashed rows, so a term that collides with a predictive term in
one row can still be distinguished from it. Filters of several widths are convolved over the whole
text, max-pooled, and fed to a logistic output unit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from feedgauge.llm import runs

_BATCH_TEXTS = 32
_LEARNING_RATE = 0.05
_EMBEDDING_RATE = 0.02

# Prior probability that a term is a cue for label 1, and the assumed error rate of such a cue.
_CUE_PRIOR = 1e-3
_CUE_ERROR = 0.02


@dataclass
class ConvNet:
    """Binary text CNN. ``filters`` has one array per width, shaped (filters, width, dimensions)."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    thresholds: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        buckets: int = 2**19,
        dimensions: int = 8,
        widths: Sequence[int] = (1, 2, 3),
        filters_per_width: int = 8,
        epochs: int = 6,
        seed: int = 0,
    ) -> ConvNet:
        """Train on ``texts``, given as term hashes, by minibatch gradient descent on cross-entropy.

        Unless both labels occur, the model always predicts the add-one smoothed positive rate.
        """
        rng = np.random.default_rng(seed)
        num_filters = len(widths) * filters_per_width
        num_positives = int(labels.sum())
        shapes = [(filters_per_width, width, dimensions) for width in widths]
        net = cls(
            np.zeros((buckets, dimensions), np.float32),
            [
                rng.normal(0, (s[1] * s[2]) ** -0.5, s).astype(np.float32)
                for s in shapes
            ],
            np.zeros(num_filters, np.float32),
            np.zeros(num_filters, np.float32),
            np.array(
                [math.log((num_positives + 1) / (len(labels) - num_positives + 1))],
                np.float32,
            ),
        )
        if not 0 < num_positives < len(labels):
            return net
        net._start_from_cues(texts, labels, rng)
        adagrad_accumulators = [np.ones_like(param) for param in net._dense()]
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for batch in np.array_split(order, math.ceil(len(order) / _BATCH_TEXTS)):
                hashes = np.concatenate([texts[i] for i in batch])
                bounds = runs.lengths_to_bounds([len(texts[i]) for i in batch])
                dense_grads, rows, row_grads = net.gradients(
                    hashes, bounds, labels[batch]
                )
                np.subtract.at(net.embeddings, rows, _EMBEDDING_RATE * row_grads)
                for param, grad, accumulator in zip(
                    net._dense(), dense_grads, adagrad_accumulators, strict=True
                ):
                    accumulator += grad**2
                    param -= _LEARNING_RATE * grad / np.sqrt(accumulator)
        return net

    def probabilities(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each text's probability of label 1. ``bounds`` delimits the texts in ``hashes``."""
        batch = _PaddedBatch(self, hashes, bounds)
        pooled = [
            batch.peaks(batch.responses(filter_bank)) for filter_bank in self.filters
        ]
        return self._output(np.vstack(pooled).T)[1]

    def gradients(
        self, hashes: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the summed loss's dense gradients, and embedding row indices with their gradients."""
        batch = _PaddedBatch(self, hashes, bounds)
        pooled, max_positions = [], []
        for filter_bank in self.filters:
            feature_maps = batch.responses(filter_bank)
            pooled.append(batch.peaks(feature_maps))
            max_positions.append(batch.peak_places(feature_maps))
        activations, probs = self._output(np.vstack(pooled).T)
        errors = (probs - labels).astype(np.float32)
        pooled_grads = errors[:, None] * self.weights * (activations > 0)

        # Max pooling backpropagates the gradient to one window per text and filter.
        filter_grads, rows, row_grads = [], [], []
        for filter_bank, starts, grads in zip(
            self.filters, max_positions, np.hsplit(pooled_grads, len(max_positions))
        ):
            windows = starts[:, :, None] + np.arange(filter_bank.shape[1])
            filter_grads.append(
                np.einsum("tf,tfwd->fwd", grads, batch.vectors[windows])
            )
            is_term = batch.terms[windows] >= 0
            for term_rows in batch.rows:
                rows.append(term_rows[batch.terms[windows][is_term]])
                row_grads.append((grads[:, :, None, None] * filter_bank)[is_term])
        dense_grads = [
            *filter_grads,
            -pooled_grads.sum(axis=0),
            errors @ activations,
            errors.sum(keepdims=True),
        ]
        return dense_grads, np.concatenate(rows), np.concatenate(row_grads)

    def rows_of(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return each term's two embedding row indices, one from each 32-bit half of its hash."""
        halves = hashes.view(np.uint32).reshape(-1, 2).T
        return [(half % len(self.embeddings)).astype(np.intp) for half in halves]

    def _dense(self) -> list[np.ndarray]:
        return [*self.filters, self.thresholds, self.weights, self.bias]

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled - self.thresholds, 0)
        logits = (activations @ self.weights + self.bias).astype(np.float64)
        return activations, np.exp(-np.logaddexp(0, -logits))

    def _start_from_cues(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Initialize one embedding dimension to each term's cue probability, and a filter to read it.

        A cue is a term that predicts label 1. With random initialization, max pooling rarely selects
        the one predictive term among thousands, and the network memorizes the training set instead.
        """
        positive_terms, positive_counts = _document_frequencies(
            [texts[i] for i in np.flatnonzero(labels)]
        )
        negative_terms, counts = _document_frequencies(
            [texts[i] for i in np.flatnonzero(labels == 0)]
        )
        cumulative = runs.lengths_to_bounds(counts)
        negative_counts = (
            cumulative[negative_terms.searchsorted(positive_terms, "right")]
            - cumulative[negative_terms.searchsorted(positive_terms)]
        )
        positive_rate = labels.mean()
        evidence = positive_counts * math.log(
            (1 - _CUE_ERROR * (1 - positive_rate)) / positive_rate
        )
        log_odds = (
            math.log(_CUE_PRIOR) + evidence + negative_counts * math.log(_CUE_ERROR)
        )

        self.embeddings[:, 1:] = rng.normal(0, 0.01, self.embeddings[:, 1:].shape)
        for rows in self.rows_of(positive_terms):
            np.maximum.at(
                self.embeddings[:, 0], rows, np.exp(-np.logaddexp(0, -log_odds))
            )
        self.weights[:] = rng.normal(0, 0.3, len(self.weights))
        self.filters[0][0] = 0
        self.filters[0][0, 0, 0], self.thresholds[0], self.weights[0], self.bias[0] = (
            2,
            2,
            3,
            -3,
        )


def _document_frequencies(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct terms and the number of texts containing each."""
    terms = np.concatenate(
        [
            sorted_terms[runs.key_change_mask(sorted_terms)]
            for sorted_terms in map(np.sort, texts)
        ]
    )
    terms.sort()
    bounds = runs.find_group_bounds(terms)
    return terms[bounds[:-1]], np.diff(bounds)


class _PaddedBatch:
    """Texts concatenated into one embedding sequence, zero-padded so no window spans two texts."""

    def __init__(self, net: ConvNet, hashes: np.ndarray, bounds: np.ndarray):
        padding = max(filter_bank.shape[1] for filter_bank in net.filters)
        self._bounds = bounds + padding * np.arange(len(bounds))
        positions = runs.concat_ranges(self._bounds[:-1] + padding, np.diff(bounds))
        self.rows = net.rows_of(hashes)
        self.terms = np.full(self._bounds[-1] + padding, -1)
        self.terms[positions] = np.arange(len(hashes))
        self.vectors = np.zeros(
            (len(self.terms), net.embeddings.shape[1]), net.embeddings.dtype
        )
        self.vectors[positions] = sum(
            net.embeddings.take(rows, axis=0) for rows in self.rows
        )

    def responses(self, filter_bank: np.ndarray) -> np.ndarray:
        """Return each filter's feature map, indexed by window start position."""
        num_windows = self._bounds[-1]
        feature_maps = filter_bank[:, 0] @ self.vectors[:num_windows].T
        for shift in range(1, filter_bank.shape[1]):
            feature_maps += (
                filter_bank[:, shift] @ self.vectors[shift : shift + num_windows].T
            )
        return feature_maps

    def peaks(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(feature_maps, self._bounds[:-1], axis=1)

    def peak_places(self, feature_maps: np.ndarray) -> np.ndarray:
        maps_by_text = np.hsplit(feature_maps, self._bounds[1:-1])
        return self._bounds[:-1, None] + np.array(
            [text_maps.argmax(axis=1) for text_maps in maps_by_text]
        )
