"""Exchange clustering of words (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998).

Up to a constant, the log-likelihood of a class bigram model is the sum of ``n log n`` over class
bigram counts, minus twice that sum over class unigram counts. Each word in turn is removed from
its class and reassigned to the class that maximizes the likelihood, until no assignment changes.
"""

from __future__ import annotations

import numpy as np

# Reserved ids for end of text and for unseen or unassigned words. Each is a symbol and a class.
END, RARE = 0, 1
NUM_FIXED_SYMBOLS = 2

# Minimum gain per occurrence needed to move a word, so rounding errors cannot cause oscillation.
_MIN_GAIN = 1e-6


def cluster_symbols(bigram_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Return each symbol's class, given bigram counts with the most frequent symbols first.

    The first ``NUM_FIXED_SYMBOLS`` symbols keep their own classes; the rest are assigned to
    ``num_classes`` additional classes.
    """
    assigned = np.arange(len(bigram_counts))
    assigned[NUM_FIXED_SYMBOLS:] = (
        NUM_FIXED_SYMBOLS + assigned[:-NUM_FIXED_SYMBOLS] % num_classes
    )
    size = NUM_FIXED_SYMBOLS + num_classes
    class_bigrams = count_class_bigrams(bigram_counts, assigned, size)
    changed = True
    while changed:
        changed = False
        for word in range(NUM_FIXED_SYMBOLS, len(bigram_counts)):
            current_class = assigned[word]
            self_count = bigram_counts[word, word]
            left_counts = np.bincount(assigned, bigram_counts[:, word], size)
            right_counts = np.bincount(assigned, bigram_counts[word], size)
            left_counts[current_class] -= self_count
            right_counts[current_class] -= self_count
            _update_class_counts(
                class_bigrams, current_class, -left_counts, -right_counts, -self_count
            )
            gains = _likelihood_gains(
                class_bigrams, left_counts, right_counts, self_count
            )
            best_class = NUM_FIXED_SYMBOLS + np.argmax(gains[NUM_FIXED_SYMBOLS:])
            if gains[best_class] - gains[current_class] > _MIN_GAIN * (
                right_counts.sum() + self_count
            ):
                assigned[word], changed = best_class, True
            _update_class_counts(
                class_bigrams, assigned[word], left_counts, right_counts, self_count
            )
    return assigned


def count_class_bigrams(
    bigram_counts: np.ndarray, assigned: np.ndarray, size: int
) -> np.ndarray:
    membership = np.eye(size)[assigned]
    return membership.T @ bigram_counts @ membership


def marginal_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain per neighbour of adding a low-frequency word to each class.

    Rows index the previous word's class, followed by the next word's class; columns index the
    target class. This is the gradient of the exact gain, so any number of words can move at once.
    """
    class_counts = class_bigrams.sum(axis=1)
    gains = np.log(
        np.vstack([class_bigrams, class_bigrams.T]) + 1 / len(class_bigrams)
    ) - np.log(class_counts + 1)
    is_excluded = class_counts == 0
    is_excluded[[END, RARE]] = True, False
    return np.where(is_excluded, gains.min() - 1, gains)


def _update_class_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: int,
) -> None:
    class_bigrams[:, class_id] += left_counts
    class_bigrams[class_id] += right_counts
    class_bigrams[class_id, class_id] += self_count


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the increase in ``n log n``, in a form that is numerically stable for large counts."""
    new_counts = np.maximum(counts + increments, 1)
    return increments * np.log(new_counts) + counts * np.log1p(
        increments / np.maximum(counts, 1)
    )


def _likelihood_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: int,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word with these context counts to each class."""
    bigram_gains = _n_log_n_delta(class_bigrams, left_counts[:, None]) + _n_log_n_delta(
        class_bigrams.T, right_counts[:, None]
    )
    np.fill_diagonal(
        bigram_gains,
        _n_log_n_delta(np.diag(class_bigrams), left_counts + right_counts + self_count),
    )
    occurrences = right_counts.sum() + self_count
    return bigram_gains.sum(axis=0) - 2 * _n_log_n_delta(
        class_bigrams.sum(axis=1) + left_counts, occurrences
    )
