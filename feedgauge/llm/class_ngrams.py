"""Text scoring with a class-based n-gram model (Brown et al., 1992).

A text is tokenized into its words followed by an end token. A token's probability is
P(class | preceding classes) * P(token | class)::

    classes = WordClasses.fit(training)
    model = ClassNgrams.fit(classes, classes.encode(training))
    scores = model.score(classes.encode(docs))

Counts within a class use add-one smoothing, and all out-of-vocabulary words count as one extra word
in the rare class. Each history's class counts are smoothed toward the next lower-order estimate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from feedgauge.llm import runs
from feedgauge.llm.batches import Columns, apply_text_udf
from feedgauge.llm.exchange import END, RARE
from feedgauge.llm.word_classes import WordClasses, distributed_bincount

# Maximum number of doubles in the transition table, which is held entirely in memory.
_MAX_CELLS = 2**24


@dataclass(frozen=True)
class ClassNgrams:
    """Class-based n-gram model. ``transitions[history..., class]`` is a transition probability.
    ``tokens`` and ``types`` are the total and distinct training token counts per class.
    """

    transitions: np.ndarray
    tokens: np.ndarray
    types: np.ndarray

    @classmethod
    def fit(
        cls,
        classes: WordClasses,
        encoded: DataFrame,
        order: int = 3,
        smoothing: float = 200.0,
    ) -> ClassNgrams:
        """Fit the model on the ``encoded`` texts from which ``classes`` were learned.

        The lower-order estimate acts as a prior worth ``smoothing`` pseudo-counts. With no training
        text, the end token and an out-of-vocabulary word are equally likely.
        """
        if order < 1 or classes.size**order > _MAX_CELLS or smoothing <= 0:
            raise ValueError(
                f"Needed: 1 < classes ** order <= {_MAX_CELLS} and smoothing > 0"
            )
        index_fn = partial(_ngram_indices, size=classes.size, order=order)
        counts = distributed_bincount(
            encoded.select("classes"), index_fn, classes.size**order
        )
        counts = counts.reshape((classes.size,) * order)

        tokens, types = np.zeros((2, classes.size), np.int64)
        class_stats = classes.table.groupBy("word_class").agg(
            F.sum("count"), count("*")
        )
        for word_class, *stats in class_stats.collect():
            tokens[word_class], types[word_class] = stats
        tokens[END] = counts[..., END].sum()
        types[END] = tokens[END] > 0

        has_vocab = _class_vocab_sizes(types) > 0
        transitions = has_vocab / has_vocab.sum()
        for num_dropped_axes in reversed(range(order)):
            smoothed_counts = (
                counts.sum(axis=tuple(range(num_dropped_axes)))
                + smoothing * transitions
            )
            transitions = smoothed_counts / smoothed_counts.sum(axis=-1, keepdims=True)
        return cls(transitions, tokens, types)

    def score(self, encoded: DataFrame) -> DataFrame:
        """Return each row's id, ``score`` (the text's log10 probability) and ``perplexity``.

        ``n_tokens`` includes the end token, so it is 1 for null or blank text; ``n_known`` counts
        the tokens seen in training. ``base_score`` is a baseline for comparison: the log10
        probability under an add-one unigram model of the same ``train_tokens``.
        """
        class_mass = np.maximum(self.tokens + _class_vocab_sizes(self.types), 1)
        # Avoid log(0): empty classes have zero probability and never occur in a text.
        log_probs = np.log10(
            np.where(self.transitions > 0, self.transitions, 1) / class_mass
        )
        class_log_prob = apply_text_udf(
            partial(_sum_log_probs, logs=log_probs), "total double", "classes"
        )["total"]

        end_count = int(self.tokens[END])
        train_tokens = int(self.tokens.sum())
        n_tokens = length("classes").cast("long") + 1
        log_counts = col("log_counts") + math.log10(end_count + 1)
        unigram_mass = train_tokens + int(self.types.sum()) + 1
        return encoded.select(
            encoded[0],
            n_tokens.alias("n_tokens"),
            (col("known") + min(end_count, 1)).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * math.log10(unigram_mass)).alias("base_score"),
            (log_counts + class_log_prob).alias("score"),
        ).withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _class_vocab_sizes(types: np.ndarray) -> np.ndarray:
    """Return each class's vocabulary size, including the end and out-of-vocabulary tokens."""
    vocab_sizes = types.copy()
    vocab_sizes[END] = 1
    vocab_sizes[RARE] += 1
    return vocab_sizes


def _ngram_indices(sequences: pa.Array, size: int, order: int) -> np.ndarray:
    """Return the flat index of each token's n-gram, left-padding each text with end tokens."""
    classes, bounds = runs.from_binaries(sequences)
    tokens = np.insert(classes, bounds[1:], END).astype(np.int64)
    indices, lagged_tokens = tokens.copy(), tokens
    for lag in range(1, order):
        lagged_tokens = np.roll(lagged_tokens, 1)
        lagged_tokens[bounds[:-1] + np.arange(len(sequences))] = END
        indices += lagged_tokens * size**lag
    return indices


def _sum_log_probs(sequences: pa.Array, logs: np.ndarray) -> Columns:
    token_bounds = runs.from_binaries(sequences)[1] + np.arange(len(sequences) + 1)
    indices = _ngram_indices(sequences, len(logs), logs.ndim)
    return {"total": runs.sum_by_run(logs.ravel()[indices], token_bounds)}
