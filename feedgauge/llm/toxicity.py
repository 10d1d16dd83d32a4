"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

The score depends only on the text. The model is less confident in languages with fewer training
examples, so the threshold for flagging a text is calibrated per language.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from feedgauge.llm.batches import Columns, apply_text_udf, iter_chunks, share
from feedgauge.llm.convnet import ConvNet
from feedgauge.llm.frames import with_struct_fields
from feedgauge.llm.samples import (
    balanced_sample,
    clean_binary_labels,
    get_text_metadata,
)
from feedgauge.llm.text import Terms
from feedgauge.operators.joins import skew_aware_join

# Size of the threshold search grid. Candidates are multiples of 1 / _TRAINING_STEPS.
_TRAINING_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its size (16 MB by default) depends on the architecture, not the data."""

    net: ConvNet

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 12_000,
        max_bytes: int = 2**25,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        **train_kwargs: Any,
    ) -> ToxicityModel:
        """Train on a :func:`balanced_sample` of the labelled texts.

        The sample is capped by ``max_rows`` and ``max_bytes``. Null texts are skipped; see
        :func:`clean_binary_labels` for how invalid labels are handled. ``train_kwargs`` are
        forwarded to :meth:`ConvNet.train`. With no labelled texts, every score is 0.5.
        """
        valid_labels = clean_binary_labels(labels, id_col, label_col)
        labelled = get_text_metadata(docs, text_col, id=id_col).join(valid_labels, "id")
        sequences, targets = _tokenize_sample(
            balanced_sample(docs, text_col, labelled, max_rows, max_bytes)
        )
        return cls(ConvNet.train(sequences, targets, **train_kwargs))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column in [0, 1]. A null text is scored as a text with no terms."""
        broadcast_net = share(docs.sparkSession, self.net)

        def score_batch(texts: pa.Array) -> Columns:
            terms = Terms.of(texts)
            return {
                "score": broadcast_net.value.probabilities(terms.hashes, terms.bounds)
            }

        return with_struct_fields(
            docs, apply_text_udf(score_batch, "score double", text_col)
        )


def fit_language_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float = 0.7,
    min_examples: int = 5,
    id_col: str = "doc_id",
    lang_col: str = "lang",
    label_col: str = "toxic",
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximizes F1 on all its labelled ``scored`` rows.

    Ties are broken by distance to ``default``. Null languages and those with fewer than
    ``min_examples`` of either label are omitted.
    """
    score_bin = floor(col("score") * _TRAINING_STEPS).alias("step")
    binned = scored.select(
        col(id_col).alias("id"), col(lang_col).alias("lang"), score_bin
    ).dropna()
    bin_entry = struct("step", struct("toxic", "texts"))
    histograms = (
        binned.join(clean_binary_labels(labels, id_col, label_col), "id")
        .groupBy("lang", "step")
        .agg(F.sum("label").alias("toxic"), count("*").alias("texts"))
        .groupBy("lang")
        .agg(
            map_from_entries(collect_list(bin_entry)).alias("at"),
            F.sum("toxic").alias("all_toxic"),
            F.sum(col("texts") - col("toxic")).alias("all_clean"),
        )
        .filter(least("all_toxic", "all_clean") >= max(min_examples, 1))
    )
    cumulative_window = Window.partitionBy("lang").orderBy(desc("step"))
    true_positives, predicted_positives = (
        zeroifnull(F.sum(try_element_at("at", "step")[field]).over(cumulative_window))
        for field in ("toxic", "texts")
    )
    candidates = histograms.withColumn(
        "step", explode(sequence(lit(1), lit(_TRAINING_STEPS)))
    ).select(
        "lang",
        (col("step") / _TRAINING_STEPS).alias("threshold"),
        (2 * true_positives / (predicted_positives + col("all_toxic"))).alias("f1"),
    )
    best_candidate = F.max(
        struct("f1", -F.abs(col("threshold") - default), "threshold")
    )
    return candidates.groupBy("lang").agg(
        best_candidate["threshold"].alias("threshold")
    )


def flag_by_language(
    scored: DataFrame,
    thresholds: DataFrame,
    default: float = 0.7,
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``threshold`` and ``flagged``, using ``default`` for languages with no threshold."""
    base_df = scored.drop("threshold", "flagged")
    keyed_df = base_df.select(col(lang_col).alias("lang"), struct("*").alias("row"))
    threshold = coalesce("threshold", lit(default))
    return skew_aware_join(keyed_df, thresholds, ["lang"], "left").select(
        "row.*",
        threshold.alias("threshold"),
        (col("row.score") >= threshold).alias("flagged"),
    )


def _tokenize_sample(sample: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's term hashes and label, so raw text is not retained during training."""
    sequences = []
    for chunk in iter_chunks(sample["text"]):
        terms = Terms.of(sample["text"][chunk])
        sequences += np.split(terms.hashes, terms.bounds[1:-1])
    return sequences, np.array(sample["label"].to_pylist(), float)
