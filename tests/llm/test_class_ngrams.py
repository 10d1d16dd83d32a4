"""Test exchange clustering and the class-based n-gram model against brute-force counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from feedgauge.llm import exchange
from feedgauge.llm.class_ngrams import ClassNgrams
from feedgauge.llm.exchange import END, NUM_FIXED_SYMBOLS, RARE
from feedgauge.llm.word_classes import WordClasses
from tests.llm.support import EDGE_CASE_TEXTS, split_lowercase_words
from tests.support import assert_same_rows, rows_of

WORD_CLASS_SIZES = {"det": 3, "noun": 40, "verb": 30}


def generate_sentences(seed: int, count: int) -> str:
    """Generate sentences from a fixed part-of-speech pattern, prefixing each word with its tag."""
    rng = random.Random(seed)
    pos_tags = ["det", "noun", "verb", "det", "noun"] * count
    return " ".join(
        f"{tag}{int(WORD_CLASS_SIZES[tag] * rng.random() ** 3)}" for tag in pos_tags
    )


def compute_log_likelihood(bigram_counts: np.ndarray, assigned: np.ndarray) -> float:
    class_bigrams = exchange.count_class_bigrams(
        bigram_counts, assigned, NUM_FIXED_SYMBOLS + 4
    )
    bigram_term = sum(n * math.log(n) for n in class_bigrams.flat if n)
    return bigram_term - 2 * sum(
        n * math.log(n) for n in class_bigrams.sum(axis=1) if n
    )


def test_clustering_converges_to_local_optimum():
    tokens = np.random.default_rng(0).integers(0, 25, 3000)
    bigram_counts = np.zeros((25, 25))
    np.add.at(bigram_counts, (tokens, np.roll(tokens, -1)), 1)
    assigned = exchange.cluster_symbols(bigram_counts, 4)
    for word in range(NUM_FIXED_SYMBOLS, 25):
        for target_class in range(NUM_FIXED_SYMBOLS, NUM_FIXED_SYMBOLS + 4):
            moved = np.where(np.arange(25) == word, target_class, assigned)
            assert (
                compute_log_likelihood(bigram_counts, moved)
                <= compute_log_likelihood(bigram_counts, assigned) + 1e-3
            )
    assert (exchange.cluster_symbols(bigram_counts * 1e10, 4) == assigned).all()


def test_clusters_core_and_non_core_words_by_part_of_speech(documents, tiny_batches):
    docs = documents([generate_sentences(seed, 60) for seed in range(30)])
    classes = WordClasses.fit(docs, classes=3, core_words=20)
    tag_class_pairs = {
        (row.word.rstrip("0123456789"), row.word_class)
        for row in classes.table.collect()
    }
    assert classes.table.count() == sum(WORD_CLASS_SIZES.values())
    assert (
        len(tag_class_pairs)
        == len({word_class for _, word_class in tag_class_pairs})
        == 3
    )

    test_words = generate_sentences(99, 40).split()
    test_docs = documents(
        [
            " ".join(test_words),
            " ".join(random.Random(0).sample(test_words, len(test_words))),
        ]
    )
    model = ClassNgrams.fit(classes, classes.encode(docs))
    ordered, shuffled = (
        model.score(classes.encode(test_docs)).orderBy("doc_id").collect()
    )
    assert shuffled.score < shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.base_score + 50 < ordered.score


@pytest.mark.parametrize("order, broadcast_words", [(2, 0), (3, 25)])
def test_scores_match_brute_force_counts(documents, order, broadcast_words):
    train_texts = [f"{generate_sentences(seed, seed)} once{seed}" for seed in range(20)]
    train_texts += ["W" * 99] * 3 + EDGE_CASE_TEXTS
    texts = [
        *train_texts,
        "unseen DET0 words",
        "unseen DET0 words",
        generate_sentences(50, 20_000),
    ]
    ids = [None, None, *[i // 2 for i in range(len(texts) - 2)]]
    classes = WordClasses.fit(documents(train_texts), classes=4, core_words=10)
    model = ClassNgrams.fit(
        classes, classes.encode(documents(train_texts)), order, smoothing=2.0
    )

    class_by_word = {row.word: row.word_class for row in classes.table.collect()} | {
        " ": END
    }

    def extract_events(text: str | None) -> list[tuple[str, tuple]]:
        tokens = [*split_lowercase_words(text), " "]
        class_ids = [END] * (order - 1) + [
            class_by_word.get(token, RARE) for token in tokens
        ]
        return [
            (token, tuple(class_ids[i : i + order])) for i, token in enumerate(tokens)
        ]

    train_events = [event for text in train_texts for event in extract_events(text)]
    token_counts = Counter(token for token, _ in train_events)
    ngram_counts = Counter(
        ngram[start:] for _, ngram in train_events for start in range(order)
    )
    context_counts = Counter(
        ngram[start:-1] for _, ngram in train_events for start in range(order)
    )
    class_totals = Counter({RARE: 1})
    for token, count in token_counts.items():
        class_totals[class_by_word[token]] += count + 1

    def transition_prob(ngram: tuple) -> float:
        lower_order_prob = (
            transition_prob(ngram[1:]) if ngram[1:] else 1 / len(class_totals)
        )
        return (ngram_counts[ngram] + 2 * lower_order_prob) / (
            context_counts[ngram[:-1]] + 2
        )

    expected = []
    for doc_id, events in zip(ids, map(extract_events, texts)):
        base_score = sum(
            math.log10(
                (token_counts[t] + 1) / (len(train_events) + len(token_counts) + 1)
            )
            for t, _ in events
        )
        score = sum(
            math.log10(transition_prob(g) * (token_counts[t] + 1) / class_totals[g[-1]])
            for t, g in events
        )
        num_in_vocab = sum(token in token_counts for token, _ in events)
        perplexity = 10 ** (-score / len(events))
        expected.append(
            (
                doc_id,
                len(events),
                num_in_vocab,
                len(train_events),
                base_score,
                score,
                perplexity,
            )
        )
    docs = documents(texts, ids, classes=texts, score=texts)
    assert_same_rows(model.score(classes.encode(docs, broadcast_words)), expected)
    assert model.transitions.sum(axis=-1) == pytest.approx(1)


def test_empty_training_set_gives_end_token_and_words_equal_probability(documents):
    classes = WordClasses.fit(documents([]))
    empty_encoded = classes.encode(documents([]))
    model = ClassNgrams.fit(classes, empty_encoded)
    assert rows_of(model.score(empty_encoded)) == []
    scored = model.score(classes.encode(documents(["a b"])))
    assert_same_rows(scored, [(0, 3, 0, 0, 0.0, 3 * math.log10(0.5), 2.0)])
