"""Tests for repeated passage removal against a brute-force count of every sliding window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from feedgauge.llm.substrings import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, split_words
from tests.support import assert_same_rows, rows_of


def reference_remove_passages(texts: list[str | None], k: int) -> list[tuple]:
    tokenized_texts = [split_words(text) for text in texts]
    windows = [
        [tuple(words[start : start + k]) for start in range(len(words) - k + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for text, words, doc_windows in zip(texts, tokenized_texts, windows):
        removed_indices = {
            start + i
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for i in range(k)
        }
        leading_whitespace, *parts = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        cleaned_text = leading_whitespace + "".join(
            part for index, part in enumerate(parts) if index not in removed_indices
        )
        results.append(
            (None if text is None else cleaned_text, len(words), len(removed_indices))
        )
    return results


def assert_matches_reference(documents, texts, k, ids=None):
    ids = ids or range(len(texts))
    expected = [
        (i, *result) for i, result in zip(ids, reference_remove_passages(texts, k))
    ]
    assert 0 < sum(row[3] for row in expected) < sum(row[2] for row in expected)
    assert_same_rows(remove_repeated_passages(documents(texts, ids), k), expected)


@pytest.mark.parametrize("k, vocabulary", [(1, 3000), (2, 80), (5, 7), (9, 3), (15, 2)])
def test_handles_graphs_with_many_branches_and_cycles(documents, k, vocabulary):
    rng = random.Random(k)
    lengths = [rng.randrange(60) for _ in range(150)]
    texts = [" ".join(map(str, rng.choices(range(vocabulary), k=n))) for n in lengths]
    assert_matches_reference(documents, texts, k)


def test_handles_duplicates_overlapping_passages_and_periodic_texts(
    documents, tiny_batches
):
    passage = generate_prose(0, 120).split()
    spans = [(0, 120), (0, 35), (1, 35), (20, 70), (60, 120), (86, 120)]
    texts = [
        f"{generate_prose(a + b, 40)}\n{'  '.join(passage[a:b])}\t{generate_prose(-b, a)}"
        for a, b in spans
    ]
    texts += (
        [generate_prose(7, 200)] * 3
        + [generate_prose(7, 150), generate_prose(7, 200).upper()]
        + [generate_prose(8, 34)] * 2
    )
    texts += [
        "a " * 35,
        "b " * 36,
        "c d " * 18,
        "e f " * 18 + "e",
        "g h i " * 100 + generate_prose(9, 9),
    ]
    texts += [
        f"{generate_prose(10, 36)} once {generate_prose(10, 36)} twice",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_reference(documents, texts, 35)


def test_handles_very_long_text_and_high_frequency_passage(documents, no_broadcasts):
    passage = generate_prose(1, 60)
    texts = [
        f"{generate_prose(seed, 30)} {passage} {generate_prose(seed + 500, 30)}"
        for seed in range(2, 200)
    ]
    assert_matches_reference(
        documents, [f"{generate_prose(0, 100_000)} {passage}", *texts, None], 35
    )


def test_handles_large_near_duplicate_group(documents):
    rng = random.Random(0)
    original_words = generate_prose(0, 200).split()
    texts = []
    for _ in range(300):
        edited_words = list(original_words)
        for index in rng.sample(range(200), rng.randint(1, 4)):
            edited_words[index] = rng.choice(["", "x", "y z", str(rng.random())])
        texts.append(" ".join(edited_words))
    assert_matches_reference(documents, texts, 35)


def test_handles_null_and_duplicate_ids(documents):
    texts = ["a b c d", "a b c d", "p q r s", "t u v w", "k p q r", "x y z", None, None]
    assert_matches_reference(documents, texts, 3, ids=[1, 1, 2, 2, None, None, None, 3])


def test_preserves_extra_columns_and_overwrites_colliding_output_columns(documents):
    extra_columns = dict.fromkeys(
        ["row", "spans", "others", "a.b", "N_WORDS"], ["one", "two"]
    )
    cleaned_df = remove_repeated_passages(
        documents(["a b c", "a b d"], **extra_columns), 2
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *list(extra_columns)[:4],
        "n_words",
        "n_removed",
    ]
    assert rows_of(cleaned_df) == [
        (0, "c", *["one"] * 4, 3, 2),
        (1, "d", *["two"] * 4, 3, 2),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "too short"]])
def test_empty_input_and_short_texts_are_unchanged(documents, texts):
    cleaned_df = remove_repeated_passages(documents(texts))
    assert rows_of(cleaned_df) == [
        (i, text, len(split_words(text)), 0) for i, text in enumerate(texts)
    ]
