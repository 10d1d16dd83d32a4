"""Test benchmark contamination matching against dynamic-programming edit distance."""

from __future__ import annotations

import random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from feedgauge.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import rows_of

ITEMS_SCHEMA = "item_id bigint, text string"


def edit_distance_last_row(pattern, text, free_start: bool = True) -> list[int]:
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(st.lists(st.integers(0, 2), min_size=1), st.lists(st.integers(0, 3)))
@example([0, 1, 2] * 30, [3, *[0, 1, 2, 2] * 25])
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    row = edit_distance_last_row(pattern, text)
    assert find_closest_passage(pattern, text) == (min(row), row.index(min(row)))


@pytest.mark.parametrize(
    "error_rate, block_bytes", [(0.0, 2**20), (0.2, 2**20), (0.35, 150)]
)
def test_finds_exactly_the_matches_within_max_edit_distance(
    documents, frame, error_rate, block_bytes
):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(5, 14)) for _ in range(15)]
    texts = [rng.choices("abcd", k=rng.randint(0, 50)) for _ in range(120)]
    expected = {
        (doc_id, item_id): distance
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min(edit_distance_last_row(item, text)))
        <= int(error_rate * len(item))
    }
    benchmark = frame(list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    docs = documents(list(map(" ".join, texts)))
    rows = flag_contamination(
        docs, benchmark, error_rate, block_bytes=block_bytes
    ).collect()
    matches = [(row, match) for row in rows for match in row.matches]
    assert (
        {(row.doc_id, match.item_id): match.distance for row, match in matches}
        == expected
        != {}
    )
    for row, match in matches:
        passage = row.text[match.start : match.end].split()
        assert (
            edit_distance_last_row(items[match.item_id], passage, free_start=False)[-1]
            == match.distance
        )


def test_flags_reworded_leaks_and_preserves_edge_case_rows(documents, frame):
    # Synthetic benchmark question.
    item = "Which river flows through the old town, and where does it end?"
    leaks = [
        item.upper().replace(" ", "\n"),
        "Quiz: which small river runs through the old town and where does it end",
        f"{generate_prose(0, 100_000)} {item}",
    ]
    clean_texts = [
        "Which river flows through the old",
        "town, and where does it end?",
        "Yes.",
    ]
    clean_texts += EDGE_CASE_TEXTS
    benchmark = frame(
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "Yes.")],
        ITEMS_SCHEMA,
    )
    texts = leaks + clean_texts
    docs = documents(
        texts, [None, *[7] * (len(texts) - 1)], matches=texts, contaminated=texts
    )
    matches_by_text = {
        row.text: row.matches for row in flag_contamination(docs, benchmark).collect()
    }
    assert [[match[:2] for match in matches_by_text[text]] for text in leaks] == [
        [(None, distance), (1, distance)] for distance in (0, 2, 0)
    ]
    assert rows_of(drop_contaminated(docs, benchmark)) == rows_of(
        (7, t, t, t) for t in clean_texts
    )


def test_handles_empty_corpus_or_benchmark(documents, frame):
    assert (
        rows_of(
            flag_contamination(documents([]), frame([(1, "a b c d e")], ITEMS_SCHEMA))
        )
        == []
    )
    assert rows_of(flag_contamination(documents(["a"]), frame([], ITEMS_SCHEMA))) == [
        (0, "a", [], False)
    ]
