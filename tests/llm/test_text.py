"""Tests for the vectorised text helpers against plain Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from feedgauge.llm import runs
from feedgauge.llm.batches import map_groups, iter_chunks
from feedgauge.llm.text import Terms, Words, encode_characters
from tests.llm.support import split_words
from tests.support import assert_same_rows

texts = st.lists(
    st.none() | st.text("ab É語\t\n\x0b\x1c\xa0.", max_size=12), max_size=6
)


@given(texts)
def test_words_are_split_on_ascii_whitespace(input_texts):
    words = Words.of(pa.array(["cut off", *input_texts], pa.string())[1:])
    joined = [
        phrase.decode() for phrase in words.phrases(words.bounds[:-1], words.bounds[1:])
    ]
    assert joined == [" ".join(split_words(text)) for text in input_texts]


@given(texts)
def test_character_and_byte_extraction_respects_slice_offset(input_texts):
    chunk = pa.array(["cut off", None, *input_texts], pa.string())[2:]
    joined = "".join(text or "" for text in input_texts)
    assert encode_characters(chunk, ord)[0].tolist() == list(map(ord, joined))
    assert runs.from_binaries(chunk.fill_null(""))[0].tobytes() == joined.encode()


def test_terms_ignore_case_and_punctuation_and_respect_text_boundaries():
    input_texts = ["Don't ÉTÉ", "été,日本 x2", None, "ΟΔΟΣ οδος"]
    terms = Terms.of(pa.array(input_texts))
    text_indices = runs.run_indices(terms.bounds)
    tokens = [
        input_texts[index][start:end]
        for index, start, end in zip(text_indices, terms.starts, terms.ends)
    ]
    assert tokens == ["Don", "t", "ÉTÉ", "été", "日", "本", "x2", "ΟΔΟΣ", "οδος"]
    assert terms.hashes[2] == terms.hashes[3] and terms.hashes[7] == terms.hashes[8]
    assert len(set(terms.hashes)) == 7


@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 5))
def test_slice_hashes_match_iff_slices_are_equal(values, width):
    hashes = runs.SliceHasher(np.array(values, np.uint64)).windows(width).tolist()
    slices = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        len(set(zip(hashes, slices, strict=True)))
        == len(set(hashes))
        == len(set(slices))
    )


def test_chunks_cover_all_rows_and_are_bounded_even_for_empty_texts():
    values = pa.array(["x" * 5000, None, *[""] * 100])
    chunks = list(iter_chunks(values, 1024))
    assert [row for chunk in chunks for row in range(chunk.start, chunk.stop)] == list(
        range(102)
    )
    assert max(chunk.stop - chunk.start for chunk in chunks) == 4


def test_groups_are_not_split_across_batches(spark, tiny_batches):
    df = spark.range(200).selectExpr("floor(sqrt(id)) AS key")

    def count_group_rows(batch, bounds):
        return {"key": batch["key"].take(bounds[:-1]), "count": np.diff(bounds)}

    counts_df = map_groups(df, ["key"], count_group_rows, "key bigint, count bigint")
    assert_same_rows(counts_df, df.groupBy("key").count())
