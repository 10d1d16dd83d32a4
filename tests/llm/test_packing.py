"""Test that packed sequences reproduce the tokenizer's token IDs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgauge.llm.packing import pack_documents
from feedgauge.llm.queries import get_tokenizer_path
from feedgauge.llm.tokens import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_same_rows, rows_of

FRAGMENTS = [
    *"aB'sÉ .,!\n\t\x0b\x1c\xa0\u2003\u0301Σİ語🙂1",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_full_text_tokenization(name, by_word):
    tokenizer_json = Path(os.path.dirname(get_tokenizer_path()), name).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json, remembered_words=50)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.works_by_word == by_word

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_chunks_have_power_of_two_lengths_and_reconstruct_documents(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_prose(seed, 7 * seed) for seed in range(30)],
        generate_prose(0, 50_000),
    ]
    docs = documents(texts, length=texts, sequence_id=texts)
    chunks = pack_documents(
        docs, get_tokenizer_path(), 1, 64, batch_tokens=256
    ).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        doc_chunks = chunks_by_doc[doc_id]
        lengths = [64] * (len(ids) // 64) + [
            n for n in (32, 16, 8, 4, 2, 1) if len(ids) & n
        ]
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in doc_chunks), "<u4").tolist()
            == ids
        )
        assert (
            [chunk.length for chunk in doc_chunks]
            == [len(chunk.ids) // 4 for chunk in doc_chunks]
            == lengths
        )
        assert [chunk.start for chunk in doc_chunks] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert {(chunk.doc_tokens, chunk.offset) for chunk in doc_chunks} == {
            (len(ids), 0)
        }

    chunks.sort(key=lambda chunk: chunk.sequence_id)
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    buckets = sorted(Counter(chunk.length for chunk in chunks).items(), reverse=True)
    expected = [
        (length, n * length // 256) for length, count in buckets for n in range(count)
    ]
    assert [(chunk.length, chunk.batch) for chunk in chunks] == expected


def test_sequence_ids_are_unique_and_partition_independent_with_null_and_duplicate_doc_ids(
    documents,
):
    docs = documents(
        [generate_prose(seed % 9, 40) for seed in range(30)], [None, 1, 1, *range(27)]
    )
    packed = pack_documents(docs, get_tokenizer_path(), 1, 32)
    assert packed.select("sequence_id").distinct().count() == packed.count()
    assert_same_rows(
        pack_documents(docs.repartition(5), get_tokenizer_path(), 1, 32), packed
    )


def test_handles_empty_input_and_rejects_invalid_max_length(documents):
    assert rows_of(pack_documents(documents([]), get_tokenizer_path(), 1)) == []
    with pytest.raises(ValueError):
        pack_documents(documents([]), get_tokenizer_path(), 1, max_length=1000)
