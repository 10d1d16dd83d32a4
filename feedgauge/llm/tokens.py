"""Encoding of texts as token ids using a ``tokenizers`` file and a per-word cache."""

from __future__ import annotations

import os
import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedgauge.llm import runs
from feedgauge.llm.batches import iter_chunks
from feedgauge.llm.text import Words, lookup_vocab_indices

# Detects tokenizers whose ids depend on case, whitespace or neighbouring words.
_PROBE_TEXT = " It's  a\tTest,\n\nof THE (new) 12 3 word-parts.\r\n é\x0bo\x0cДа 語 'll a; b: it's! so? "

# Trailing punctuation that is split off after a letter, to reduce the number of distinct words.
_PUNCTUATION = ".,;:!?"

# Matches added tokens that per-word encoding would split, or miss by treating them as plain words.
_SPLIT_OR_PLAIN = rf"[\s{_PUNCTUATION}]|\A[A-Za-z]+\Z"

_ID_LISTS = pa.list_(pa.uint32())


class Encoder:
    """Tokenizer wrapper that encodes without truncating, padding or adding special tokens.

    A tokenizer that lowercases, drops whitespace and splits on punctuation encodes each word
    independently of context. In that case, ids are cached for up to ``remembered_words`` words and
    only cache misses are encoded. Other tokenizers receive whole texts. Both paths produce the
    same ids.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = 2**21):
        self._definition = tokenizer_json
        self._capacity = remembered_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        texts = texts.fill_null("")
        return self._by_word(texts) if self.works_by_word else self._whole(texts)

    @cached_property
    def works_by_word(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(re.search(_SPLIT_OR_PLAIN, token.content) for token in added_tokens):
            return False
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self._whole(probe)[0], self._by_word(probe)[0])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = runs.from_lists(self._encode_each(texts))
        return ids.to_numpy(), bounds

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        distinct_words, word_indices = words.distinct()
        parts = _split_trailing_punctuation(distinct_words)
        distinct_parts, part_indices = parts.distinct()
        ids, part_bounds = runs.from_lists(
            self._recall(distinct_parts).take(part_indices)
        )
        ids_by_word = runs.to_binaries(ids.to_numpy(), part_bounds[parts.bounds])
        packed, word_bounds = runs.from_binaries(ids_by_word.take(word_indices))
        return packed.view(np.uint32), word_bounds[words.bounds] // 4

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids from the cache, encoding and caching any misses.

        The cache is cleared once it exceeds capacity; frequent words quickly repopulate it.
        """
        if len(self._words) > self._capacity:
            self._words, self._ids = self._words[:0], self._ids[:0]
        cache_indices = lookup_vocab_indices(self._words, distinct_words)
        is_alpha = pc.ascii_is_alpha(distinct_words).to_numpy(zero_copy_only=False)
        for mask, encode_fn in (
            (is_alpha, self._encode_plain),
            (~is_alpha, self._encode_each),
        ):
            is_miss = mask & (cache_indices < 0)
            new_words = distinct_words.filter(is_miss)
            cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
            ids = pa.concat_arrays([self._ids, encode_fn(new_words)])
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return self._ids.take(cache_indices)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode ASCII-alphabetic words directly with the model, as they only need lowercasing."""
        tokenize = self._tokenizer.model.tokenize
        lowercased = pc.ascii_lower(words).to_numpy(zero_copy_only=False)
        return pa.array(
            ([token.id for token in tokenize(word)] for word in lowercased), _ID_LISTS
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = [pa.array([], _ID_LISTS)]
        for chunk in iter_chunks(texts):
            strings = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(encoded_chunks)


def _split_trailing_punctuation(words: pa.Array) -> Words:
    """Split off each word's trailing punctuation mark if it follows an ASCII letter."""
    data, bounds = runs.from_binaries(words)
    last_pos = bounds[1:] - 1
    follows_letter = np.isin(data[last_pos - 1], list(string.ascii_letters.encode()))
    should_split = (
        (last_pos > bounds[:-1])
        & follows_letter
        & np.isin(data[last_pos], list(_PUNCTUATION.encode()))
    )
    part_bounds = np.insert(
        bounds, np.flatnonzero(should_split) + 1, last_pos[should_split]
    )
    return Words(
        runs.to_binaries(data, part_bounds).cast(pa.string()),
        runs.lengths_to_bounds(1 + should_split),
    )
