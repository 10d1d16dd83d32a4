"""Benchmark decontamination by fuzzy matching of benchmark items against documents.

Texts are compared as term sequences, ignoring case, punctuation and whitespace. An item's edit
*budget* is the number of term insertions, deletions or substitutions allowed in a match. Each item
is split into budget + 1 pieces. An edit affects at most one piece, so by the pigeonhole principle
every match contains at least one piece exactly. Candidate windows around these exact hits are
verified with Myers' bit-parallel edit distance (1999).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from feedgauge.functions.metrics import total
from feedgauge.llm import runs
from feedgauge.llm.batches import Columns, apply_text_udf, iter_chunks, share
from feedgauge.llm.frames import (
    join_aggregate,
    checkpoint_and_cleanup,
    with_struct_fields,
)
from feedgauge.llm.text import Terms

_MATCH_FIELDS = ("item_id", "distance", "start", "end")
_MATCHES_SCHEMA = (
    "matches array<struct<item_id bigint, distance int, start int, end int>>"
)

# Hash filter slots per piece. The filter lets most positions skip the binary search over pieces.
_FILTER_CELLS = 16


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_terms: int = 5,
    block_bytes: int = 2**24,
    text_col: str = "text",
) -> DataFrame:
    """Add ``matches`` (one per item found in the text) and a ``contaminated`` flag to ``docs``.

    ``items`` has ``item_id`` and ``text`` columns. An item's edit budget is ``error_rate`` times its
    term count, rounded down. Items shorter than ``min_terms`` are ignored because they would match
    by chance. Null text on either side never matches, and items are deduplicated. Each match has
    the ``item_id``, the minimum edit ``distance``, and the ``start`` and ``end`` character offsets
    of the first passage at that distance.

    The items' total size is computed eagerly, and they are broadcast in blocks of about
    ``block_bytes``. A single block is matched as the documents are scanned. With multiple blocks,
    each takes a separate pass over the documents, after which its broadcast is destroyed.
    """
    if not 0 <= error_rate < 1 or min_terms < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_terms at least 1"
        )
    items = checkpoint_and_cleanup(
        items.select("item_id", "text").dropna(subset="text").distinct()
    )
    num_blocks = math.ceil(
        items.agg(total(octet_length("text") + 8)).first()[0] / block_bytes
    )

    def broadcast_index(block: DataFrame) -> Broadcast[_PieceIndex]:
        return share(
            docs.sparkSession, _PieceIndex(block.toArrow(), error_rate, min_terms)
        )

    if num_blocks <= 1:
        matched = with_struct_fields(
            docs, _search_index(text_col, broadcast_index(items))
        )
    else:
        block_id = pmod(xxhash64("item_id", "text"), num_blocks)
        indexes = (
            broadcast_index(items.filter(block_id == i)) for i in range(num_blocks)
        )
        matched = _search_in_passes(docs, text_col, indexes)
    return matched.withColumns(
        {"matches": array_sort("matches"), "contaminated": size("matches") > 0}
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_col: str = "text", **kwargs: float
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contamination` and return the rest unchanged."""
    wrapped = docs.select(col(text_col).alias("text"), struct("*").alias("document"))
    flagged = flag_contamination(wrapped, items, **kwargs)
    return flagged.filter("NOT contaminated").select("document.*")


def find_closest_passage(
    pattern: Sequence[int], text: Iterable[int]
) -> tuple[int, int]:
    """Return the edit distance and earliest end offset of ``pattern``'s best match in ``text``.

    Each column of the dynamic programming matrix is encoded as two bit vectors, marking the rows
    with a vertical delta of +1 and those with a vertical delta of -1.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((eq_mask & vert_pos) + vert_pos) ^ vert_pos | eq_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        best = min(best, (distance, end))
    return best


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    terms: np.ndarray
    budget: int


class _PieceIndex:
    """Index of the pieces of one block of benchmark items, sorted by hash."""

    def __init__(self, table: pa.Table, error_rate: float, min_terms: int):
        self.items: list[_BenchmarkItem] = []
        for chunk in iter_chunks(table["text"]):
            terms = Terms.of(table["text"][chunk])
            terms_by_item = np.split(terms.hashes, terms.bounds[1:-1])
            self.items += [
                _BenchmarkItem(item_id, item_terms, int(error_rate * len(item_terms)))
                for item_id, item_terms in zip(
                    table["item_id"][chunk].to_pylist(), terms_by_item
                )
                if len(item_terms) >= min_terms
            ]
        item_lengths = np.array([len(item.terms) for item in self.items], np.int64)
        piece_counts = np.array([item.budget + 1 for item in self.items], np.int64)
        item_indices = runs.run_indices(runs.lengths_to_bounds(piece_counts))
        piece_numbers = runs.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts, ends = (
            (piece_numbers + side)
            * item_lengths[item_indices]
            // piece_counts[item_indices]
            for side in (0, 1)
        )
        item_starts = runs.lengths_to_bounds(item_lengths)[item_indices]
        all_terms = np.concatenate(
            [np.zeros(0, np.uint64), *(item.terms for item in self.items)]
        )
        hashes = runs.SliceHasher(all_terms)(item_starts + starts, item_starts + ends)

        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = item_indices[order]
        self._offsets = starts[order]
        self._widths = np.unique(ends - starts).tolist()
        self._filter = np.zeros(1 << (_FILTER_CELLS * len(hashes)).bit_length(), bool)
        self._filter[self._cells(hashes)] = True

    def hits(self, terms: Terms) -> np.ndarray:
        """Return sorted (text index, item index, candidate start) rows for exact piece matches."""
        hasher = runs.SliceHasher(terms.hashes)
        candidates = [np.zeros((0, 3), np.int64)]
        for width in self._widths:
            window_hashes = hasher.windows(width)
            positions = np.flatnonzero(self._filter[self._cells(window_hashes)])
            low = np.searchsorted(self._hashes, window_hashes[positions])
            high = np.searchsorted(self._hashes, window_hashes[positions], "right")
            positions = np.repeat(positions, high - low)
            piece_indices = runs.concat_ranges(low, high - low)
            text_indices = np.searchsorted(terms.bounds, positions, "right") - 1
            candidate_starts = positions - self._offsets[piece_indices]
            candidates.append(
                np.column_stack(
                    [text_indices, self._owners[piece_indices], candidate_starts]
                )
            )
        return np.unique(np.concatenate(candidates), axis=0)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._filter) - 1


def _search_index(text_col: str, index: Broadcast[_PieceIndex]) -> Column:
    return apply_text_udf(
        partial(_find_matches, index=index), _MATCHES_SCHEMA, text_col
    )


def _search_in_passes(
    docs: DataFrame, text_col: str, indexes: Iterable[Broadcast[_PieceIndex]]
) -> DataFrame:
    """Add the ``matches`` from all indexes to ``docs``, holding one index in memory at a time."""
    digest = sha2(text_col, 256).alias("digest")
    pass_results = []
    for index in indexes:
        match_col = explode(_search_index(text_col, index)["matches"]).alias("match")
        pass_results.append(
            checkpoint_and_cleanup(docs.select(digest, match_col).distinct())
        )
        index.destroy()
    all_matches = reduce(DataFrame.union, pass_results)
    matches_by_digest = all_matches.groupBy("digest").agg(
        collect_list("match").alias("all")
    )
    wrapped = docs.drop("matches").select(digest, struct("*").alias("document"))
    matches = coalesce("all", array()).alias("matches")
    return join_aggregate(wrapped, matches_by_digest, ["digest"], "left").select(
        "document.*", matches
    )


def _find_matches(texts: pa.Array, index: Broadcast[_PieceIndex]) -> Columns:
    terms = Terms.of(texts)
    text_indices, item_indices, candidate_starts = index.value.hits(terms).T
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for group_start, group_end in pairwise(
        runs.find_group_bounds(text_indices, item_indices)
    ):
        text_idx = text_indices[group_start]
        item = index.value.items[item_indices[group_start]]
        passages = _verify_candidates(
            item,
            terms.hashes,
            candidate_starts[group_start:group_end],
            *terms.bounds[text_idx : text_idx + 2],
        )
        if best := min(passages, default=None):
            distance, start, end = best
            matches[text_idx].append(
                (item.item_id, distance, terms.starts[start], terms.ends[end - 1])
            )
    match_type = pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS])
    return {"matches": pa.array(matches, pa.list_(match_type))}


def _verify_candidates(
    item: _BenchmarkItem,
    terms: np.ndarray,
    candidate_starts: np.ndarray,
    text_start: int,
    text_end: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (distance, start, end) for the best match in each candidate window, if within budget.

    Overlapping windows are merged so that no region is searched twice for the same item.
    """
    pattern = item.terms.tolist()
    window_starts = np.maximum(candidate_starts - item.budget, text_start)
    window_ends = np.minimum(candidate_starts + len(pattern) + item.budget, text_end)
    has_gap = window_starts[1:] > window_ends[:-1]
    for window_start, window_end in zip(
        window_starts[np.append(True, has_gap)], window_ends[np.append(has_gap, True)]
    ):
        window = terms[window_start:window_end].tolist()
        distance, end = find_closest_passage(pattern, window)
        if distance <= item.budget:
            longest_span = window[max(0, end - len(pattern) - distance) : end]
            _, length = find_closest_passage(pattern[::-1], reversed(longest_span))
            yield distance, window_start + end - length, window_start + end
