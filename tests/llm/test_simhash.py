"""Tests for Golay keys, SimHash fingerprints and near-duplicate groups against their definitions."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import collect_list, lit

from feedgauge.llm import golay, simhash
from feedgauge.llm.components import find_roots
from feedgauge.llm.tiles import TILE_KEY, assign_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    split_lowercase_words,
    generate_prose,
)
from tests.support import assert_same_rows, rows_of


def reference_fingerprint(text: str | None, width: int = 4) -> int:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    shingles = [" ".join(words[start : start + width]) for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_words_within_two_bits_share_a_codeword():
    flip_masks = np.array(
        [sum({1 << a, 1 << b}) for a in range(23) for b in range(a + 1)]
    )
    # Words below 2**11 cover every syndrome, so they are representative of all words.
    for word in range(2**11):
        codewords, count = golay.find_nearby_codewords(np.array([word]))
        neighbor_codewords, counts = golay.find_nearby_codewords(word ^ flip_masks)
        assert count[0] in (1, 6)
        assert np.add.reduceat(
            np.isin(neighbor_codewords, codewords), np.cumsum(counts) - counts
        ).all()


def test_layout_key_length_grows_with_corpus_size_and_covers_max_distance():
    assert (
        simhash.choose_cheapest_layout(4, 10)
        == simhash.choose_cheapest_layout(4, 10**8)
        == simhash.LAYOUTS[2]
    )
    assert simhash.choose_cheapest_layout(4, 10**10) == simhash.LAYOUTS[3]
    assert simhash.choose_cheapest_layout(5, 10**10) == simhash.LAYOUTS[1]
    assert simhash.choose_cheapest_layout(8, 10) == simhash.LAYOUTS[0]
    with pytest.raises(ValueError):
        simhash.choose_cheapest_layout(9, 10)


@pytest.mark.parametrize("layout, distance", [(0, 8), (1, 5), (2, 4), (3, 4)])
def test_every_layout_links_pairs_at_max_hamming_distance_but_not_beyond(
    frame, layout, distance
):
    rng = random.Random(layout)
    pairs = []
    for num_flips in [distance, distance + 1] * 300:
        fingerprint = rng.getrandbits(64)
        neighbor = fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), num_flips)
        )
        pairs.append(
            sorted(
                [to_signed_int64(fingerprint), to_signed_int64(neighbor)], reverse=True
            )
        )
    nodes_df = frame([(node,) for pair in pairs for node in pair], "node bigint")
    edges_df = simhash.link_similar_fingerprints(
        nodes_df, distance, simhash.LAYOUTS[layout]
    )
    assert_same_rows(find_roots(edges_df), pairs[::2])


def test_tiling_a_dense_fingerprint_cluster_preserves_components(frame):
    rng = random.Random(1)
    nodes = list({sum(1 << bit for bit in rng.sample(range(63), 4)) for _ in range(80)})
    edges_df = simhash.link_similar_fingerprints(
        frame([(n,) for n in nodes], "node bigint"), 4, part_size=8
    )
    roots = find_connected_components(
        nodes, lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 4
    )
    assert_same_rows(
        find_roots(edges_df), [pair for pair in zip(nodes, roots) if pair[0] != pair[1]]
    )


def test_tiles_are_bounded_and_cover_every_pair_in_a_skewed_bucket(
    spark, no_broadcasts
):
    nodes_df = spark.range(120).toDF("node")
    tiled_df = assign_tiles(
        nodes_df, lambda df: df.withColumn("bucket", lit(7)), part_size=10
    )
    groups = [
        row[-1]
        for row in tiled_df.groupBy(*TILE_KEY).agg(collect_list("node")).collect()
    ]
    assert max(map(len, groups)) <= 40
    assert (
        len({pair for group in groups for pair in combinations(sorted(group), 2)})
        == 7140
    )


def test_clique_nodes_pair_with_rest_of_bucket_without_being_replicated(spark):
    nodes_df = spark.range(1000).selectExpr(
        "id AS node", "if(id < 5, NULL, 1) AS clique"
    )
    tiled_df = assign_tiles(
        nodes_df, lambda df: df.withColumn("bucket", lit(7)), part_size=20
    )
    groups = [
        row[-1]
        for row in tiled_df.groupBy(*TILE_KEY).agg(collect_list("node")).collect()
    ]
    assert all(set(range(5)) <= set(group) and len(group) <= 50 for group in groups)
    assert sorted(node for group in groups for node in group if node >= 5) == list(
        range(5, 1000)
    )


def test_connected_components_of_chains_stars_and_random_graphs(frame):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(599, leaf) for leaf in range(300, 600)]]
    edges += [tuple(rng.choices(range(600, 900), k=2)) for _ in range(200)]
    symmetric_edges = {*edges, *[edge[::-1] for edge in edges]}
    roots = find_connected_components(
        range(900), lambda a, b: (a, b) in symmetric_edges
    )
    expected = [(node, root) for node, root in enumerate(roots) if node != root]
    assert_same_rows(find_roots(frame(edges, "node bigint, other bigint")), expected)


def test_groups_match_brute_force(documents):
    texts = [
        generate_prose(seed % 12, 400) + " and more" * (seed // 12)
        for seed in range(48)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        "a b c d e",
        generate_prose(99, 90_000),
    ]
    ids = random.Random(3).sample(range(-50, 1000), len(texts))
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = find_connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert len(set(components)) < len(set(fingerprints))
    docs_df = documents(texts, ids, node=texts, fingerprint=texts, component_id=texts)
    assert_same_rows(
        simhash.find_near_duplicate_groups(docs_df),
        zip(ids, map(to_signed_int64, fingerprints), components),
    )


def test_handles_null_and_duplicate_ids(documents):
    text_a, text_b, text_c, text_d = (generate_prose(seed, 50) for seed in range(4))
    texts = [text_a, text_a, text_a, text_b, text_b, text_c, text_d]
    docs_df = documents(texts, [5, 5, None, None, None, 9, 9], row=texts, copy=texts)
    groups_df = simhash.find_near_duplicate_groups(docs_df).drop("fingerprint")
    assert_same_rows(groups_df, [(None, 5), *[(5, 5), (None, None), (9, 9)] * 2])
    expected = [(5, text_a), (None, text_b), (9, text_c), (9, text_d)]
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df), [(i, t, t, t) for i, t in expected]
    )


def test_empty_input_returns_no_groups(documents):
    assert rows_of(simhash.find_near_duplicate_groups(documents([]))) == []
