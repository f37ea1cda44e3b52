"""Tests for SimHash fingerprints, anchors and connected components against reference implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.llm.corpus import (
    TextGenerator,
    make_edge_case_rows,
    reference_components,
    documents,
    sort_rows,
)
from walletlens.llm.components import connected_components
from walletlens.llm.simhash import (
    HammingCover,
    SimHashSettings,
    cluster_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)
from walletlens.session import create_small_dataframe


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >> 63)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1)
    originals = [generator.line(400) for _ in range(12)]
    variants = [
        generator.edited(text, n_edits)
        for text in originals
        for n_edits in (0, 0, 1, 1, 2, 3, 40)
    ]
    return [
        *enumerate(generator.random.sample(variants, len(variants))),
        (500, originals[0].upper()),
        *make_edge_case_rows(),
    ]


def expected_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    similar_pairs = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if hamming_distance(*(fingerprints[i] for i in pair)) <= 3
    ]
    components = reference_components(range(len(rows)), similar_pairs)
    min_doc_ids = [
        min((rows[i][0] for i in components[n] if rows[i][0] is not None), default=None)
        for n in components
    ]
    return [
        (rows[n][0], fingerprints[n], min_doc_ids[n], len(components[n]))
        for n in components
    ]


def test_components_match_brute_force_reference(spark, rows):
    expected = expected_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert sort_rows(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == sort_rows(expected)


def test_keeps_one_row_per_component_and_preserves_columns(spark, rows):
    docs = documents(spark, rows)
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_doc_id, _ in expected_groups(rows)
        if doc_id == min_doc_id
    }
    assert sort_rows(
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_docs.collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("max_distance", "tile_size"),
    [(3, 4), (4, 512)],
    ids=["crowded anchors", "three blocks"],
)
def test_clusters_all_pairs_within_max_distance(spark, max_distance, tile_size):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(3)] * 100 + [
        rng.getrandbits(64) for _ in range(100)
    ] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in centres
    )
    fingerprints = {
        to_signed_int64(centre ^ mask)
        for centre, mask in zip(centres, flip_masks, strict=True)
    }
    components = reference_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    clusters = cluster_fingerprints(
        df, SimHashSettings(max_distance=max_distance, tile_size=tile_size)
    )
    assert dict(clusters.collect()) == {
        value: min(component)
        for value, component in components.items()
        if value != min(component)
    }


def test_hamming_cover_has_full_coverage_and_bounded_replication():
    flip_masks = HammingCover(32, 32).flips(2)
    assert all(hamming_distance(row[0], 0) <= 1 for row in flip_masks)
    assert max(map(len, flip_masks)) == 17


def test_path_and_star_graph_nodes_map_to_minimum_node_id(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(path_nodes),
        *((5_000, leaf) for leaf in range(1_000, 2_000)),
        (7_000, 7_000),
    ]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1_001, 2_000), 5_000], 1_000
    )


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
