"""Compare SimHash near-duplicate groups with a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from starloom.llm.components import connected_components
from starloom.llm.simhash import (
    RingSearchConfig,
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_all_pairs_comparison(spark):
    texts = [
        generate_text(seed, 400) + suffix
        for seed in range(12)
        for suffix in ("", " one", " two more", " and so on")
    ]
    texts += [
        None,
        "",
        " \t\n",
        "a",
        "A",
        "É b",
        "é\x0bB",
        "x y z",
        texts[0].upper(),
        generate_text(99, 40_000),
    ]
    fingerprints = list(map(plain_simhash, texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = find_connected_components(range(len(texts)), similar_pairs)
    actual = collect_sorted(near_duplicate_groups(documents(spark, texts)))
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    assert [(doc_id, value % 2**64, root) for doc_id, value, root in actual] == [
        (n, fingerprints[n], roots[n]) for n in roots
    ]


@pytest.mark.parametrize(
    "ring",
    [
        RingSearchConfig(),
        RingSearchConfig(bucket_rows=16),
        RingSearchConfig(max_distance=3, segments=7, bucket_rows=64),
    ],
)
def test_edges_preserve_connectivity_in_dense_clusters(spark, ring):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(2)]
    neighbours = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for centre in centres * 250
    }
    fingerprints = [value - 2**63 for value in neighbours]
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= ring.max_distance
    ]
    edges = find_fingerprint_edges(
        create_partitioned_df(spark, zip(fingerprints), "fingerprint long"), ring
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, similar_pairs
    )


def test_connected_components_of_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge} - {900}, edges[:-3] + edges[-2:]
    )
    assert (
        dict(
            connected_components(
                create_partitioned_df(spark, edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (3, text),
        (3, text),
        (None, text),
        (None, other_text),
        (None, other_text),
        (5, None),
        (6, ""),
        (8, "x"),
    ]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, other_text),
        (3, text),
        (5, None),
        (8, "x"),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
