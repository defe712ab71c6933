"""Test benchmark leak detection against a brute-force comparison of every window with every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starloom.llm.decontamination import (
    FULL_WEIGHT,
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import (
    documents,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted

INSTRUCTION = "answer the following question with a single letter please "
ITEMS = [
    generate_text(100, 60),
    generate_text(101, 25),
    INSTRUCTION + generate_text(102, 20),
    INSTRUCTION + generate_text(103, 20),
    "la " * 12,
]


def create_benchmark_df(spark, texts):
    return create_partitioned_df(spark, enumerate(texts), "item_id long, text string")


def get_shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def compute_max_similarity(text: str, item: str, items: list[str] = ITEMS) -> float:
    doc_freq = Counter(
        shingle
        for benchmark_item in items
        for shingle in set(get_shingles(benchmark_item))
    )

    def sum_weights(counts: Counter) -> int:
        return sum(
            n * math.ceil(FULL_WEIGHT / (1 + math.log(doc_freq[shingle] or 1)))
            for shingle, n in counts.items()
        )

    item_counts = Counter(get_shingles(item))
    text_shingles = get_shingles(text)
    windows = (
        Counter(text_shingles[start : start + item_counts.total()])
        for start in range(len(text_shingles))
    )
    return max(
        (
            sum_weights(window & item_counts) / sum_weights(window | item_counts)
            for window in windows
        ),
        default=0,
    )


def test_leaks_match_brute_force_comparison(spark):
    words = ITEMS[0].split()
    passages = [
        *ITEMS,
        ITEMS[1].upper().replace(" ", ",\n"),
        " ".join([*words[:30], "changed", *words[31:]]),
        " ".join([*words[:20], "changed", *words[21:40], "twice", *words[41:]]),
        " ".join(words[3:]),
        " ".join(words[:30]),
        INSTRUCTION * 4,
        "la " * 9,
        f"{ITEMS[1]} and {ITEMS[2]} {ITEMS[1]}",
    ]
    texts = [
        f"{generate_text(n, 40)} {passage} {generate_text(50 + n, 40)}"
        for n, passage in enumerate(passages)
    ]
    texts += [ITEMS[1], " ".join(words[:52]), generate_text(7, 300)]
    scores = [
        (doc_id, item_id, compute_max_similarity(text, item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(ITEMS)
    ]
    leaks = collect_sorted(
        find_leaks(documents(spark, texts), create_benchmark_df(spark, ITEMS)).drop(
            "text_key"
        )
    )
    assert [leak[:3] for leak in leaks] == [
        score for score in scores if score[2] >= 0.8
    ]
    assert leaks[0] == (0, 0, 1.0, 0, 40)
    assert any(
        similarity < 1 and distance > 0 for _, _, similarity, distance, _ in leaks
    )


def test_repeated_shingles_use_multiset_intersection(spark):
    rng = random.Random(1)
    items = [
        " ".join(rng.choices("aaab", k=num_words)) for num_words in (12, 20, 20, 31)
    ]
    texts = [
        f"{' '.join(rng.choices('aaaaaaaaabbbc', k=120))} {generate_text(n, 31)}"
        for n in range(25)
    ]
    max_radius_config = MatchConfig(min_similarity=0.3, radius=64, blocks=32)
    leaks_df = find_leaks(
        documents(spark, texts), create_benchmark_df(spark, items), max_radius_config
    )
    scores = [
        (doc_id, item_id, compute_max_similarity(texts[doc_id], item, items))
        for doc_id in range(25)
        for item_id, item in enumerate(items)
    ]
    expected = [score for score in scores if score[2] >= 0.3]
    assert (
        len(expected) > 25
        and collect_sorted(leaks_df, "doc_id", "item_id", "similarity") == expected
    )


def test_matches_very_long_items_in_full(spark):
    long_item = generate_text(200, 20_000)
    repetitive_item = "la " * 10_000
    edited_item = " ".join(
        "changed" if index % 1000 == 500 else word
        for index, word in enumerate(long_item.split())
    )
    texts = [
        f"{generate_text(1, 70)} {long_item}",
        f"{edited_item} {generate_text(2, 70)}",
        long_item[: len(long_item) // 2],
        repetitive_item * 3,
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_benchmark_df(spark, [long_item, repetitive_item]),
    )
    expected = [(0, 0, 1.0, 70), (1, 0, 0.99, 0), (3, 1, 1.0, 0)]
    assert (
        collect_sorted(
            leaks_df, "doc_id", "item_id", "round(similarity, 3)", "first_word"
        )
        == expected
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(radius=3, blocks=4), MatchConfig(radius=2, blocks=8)],
)
def test_blocks_cover_all_differences_within_hamming_radius(spark, matching):
    rng = random.Random(0)
    flip_masks = list(map(set, matching.flips()))
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), matching.radius))
        for _ in range(2000)
    ]
    differences_df = create_partitioned_df(
        spark,
        ((value - (value >> 63 << 64),) for value in differences),
        "difference long",
    )
    for (blocks,) in differences_df.selectExpr(
        matching.block_values("difference")
    ).collect():
        assert any(block in masks for block, masks in zip(blocks, flip_masks))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Two words!"),
        (None, ITEMS[1]),
        (None, "clean"),
        (4, ITEMS[1]),
        (4, ITEMS[1]),
    ]
    rows += [(5, f"{generate_text(5, 100_000)} {ITEMS[1]}"), (6, "two more words")]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    benchmark_df = create_benchmark_df(
        spark, [None, "", "...", "two words", ITEMS[1], ITEMS[1]]
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df).filter("contaminated")
    expected = [(None, 2, 4), (3, 1, 3), (4, 2, 4), (4, 2, 4), (5, 2, 4)]
    assert collect_sorted(flagged_df, "doc_id", "leaked_items", "item_id") == expected
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (6, "two more words"),
    ]


def test_handles_empty_inputs(spark):
    assert find_leaks(documents(spark, []), create_benchmark_df(spark, ITEMS)).isEmpty()
    assert drop_contaminated(
        documents(spark, ITEMS), create_benchmark_df(spark, [])
    ).count() == len(ITEMS)
