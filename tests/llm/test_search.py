"""Compare top-k inner product search with a brute-force reference."""

from __future__ import annotations

import random

import pytest

from starloom.llm.search import TilingConfig, top_inner_products
from tests.llm.support import create_partitioned_df, with_conflicting_columns
from tests.support import collect_sorted


def create_vectors_df(spark, rows, element_type="bigint"):
    return create_partitioned_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(queries, corpus, k):
    ranked = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        ranked += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return ranked


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(),
        TilingConfig(block_values=64, tile_queries=3, tile_rows=7, fan_in=2),
    ],
)
def test_tied_scores_match_brute_force_across_tilings(spark, tiling):
    rng = random.Random(0)
    corpus = [
        (n - 20, [rng.randint(-2, 2) for _ in range(4)] if n % 3 else [2, 2, 2, 2])
        for n in range(300)
    ]
    result_df = top_inner_products(
        create_vectors_df(spark, corpus[::7]),
        create_vectors_df(spark, corpus),
        5,
        tiling=tiling,
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted(result_df) == brute_force_top_k(corpus[::7], corpus, 5)


def test_scores_beyond_double_precision_are_exact(spark):
    corpus = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    assert collect_sorted(
        top_inner_products(*[create_vectors_df(spark, corpus)] * 2, 2)
    ) == brute_force_top_k(corpus, corpus, 2)


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [1.0, 1.0, 9.0])]
    ignored_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [1.0]),
        valid_rows[0],
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, valid_rows + ignored_rows, "double")
    )
    assert collect_sorted(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_self_match_is_optional_and_empty_inputs_return_no_rows(spark):
    single_row_df = create_vectors_df(spark, [(1, [3])])
    empty_df = create_vectors_df(spark, [])
    assert collect_sorted(
        top_inner_products(single_row_df, single_row_df, 1, skip_own_id=False)
    ) == [(1, 1, 1, 9)]
    for queries_df, corpus_df in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert top_inner_products(queries_df, corpus_df, 1).isEmpty()
