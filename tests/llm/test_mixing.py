"""Test source mixing against hand-computed targets and the analytical form of the optimal solution."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from starloom.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    repeating_weights,
)
from tests.llm.support import create_partitioned_df, with_conflicting_columns
from tests.support import collect_sorted

SCHEMA = "doc_id long, source string, text string"


def create_corpus_df(spark, **docs_per_source: int):
    rng = random.Random(0)
    sources = [
        None if name == "null" else name
        for name, count in docs_per_source.items()
        for _ in range(count)
    ]
    rows = [
        (n, source, "w " * int(rng.lognormvariate(3, 1) + 1))
        for n, source in enumerate(sources)
    ]
    return create_partitioned_df(spark, rows, SCHEMA)


def test_tilted_sampling_rates_and_rounded_copies_approximate_targets(spark):
    docs_df = create_corpus_df(spark, B=300, a=300, z=500, null=20)
    plan_rows = plan_mix(docs_df, repeating_weights([5, 2, 1])).collect()
    rows_by_source = {
        source: [row for row in plan_rows if row.source == source]
        for source in ("B", "a", "z", None)
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    size_per_weight = (sum(sizes.values()) - 3 * sizes[None]) / 8
    targets = {
        "B": 5 * size_per_weight,
        "a": 2 * size_per_weight,
        "z": size_per_weight,
        None: 3 * sizes[None],
    }
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            targets[source], rel=1e-5
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        multipliers = [math.log(row.rate) / row.size for row in rows if row.rate < 3]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(7), repeating_weights([5, 2, 1])
    )
    assert collect_sorted(repartitioned_plan_df, "doc_id", "copies") == sorted(
        (row.doc_id, row.copies) for row in plan_rows
    )


def test_redistributed_excess_can_saturate_next_source(spark):
    docs_df = create_partitioned_df(
        spark,
        [(1, "a", "w"), (2, "b", "w " * 15), (3, "c", "w " * 84), (4, "unnamed", "")],
        SCHEMA,
    )
    plan_df = plan_mix(
        docs_df, named_weights({"a": 6, "b": 3, "c": 1}), MixConfig(length_tilt=0)
    )
    assert collect_sorted(plan_df, "target", "round(rate, 4)") == [
        (0, 0),
        (3, 3),
        (45, 3),
        (52, round(52 / 84, 4)),
    ]


def test_upsamples_edge_case_rows_like_regular_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "a", " \n"),
        (1, None, "1 2 3 4 5"),
    ]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows, SCHEMA))
    mixed_df = mix_sources(docs_df, named_weights({"a": 1}))
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted(mixed_df, "doc_id", "source", "text")) == Counter(
        rows[:3] * 2 + rows[3:5]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, "b", "")]])
def test_handles_inputs_without_words(spark, rows):
    plan_df = plan_mix(
        create_partitioned_df(spark, rows, SCHEMA), repeating_weights([5, 2, 1])
    )
    assert collect_sorted(plan_df, "size", "source_size", "target", "copies") == [
        (0, 0, 0, 1)
    ] * len(rows)
