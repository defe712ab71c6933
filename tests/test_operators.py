"""Check the generic operators against brute-force results, using skewed data across many partitions."""

from __future__ import annotations

import random
import statistics
from datetime import date

import pytest

from starloom.operators.frames import create_literal_df
from starloom.operators.joins import lookup, lookup_as_of, named_by
from starloom.operators.links import resolve_roots
from starloom.operators.numbering import (
    dense_numbers,
    exact_median,
    unique_numbers,
    with_rank,
    with_population_rank,
)
from starloom.operators.versions import audit_versions
from tests.support import sort_rows, collect_sorted, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    groups = [1] * 5 + [None, 2, 3]
    values = [None, 7, 7, 7, *range(60)]
    return [
        (key, rng.choice(groups), rng.choice(values))
        for key in rng.sample(range(-999, 999), 400)
    ]


def skewed(spark):
    return create_literal_df(
        spark, generate_skewed_rows(), "id bigint, team int, value int"
    ).repartition(5)


def compute_expected_rank(value: int | None, values: list[int | None]) -> int:
    return 1 + sum(
        other is not None and (value is None or other > value) for other in values
    )


def test_dense_numbers_are_consecutive_in_sort_order(spark):
    expected = list(
        enumerate(sorted(row[0] for row in generate_skewed_rows()), start=11)
    )
    assert (
        collect_sorted(
            dense_numbers(skewed(spark), "number", ["id"], after=10), "number", "id"
        )
        == expected
    )


@pytest.mark.parametrize("number", [dense_numbers, unique_numbers])
def test_assigned_numbers_are_stable_after_executor_loss(spark, number):
    numbered_df = number(skewed(spark), "number", ["id"], 0)
    rows_before = collect_sorted(numbered_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.inputFiles() and collect_sorted(numbered_df) == rows_before
    assert len({row[0] for row in rows_before}) == len(rows_before)


def test_dense_numbers_handles_empty_input(spark):
    assert (
        dense_numbers(skewed(spark).filter("id > 5000"), "number", ["id"]).count() == 0
    )


@pytest.mark.parametrize("within", [[], ["team"]], ids=["overall", "per group"])
def test_ranks_span_partitions(spark, within):
    rows = generate_skewed_rows()
    expected = [
        (
            key,
            compute_expected_rank(
                value, [other[2] for other in rows if not within or other[1] == team]
            ),
        )
        for key, team, value in rows
    ]
    assert collect_sorted(
        with_rank(skewed(spark), "value", "place", within), "id", "place"
    ) == sorted(expected)


@pytest.mark.parametrize("shared", [7, None])
def test_ties_across_partitions_share_rank_with_distinct_row_numbers(spark, shared):
    values = [9, 9, 8, *[shared] * 300, *[None] * 20]
    df = create_literal_df(
        spark, enumerate(values), "id bigint, value int"
    ).repartition(5)
    ranked_df = with_rank(df, "value", "rank", ties=["id"], place="place")
    assert len(ranked_df.inputFiles()) > 2
    assert collect_sorted(ranked_df, "id", "place", "rank") == [
        (n, n + 1, values.index(values[n]) + 1) for n in range(323)
    ]


def test_with_rank_handles_empty_input(spark):
    assert with_rank(
        skewed(spark).filter("id > 5000"), "value", "rank", ["team"]
    ).isEmpty()


def test_subset_is_ranked_against_full_population(spark):
    rows = generate_skewed_rows()
    expected = [
        (key, compute_expected_rank(value, [other[2] for other in rows]))
        for key, _, value in rows
        if key > 800
    ]
    ranked_df = with_population_rank(
        skewed(spark).filter("id > 800"), skewed(spark), "value", "place"
    )
    assert collect_sorted(ranked_df, "id", "place") == sorted(expected)


def test_medians_are_exact(spark):
    rows = [row for row in generate_skewed_rows() if row[2] is not None]
    expected = [
        (team, statistics.median(row[2] for row in rows if row[1] == team))
        for team in (None, 1, 2, 3)
    ]
    assert (
        collect_sorted(exact_median(skewed(spark), "value", "median", ["team"]))
        == expected
    )


def test_resolve_roots_traverses_hierarchy_and_rolls_up_amounts(spark):
    rng = random.Random(5)
    long_chain = {node: node + 1 for node in range(70)} | {70: None}
    cycles = {100: 100, 101: 102, 102: 103, 103: 101, 104: 101}
    parents = (
        long_chain
        | cycles
        | {
            node: rng.choice([70, 70, 35, 104, None, node - 1])
            for node in range(105, 200)
        }
    )

    def find_path_to_root(node: int | None) -> list[int] | None:
        path = []
        while node is not None and node not in path:
            path.append(node)
            node = parents[node]
        return path if node is None else None

    paths = {node: find_path_to_root(node) for node in parents}
    expected = [
        (
            (
                node,
                path[-1],
                len(path) - 1,
                sum(
                    descendant
                    for descendant in paths
                    if node in (paths[descendant] or ())
                ),
            )
            if path
            else (node, None, None, None)
        )
        for node, path in paths.items()
    ]
    nodes = create_literal_df(
        spark,
        [(*edge, edge[0]) for edge in parents.items()],
        "node long, parent long, amount long",
    )
    assert collect_sorted(resolve_roots(nodes, roll_up="amount")) == sort_rows(expected)


def create_versions_df(spark, *intervals: tuple[int, int, int, bool]):
    rows = [
        (key, date(2016, 1, start), date(2016, 1, end), is_current)
        for key, start, end, is_current in intervals
    ]
    return create_literal_df(
        spark,
        rows,
        "key int, effective_start_date date, effective_end_date date, is_current boolean",
    )


def test_as_of_lookup_has_inclusive_bounds_and_keeps_unmatched_rows(spark):
    rows = [(1, date(2016, 1, day)) for day in (1, 2, 9, 10, 20, 21)] + [
        (1, None),
        (None, date(2016, 1, 5)),
    ]
    versions = create_versions_df(
        spark, (1, 2, 9, False), (1, 10, 20, True), (None, 1, 31, True)
    )
    joined_df = lookup_as_of(
        create_literal_df(spark, rows, "key int, asked date"), versions, "key", "asked"
    )
    assert collect_sorted(joined_df, "day(asked)", "day(effective_start_date)") == [
        (None, None),
        (1, None),
        (2, 2),
        (5, None),
        (9, 2),
        (10, 10),
        (20, 10),
        (21, None),
    ]


def test_audit_versions_counts_each_scd2_violation_type(spark):
    valid = [(1, 1, 9, False), (1, 10, 31, True)]
    overlap = [(2, 1, 10, False), (2, 10, 31, True)]
    gap = [(3, 1, 8, True), (3, 10, 31, True)]
    reversed_dates = [(4, 9, 8, False)]
    audit_df = audit_versions(
        create_versions_df(spark, *valid, *overlap, *gap, *reversed_dates), "key"
    )
    assert collect_sorted(
        audit_df,
        "key",
        "current_versions",
        "reversed_versions",
        "overlapping_pairs",
        "gaps",
    ) == [
        (1, 1, 0, 0, 0),
        (2, 1, 0, 1, 1),
        (3, 2, 0, 0, 1),
        (4, 0, 1, 0, 0),
    ]


FORCE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_semi_join_splits_skewed_partition_when_keys_cannot_be_broadcast(spark):
    with settings(spark, FORCE_SKEW_JOIN_SETTINGS):
        df = spark.range(0, 30_000, 1, 8).selectExpr(
            "xxhash64(id) AS load", "IF(id % 3 = 0, 0, id) AS key"
        )
        filtered_df = named_by(
            df, spark.range(30_000).selectExpr("id div 2 AS key"), "key"
        )
        assert len(filtered_df.collect()) == 20_000
    assert "skew=true" in filtered_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_splits_skewed_partition_after_deduplicating_on_join_key(spark, hot_key):
    with settings(spark, FORCE_SKEW_JOIN_SETTINGS):
        df = spark.range(0, 30_000, 1, 8).selectExpr(
            "xxhash64(id) AS load", f"IF(id % 3 = 0, {hot_key}, id) AS key"
        )
        lookup_df = (
            spark.range(60_000)
            .selectExpr("id div 2 AS key", "id div 2 AS value")
            .dropDuplicates(["key"])
        )
        joined_df = lookup(df, lookup_df, "key")
        rows = joined_df.collect()
    assert len(rows) == 30_000 and all(row.key == row.value for row in rows)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
