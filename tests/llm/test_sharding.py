"""Compare shard assignment with a reference that splits hash buckets one bit at a time."""

from __future__ import annotations

from collections import Counter

import pytest

from starloom.llm.sharding import assign_shards, read_shard_manifest, write_shards
from tests.llm.support import (
    documents,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def split(
    rows: list[tuple[int, str, int]], limit: int, prefix: str = ""
) -> dict[int, str]:
    if len(rows) < 2 or sum(size for _, _, size in rows) <= limit:
        return {doc_id: f"b{prefix}" for doc_id, _, _ in rows}
    zeros, ones = ([row for row in rows if row[1][len(prefix)] == bit] for bit in "01")
    return split(zeros, limit, f"{prefix}0") | split(ones, limit, f"{prefix}1")


@pytest.mark.parametrize("limit", [10**9, 5000, 120])
def test_splits_only_oversized_buckets(spark, limit):
    docs_df = documents(
        spark, [None, "", *("é" + generate_text(n, n % 30) for n in range(600))]
    )
    rows = collect_sorted(
        docs_df,
        "doc_id",
        "lpad(bin(xxhash64(doc_id, text)), 64, '0')",
        "coalesce(octet_length(text), 0)",
    )
    assert dict(
        collect_sorted(assign_shards(docs_df, limit), "doc_id", "shard")
    ) == split(rows, limit)


def test_adding_documents_only_splits_existing_shards(spark):
    texts = [generate_text(n, 20) for n in range(330)]
    sharded_dfs = (
        assign_shards(documents(spark, texts[:count]), 2200) for count in (300, 330)
    )
    before, after = (dict(collect_sorted(df, "doc_id", "shard")) for df in sharded_dfs)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 150


def test_duplicates_span_shards_and_oversized_document_gets_own_shard(spark):
    rows = (
        [(1, "ten bytes.")] * 95
        + [(2, "x" * 500)] * 2
        + [(None, str(n)) for n in range(100)]
    )
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows)).selectExpr(
        "*", "0 AS shard"
    )
    sharded_df = assign_shards(docs_df, 100)
    assert sharded_df.columns == docs_df.columns
    assignments = collect_sorted(sharded_df, "doc_id", "text", "shard")
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    for shard in {row[2] for row in assignments}:
        sizes = [len(text) for _, text, name in assignments if name == shard]
        assert sum(sizes) <= 100 or sizes == [500]


def test_write_shards_round_trip(spark, tmp_path):
    docs_df = documents(spark, [None, *(generate_text(n, 20) for n in range(60))])
    stored_df = write_shards(docs_df, str(tmp_path), 1500)
    assert collect_sorted(stored_df.drop("shard")) == collect_sorted(docs_df)
    manifest = collect_sorted(
        read_shard_manifest(spark, str(tmp_path)), "shard", "documents"
    )
    assert manifest == collect_sorted(stored_df.groupBy("shard").count())
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(manifest) > 1


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path), 10).isEmpty()
