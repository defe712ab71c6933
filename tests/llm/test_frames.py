"""Test the helpers that limit shuffle and broadcast sizes in large joins."""

from __future__ import annotations

from collections import Counter

import pytest

from starloom.llm import frames
from tests.support import collect_sorted, settings


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "_FILTER_WORDS", 256)
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    candidate_ids = {
        row.id
        for row in frames.bloom_prefilter(df, df.filter("id < 1000"), "key").collect()
    }
    assert candidate_ids > set(range(1000)) and len(candidate_ids) < 1500


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_spreads_skewed_key_across_partitions_above_broadcast_threshold(spark, hot):
    skewed_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        f"IF(id % 4 = 0, id, {hot}) AS key"
    )
    lookup_df = skewed_df.distinct().selectExpr("key", "true AS found")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = frames.null_safe_lookup(
            skewed_df, lookup_df, "key", "inner", frames.MAX_BROADCAST_ROWS + 1
        )
        partition_sizes = Counter(collect_sorted(joined_df, "spark_partition_id()"))
    assert (
        partition_sizes.total() == 6400
        and len(partition_sizes) == 8
        and max(partition_sizes.values()) < 6400 / 3
    )
