"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose hash starts with its prefix. Starting from the empty prefix, a bucket is split on its
next bit only if it exceeds the byte limit. Adding documents therefore never splits a shard that still fits, and
a document's shard can be looked up from the directory alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, shiftrightunsigned

from starloom.llm.frames import null_safe_lookup, flatten_document
from starloom.operators.frames import aggregate, union_all
from starloom.operators.numbering import with_exclusive_prefix_sum
from starloom.storage.scratch import materialize, materialize_with_metrics

BITS = 64

# Number of split levels resolved in one pass over the hashes.
_BITS_PER_PASS = 8

_HASH_EXPR = "xxhash64(doc_id, text)"
_TEXT_BYTES_EXPR = "bigint(coalesce(octet_length(text), 0))"
_SHARD_NAME_EXPR = "concat('b', lpad(bin(prefix), depth, '0'))"
_BUCKET_KEYS = ["depth", "prefix"]
_BUCKET_AGGREGATES = {
    "bytes": "sum(bytes)",
    "documents": "sum(documents)",
    "largest": "max(largest)",
    "low": "min(low)",
    "high": "max(high)",
}


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add a ``shard`` column such that each shard holds at most ``max_bytes`` of UTF-8 text.

    A shard's name is ``b`` followed by its prefix bits. Duplicate rows share a hash, so if they alone exceed the
    limit they spill into overflow shards, suffixed ``-1``, ``-2`` and so on. A text over the limit is not split and
    gets its own shard. The hash covers both id and text, so null ids and identical texts do not cause skew. A null
    text counts as zero bytes, and empty input returns no rows.
    """
    return _route_to_shards(docs, *_split_oversized_buckets(docs, max_bytes), max_bytes)


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per shard under a new ``path``, then the manifest, and return the stored rows.

    Rows are sorted by hash, which gives a deterministic pseudo-random order. The manifest is written last, so shards
    without one indicate an incomplete job.
    """
    buckets, bucket_counts = _split_oversized_buckets(docs, max_bytes)
    sharded_docs = _route_to_shards(docs, buckets, bucket_counts, max_bytes)
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", expr(_HASH_EXPR)
    )
    sorted_docs.write.partitionBy("shard").option("compression", "zstd").parquet(
        f"{path}/shards"
    )
    buckets.selectExpr(
        f"{_SHARD_NAME_EXPR} AS shard", *_BUCKET_KEYS, "bytes", "documents"
    ).write.parquet(f"{path}/directory")
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(f"{path}/shards")


def read_shard_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest from :func:`write_shards`: ``shard``, ``depth``, ``prefix``, ``bytes`` and ``documents``.

    A bucket's totals include its overflow shards.
    """
    return spark.read.parquet(f"{path}/directory")


def _hash_prefix(hash_expr: str, depth: str | int) -> str:
    return f"IF({depth} = 0, 0L, shiftrightunsigned({hash_expr}, {BITS} - ({depth})))"


def _split_oversized_buckets(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return the final buckets, along with counts of all buckets and of those that need overflow shards."""
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    pending_rows = materialize(
        docs.selectExpr(f"{_HASH_EXPR} AS hash", f"{_TEXT_BYTES_EXPR} AS bytes")
    )
    final_buckets, bucket_counts = [], {"buckets": 0, "overflowing": 0}
    for min_depth in range(0, BITS, _BITS_PER_PASS):
        max_depth = min_depth + _BITS_PER_PASS
        buckets, metrics = materialize_with_metrics(
            _split_depth_range(pending_rows, min_depth, max_depth, max_bytes),
            oversized="count_if(splits)",
            buckets="count_if(NOT splits)",
            overflowing=f"count_if(NOT splits AND bytes > {max_bytes} AND documents > 1)",
        )
        final_buckets.append(buckets.filter("NOT splits"))
        bucket_counts = {
            name: total + metrics[name] for name, total in bucket_counts.items()
        }
        if not metrics["oversized"]:
            break
        prefixed_rows = pending_rows.selectExpr(
            "hash", "bytes", f"{_hash_prefix('hash', max_depth)} AS prefix"
        )
        pending_rows = null_safe_lookup(
            prefixed_rows,
            buckets.filter("splits").select("prefix"),
            "prefix",
            "inner",
            metrics["oversized"],
        )
    return union_all(final_buckets), bucket_counts


def _split_depth_range(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split oversized buckets bit by bit from ``min_depth``. Buckets at ``max_depth`` may still be oversized."""
    row_stats = rows.selectExpr(
        "bytes", "1L AS documents", "bytes AS largest", "hash AS low", "hash AS high"
    )
    leaf_stats = aggregate(
        row_stats.selectExpr("*", f"{_hash_prefix('low', max_depth)} AS cell"),
        "cell",
        **_BUCKET_AGGREGATES,
    )
    leaves_by_root = leaf_stats.selectExpr(
        "*", f"{_hash_prefix('low', min_depth)} AS family"
    ).repartition("family")
    leaves_by_depth = leaves_by_root.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
    )
    buckets = aggregate(
        leaves_by_depth.selectExpr("*", f"{_hash_prefix('low', 'depth')} AS prefix"),
        ["family", *_BUCKET_KEYS],
        **_BUCKET_AGGREGATES,
    )
    sibling_window = Window.partitionBy(
        "family", "depth", shiftrightunsigned("prefix", 1)
    )
    parent_stats = {
        name: expr(agg_expr).over(sibling_window)
        for name, agg_expr in _BUCKET_AGGREGATES.items()
    }
    parent_splits = (parent_stats["bytes"] > max_bytes) & (
        parent_stats["low"] < parent_stats["high"]
    )
    return (
        buckets.withColumns(
            {
                "splits": expr(f"bytes > {max_bytes} AND low < high"),
                "parent_splits": parent_splits,
            }
        )
        .filter(
            f"(depth = {min_depth} OR parent_splits) AND (depth = {max_depth} OR NOT splits)"
        )
        .select(*_BUCKET_KEYS, "splits", *_BUCKET_AGGREGATES)
    )


def _route_to_shards(
    docs: DataFrame, buckets: DataFrame, bucket_counts: dict[str, int], max_bytes: int
) -> DataFrame:
    """Look up each row's shard in the hash directory.

    The directory has about one slot per bucket. A shallow bucket spans several slots, and the rare buckets deeper
    than the directory share a slot, so two large texts with similar hashes cannot force it to double repeatedly.
    """
    directory_depth = bucket_counts["buckets"].bit_length()
    page_rows_expr = f"IF(bytes > {max_bytes} AND documents > 1, greatest({max_bytes} div largest, 1), NULL)"
    slots = buckets.selectExpr(
        f"explode(sequence({_hash_prefix('low', directory_depth)}, {_hash_prefix('high', directory_depth)})) AS slot",
        f"struct(depth, prefix, {_SHARD_NAME_EXPR} AS name, {page_rows_expr} AS page_rows) AS bucket",
    )
    directory = aggregate(slots, "slot", buckets="collect_list(bucket)")
    hashed_docs = docs.selectExpr("struct(*) AS document", f"{_HASH_EXPR} AS hash")
    docs_with_slot = hashed_docs.selectExpr(
        "*", f"{_hash_prefix('hash', directory_depth)} AS slot"
    )
    routed_docs = null_safe_lookup(
        docs_with_slot, directory, "slot", table_rows=1 << directory_depth
    ).selectExpr(
        "document",
        f"filter(buckets, bucket -> {_hash_prefix('hash', 'bucket.depth')} = bucket.prefix)[0] AS bucket",
    )
    routed_docs = routed_docs.selectExpr(
        "document", "bucket.name AS shard", "bucket.page_rows"
    )
    if bucket_counts["overflowing"]:
        routed_docs = routed_docs.filter("page_rows IS NULL").unionByName(
            _assign_overflow_shards(routed_docs.filter("page_rows IS NOT NULL"))
        )
    return flatten_document(routed_docs, "shard")


def _assign_overflow_shards(overflow_rows: DataFrame) -> DataFrame:
    """Distribute rows of unsplittable buckets across overflow shards without moving a whole bucket into one task."""
    rows_with_id = materialize(
        overflow_rows.selectExpr(
            "*", "monotonically_increasing_id() AS serial", "1L AS one"
        )
    )
    return with_exclusive_prefix_sum(
        rows_with_id, "one", "place", ["serial"], ["shard"]
    ).selectExpr(
        "document",
        "concat_ws('-', shard, string(nullif(place div page_rows, 0))) AS shard",
        "page_rows",
    )
