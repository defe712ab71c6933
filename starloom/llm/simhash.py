"""Near-duplicate detection with SimHash and pigeonring search (Qin and Xiao, 2018).

The 64 bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a segment
from which every chain of l consecutive segments contains at most l * d / m differing bits. Chains with a budget
under one bit must match exactly, so they serve as bucket keys. Longer chains prune the candidate pairs in each
bucket, and only the remaining pairs get the full Hamming distance check.

Fingerprints are deduplicated before the search, oversized buckets are split without losing edges, and each task
emits a spanning forest instead of its full edge list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from starloom.llm.components import connected_components
from starloom.llm.frames import (
    DOCUMENT_KEYS,
    TEXT_KEY,
    null_safe_lookup,
    join_document_results,
    materialize_and_count,
    flatten_document,
)
from starloom.operators.frames import aggregate
from starloom.storage.scratch import materialize, materialize_with_metrics

BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class RingSearchConfig:
    """Pigeonring search settings. ``segments`` and ``bucket_rows`` affect performance, not which pairs match."""

    max_distance: int = 2
    segments: int = 5
    bucket_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= BITS:
            raise ValueError(
                "the ring needs more segments than the bits that may differ, and at most 64"
            )

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask of ``length`` consecutive segments beginning at ``start``."""
        return sum(
            1 << bit
            for bit in range(BITS)
            if (bit * self.segments // BITS - start) % self.segments < length
        )

    def budget(self, length: int) -> int:
        """Return the number of differing bits allowed in a chain of this length."""
        return length * self.max_distance // self.segments

    @property
    def exact_length(self) -> int:
        """Length of the longest chain that must match exactly."""
        return max(
            length for length in range(1, self.segments + 1) if not self.budget(length)
        )

    def finer_masks(self, start: int) -> list[int]:
        """Return masks that split an oversized bucket so that every matching pair agrees under at least one.

        Each mask excludes ``max_distance`` short blocks of the bits outside the bucket key. Few enough bits are
        excluded that at most ``bucket_rows`` distinct fingerprints can agree on the rest.
        """
        key_mask = self.chain(start, self.exact_length)
        free_bits = [1 << bit for bit in range(BITS) if not key_mask >> bit & 1]
        width = max(1, (self.bucket_rows.bit_length() - 1) // max(1, self.max_distance))
        blocks = [
            sum(free_bits[offset : offset + width])
            for offset in range(0, len(free_bits), width)
        ]
        exclusions = combinations(blocks, min(self.max_distance, len(blocks)))
        return [(1 << BITS) - 1 - sum(excluded) for excluded in exclusions]


def fingerprint(text: Column, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    A to Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of over half
    the shingles, including duplicates. A text shorter than a shingle is one shingle; one without words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (_simhash(text.as_py() or b"", shingle_size) for text in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, ring: RingSearchConfig = RingSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    The component id is the smallest id reachable through fingerprints at most ``ring.max_distance`` bits apart.
    Null and empty texts have fingerprint zero and match like any other. Rows with a null id also match; a group of
    only such rows has a null component id. Duplicate rows are preserved, and empty input returns no rows.
    """
    groups = _with_canonical_documents(docs, shingle_size, ring)
    return groups.selectExpr("doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, ring: RingSearchConfig = RingSearchConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, with all its columns."""
    canonical = _with_canonical_documents(docs, shingle_size, ring).filter(
        "doc_id <=> leader.doc_id AND text_key = leader.text_key"
    )
    canonical_keys, metrics = materialize_with_metrics(
        aggregate(canonical, DOCUMENT_KEYS, repeats="count(*)"),
        repeated="count_if(repeats > 1)",
    )
    joined = join_document_results(docs, canonical_keys)
    result = joined.filter("repeats = 1")
    if metrics["repeated"]:
        result = result.unionByName(
            joined.filter("repeats > 1").dropDuplicates(DOCUMENT_KEYS)
        )
    return flatten_document(result)


def find_fingerprint_edges(
    fingerprints: DataFrame, ring: RingSearchConfig = RingSearchConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, with the same connectivity as all matching pairs."""
    starts = range(ring.segments)
    masks = _long_array([ring.chain(start, ring.exact_length) for start in starts])
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode({masks}) AS (start, mask)"
    ).selectExpr("*", "fingerprint & mask AS key")
    bucket_sizes = aggregate(entries, ["start", "key"], members="count(*)")
    oversized, oversized_count = materialize_and_count(
        bucket_sizes.filter(f"members > {ring.bucket_rows}")
    )
    split_masks = f"array({', '.join(_long_array(ring.finer_masks(start)) for start in starts)})[start]"
    bucket_keys = ["start", "mask", "key"]
    return (
        null_safe_lookup(
            entries, oversized, ["key", "start"], table_rows=oversized_count
        )
        .selectExpr(
            "fingerprint",
            "start",
            f"explode(IF(members IS NULL, array(mask), {split_masks})) AS mask",
        )
        .selectExpr(
            "CAST(start AS BIGINT) AS start",
            "mask",
            "fingerprint & mask AS key",
            "fingerprint",
        )
        .repartition(*bucket_keys)
        .sortWithinPartitions(*bucket_keys)
        .mapInArrow(partial(_search_buckets, ring), "a long, b long")
    )


def _with_canonical_documents(
    docs: DataFrame, shingle_size: int, ring: RingSearchConfig
) -> DataFrame:
    """Return each document's key and ``fingerprint``, plus the key of its group's canonical document as ``leader``."""
    fingerprints = materialize(
        docs.select(
            "doc_id",
            expr(TEXT_KEY),
            fingerprint(col("text"), shingle_size).alias("fingerprint"),
        )
    )
    distinct = materialize(
        aggregate(
            fingerprints,
            "fingerprint",
            first="min(struct(doc_id IS NULL AS nameless, doc_id, text_key))",
        )
    )
    roots = connected_components(
        find_fingerprint_edges(distinct, ring)
    ).withColumnRenamed("node", "fingerprint")
    connected = materialize(distinct.join(roots, "fingerprint"))
    resolved = null_safe_lookup(
        connected, aggregate(connected, "root", leader="min(first)"), "root"
    ).select("fingerprint", "leader")
    canonical = distinct.join(resolved, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return null_safe_lookup(fingerprints, canonical, "fingerprint")


def _long_array(masks: list[int]) -> str:
    return f"array({', '.join(f'{mask - (mask >> (BITS - 1) << BITS)}L' for mask in masks)})"


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_size, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    shingle_count = max(1, len(words) - shingle_size + 1)
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, np.uint64, min(_SHINGLE_BATCH_SIZE, shingle_count - offset)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0]


def _search_buckets(
    ring: RingSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find edges in rows sorted by bucket. A batch's last bucket may continue in the next, so it is searched again."""
    carryover = np.empty((0, 4), np.uint64)
    for batch in batches:
        rows = np.vstack(
            [
                carryover,
                np.column_stack([column.to_numpy() for column in batch.columns]).view(
                    np.uint64
                ),
            ]
        )
        bucket_ids = np.r_[0, np.cumsum((rows[1:, :3] != rows[:-1, :3]).any(axis=1))]
        carryover = rows[bucket_ids == bucket_ids[-1]]
        src, dst = _spanning_forest(
            *_find_close_pairs(ring, bucket_ids, rows[:, 0], rows[:, 3])
        )
        yield pa.record_batch(
            [src.view(np.int64), dst.view(np.int64)], names=["a", "b"]
        )


def _find_close_pairs(
    ring: RingSearchConfig,
    bucket_ids: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
) -> np.ndarray:
    """Return a (2, n) array of same-bucket pairs that pass the chain filters and the Hamming distance check."""
    chains = [
        (
            np.array(
                [ring.chain(start, length) for start in range(ring.segments)], np.uint64
            ),
            ring.budget(length),
        )
        for length in range(ring.exact_length + 1, ring.segments)
    ]
    pairs = [np.empty((2, 0), np.uint64)]
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, side="right")
        - np.arange(len(bucket_ids))
        - 1
    )
    for offset in range(1, remaining_in_bucket.max() + 1):
        rows = np.flatnonzero(remaining_in_bucket >= offset)
        diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
        for masks, budget in chains:
            within_budget = np.bitwise_count(diff_bits & masks[starts[rows]]) <= budget
            rows = rows[within_budget]
            diff_bits = diff_bits[within_budget]
        rows = rows[np.bitwise_count(diff_bits) <= ring.max_distance]
        pairs.append(np.stack([fingerprints[rows], fingerprints[rows + offset]]))
    return np.hstack(pairs)


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node directly to the root of its connected component."""
    nodes, endpoints = np.unique(np.r_[src, dst], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]
