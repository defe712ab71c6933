"""Shared helpers for corpus operators: materialization, size-aware broadcast joins and per-document result joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, lower, regexp_extract_all

from starloom.operators.frames import aggregate
from starloom.operators.joins import lookup, skew_aware_lookup
from starloom.storage.scratch import materialize_with_metrics

# Documents are keyed by id and text hash, so rows with null or duplicate ids can still be distinguished.
DOCUMENT_KEYS = ["doc_id", "text_key"]
TEXT_KEY = "xxhash64(coalesce(text, '')) AS text_key"

# About 100 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of 64-bit words in a Bloom filter. The false positive rate is about 1 in 60 at ten million keys.
_FILTER_WORDS = 1 << 21


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` to shared storage and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count="count(*)")
    return materialized_df, metrics["row_count"]


def null_safe_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    table_rows: float = math.inf,
) -> DataFrame:
    """Join ``rows`` to a lookup table using null-safe equality.

    Broadcast the table, assumed to be narrow, if ``table_rows`` is known and small. Otherwise, salt the hot keys.
    """
    if table_rows <= MAX_BROADCAST_ROWS:
        return lookup(rows, broadcast(lookup_df), on, how, match_nulls=True)
    return skew_aware_lookup(rows, lookup_df, on, how)


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose ``key``, a 64-bit hash, is in ``keys_df``, plus a few false positives.

    Broadcasting a Bloom filter avoids shuffling ``rows``, and its size is bounded regardless of the key count.
    """
    word_index_expr = f"{key} & {_FILTER_WORDS - 1}"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({key}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter_df = aggregate(
        keys_df.selectExpr(key, f"{word_index_expr} AS _word"),
        "_word",
        _bits=f"bit_or({bitmask_expr})",
    )
    return rows.join(
        broadcast(bloom_filter_df),
        expr(f"{word_index_expr} = _word AND ({bitmask_expr}) & ~_bits = 0"),
        "left_semi",
    )


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def join_document_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    result_count: float = math.inf,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Pack each row of ``docs_df`` into a ``document`` struct and left join ``results_df``.

    ``results_df`` must be unique on :data:`DOCUMENT_KEYS` and ``also_on``. The struct prevents name collisions
    between the caller's columns and the operator's.
    """
    packed_df = docs_df.selectExpr(
        "struct(*) AS document", "doc_id", TEXT_KEY, *also_on
    )
    return null_safe_lookup(
        packed_df, results_df, [*DOCUMENT_KEYS, *also_on], table_rows=result_count
    )


def flatten_document(rows: DataFrame, *added: str) -> DataFrame:
    """Flatten the ``document`` struct and append the ``added`` columns, replacing fields with the same name."""
    fields = [
        name
        for name in rows.schema["document"].dataType.names
        if name.lower() not in added
    ]
    return rows.select(*(col("document")[name].alias(name) for name in fields), *added)
