"""Detect duplicate and unmatched ids without shuffling every row.

Ids are grouped into blocks of 64 consecutive values, each represented by a 64-bit bitmap. A first pass shuffles one
bitmap per block per task and rules out most blocks; only rows in the remaining blocks are checked. Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate
from starloom.operators.joins import fits_broadcast, lookup
from starloom.storage.scratch import materialize


def id_bitmap_agg(condition: str) -> str:
    """Return a SQL aggregate that builds a block's bitmap, with a bit set for each id in a row matching ``condition``."""
    return f"coalesce(bit_or(IF({condition}, _bit, NULL)), 0L)"


HAS_DUPLICATE_OR_NULL_IDS = f"count(*) > bit_count({id_bitmap_agg('true')})"


def split_by_block(
    df: DataFrame, key: str, block_condition: str, id_type: str = "0"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate rows, whose block matches the aggregate ``block_condition``, and the remaining rows.

    A block is never split. ``id_type`` distinguishes up to 64 types of id, numbered from 0. If there are too many
    matching blocks to broadcast, all rows are returned as candidates.
    """
    with_block_df = df.selectExpr(
        "*",
        f"(coalesce({key}, 0) & -64L) | {id_type} AS _block",
        f"shiftleft(1L, int({key} & 63)) AS _bit",
    )
    candidate_blocks_df = materialize(
        aggregate(with_block_df, "_block", _doubt=block_condition)
        .filter("_doubt")
        .select("_block")
    )
    if not fits_broadcast(candidate_blocks_df):
        return df, df.limit(0)
    candidates_df, remaining_df = (
        lookup(with_block_df, candidate_blocks_df, "_block", how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df.select(*df.columns), remaining_df.select(*df.columns)


def deduplicate(
    df: DataFrame, key: str, subset: Sequence[str] | None = None
) -> DataFrame:
    """Drop duplicates on the ``subset`` columns (all by default), which must include the integer column ``key``."""
    candidates_df, unique_df = split_by_block(df, key, HAS_DUPLICATE_OR_NULL_IDS)
    return unique_df.unionByName(
        candidates_df.dropDuplicates(list(subset or df.columns))
    )
