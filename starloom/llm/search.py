"""Exact top-k inner product search, for query sets and corpora that are both too large for one machine.

Queries are partitioned into blocks and the corpus into shards. Each task multiplies one block by one shard, tile by
tile, and selects each query's top rows without a full sort. The partial results for a query are then tree-merged,
at most ``fan_in`` lists at a time. Nothing is broadcast or collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from starloom.operators.frames import aggregate
from starloom.storage.scratch import materialize_with_metrics

_MAX_EXACT_DOUBLE_INT = 2**53
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class TilingConfig:
    """Size limits that bound per-task memory without affecting the result.

    ``block_values`` is the number of vector components in a query block or a shard, and a tile of scores has
    ``tile_queries`` by ``tile_rows`` entries. Each shard is shuffled once per block, and each block once per shard.
    """

    block_values: int = 1 << 21
    tile_queries: int = 256
    tile_rows: int = 4096
    fan_in: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.block_values, self.tile_queries, self.tile_rows, self.fan_in - 1)
            < 1
        ):
            raise ValueError(
                "sizes must be positive, and at least two lists must merge at a time"
            )


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to ``k`` top-scoring ``corpus`` rows per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller id. If both
    have integer embeddings, the score is exact and clamped to the int64 range; otherwise it is a double.
    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded, duplicate ids keep their lexicographically smallest vector, and an empty input returns
    no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    element_type = "bigint" if is_integral else "double"
    (queries, query_metrics), (corpus, corpus_metrics) = _clean_vectors(
        queries, element_type
    ), _clean_vectors(corpus, element_type)
    dim = min(query_metrics["width"], corpus_metrics["width"])
    num_blocks = max(1, ceil(query_metrics["vectors"] * dim / tiling.block_values))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(parallelism / num_blocks),
        ceil(corpus_metrics["vectors"] * dim / tiling.block_values),
    )

    def search(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids, corpus_ids, scores = _search_shard(
            block, shard.sort_by("vec_id"), dim, k, skip_own_id, tiling
        )
        branch_ids = np.full(len(corpus_ids), key[1].as_py())
        return pa.table(
            {
                "query_id": query_ids,
                "branch": branch_ids,
                "vec_id": corpus_ids,
                "score": scores,
            }
        )

    hits = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                corpus, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            search, f"query_id long, branch long, vec_id long, score {element_type}"
        )
    )
    return _tree_merge_top_k(hits, num_shards, k, tiling.fan_in)


def _clean_vectors(vectors: DataFrame, element_type: str) -> tuple[DataFrame, dict]:
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
    )
    valid_vectors = typed_vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    return materialize_with_metrics(
        aggregate(valid_vectors, "vec_id", embedding="min(embedding)"),
        vectors="count(*)",
        width="coalesce(max(size(embedding)), 0)",
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition vectors by id to avoid skew from equal vectors, and replicate per partition of the other side."""
    return vectors.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_partitions}) AS {partition_column}",
        f"explode(sequence(0L, {num_replicas - 1}L)) AS {replica_column}",
    )


def _tree_merge_top_k(
    hits: DataFrame, num_branches: int, k: int, fan_in: int
) -> DataFrame:
    # Bitwise NOT reverses the id order, so one descending sort ranks by score and breaks ties by smaller id.
    top_k_lists = hits.selectExpr(
        "query_id", "branch", "array(struct(score, ~vec_id AS tie)) AS best"
    )
    while True:
        top_k_lists = aggregate(
            top_k_lists.selectExpr(
                "query_id", f"branch div {fan_in} AS branch", "best"
            ),
            ["query_id", "branch"],
            best=f"slice(sort_array(flatten(collect_list(best)), false), 1, {k})",
        )
        num_branches = ceil(num_branches / fan_in)
        if num_branches == 1:
            ranked_hits = top_k_lists.selectExpr(
                "query_id", "posexplode(best) AS (place, hit)"
            )
            return ranked_hits.selectExpr(
                "query_id", "place + 1 AS rank", "~hit.tie AS vec_id", "hit.score"
            )


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    dim: int,
    k: int,
    skip_own_id: bool,
    tiling: TilingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, corpus ids and scores that include each query's top ``k``. ``shard`` must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"], dim)
    corpus = _to_matrix(shard["embedding"], dim)
    num_candidates = k + skip_own_id
    results = [(query_ids[:0], corpus_ids[:0], np.empty(0, corpus.dtype))]
    for query_start in range(
        0, len(queries) if len(corpus) else 0, tiling.tile_queries
    ):
        query_slice = slice(query_start, query_start + tiling.tile_queries)
        tile_results = []
        for corpus_start in range(0, len(corpus), tiling.tile_rows):
            corpus_slice = slice(corpus_start, corpus_start + tiling.tile_rows)
            tile_results.append(
                _select_top_k(
                    _compute_inner_products(queries[query_slice], corpus[corpus_slice]),
                    corpus_ids[corpus_slice],
                    num_candidates,
                )
            )
        scores, top_ids = _select_top_k(
            *map(np.hstack, zip(*tile_results)), num_candidates
        )
        hit_query_ids = np.broadcast_to(query_ids[query_slice, None], top_ids.shape)
        keep_mask = (hit_query_ids != top_ids) | (not skip_own_id)
        results.append(
            (hit_query_ids[keep_mask], top_ids[keep_mask], scores[keep_mask])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dim``.

    Truncation is safe because the extra components would only be multiplied by zeros on the other side.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    matrix = np.zeros((len(lengths), dim), values.dtype)
    column_indices = np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    matrix[np.arange(dim) < lengths[:, None]] = values[column_indices < dim]
    return matrix


def _compute_inner_products(queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer inputs use the faster float64 path when no sum can lose precision."""
    left = queries.astype(np.float64, copy=False)
    right = corpus.astype(np.float64, copy=False)
    if queries.dtype.kind == "f":
        return np.nan_to_num(
            left @ right.T, copy=False, nan=-np.inf, posinf=np.inf, neginf=-np.inf
        )
    if (
        np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
        < _MAX_EXACT_DOUBLE_INT
    ):
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ corpus.astype(object).T,
        _INT64_INFO.min,
        _INT64_INFO.max,
    ).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` highest scores and their ids in input order. Ties go to the earliest entries."""
    ids = np.broadcast_to(ids, scores.shape)
    if scores.shape[1] <= k:
        return scores, ids
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    is_selected = is_above | is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32)
        <= k - is_above.sum(axis=1, keepdims=True)
    )
    return scores[is_selected].reshape(-1, k), ids[is_selected].reshape(-1, k)
