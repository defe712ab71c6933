"""Scalable connected components using iterative graph contraction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starloom.llm.frames import null_safe_lookup, materialize_and_count
from starloom.operators.frames import aggregate
from starloom.operators.links import resolve_roots

# The graph shrinks quickly, so scale each iteration's task and file counts to the remaining edges.
_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` for each ``node`` in the edge list (``a``, ``b``), ignoring self-loops.

    The root is the smallest reachable node. Each iteration links every node to its smallest neighbour and
    contracts each resulting tree to a single node. Every two iterations at least halve the number of nodes that
    still have edges. Neighbours are aggregated rather than collected into lists, so nodes can have any degree.
    """
    edges, edge_count = materialize_and_count(edges.select("a", "b").filter("a <> b"))
    roots = None
    while edge_count:
        num_partitions = math.ceil(edge_count / _EDGES_PER_TASK)
        bidirectional_edges = edges.selectExpr(
            "stack(2, a, b, b, a) AS (node, neighbour)"
        )
        min_neighbours = aggregate(
            bidirectional_edges, "node", smallest="min(neighbour)"
        ).coalesce(num_partitions)
        tree_roots = resolve_roots(
            min_neighbours.selectExpr(
                "node", "IF(smallest < node, smallest, NULL) AS parent"
            )
        )
        roots = (
            tree_roots.select("node", "root")
            if roots is None
            else _map_to_roots(roots, "root", tree_roots)
        )
        contracted_edges = _map_to_roots(
            _map_to_roots(edges, "a", tree_roots), "b", tree_roots
        ).filter("a <> b")
        distinct_edges = contracted_edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, edge_count = materialize_and_count(
            distinct_edges.coalesce(num_partitions)
        )
    return edges.selectExpr("a AS node", "a AS root") if roots is None else roots


def _map_to_roots(df: DataFrame, column: str, tree_roots: DataFrame) -> DataFrame:
    joined = null_safe_lookup(
        df, tree_roots.selectExpr(f"node AS {column}", "root AS moved"), column
    )
    return joined.withColumn(column, coalesce("moved", column)).drop("moved")
