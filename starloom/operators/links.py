"""Resolve the roots of parent-child hierarchies of any depth by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.frames import aggregate
from starloom.operators.joins import skew_aware_lookup
from starloom.storage.scratch import materialize_with_metrics


def resolve_roots(nodes: DataFrame, roll_up: str | None = None) -> DataFrame:
    """Resolve each ``node`` to its root by following ``parent`` links.

    ``nodes`` has one row per ``node``. ``parent`` is null for a root and otherwise references a node. The result
    has ``node``, ``root`` and ``hops``; the last two are null if the path leads into a cycle. If ``roll_up`` is set,
    that column is returned summed over the node and all its descendants.

    Each iteration doubles the distance that a pointer covers, so a chain of length n takes log n iterations. If an
    iteration resolves no new paths, all remaining paths lead into cycles.
    """
    amount_columns = [roll_up] if roll_up else []
    paths, unresolved_count = _checkpoint_paths(
        nodes.selectExpr(
            "node",
            "coalesce(parent, node) AS target",
            "IF(parent IS NULL, 0L, 1L) AS hops",
            "parent IS NULL AS finished",
            *amount_columns,
        )
    )
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        advanced_paths = _jump_pointers(paths)
        paths, unresolved_count = _checkpoint_paths(
            _propagate_amounts(advanced_paths, paths, roll_up)
            if roll_up
            else advanced_paths
        )
    return paths.selectExpr(
        "node",
        "IF(finished, target, NULL) AS root",
        *(
            f"IF(finished, {column}, NULL) AS {column}"
            for column in ["hops", *amount_columns]
        ),
    )


def _checkpoint_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    """Materialize an iteration to truncate its lineage, counting unresolved paths during the write."""
    checkpointed, metrics = materialize_with_metrics(
        paths, unfinished="count_if(NOT finished)"
    )
    return checkpointed, metrics["unfinished"]


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Advance each unresolved path to the node that its target points to."""
    next_pointers = paths.selectExpr(
        "node AS target", "target AS _target", "hops AS _hops", "finished AS _finished"
    )
    update_exprs = {
        "target": "_target",
        "hops": "hops + _hops",
        "finished": "_finished",
    }
    advanced_paths = skew_aware_lookup(
        paths.filter("NOT finished"), next_pointers, "target"
    ).selectExpr(
        *(f"{update_exprs.get(column, column)} AS {column}" for column in paths.columns)
    )
    return paths.filter("finished").unionByName(advanced_paths)


def _propagate_amounts(
    advanced_paths: DataFrame, paths: DataFrame, amount_column: str
) -> DataFrame:
    """Add to each node the amounts of the unresolved ``paths`` that pointed to it before the pointer jump."""
    contributions = paths.filter("NOT finished").selectExpr(
        "target AS node", amount_column
    )
    incoming_totals = aggregate(
        contributions, "node", _handed_up=f"sum({amount_column})"
    )
    updated_amount = expr(f"{amount_column} + coalesce(_handed_up, 0)").cast(
        paths.schema[amount_column].dataType
    )
    return (
        advanced_paths.join(incoming_totals, "node", "left")
        .withColumn(amount_column, updated_amount)
        .drop("_handed_up")
    )
