"""Consecutive row numbers, running totals and ranks that avoid single-partition windows and data skew.

A global window, or a window over a skewed key such as a customer with a third of the rows, runs in a single task.
These operators instead range-partition the rows, compute within each partition, and add an offset from the preceding
partitions. The partitions are materialized once, so losing an executor cannot change their boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    expr,
    lag,
    lead,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from starloom.operators.frames import aggregate
from starloom.operators.joins import lookup
from starloom.storage.scratch import materialize, materialize_with_metrics

SortOrder = Sequence[str | Column]
Numbering = Callable[[DataFrame, str, SortOrder, int], DataFrame]

# monotonically_increasing_id() starts each partition at its partition id shifted left by this many bits.
SERIAL_BITS = 33

# The approx_top_k sketch gives exact counts as long as its capacity covers every distinct value.
_MAX_SLICES = 1_000_000


def dense_numbers(
    rows: DataFrame, name: str, order_by: SortOrder, after: int = 0
) -> DataFrame:
    """Number the rows ``after + 1``, ``after + 2``, ... by ``order_by``, which must have no ties.

    Only the row count of each shuffle partition is collected to the driver.
    """
    partitioned_df, metrics = materialize_with_metrics(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        ),
        sizes=f"approx_top_k(_slice, {_MAX_SLICES}, {_MAX_SLICES})",
    )
    partition_sizes = sorted(metrics["sizes"])
    offsets = [0] * (partition_sizes[-1][0] + 1 if partition_sizes else 1)
    for partition_id, row_count in partition_sizes:
        offsets[partition_id] = after + 1 - (partition_id << SERIAL_BITS)
        after += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return partitioned_df.selectExpr(
        f"_serial + {offset_expr} AS {name}", *rows.columns
    )


def unique_numbers(
    rows: DataFrame, name: str, order_by: SortOrder = (), after: int = 0
) -> DataFrame:
    """Assign unique ids greater than ``after``. The ids may have gaps, and ``order_by`` is ignored.

    This avoids a sort when the ids are only needed as join keys within one query.
    """
    return materialize(
        rows.selectExpr(f"monotonically_increasing_id() + {after + 1} AS {name}", "*")
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    value_col: str,
    name: str,
    order_by: SortOrder,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value_col`` within each group, excluding the current row."""
    partitioned_df = materialize(
        rows.repartitionByRange(*group_by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(*group_by).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    local_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    offsets_df = (
        aggregate(partitioned_df, ["_slice", *group_by], _weight=f"sum({value_col})")
        .select(
            "_slice", *group_by, F.sum("_weight").over(offset_window).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    local_sums_df = partitioned_df.withColumn(
        "_local", F.sum(value_col).over(local_window)
    )
    return lookup(
        local_sums_df, broadcast(offsets_df), ["_slice", *group_by], match_nulls=True
    ).selectExpr(
        *rows.columns, f"coalesce(_carried, 0) + coalesce(_local, 0) AS {name}"
    )


def with_rank(
    rows: DataFrame,
    measure: str,
    name: str,
    group_by: Sequence[str] = (),
    *,
    ties: Sequence[str] = (),
    place: str | None = None,
) -> DataFrame:
    """Add each row's rank within its group by descending ``measure``, nulls last, like SQL ``rank()``.

    If ``place`` is given, also add a row number column of that name, with ``ties`` as ascending tie-breakers.
    A skewed value can span several partitions. At most one row per partition is joined back.
    """
    sort_order = descending_order(measure, *ties)
    local_window = Window.partitionBy("_slice", *group_by)
    local_ranks_df = materialize(
        rows.repartitionByRange(*group_by, *sort_order, F.hash(*rows.columns))
        .withColumn("_slice", spark_partition_id())
        .withColumn("_place", row_number().over(local_window.orderBy(*sort_order)))
        .withColumn(
            "_is_last", lead("_slice").over(local_window.orderBy(*sort_order)).isNull()
        )
        .withColumn("_rank", rank().over(local_window.orderBy(sort_order[0])))
    )
    offset_window = Window.partitionBy(*group_by).orderBy("_slice")
    global_rank = F.min(expr("coalesce(_carried, 0) + _rank")).over(
        Window.partitionBy(*group_by, measure)
    )
    # Only a partition's first group, and only that group's first value, can start in an earlier partition.
    offsets_df = (
        local_ranks_df.filter("_is_last")
        .withColumn(
            "_carried",
            F.sum("_place").over(
                offset_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "_last", struct(col(measure).alias("value"), global_rank.alias("rank"))
        )
        .select(
            "_slice",
            *group_by,
            "_carried",
            lag("_last").over(offset_window).alias("_begun"),
        )
        .filter("_carried IS NOT NULL")
    )
    tied_with_previous_partition = (
        f"_carried IS NOT NULL AND {measure} <=> _begun.value"
    )
    return lookup(
        local_ranks_df, broadcast(offsets_df), ["_slice", *group_by], match_nulls=True
    ).selectExpr(
        *rows.columns,
        f"IF({tied_with_previous_partition}, _begun.rank, coalesce(_carried, 0) + _rank) AS {name}",
        *([f"coalesce(_carried, 0) + _place AS {place}"] if place else []),
    )


def descending_order(measure: str, *ties: str) -> list[Column]:
    """Return the top-N sort order: ``measure`` descending, then tie-breakers ascending, all with nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, ties)]


def single_partition_rank(measure: str) -> str:
    """Return a SQL expression that ranks by descending ``measure`` in a single task.

    Use it only for top-N results or for groups bounded by a code list.
    """
    return f"CAST(rank() OVER (ORDER BY {measure} DESC NULLS LAST) AS BIGINT)"


def with_population_rank(
    top_n_df: DataFrame, population_df: DataFrame, measure: str, name: str
) -> DataFrame:
    """Add each top-N row's rank by ``measure`` within ``population_df``, from which the rows were selected.

    The top-N rows must be distinct. They are broadcast, so the population is neither sorted nor shuffled.
    """
    population_values_df = population_df.selectExpr(f"{measure} AS _rival")
    greater_or_equal_df = population_values_df.join(
        broadcast(top_n_df), expr(f"_rival >= {measure} OR {measure} IS NULL")
    )
    return aggregate(
        greater_or_equal_df,
        top_n_df.columns,
        **{name: f"1 + count_if(NOT _rival <=> {measure})"},
    )


def exact_median(
    rows: DataFrame, value_col: str, name: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the exact median of ``value_col`` per group, ignoring nulls. Even counts average the two middle values."""
    value_counts_df = aggregate(
        rows.filter(f"{value_col} IS NOT NULL"),
        [*group_by, value_col],
        _ties="count(*)",
    )
    cumulative_df = with_exclusive_prefix_sum(
        value_counts_df, "_ties", "_ahead", [value_col], group_by
    )
    group_sizes_df = aggregate(cumulative_df, group_by, _size="sum(_ties)")
    middle_values_df = lookup(
        cumulative_df, group_sizes_df, group_by, match_nulls=True
    ).filter("_ahead <= _size div 2 AND _ahead + _ties > (_size - 1) div 2")
    return aggregate(
        middle_values_df,
        group_by,
        **{name: f"(min({value_col}) + max({value_col})) / 2"},
    )
