"""Ingestion, compaction and latency monitoring for the invoice line change feed.

The latest change for a line is the one with the greatest ``modified_when``, then ``change_id``, regardless of
batch. Change type ``D`` deletes the line; every other type contains the full new row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from starloom.functions.measures import total
from starloom.operators.frames import (
    aggregate,
    in_predicate,
    create_literal_df,
    alias_exprs,
)
from starloom.operators.joins import lookup
from starloom.operators.numbering import exact_median
from starloom.sources.schema import CHANGES, IS_DELETE, LINE
from starloom.storage.table import StoredTable
from starloom.warehouse.catalog import Warehouse

CHANGE_ORDER_KEY = "struct(modified_when, change_id)"
CHANGE_METADATA_COLUMNS = (LINE, "change_id", "modified_when", "change_type")
LATE_AFTER_SECONDS = 2 * 60 * 60
LATENCY_SECONDS = "CAST(landed_at - modified_when AS DECIMAL(20, 6))"


def batch_ids(changes: DataFrame) -> list[int]:
    """Return the sorted, distinct batch IDs in ``changes``. Each batch is one hourly delivery."""
    return sorted(
        batch_id for (batch_id,) in changes.selectExpr("batch_id").distinct().collect()
    )


def landing_table(warehouse: Warehouse) -> StoredTable:
    """Return the append-only table of raw changes, partitioned by batch."""
    return warehouse.source(CHANGES, partition_by="batch_id")


def land_changes(
    warehouse: Warehouse, changes: DataFrame, batches: Collection[int] | None = None
) -> None:
    """Append changes that are not yet stored. Duplicates share a batch ID, so only those partitions are scanned."""
    batch_filter = in_predicate(
        "batch_id", batch_ids(changes) if batches is None else batches
    )
    landing_table(warehouse).append_new(
        changes.filter(batch_filter), "change_id", stored_where=batch_filter
    )


def summarize_landed_batches(warehouse: Warehouse) -> DataFrame:
    """Return counts and the modification time range for each batch in the landing table."""
    return aggregate(
        landing_table(warehouse).read(),
        "batch_id",
        stored_rows="count(*)",
        deletes=f"count_if({IS_DELETE})",
        invoice_lines=f"count(DISTINCT {LINE})",
        first_modified="min(modified_when)",
        last_modified="max(modified_when)",
    )


def get_latest_changes(changes: DataFrame, keys: Sequence[str] = (LINE,)) -> DataFrame:
    """Return the latest change per key (by default, per line), with the key's row count in a ``changes`` column.

    Uses an aggregate rather than a window so that frequently updated lines are compacted before the shuffle.
    """
    value_columns = ", ".join(
        column for column in changes.columns if column not in keys
    )
    latest = aggregate(
        changes,
        keys,
        latest=f"max_by(struct({value_columns}), {CHANGE_ORDER_KEY})",
        changes="count(*)",
    )
    return latest.selectExpr(*keys, "latest.*", "changes")


def compute_net_changes(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the net action and deltas per line in the cleaned ``changes``, relative to the cleaned ``lines``."""
    latest = get_latest_changes(
        changes.selectExpr(*CHANGE_METADATA_COLUMNS, "quantity", "extended_price")
    )
    baseline = lines.selectExpr(
        LINE,
        "true AS existed",
        "quantity AS old_quantity",
        "extended_price AS old_price",
    )

    def delta_expr(new: str, old: str) -> str:
        return f"IF({IS_DELETE}, 0, coalesce({new}, 0)) - coalesce({old}, 0)"

    net_change_exprs = alias_exprs(
        last_change_id="change_id",
        net_action=f"IF({IS_DELETE}, IF(existed, 'delete', 'none'), IF(existed, 'update', 'insert'))",
        quantity_delta=delta_expr("bigint(quantity)", "old_quantity"),
        sales_delta=f"CAST({delta_expr('extended_price', 'old_price')} AS DECIMAL(38, 2))",
    )
    return latest.join(baseline, LINE, "left").selectExpr(
        LINE, "changes", *net_change_exprs
    )


def advance_high_water_mark(watermark_table: StoredTable, changes: DataFrame) -> None:
    """Update ``watermark_table`` to one row per batch and store the final high-water mark.

    ``changes`` holds all cleaned changes to date. Each row records the maximum modification time before and after
    the batch, and how many of its changes a load filtering on the high-water mark would have missed. Rows are
    recomputed from the first batch that is new or has grown, so out-of-order batches are included.
    """
    stored_rows = watermark_table.read().collect() if watermark_table.exists() else []
    recorded_counts = {
        row.batch_id: row.new_changes + row.late_changes for row in stored_rows
    }
    batch_stats = aggregate(
        changes, "batch_id", size="count(*)", newest="max(modified_when)"
    ).collect()
    updates, watermark = [], None
    for batch_id, row_count, max_modified in sorted(batch_stats):
        previous_watermark = watermark
        watermark = max(watermark or max_modified, max_modified)
        if updates or recorded_counts.get(batch_id) != row_count:
            updates.append((batch_id, previous_watermark, watermark))
    batch_watermarks = create_literal_df(
        watermark_table.spark,
        updates,
        "batch_id bigint, mark_before timestamp_ntz, mark_after timestamp_ntz",
    )
    batch_counts = aggregate(
        lookup(changes, batch_watermarks, "batch_id", "inner"),
        batch_watermarks.columns,
        new_changes="count_if(mark_before IS NULL OR modified_when > mark_before)",
        late_changes="count_if(modified_when <= mark_before)",
    )
    if watermark_table.exists():
        batch_counts = batch_counts.unionByName(
            watermark_table.read().join(batch_watermarks, "batch_id", "left_anti")
        )
    watermark_table.replace(batch_counts, mark=watermark and watermark.isoformat())


def compute_batch_freshness(changes: DataFrame) -> DataFrame:
    """Compute latency and staleness (age of the latest change at landing) per batch of cleaned ``changes``."""
    latencies = changes.selectExpr(
        "batch_id", "landed_at", "modified_when", f"{LATENCY_SECONDS} AS latency"
    )
    batch_stats = aggregate(
        latencies,
        "batch_id",
        changes="count(*)",
        landed_at="max(landed_at)",
        modified_when="max(modified_when)",
        avg_latency_seconds="double(sum(latency)) / count(*)",
        max_latency_seconds="double(max(latency))",
        over_two_hours=f"count_if(latency > {LATE_AFTER_SECONDS})",
    )
    return batch_stats.join(
        exact_median(latencies, "latency", "median", ["batch_id"]), "batch_id"
    ).selectExpr(
        "batch_id",
        "changes",
        "landed_at",
        "avg_latency_seconds",
        "double(median) AS median_latency_seconds",
        "max_latency_seconds",
        "over_two_hours",
        f"double({LATENCY_SECONDS}) AS staleness_seconds",
    )


def hourly_activity(changes: DataFrame) -> DataFrame:
    """Summarize on-time upserts, on-time deletes and late-arriving changes by modification hour.

    Expects cleaned ``changes``. Lateness is based on each change's own ``modified_when`` and ``landed_at``.
    """
    is_late = f"{LATENCY_SECONDS} > {LATE_AFTER_SECONDS}"
    is_on_time_upsert = f"NOT {is_late} AND NOT {IS_DELETE}"
    metrics = dict(
        upserts=f"count_if({is_on_time_upsert})",
        deletes=f"count_if(NOT {is_late} AND {IS_DELETE})",
        late_changes=f"count_if({is_late})",
        upserted_amount=total(f"IF({is_on_time_upsert}, extended_price, NULL)"),
    )
    hour_start = "CAST(date(modified_when) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(modified_when)) AS hour_start"
    return aggregate(changes.selectExpr("*", hour_start), "hour_start", **metrics)
