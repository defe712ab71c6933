"""Streaming jobs for the invoice-line change data capture (CDC) feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.incremental import feed
from starloom.incremental.sale_fact import merge_changes
from starloom.operators.frames import aggregate, sum_exprs
from starloom.sources.schema import CHANGES
from starloom.sources.tables import Sources, typed
from starloom.streaming.increments import Trigger, for_each_increment
from starloom.warehouse.catalog import Warehouse

HOURLY_ACTIVITY = "hourly_change_activity"


def land_change_stream(
    changes: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Append each raw change to the landing table exactly once."""
    return for_each_increment(
        changes,
        warehouse,
        "land_changes",
        partial(feed.land_changes, warehouse),
        trigger,
    )


def upsert_sales(
    changes: DataFrame, warehouse: Warehouse, sources: Sources, trigger: Trigger = None
) -> StreamingQuery:
    """Land each micro-batch and upsert it into the facts by line ID, using the released dimensions' surrogate keys."""

    def upsert_batch(batch_df: DataFrame) -> None:
        feed.land_changes(warehouse, batch_df)
        merge_changes(warehouse, sources, typed(batch_df, CHANGES))

    return for_each_increment(changes, warehouse, "upsert_sales", upsert_batch, trigger)


def aggregate_hourly_activity(
    changes: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally aggregate landed changes by modification hour into the ``HOURLY_ACTIVITY`` table.

    Landing deduplicates changes, scanning only the batches they belong to. The summary records the last landing table
    version it processed, so the query is stateless and hourly windows never need to be finalized.
    """
    landing_table = feed.landing_table(warehouse)
    summary_table = warehouse.table(HOURLY_ACTIVITY)

    def aggregate_batch(batch_df: DataFrame) -> None:
        feed.land_changes(warehouse, batch_df)
        version = landing_table.version
        new_changes = landing_table.added_since(
            summary_table.notes.get("landed_version", 0), until=version
        )
        hourly_df = feed.hourly_activity(typed(new_changes, CHANGES))
        if summary_table.exists():
            hourly_df = aggregate(
                hourly_df.union(summary_table.read()),
                "hour_start",
                **sum_exprs(*hourly_df.columns[1:]),
            )
        summary_table.replace(hourly_df, landed_version=version)

    return for_each_increment(
        changes, warehouse, HOURLY_ACTIVITY, aggregate_batch, trigger
    )
