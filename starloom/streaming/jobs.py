"""Streaming job entry points. They read an inbox directory with one subdirectory of Parquet files per source table.

Jobs that perform lookups use the warehouse's sources and dimensions, so the warehouse must already be loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.schema import CHANGES, CUSTOMERS
from starloom.streaming import changes, customers, files, sales
from starloom.streaming.increments import Trigger, read_arrivals
from starloom.warehouse.build import stage_transactions
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.star import StoredStar


def _read_inbox_stream(warehouse: Warehouse, inbox: str, table: str) -> DataFrame:
    return read_arrivals(warehouse.spark, f"{inbox}/{table}", table)


def land_changes(
    warehouse: Warehouse, inbox: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append each invoice-line change to the landing table exactly once."""
    return changes.land_change_stream(
        _read_inbox_stream(warehouse, inbox, CHANGES), warehouse, trigger
    )


def upsert_sales(
    warehouse: Warehouse, inbox: str, trigger: Trigger = None
) -> StreamingQuery:
    """Land the invoice-line changes and upsert them into the fact tables."""
    return changes.upsert_sales(
        _read_inbox_stream(warehouse, inbox, CHANGES),
        warehouse,
        stage_transactions(warehouse),
        trigger,
    )


def hourly_activity(
    warehouse: Warehouse, inbox: str, trigger: Trigger = None
) -> StreamingQuery:
    """Count invoice-line changes by modification hour."""
    return changes.aggregate_hourly_activity(
        _read_inbox_stream(warehouse, inbox, CHANGES), warehouse, trigger
    )


def customer_history(
    warehouse: Warehouse, inbox: str, trigger: Trigger = None
) -> StreamingQuery:
    """Merge incoming extracts into the customer dimension."""
    return customers.maintain_history(
        _read_inbox_stream(warehouse, inbox, CUSTOMERS),
        warehouse,
        warehouse.sources(),
        trigger,
    )


def territory_sales(
    warehouse: Warehouse, inbox: str, trigger: Trigger = None
) -> StreamingQuery:
    """Aggregate incoming invoice lines by day and territory."""
    territories = sales.get_invoice_territories(
        stage_transactions(warehouse), StoredStar(warehouse)
    )
    return sales.aggregate_by_territory(
        _read_inbox_stream(warehouse, inbox, "invoice_lines"),
        warehouse,
        territories,
        trigger,
    )


def match_invoices(
    warehouse: Warehouse, inbox: str, trigger: Trigger = None
) -> StreamingQuery:
    """Join the order stream to the invoice stream."""
    orders, invoices = (
        _read_inbox_stream(warehouse, inbox, table)
        for table in ("sales_orders", "invoices")
    )
    return sales.match_invoices(orders, invoices, warehouse, trigger)


def ingest_files(
    warehouse: Warehouse, inbox: str, trigger: Trigger = None
) -> StreamingQuery:
    """Validate, load and log each landed source file once."""
    return files.ingest_arrivals(
        _read_inbox_stream(warehouse, inbox, "extract_lines"), warehouse, trigger
    )


STREAMS: dict[str, Callable[[Warehouse, str, Trigger], StreamingQuery]] = {
    job.__name__: job
    for job in (
        land_changes,
        upsert_sales,
        hourly_activity,
        customer_history,
        territory_sales,
        match_invoices,
        ingest_files,
    )
}
