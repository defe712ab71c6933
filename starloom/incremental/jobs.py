"""Jobs that process the change feed from a directory of source tables."""

from __future__ import annotations

import math
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.calendar import UNKNOWN_KEY, literal
from starloom.incremental import (
    feed,
    hourly,
    monthly_summary,
    order_fact,
    placeholders,
    sale_fact,
)
from starloom.operators.frames import in_predicate
from starloom.session import run_concurrently
from starloom.sources.schema import CHANGES, TRANSACTIONS
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize
from starloom.warehouse import customers, facts
from starloom.warehouse.build import build_star
from starloom.warehouse.catalog import DIMENSIONS, FACTS, Warehouse
from starloom.warehouse.records import Run


def _ensure_facts(warehouse: Warehouse, sources: Sources, *fact_names: str) -> Sources:
    """Build any dimensions and named fact tables that are missing, and return the sources to use downstream."""
    missing_tables = [
        name
        for name in (*DIMENSIONS, *fact_names)
        if not warehouse.released_version(warehouse.table(name))
    ]
    # Every increment rereads the header tables; order fact billing also rereads the line tables.
    reused_tables = (
        TRANSACTIONS if "fact_order" in fact_names else ["invoices", "sales_orders"]
    )
    if "fact_sale" in missing_tables and "invoice_lines" not in reused_tables:
        sources = sources.with_staged(
            invoice_lines=facts.get_full_fact_input(sources, "invoice_lines")
        )
    return (
        build_star(warehouse, sources, Run(), missing_tables, reused_tables)
        if missing_tables
        else sources
    )


def _merge_in_increments(
    warehouse: Warehouse, sources: Sources, increments: int
) -> None:
    batch_ids = feed.batch_ids(sources.raw(CHANGES))
    for increment in batched(batch_ids, math.ceil(len(batch_ids) / increments) or 1):
        sale_fact.merge_changes(
            warehouse,
            sources,
            sources.typed(CHANGES).filter(in_predicate("batch_id", increment)),
        )


def change_feed_net_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the feed to one insert, update or delete per invoice line, with its quantity and sales deltas."""
    sources = Sources.in_folder(spark, source_dir)
    return feed.compute_net_changes(
        sources.clean(CHANGES), sources.named_by("invoice_lines", sources.raw(CHANGES))
    )


def change_feed_high_water_mark(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Advance the stored high-water mark over new batches and count the late-arriving changes it would miss."""
    watermark_table = Warehouse(spark, warehouse_dir).staging("high_water_marks")
    feed.advance_high_water_mark(
        watermark_table, Sources.in_folder(spark, source_dir).clean(CHANGES)
    )
    return watermark_table.read()


def load_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each hourly batch's mean, median and maximum modification-to-landing latency and staleness on arrival."""
    return feed.compute_batch_freshness(
        Sources.in_folder(spark, source_dir).clean(CHANGES)
    )


def fact_sale_merge_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the sales fact in up to ``increments`` groups of batches."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = _ensure_facts(
        warehouse, Sources.in_folder(spark, source_dir), "fact_sale"
    )
    _merge_in_increments(warehouse, sources, increments)
    return sale_fact.read_merged_fact(warehouse)


def fact_order_billing_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Merge the feed into both facts; return each order line's invoiced quantity and date and whether they changed."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = _ensure_facts(warehouse, Sources.in_folder(spark, source_dir), *FACTS)
    previous_version = warehouse.released_version(warehouse.table("fact_order"))
    _merge_in_increments(warehouse, sources, increments)
    return order_fact.compare_billing_to_version(warehouse, previous_version)


def hourly_warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches_per_merge: int = 1,
) -> DataFrame:
    """Process pending batches in order, and return each batch's outcome with the resulting fact totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = _ensure_facts(
        warehouse, Sources.in_folder(spark, source_dir), "fact_sale"
    )
    hourly.refresh(
        warehouse, sources, sources.raw(CHANGES), batches_per_merge=batches_per_merge
    )
    return hourly.read_batch_outcomes(warehouse)


def monthly_sales_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh only the summary months affected by the feed, and return a before/after comparison per month."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = Sources.in_folder(spark, source_dir)
    refreshed_months = monthly_summary.refresh_summary(
        warehouse, sources, sources.typed(CHANGES)
    )
    return monthly_summary.compare_summary_versions(
        monthly_summary.summary_table(warehouse), refreshed_months
    )


def inferred_customer_members(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add inferred members for invoices with late-arriving customers, then merge the extracts that populate them.

    Existing dimension history is preserved, and stored sales with an unknown customer are rekeyed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = Sources.in_folder(spark, source_dir)
    run = Run()
    dimension = warehouse.table("dim_customer")
    staged_customers, invoices = run_concurrently(
        spark,
        lambda: materialize(customers.stage_customers(sources)),
        lambda: materialize(
            sources.clean("invoices").selectExpr("customer_id", "invoice_date")
        ),
    )

    def merge_extracts(extract_dates: list[date]) -> None:
        extracts = staged_customers.filter(
            f"effective_date IN ({', '.join(map(literal, extract_dates or [None]))})"
        )
        customers.load_customers(dimension, extracts, extract_dates, run)

    with warehouse.updating(dimension):
        if not dimension.exists():
            merge_extracts(sources.extract_dates[:1])
        placeholders.add_placeholders(dimension, invoices, run)
        merge_extracts(
            [
                day
                for day in sources.extract_dates
                if day.isoformat() > (dimension.notes.get("last_extract") or "")
            ]
        )
    if warehouse.released_version(warehouse.table("fact_sale")):
        sale_fact.refresh_dimension_keys(
            warehouse, sources, f"{UNKNOWN_KEY} IN (customer_key, bill_to_customer_key)"
        )
    return placeholders.placeholder_use(dimension, invoices, staged_customers)
