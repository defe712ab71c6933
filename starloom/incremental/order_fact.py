"""Incremental updates that keep the order fact's billing columns in sync with invoice line changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.frames import alias_exprs
from starloom.operators.joins import lookup, named_by
from starloom.session import run_concurrently
from starloom.sources.schema import IS_DELETE, LINE
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize
from starloom.storage.table import FILE
from starloom.warehouse import facts
from starloom.warehouse.build import apply_line_changes, with_accepted_changes
from starloom.warehouse.catalog import Warehouse

BILLING_COLUMNS = ("invoiced_quantity", *facts.BILLING_DATES)


def draft_billing(
    warehouse: Warehouse, sources: Sources, effective_changes: DataFrame
) -> None:
    """Recompute billing for the orders that the changed lines belong to before or after ``effective_changes``.

    The earliest invoice date cannot be updated from deltas, so all invoice lines of the affected orders are
    reaggregated. Only files containing an affected order are rewritten, and all other columns are unchanged.
    """
    fact = warehouse.table("fact_order")
    invoices = sources.clean("invoices").select(
        "invoice_id", "order_id", "invoice_date"
    )
    previous_lines = facts.get_fact_input(
        with_accepted_changes(warehouse, sources), "invoice_lines"
    )
    old_invoice_ids = named_by(previous_lines, effective_changes, LINE).select(
        "invoice_id"
    )
    new_invoice_ids = effective_changes.filter(f"NOT {IS_DELETE}").select("invoice_id")
    affected_orders = materialize(
        sources.named_by(
            "invoices", materialize(old_invoice_ids.union(new_invoice_ids))
        )
        .select("order_id")
        .distinct()
    )

    affected_invoices, existing_rows = run_concurrently(
        warehouse.spark,
        lambda: materialize(named_by(invoices, affected_orders, "order_id")),
        lambda: materialize(fact.find(affected_orders)),
    )
    affected_order_lines = named_by(
        sources.raw("order_lines"), affected_orders, "order_id"
    )
    billing = facts.aggregate_billing(
        sources,
        affected_order_lines,
        affected_invoices,
        apply_line_changes(previous_lines, effective_changes),
    )
    order_dates = sources.named_by("sales_orders", affected_orders).select(
        "order_id", "order_date"
    )
    updated_rows = (
        lookup(
            existing_rows.drop(*BILLING_COLUMNS).join(
                billing.drop("order_id"), "order_line_id", "left"
            ),
            order_dates,
            "order_id",
        )
        .fillna(0, "invoiced_quantity")
        .selectExpr("*", *alias_exprs(**facts.BILLING_DATES))
    )
    fact.upsert(
        facts.with_unknown_keys(updated_rows, existing_rows.drop(FILE).columns),
        affected_orders,
        existing_rows,
    )


def compare_billing_to_version(warehouse: Warehouse, version: int) -> DataFrame:
    """Return each order line's billing columns, with ``is_rebilled`` set if they differ from the given fact version."""
    fact = warehouse.table("fact_order")
    billing_struct = f"struct({', '.join(BILLING_COLUMNS)})"
    previous = fact.read(version).selectExpr(
        "order_line_id", f"{billing_struct} AS before"
    )
    return (
        fact.read()
        .join(previous, "order_line_id")
        .selectExpr(
            "order_line_id",
            "order_id",
            "stock_item_key",
            "ordered_quantity",
            *BILLING_COLUMNS,
            f"NOT before <=> {billing_struct} AS is_rebilled",
        )
    )
