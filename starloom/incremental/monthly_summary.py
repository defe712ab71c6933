"""Monthly sales summary table, recomputed only for the months affected by changes.

The underlying lines are also partitioned by month, each with its last applied change. Deleted lines are retained as
tombstones.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from starloom.functions.calendar import (
    UNKNOWN_KEY,
    date_key,
    month_label,
    month_from_key,
)
from starloom.functions.measures import total
from starloom.incremental.feed import (
    CHANGE_METADATA_COLUMNS,
    CHANGE_ORDER_KEY,
    get_latest_changes,
)
from starloom.operators.frames import aggregate, in_predicate, alias_exprs, union_all
from starloom.operators.joins import lookup, named_by
from starloom.sources.schema import IS_DELETE, LINE
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize
from starloom.storage.table import StoredTable
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.facts import INVOICE_MONTH

_SUMMARY_INPUT_COLUMNS = ("invoice_id", "extended_price", "tax_amount")
_IS_NOT_DELETED = f"({IS_DELETE}) IS NOT TRUE"


def summary_table(warehouse: Warehouse) -> StoredTable:
    """Return the summary table, partitioned by invoice month."""
    return warehouse.table("monthly_sales", partition_by=INVOICE_MONTH)


def refresh_summary(
    warehouse: Warehouse, sources: Sources, changes: DataFrame
) -> list[int]:
    """Apply any new typed ``changes`` to the summary, building it first if needed, and return the refreshed months.

    Distinct invoice counts cannot be updated from deltas, so each affected month is fully recomputed. A line
    that moves between months affects both its old and its new month.
    """
    summary = summary_table(warehouse)
    lines_table = warehouse.staging("monthly_sales_lines", INVOICE_MONTH)
    latest = materialize(
        get_latest_changes(
            changes.selectExpr(*CHANGE_METADATA_COLUMNS, *_SUMMARY_INPUT_COLUMNS)
        ).drop("changes")
    )
    with warehouse.updating(summary, lines_table):
        if not summary.exists():
            initial_lines = union_all(
                [
                    latest.limit(0),
                    sources.clean("invoice_lines").select(
                        LINE, *_SUMMARY_INPUT_COLUMNS
                    ),
                ]
            )
            lines_table.replace(
                _with_invoice_month(initial_lines, sources.clean("invoices"))
            )
            summary.replace(_summarize(lines_table.read()))
        existing_lines = materialize(lines_table.find(latest))
        applied_changes = existing_lines.selectExpr(
            LINE, f"{CHANGE_ORDER_KEY} AS applied"
        )
        newer_changes = lookup(
            latest,
            applied_changes,
            LINE,
            "left_anti",
            where=f"applied >= {CHANGE_ORDER_KEY}",
        )
        new_lines = materialize(
            _with_invoice_month(newer_changes, sources.named_by("invoices", latest))
        )
        affected_lines = union_all(
            [named_by(existing_lines, new_lines, LINE), new_lines]
        ).filter(_IS_NOT_DELETED)
        affected_months = [
            month
            for (month,) in affected_lines.select(INVOICE_MONTH).distinct().collect()
        ]
        lines_table.upsert(new_lines, new_lines)
        summary.replace_partitions(
            _summarize(lines_table.read_partitions(affected_months)), affected_months
        )
    return affected_months


def compare_summary_versions(
    summary: StoredTable, refreshed_months: Collection[int]
) -> DataFrame:
    """Compare the latest version of the summary with the previous version, by month."""
    previous = summary.read(summary.version - 1).selectExpr(
        INVOICE_MONTH, "lines AS old_lines", "sales AS old_sales"
    )
    columns = alias_exprs(
        calendar_month=month_label(INVOICE_MONTH),
        lines_before="coalesce(old_lines, 0)",
        lines_after="coalesce(lines, 0)",
        invoices_after="coalesce(invoices, 0)",
        sales_before="old_sales",
        sales_after="sales",
        is_refreshed=in_predicate(INVOICE_MONTH, refreshed_months),
    )
    return summary.read().join(previous, INVOICE_MONTH, "full").selectExpr(*columns)


def _with_invoice_month(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    invoice_months = invoices.selectExpr(
        "invoice_id", f"{month_from_key(date_key('invoice_date'))} AS {INVOICE_MONTH}"
    )
    return lookup(lines, invoice_months, "invoice_id").fillna(
        UNKNOWN_KEY, INVOICE_MONTH
    )


def _summarize(lines: DataFrame) -> DataFrame:
    return aggregate(
        lines.filter(_IS_NOT_DELETED),
        INVOICE_MONTH,
        lines="count(*)",
        invoices="count(DISTINCT invoice_id)",
        sales=total("extended_price - tax_amount"),
    )
