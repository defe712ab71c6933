"""Registry and CSV export of the 16 standard reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.operators.frames import alias_exprs, union_all
from starloom.reports import history, orders, sales
from starloom.session import map_concurrently
from starloom.sources.delimited import read_csv, write_csv
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.records import Run
from starloom.warehouse.star import Star, StoredStar

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "sales_by_fiscal_month": sales.by_fiscal_month,
    "top_products": sales.top_products,
    "sales_by_product_category": sales.by_product_category,
    "top_customers": sales.top_customers,
    "sales_by_customer_category": sales.by_customer_category,
    "sales_by_territory": sales.by_territory,
    "sales_by_state": sales.by_state,
    "top_cities": sales.top_cities,
    "salesperson_ranking": sales.by_salesperson,
    "top_orders": orders.top_orders,
    "ordered_vs_invoiced": orders.ordered_vs_invoiced,
    "days_to_invoice": orders.days_to_invoice,
    "top_backordered_orders": orders.top_backordered_orders,
    "backorder_impact_by_year": orders.backorder_impact_by_year,
    "customer_version_history": history.version_history,
    "sales_by_customer_version": history.sales_by_version,
}


def get_export_path(warehouse: Warehouse, run: Run, report_name: str) -> str:
    """Return a report's export path for the given run."""
    return f"{warehouse.evidence_folder(run)}/reports/{report_name}"


def export_reports(warehouse: Warehouse, run: Run, *, draft: bool = False) -> None:
    """Run every report on the released or ``draft`` star schema and write it under the run id, preserving row order."""
    star = StoredStar(warehouse, draft=draft)
    star.share_totals()

    def export_report(report_name: str) -> None:
        write_csv(
            REPORTS[report_name](star), get_export_path(warehouse, run, report_name)
        )

    map_concurrently(warehouse.spark, export_report, REPORTS)


def get_export_counts(warehouse: Warehouse, run: Run) -> DataFrame:
    """Read back a run's exported reports and return the row and column count of each."""

    def get_report_counts(report_name: str) -> DataFrame:
        report_df = read_csv(
            warehouse.spark, get_export_path(warehouse, run, report_name)
        )
        column_count = len(report_df.columns)
        return report_df.selectExpr(
            *alias_exprs(
                report_name=f"'{report_name}'",
                row_count="count(*)",
                column_count=str(column_count),
            )
        )

    return union_all(map_concurrently(warehouse.spark, get_report_counts, REPORTS))
