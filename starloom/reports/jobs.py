"""Report jobs that run directly against a directory of source tables.

Sales exclude tax unless the column name says otherwise. Lines with no matching invoice, customer, product or
calendar date are reported under ``Unknown`` rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import history, orders, sales
from starloom.reports.export import export_reports, get_export_counts
from starloom.sources.tables import Sources
from starloom.warehouse.build import build_star
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.records import Run
from starloom.warehouse.star import DerivedStar


def sales_by_fiscal_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoice count, quantity, sales and profit by fiscal month. The fiscal year starts in November."""
    return sales.by_fiscal_month(DerivedStar.in_folder(spark, source_dir))


def sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily and fiscal year-to-date sales with no date gaps, for charts and time series."""
    return sales.by_day(DerivedStar.in_folder(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 products by sales, with their sales and profit ranks among all products."""
    return sales.top_products(DerivedStar.in_folder(spark, source_dir))


def sales_by_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and profit by product category. Items count in each of their categories, so rows overlap."""
    return sales.by_product_category(DerivedStar.in_folder(spark, source_dir))


def sales_allocated_to_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and profit by product category, splitting items across categories so that rows are additive."""
    return sales.allocated_to_categories(DerivedStar.in_folder(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 customers by sales, summed across all versions of each customer."""
    return sales.top_customers(DerivedStar.in_folder(spark, source_dir))


def sales_by_customer_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and percentage of total sales by customer category as of the invoice date."""
    return sales.by_customer_category(DerivedStar.in_folder(spark, source_dir))


def sales_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales, profit and margin by the customer's territory as of the invoice date."""
    return sales.by_territory(DerivedStar.in_folder(spark, source_dir))


def sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales, profit and margin by the customer's state or province as of the invoice date."""
    return sales.by_state(DerivedStar.in_folder(spark, source_dir))


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 25 delivery cities by sales, combining cities with the same name and state."""
    return sales.top_cities(DerivedStar.in_folder(spark, source_dir))


def salesperson_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return salespeople ranked by invoiced sales, with their order count and order value."""
    return sales.by_salesperson(DerivedStar.in_folder(spark, source_dir))


def sales_by_bill_to_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoice count, customers served and sales including tax by bill-to customer and fiscal year."""
    return sales.by_bill_to_customer(DerivedStar.in_folder(spark, source_dir))


def top_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 orders by value including tax, with their date, salesperson and customer."""
    return orders.top_orders(DerivedStar.in_folder(spark, source_dir))


def ordered_vs_invoiced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the percentage of ordered quantity that was invoiced, by order fiscal year and overall."""
    return orders.ordered_vs_invoiced(DerivedStar.in_folder(spark, source_dir))


def days_to_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order-to-invoice and invoice-to-delivery days for invoices with lines, by fiscal year and overall."""
    return orders.days_to_invoice(DerivedStar.in_folder(spark, source_dir))


def top_backordered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 50 orders by backordered value, with that value as a percentage of the order value."""
    return orders.top_backordered_orders(DerivedStar.in_folder(spark, source_dir))


def backorder_impact_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize backordered orders, lines, quantity and value by fiscal year and overall."""
    return orders.backorder_impact_by_year(DerivedStar.in_folder(spark, source_dir))


def item_month_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare ordered and invoiced totals by product and month."""
    return orders.item_month_drill_across(DerivedStar.in_folder(spark, source_dir))


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all versions of each customer whose category, buying group or delivery city has changed."""
    return history.version_history(DerivedStar.in_folder(spark, source_dir))


def sales_by_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales per version of each changed customer, showing that they fall within its validity period."""
    return history.sales_by_version(DerivedStar.in_folder(spark, source_dir))


def sales_category_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how sales shift when restated from each customer's historical category to their current one."""
    return history.category_restatement(Sources.in_folder(spark, source_dir))


def report_export(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, export the 16 reports under a new run ID and return the counts for each export."""
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run()
    build_star(warehouse, Sources.in_folder(spark, source_dir), run)
    export_reports(warehouse, run)
    return get_export_counts(warehouse, run)
