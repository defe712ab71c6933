"""Order reports: order value, backorders, invoiced quantities and lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.measures import mean, percent
from starloom.operators.frames import aggregate, sum_exprs, union_all
from starloom.operators.joins import lookup
from starloom.operators.numbering import descending_order
from starloom.reports.common import aggregate_by_fiscal_year, join_date_dimension
from starloom.warehouse.star import ORDER_TOTALS, SALE_TOTALS, Star

_NET = "order_value_excluding_tax"
_GROSS = "order_value_including_tax"
_UNFULFILLED = "unfulfilled_value_excluding_tax"
_BACKORDER_MEASURES = ("backordered_lines", "backordered_quantity", _UNFULFILLED)


def _get_top_orders(orders: DataFrame, measure: str, limit: int) -> DataFrame:
    return orders.orderBy(*descending_order(measure, "order_id")).limit(limit)


def _join_date_and_customer(orders: DataFrame, star: Star) -> DataFrame:
    """Add the order date and customer name. Call after the limit: inner joins let Spark broadcast the top-N rows."""
    with_dates = join_date_dimension(
        orders, star, "order_date_key", "full_date AS order_date"
    )
    return with_dates.join(
        star.dimension("dim_customer").selectExpr("customer_key", "customer_name"),
        "customer_key",
    )


def top_orders(star: Star, limit: int = 20) -> DataFrame:
    """Return the top orders by value including tax, with their date, salesperson and customer."""
    columns = (
        "order_date_key",
        "salesperson_key",
        "customer_key",
        "ordered_quantity",
        _GROSS,
    )
    orders = star.leading_orders(
        lambda df: _get_top_orders(df, _GROSS, limit), *columns
    )
    employees = star.dimension("dim_employee").selectExpr(
        "employee_key AS salesperson_key", "full_name AS salesperson"
    )
    enriched = _join_date_and_customer(orders, star).join(employees, "salesperson_key")
    report = enriched.selectExpr(
        "order_id",
        "order_date",
        "salesperson",
        "customer_name",
        "ordered_quantity",
        _GROSS,
    )
    return _get_top_orders(report, _GROSS, limit)


def top_backordered_orders(star: Star, limit: int = 50) -> DataFrame:
    """Return the top orders by backordered value, with that value as a percentage of the order value."""
    columns = (
        "order_date_key",
        "customer_key",
        "backorder_order_id",
        *_BACKORDER_MEASURES,
        _NET,
    )
    orders = star.leading_orders(
        lambda df: _get_top_orders(
            df.filter("backordered_lines > 0"), _UNFULFILLED, limit
        ),
        *columns,
    )
    report = _join_date_and_customer(orders, star).selectExpr(
        "order_id",
        "order_date",
        "customer_name",
        "backorder_order_id",
        *_BACKORDER_MEASURES,
        _NET,
        f"{percent(_UNFULFILLED, _NET)} AS pct_of_order_value",
    )
    return _get_top_orders(report, _UNFULFILLED, limit)


def backorder_impact_by_year(star: Star) -> DataFrame:
    """Summarize backordered orders, lines, quantity and value by order fiscal year and overall."""
    orders = star.order_totals("order_date_key", *_BACKORDER_MEASURES, _NET)
    return aggregate_by_fiscal_year(
        orders,
        star,
        "order_date_key",
        orders="count(order_id)",
        orders_with_backorders="count_if(order_id IS NOT NULL AND backordered_lines > 0)",
        **sum_exprs(*_BACKORDER_MEASURES),
        pct_of_ordered_value=percent(f"sum({_UNFULFILLED})", f"sum({_NET})"),
    )


def ordered_vs_invoiced(star: Star) -> DataFrame:
    """Return the percentage of ordered quantity that was invoiced, by order fiscal year and overall."""
    orders = star.order_totals(
        "order_date_key", "ordered_quantity", "invoiced_quantity"
    )
    return aggregate_by_fiscal_year(
        orders,
        star,
        "order_date_key",
        **sum_exprs("ordered_quantity", "invoiced_quantity"),
        pct_invoiced=percent("sum(invoiced_quantity)", "sum(ordered_quantity)"),
    )


def days_to_invoice(star: Star) -> DataFrame:
    """Return order-to-invoice and invoice-to-delivery days by fiscal year and overall, weighting invoices equally."""
    invoices = star.invoice_totals(
        "invoice_date_key", "days_order_to_invoice", "days_invoice_to_delivery"
    )
    return aggregate_by_fiscal_year(
        invoices,
        star,
        "invoice_date_key",
        invoices="count(*)",
        avg_days_order_to_invoice=mean("days_order_to_invoice"),
        min_days="min(days_order_to_invoice)",
        max_days="max(days_order_to_invoice)",
        avg_days_invoice_to_delivery=mean("days_invoice_to_delivery"),
    )


def item_month_drill_across(star: Star) -> DataFrame:
    """Union the order and sales facts and aggregate by item and month in one shuffle, avoiding a fact-to-fact join."""
    order_lines = star.orders(
        "stock_item_key", "order_date_key", "ordered_quantity", "unit_price"
    )
    invoice_lines = star.sales(
        "stock_item_key",
        "invoice_date_key",
        "quantity",
        "total_including_tax",
        "tax_amount",
    )
    lines = union_all(
        [
            order_lines.selectExpr(
                "*", "order_date_key AS day_key", "true AS is_order"
            ),
            invoice_lines.selectExpr(
                "*", "invoice_date_key AS day_key", "false AS is_order"
            ),
        ]
    )
    monthly_totals = aggregate(
        join_date_dimension(lines, star, "day_key", "year_month AS calendar_month"),
        ["stock_item_key", "calendar_month"],
        order_lines="count_if(is_order)",
        invoice_lines="count_if(NOT is_order)",
        ordered_quantity=ORDER_TOTALS["ordered_quantity"],
        invoiced_quantity=SALE_TOTALS["quantity_sold"],
        ordered_value=ORDER_TOTALS[_NET],
        sales_excluding_tax=SALE_TOTALS["sales_excluding_tax"],
    )
    items = star.dimension("dim_stock_item").selectExpr(
        "stock_item_key", "stock_item_id"
    )
    return lookup(monthly_totals, items, "stock_item_key").selectExpr(
        "stock_item_id", *monthly_totals.columns[1:]
    )
