"""Approximate aggregates using fixed-size sketches, for metrics whose exact value would require a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from starloom.functions.calendar import calendar_month, fiscal_year_label, in_calendar
from starloom.reports.common import ALL_YEARS, aggregate_with_total
from starloom.sources.tables import Sources

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
_PERCENTILE_ACCURACY = 10_000
_TRACKED_ITEMS = 10_000

_DISTINCT_COUNT_COLUMNS = {
    "lines": "invoice_line_id",
    "invoices": "invoice_id",
    "customers": "customer_id",
    "items": "stock_item_id",
}


def build_monthly_sketches(sources: Sources) -> DataFrame:
    """Build monthly HyperLogLog sketches of lines, invoices, customers and products that can be stored and merged.

    Duplicates do not affect a sketch, so the raw lines are read without deduplication.
    """
    invoices = sources.clean("invoices").select(
        "invoice_id", "customer_id", "invoice_date"
    )
    return (
        sources.look_up(
            "invoice_lines", sources.raw("invoice_lines"), invoices, "invoice_id"
        )
        .groupBy(expr(f"{calendar_month('invoice_date')} AS calendar_month"))
        .agg(
            *(
                hll_sketch_agg(column, _HLL_LOG_REGISTERS).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, plus an ``All months`` total that counts each value once across months."""
    estimate_exprs = {
        f"approx_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    return aggregate_with_total(
        sketches, "calendar_month", "All months", **estimate_exprs
    )


def invoice_lag_percentiles(sources: Sources) -> DataFrame:
    """Estimate the p50, p95 and p99 order-to-invoice lag in days, per fiscal year and across all years."""
    orders = (
        sources.clean("sales_orders")
        .select("order_id", "order_date")
        .filter(in_calendar("order_date"))
    )
    invoices = sources.clean("invoices").filter(in_calendar("invoice_date"))
    lags = sources.look_up(
        "invoices", invoices, orders, "order_id", "inner"
    ).selectExpr(
        f"{fiscal_year_label('invoice_date')} AS fiscal_year",
        "datediff(invoice_date, order_date) AS lag",
    )
    percentiles_expr = (
        f"percentile_approx(lag, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY})"
    )
    return aggregate_with_total(
        lags, "fiscal_year", ALL_YEARS, invoices="count(*)", days=percentiles_expr
    ).selectExpr(
        "fiscal_year",
        "invoices",
        "days[0] AS p50_days",
        "days[1] AS p95_days",
        "days[2] AS p99_days",
    )


def frequent_items(lines: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find all products on at least ``min_support`` of the lines in one pass, excluding any below half that support.

    The sketch's error is under 0.04% of the line count, so a threshold midway between the two bounds is safe for
    any ``min_support`` of 0.2% or more.
    """
    if min_support < 0.002:
        raise ValueError("the sketch cannot tell shares below 0.2% apart")
    top_k_expr = f"approx_top_k(stock_item_id, {int(2 / min_support)}, {_TRACKED_ITEMS}) AS candidates"
    return (
        lines.filter("stock_item_id IS NOT NULL")
        .selectExpr(top_k_expr, "count(*) AS total_lines")
        .selectExpr(
            "inline(candidates) AS (stock_item_id, approx_lines)", "total_lines"
        )
        .filter(f"approx_lines >= {0.75 * min_support} * total_lines")
    )
