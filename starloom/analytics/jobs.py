"""Analytics jobs that run on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import estimates, hierarchy, orders, predictions
from starloom.sources.tables import Sources


def customers_spanning_cutoff(
    spark: SparkSession, source_dir: str, cutoff: date = date(2016, 1, 1)
) -> DataFrame:
    """Find customers with orders both before and on or after ``cutoff``; a change on that date splits their history."""
    return orders.find_customers_spanning_cutoff(
        Sources.in_folder(spark, source_dir).clean("sales_orders"), cutoff
    )


def order_value_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank orders by value, overall and per customer, with a gapless sequence number and share of total value."""
    return orders.rank_orders(Sources.in_folder(spark, source_dir))


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare confirmed and expected delivery dates by invoice month and delivery method."""
    return orders.delivery_delays(Sources.in_folder(spark, source_dir))


def order_fulfilment_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track each order through the ordered, picked, invoiced and delivered stages to identify stalled orders."""
    sources = Sources.in_folder(spark, source_dir)
    return orders.fulfilment_milestones(
        sources.clean("sales_orders"), sources.clean("invoices")
    )


def backorder_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each backordered order to the final order in its chain and the number of days between them."""
    return orders.resolve_backorder_chains(
        Sources.in_folder(spark, source_dir).clean("sales_orders")
    )


def bill_to_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each customer's head office from bill-to links and roll up sales along that hierarchy."""
    return hierarchy.roll_up_sales(Sources.in_folder(spark, source_dir))


def approx_monthly_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct lines, invoices, customers and products per month, merging the sketches for the total."""
    return estimates.estimate_distinct_counts(
        estimates.build_monthly_sketches(Sources.in_folder(spark, source_dir))
    )


def approx_invoice_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of order-to-invoice lag in days, which an average would hide."""
    return estimates.invoice_lag_percentiles(Sources.in_folder(spark, source_dir))


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products on at least 0.5% of raw order lines without computing exact counts for every product."""
    return estimates.frequent_items(
        Sources.in_folder(spark, source_dir).raw("order_lines")
    )


def backorder_risk_model(
    spark: SparkSession, source_dir: str, scoring_start: date = date(2016, 1, 1)
) -> DataFrame:
    """Return the predicted short-pick risk and actual outcome for each order line on or after ``scoring_start``."""
    return predictions.predict_backorder_risk(
        Sources.in_folder(spark, source_dir), scoring_start
    )


def category_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    first_year: int = 2013,
    last_year: int = 2016,
    horizon_months: int = 6,
) -> DataFrame:
    """Forecast quantity per product category for the months following the training years, alongside actuals."""
    demand = predictions.monthly_demand(Sources.in_folder(spark, source_dir))
    return predictions.forecast_demand(demand, first_year, last_year, horizon_months)
