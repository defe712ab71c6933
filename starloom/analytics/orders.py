"""Order-level analytics: rankings, delivery performance, backorder chains and customers spanning a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.calendar import UNKNOWN, calendar_day, calendar_month, literal
from starloom.functions.measures import total
from starloom.operators.frames import aggregate, alias_exprs, union_all
from starloom.operators.joins import lookup
from starloom.operators.links import resolve_roots
from starloom.operators.numbering import with_rank
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize


def find_customers_spanning_cutoff(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return customers with orders both before and on or after ``cutoff``. Expects typed ``orders``."""
    is_before = f"order_date < {literal(cutoff)}"
    is_on_or_after = f"order_date >= {literal(cutoff)}"
    customer_stats = aggregate(
        orders.filter("customer_id IS NOT NULL"),
        "customer_id",
        orders_before=f"count_if({is_before})",
        orders_after=f"count_if({is_on_or_after})",
        last_order_before=f"max(IF({is_before}, order_date, NULL))",
        first_order_after=f"min(IF({is_on_or_after}, order_date, NULL))",
    )
    return customer_stats.filter("orders_before > 0 AND orders_after > 0")


def rank_orders(sources: Sources) -> DataFrame:
    """Return each order's value, overall and per-customer rank, sequence number and share of total value."""
    order_values = aggregate(
        sources.clean("order_lines"),
        "order_id",
        order_value=total("quantity * unit_price"),
    )
    orders = (
        sources.clean("sales_orders")
        .select("order_id", "customer_id")
        .join(order_values, "order_id", "left")
    )
    ranked_orders = with_rank(
        orders, "order_value", "value_rank", ties=["order_id"], place="sequence_no"
    )
    return (
        with_rank(
            ranked_orders,
            "order_value",
            "customer_rank",
            ["customer_id"],
            ties=["order_id"],
        )
        .withColumn("all_orders", ranked_orders.selectExpr("sum(order_value)").scalar())
        .selectExpr(
            "order_id",
            "customer_id",
            "order_value",
            "value_rank",
            "customer_rank",
            "sequence_no",
            "try_divide(double(order_value), double(all_orders)) AS share_of_total",
        )
    )


def delivery_delays(sources: Sources) -> DataFrame:
    """Summarize outstanding, on-time and late deliveries against the expected date, by invoice month and method."""
    expected_dates = sources.clean("sales_orders").select(
        "order_id", "expected_delivery_date"
    )
    delivery_methods = sources.codes(
        "delivery_method", "delivery_method_id", "lookup_name AS delivery_method_name"
    )
    invoices = sources.look_up(
        "invoices", sources.clean("invoices"), expected_dates, "order_id"
    )
    deliveries = lookup(invoices, delivery_methods, "delivery_method_id").selectExpr(
        f"{calendar_month('invoice_date')} AS calendar_month",
        f"coalesce(delivery_method_name, '{UNKNOWN}') AS delivery_method_name",
        "confirmed_delivery_time",
        f"datediff({calendar_day('date(confirmed_delivery_time)')}, {calendar_day('expected_delivery_date')}) AS delay",
    )
    return aggregate(
        deliveries,
        ["calendar_month", "delivery_method_name"],
        invoices="count(*)",
        undelivered="count_if(confirmed_delivery_time IS NULL)",
        on_time="count_if(delay <= 0)",
        late="count_if(delay > 0)",
        avg_delay_days="avg(delay)",
        max_delay_days="max(delay)",
    )


def fulfilment_milestones(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each order's picked, first-invoiced and fully-delivered dates and its current fulfilment stage.

    Expects cleaned ``orders`` and ``invoices``. An order counts as delivered once all its invoices are delivered.
    """
    invoice_summary = aggregate(
        invoices,
        "order_id",
        invoices="count(*)",
        invoiced_on="min(invoice_date)",
        delivered_on="IF(every(confirmed_delivery_time IS NOT NULL), date(max(confirmed_delivery_time)), NULL)",
    )
    stage_expr = (
        "CASE WHEN delivered_on IS NOT NULL THEN 'delivered' WHEN invoices > 0 THEN 'invoiced' "
        "WHEN picked_on IS NOT NULL THEN 'picked' ELSE 'ordered' END"
    )
    lag_exprs = {
        f"days_until_{step}": f"datediff({step}_on, order_date)"
        for step in ("picked", "invoiced", "delivered")
    }
    return (
        orders.join(invoice_summary, "order_id", "left")
        .fillna(0, "invoices")
        .selectExpr(
            "order_id",
            "customer_id",
            "order_date",
            "date(picking_completed_when) AS picked_on",
            "invoiced_on",
            "delivered_on",
            "invoices",
            *alias_exprs(stage=stage_expr, **lag_exprs),
        )
    )


def resolve_backorder_chains(orders: DataFrame) -> DataFrame:
    """Resolve each cleaned order with a backorder link to its final order and days waited, flagging cycles."""
    orders = materialize(orders.select("order_id", "backorder_order_id", "order_date"))
    backordered = orders.filter("backorder_order_id IS NOT NULL")
    parent_lookup = orders.selectExpr(
        "order_id AS backorder_order_id", "order_id AS parent"
    )
    # Most orders are not in a chain, so the traversal includes an order without a link only if it terminates one.
    target_ids = backordered.selectExpr("backorder_order_id AS order_id").distinct()
    terminal_orders = orders.filter("backorder_order_id IS NULL").join(
        target_ids, "order_id", "left_semi"
    )
    nodes = union_all(
        [lookup(backordered, parent_lookup, "backorder_order_id"), terminal_orders]
    ).selectExpr("order_id AS node", "parent")
    resolved_nodes = resolve_roots(nodes).selectExpr(
        "node AS order_id", "root AS final_order_id", "hops"
    )
    final_dates = orders.selectExpr(
        "order_id AS final_order_id", "order_date AS final_date"
    )
    return lookup(
        backordered.join(resolved_nodes, "order_id"), final_dates, "final_order_id"
    ).selectExpr(
        "order_id",
        "final_order_id",
        "hops",
        "datediff(final_date, order_date) AS days_waited",
        "final_order_id IS NULL AS ends_in_loop",
    )
