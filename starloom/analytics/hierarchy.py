"""Customer hierarchies defined by bill-to relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.measures import total
from starloom.operators.frames import aggregate
from starloom.operators.joins import lookup
from starloom.operators.links import resolve_roots
from starloom.sources.schema import CUSTOMERS
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize


def roll_up_sales(sources: Sources) -> DataFrame:
    """Return each customer's head office (root), depth, own sales and rolled-up sales including all descendants.

    Bill-to links come from each customer's latest extract. A root's bill-to ID is its own, null or unmatched.
    """
    latest_bill_to_expr = "max_by(bill_to_customer_id, effective_date)"
    bill_to_links = aggregate(
        sources.raw(CUSTOMERS), "customer_id", bill_to_customer_id=latest_bill_to_expr
    )
    invoices = sources.clean("invoices").select("invoice_id", "customer_id")
    lines = sources.look_up(
        "invoice_lines", sources.clean("invoice_lines"), invoices, "invoice_id", "inner"
    )
    sales = aggregate(lines, "customer_id", own_sales=total("extended_price"))
    customers = materialize(
        bill_to_links.join(sales, "customer_id", "left").withColumn(
            "own_sales", expr("coalesce(own_sales, 0)")
        )
    )
    parent_lookup = customers.selectExpr(
        "customer_id AS bill_to_customer_id", "customer_id AS parent"
    )
    nodes = lookup(customers, parent_lookup, "bill_to_customer_id").selectExpr(
        "customer_id AS node",
        "nullif(parent, customer_id) AS parent",
        "own_sales AS rolled_up_sales",
    )
    resolved_nodes = resolve_roots(nodes, roll_up="rolled_up_sales").withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(resolved_nodes, "customer_id").selectExpr(
        "customer_id",
        "root AS head_customer_id",
        "hops AS depth",
        "own_sales",
        "rolled_up_sales",
    )
