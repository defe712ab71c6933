"""The order-line and invoice-line fact tables.

Order- and invoice-level columns are computed once per header, before joining to the much larger line tables.
Date keys are computed directly, and lookups that no requested column needs are skipped. Lines are never
dropped: unmatched rows get the Unknown key. When a table is too large to broadcast, skewed order, invoice,
customer, product and employee join keys are salted to spread their rows across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from starloom.functions.calendar import UNKNOWN_KEY, date_key, month_from_key
from starloom.functions.measures import shortage, cast_money, tax
from starloom.operators.frames import aggregate, alias_exprs, union_all
from starloom.operators.joins import fits_broadcast, lookup, salt_hot_keys
from starloom.operators.repeats import deduplicate
from starloom.sources.schema import TABLES
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize

# Returns a dimension table by name.
Dimensions = Callable[[str], DataFrame]

INVOICE_MONTH = "invoice_month"
ORDER_MONTH = "order_month"

SALE_COLUMNS = (
    "invoice_line_id",
    "invoice_id",
    "order_id",
    "customer_key",
    "bill_to_customer_key",
    "city_key",
    "stock_item_key",
    "salesperson_key",
    "invoice_date_key",
    "delivery_date_key",
    "quantity",
    "unit_price",
    "tax_rate",
    "tax_amount",
    "total_excluding_tax",
    "total_including_tax",
    "profit",
    "days_order_to_invoice",
    "days_invoice_to_delivery",
)
CHANGED_SALE_COLUMNS = (*SALE_COLUMNS, "last_change_id")
ORDER_COLUMNS = (
    "order_line_id",
    "order_id",
    "backorder_order_id",
    "customer_key",
    "city_key",
    "stock_item_key",
    "salesperson_key",
    "picker_key",
    "order_date_key",
    "expected_delivery_date_key",
    "picked_date_key",
    "invoice_date_key",
    "ordered_quantity",
    "picked_quantity",
    "backordered_quantity",
    "is_backordered",
    "invoiced_quantity",
    "unit_price",
    "tax_rate",
    "total_excluding_tax",
    "tax_amount",
    "total_including_tax",
    "backordered_amount_excluding_tax",
    "days_order_to_invoice",
)

# Header-level columns, shared by all lines of an invoice or order.
INVOICE_HEADER_COLUMNS = (
    "order_id",
    "customer_key",
    "bill_to_customer_key",
    "city_key",
    "salesperson_key",
    "invoice_date_key",
    "delivery_date_key",
    "days_order_to_invoice",
    "days_invoice_to_delivery",
)
ORDER_HEADER_COLUMNS = (
    "backorder_order_id",
    "customer_key",
    "city_key",
    "salesperson_key",
    "picker_key",
    "order_date_key",
    "expected_delivery_date_key",
    "picked_date_key",
)

# Order-line columns derived from the earliest invoice for the line's item.
BILLING_DATES = {
    "invoice_date_key": date_key("invoice_date"),
    "days_order_to_invoice": "datediff(invoice_date, order_date)",
}

# The dimensions needed to look up each surrogate key.
KEY_DIMENSIONS = {
    "customer_key": ("dim_customer",),
    "bill_to_customer_key": ("dim_customer",),
    "city_key": ("dim_customer", "dim_city"),
    "stock_item_key": ("dim_stock_item",),
    "salesperson_key": ("dim_employee",),
    "picker_key": ("dim_employee",),
}

_VALIDITY = ("effective_start_date", "effective_end_date")

_USED_SOURCE_COLUMNS = {
    "order_lines": (
        "order_line_id",
        "order_id",
        "stock_item_id",
        "quantity",
        "unit_price",
        "tax_rate",
        "picked_quantity",
    ),
    "invoice_lines": (
        "invoice_line_id",
        "invoice_id",
        "stock_item_id",
        "quantity",
        "unit_price",
        "tax_rate",
        "tax_amount",
        "line_profit",
        "extended_price",
    ),
    "sales_orders": (
        "order_id",
        "customer_id",
        "salesperson_person_id",
        "picked_by_person_id",
        "backorder_order_id",
        "order_date",
        "expected_delivery_date",
        "picking_completed_when",
    ),
    "invoices": (
        "invoice_id",
        "order_id",
        "customer_id",
        "bill_to_customer_id",
        "salesperson_person_id",
        "invoice_date",
        "confirmed_delivery_time",
    ),
}


def get_fact_input(sources: Sources, table: str) -> DataFrame:
    """Return the cleaned columns the facts use from one of the four large source tables (the subset worth staging)."""
    return sources.clean(table).selectExpr(*_USED_SOURCE_COLUMNS[table])


def get_full_fact_input(sources: Sources, table: str) -> DataFrame:
    """Like :func:`get_fact_input`, but for full scans: a first pass over the ids avoids shuffling most rows."""
    if sources.is_staged(table):
        return get_fact_input(sources, table)
    (key,) = TABLES[table].key
    return deduplicate(
        sources.typed(table).selectExpr(*_USED_SOURCE_COLUMNS[table]), key, [key]
    )


def sale_fact(
    sources: Sources, dimensions: Dimensions, columns: Collection[str] = SALE_COLUMNS
) -> DataFrame:
    """Build the sales fact: one row per invoice line, with customer, bill-to customer and city as of the invoice date."""
    lines = _with_item_keys(
        build_sale_lines(sources), sources, "invoice_lines", dimensions, columns
    )
    if _contains_any(columns, *INVOICE_HEADER_COLUMNS):
        headers = invoice_headers(sources, dimensions, columns)
        invoices = get_fact_input(sources, "invoices")
        lines = sources.look_up(
            "invoice_lines", lines, headers, "invoice_id", sized_like=invoices
        )
    return with_unknown_keys(lines, columns)


def build_sale_lines(sources: Sources) -> DataFrame:
    """Return the invoice lines with the measures that need no join."""
    return sources.clean("invoice_lines").selectExpr(
        "*",
        *alias_exprs(
            total_excluding_tax=cast_money("extended_price - tax_amount"),
            total_including_tax="extended_price",
            profit="line_profit",
        ),
    )


def invoice_headers(
    sources: Sources,
    dimensions: Dimensions,
    columns: Collection[str] = INVOICE_HEADER_COLUMNS,
) -> DataFrame:
    """Return each invoice's id and the requested header-level ``columns``."""
    invoices = get_fact_input(sources, "invoices")
    if "days_order_to_invoice" in columns:
        order_dates = sources.clean("sales_orders").selectExpr("order_id", "order_date")
        invoices = sources.look_up("invoices", invoices, order_dates, "order_id")
    derived_exprs = dict(
        invoice_date_key=date_key("invoice_date"),
        delivery_date_key=date_key("date(confirmed_delivery_time)"),
        days_order_to_invoice="datediff(invoice_date, order_date)",
        days_invoice_to_delivery="datediff(date(confirmed_delivery_time), invoice_date)",
    )
    select_exprs = (
        f"{derived_exprs.get(column, column)} AS {column}"
        for column in INVOICE_HEADER_COLUMNS
        if column in columns
    )
    keyed = _with_party_keys(
        invoices, sources, "invoices", "invoice_date", dimensions, columns
    )
    return keyed.selectExpr("invoice_id", *select_exprs)


def order_fact(
    sources: Sources, dimensions: Dimensions, columns: Collection[str] = ORDER_COLUMNS
) -> DataFrame:
    """Build the order-line fact, with the customer as of the order date and the backordered and invoiced quantities."""
    needs_headers = _contains_any(
        columns, *ORDER_HEADER_COLUMNS, "days_order_to_invoice"
    )
    lines = order_lines(sources, () if needs_headers else columns)
    lines = _with_item_keys(lines, sources, "order_lines", dimensions, columns)
    if needs_headers and _contains_any(columns, "invoiced_quantity", *BILLING_DATES):
        lines = _with_billing_and_headers(
            lines, sources, order_headers(sources, dimensions, columns)
        )
    elif needs_headers:
        headers = order_headers(sources, dimensions, columns)
        orders = get_fact_input(sources, "sales_orders")
        lines = sources.look_up(
            "order_lines", lines, headers, "order_id", sized_like=orders
        )
    # Derive the amounts after the joins so that only their operands are shuffled.
    derived_exprs = alias_exprs(
        is_backordered="backordered_quantity > 0",
        total_excluding_tax=cast_money("ordered_quantity * unit_price"),
        tax_amount=cast_money(tax("total_excluding_tax", "tax_rate")),
        total_including_tax=cast_money("total_excluding_tax + tax_amount"),
        backordered_amount_excluding_tax=cast_money(
            "backordered_quantity * unit_price"
        ),
        **{column: expr for column, expr in BILLING_DATES.items() if column in columns},
    )
    return with_unknown_keys(lines.selectExpr("*", *derived_exprs), columns)


def order_lines(sources: Sources, columns: Collection[str]) -> DataFrame:
    """Return the order lines with their backordered quantity, plus billing data if the requested ``columns`` need it."""
    lines = get_fact_input(sources, "order_lines").selectExpr(
        "* EXCEPT (quantity)",
        *alias_exprs(
            ordered_quantity="quantity",
            backordered_quantity=shortage("quantity", "picked_quantity"),
        ),
    )
    if _contains_any(columns, "invoiced_quantity", *BILLING_DATES):
        billing = _aggregate_all_billing(sources).drop("order_id")
        return lines.join(billing, "order_line_id", "left").fillna(
            0, "invoiced_quantity"
        )
    return lines


def _aggregate_all_billing(sources: Sources) -> DataFrame:
    return aggregate_billing(
        sources,
        sources.raw("order_lines"),
        sources.clean("invoices"),
        sources.clean("invoice_lines"),
    )


def _with_billing_and_headers(
    lines: DataFrame, sources: Sources, headers: DataFrame
) -> DataFrame:
    """Add billing and header columns to order lines in a single shuffle.

    Each billing row is co-partitioned with its order line and sorted directly after it, so ``lead`` can read it.
    """
    billing = _aggregate_all_billing(sources).filter("order_line_id IS NOT NULL")
    combined = union_all(
        [
            lines.selectExpr("*", "false AS _is_billing"),
            billing.selectExpr("*", "true AS _is_billing"),
        ]
    )
    hot_key_shares = sources.frequent_keys("order_lines", "order_id")
    combined, headers, join_keys = salt_hot_keys(
        combined, headers, "order_id", hot_key_shares, "order_line_id"
    )
    window = f"OVER (PARTITION BY {', '.join(join_keys)}, order_line_id ORDER BY _is_billing)"
    billing_exprs = alias_exprs(
        invoiced_quantity=f"lead(invoiced_quantity) {window}",
        invoice_date=f"lead(invoice_date) {window}",
    )
    enriched = (
        combined.repartition(*join_keys)
        .selectExpr(*lines.columns, "_salt", "_is_billing", *billing_exprs)
        .filter("NOT _is_billing")
    )
    return (
        lookup(enriched, headers, join_keys)
        .drop("_salt", "_is_billing")
        .fillna(0, "invoiced_quantity")
    )


def order_headers(
    sources: Sources,
    dimensions: Dimensions,
    columns: Collection[str] = ORDER_HEADER_COLUMNS,
) -> DataFrame:
    """Return each order's id, date and the requested header-level ``columns``."""
    derived_exprs = dict(
        order_date_key=date_key("order_date"),
        expected_delivery_date_key=date_key("expected_delivery_date"),
        picked_date_key=date_key("date(picking_completed_when)"),
    )
    select_exprs = (
        f"{derived_exprs.get(column, column)} AS {column}"
        for column in ORDER_HEADER_COLUMNS
        if column in columns
    )
    orders = get_fact_input(sources, "sales_orders")
    keyed = _with_party_keys(
        orders, sources, "sales_orders", "order_date", dimensions, columns
    )
    return keyed.selectExpr("order_id", "order_date", *select_exprs)


def with_unknown_keys(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Select ``columns``, replacing null dimension keys with the Unknown key."""
    return rows.selectExpr(
        *(
            (
                f"coalesce({column}, {UNKNOWN_KEY}) AS {column}"
                if column.endswith("_key")
                else column
            )
            for column in columns
        )
    )


def with_invoice_month(fact_sale: DataFrame) -> DataFrame:
    """Add the partition column of the invoice-line fact."""
    return fact_sale.selectExpr(
        "*", f"{month_from_key('invoice_date_key')} AS {INVOICE_MONTH}"
    )


def with_order_month(fact_order: DataFrame) -> DataFrame:
    """Add the partition column of the order-line fact."""
    return fact_order.selectExpr(
        "*", f"{month_from_key('order_date_key')} AS {ORDER_MONTH}"
    )


def _contains_any(columns: Collection[str], *candidates: str) -> bool:
    return any(candidate in columns for candidate in candidates)


def aggregate_billing(
    sources: Sources,
    order_lines: DataFrame,
    invoices: DataFrame,
    invoice_lines: DataFrame,
) -> DataFrame:
    """Aggregate billing per order and item, attributing it to the order's first line for that item.

    Order lines and invoice lines are unioned and then aggregated, so an item that is ordered or billed twice
    is not double-counted, and partial aggregation reduces skewed orders or items before the shuffle.
    """
    group_keys = ("order_id", "stock_item_id")
    headers = invoices.selectExpr("invoice_id", "order_id", "invoice_date")
    billed_lines = sources.look_up(
        "invoice_lines", invoice_lines, headers, "invoice_id", "inner"
    )
    combined = billed_lines.selectExpr(
        *group_keys, "quantity", "invoice_date"
    ).unionByName(
        order_lines.selectExpr(*group_keys, "order_line_id"), allowMissingColumns=True
    )
    billing = aggregate(
        combined.filter("order_id IS NOT NULL AND stock_item_id IS NOT NULL"),
        group_keys,
        order_line_id="min(order_line_id)",
        invoiced_quantity="sum(quantity)",
        invoice_date="min(invoice_date)",
    )
    return billing.filter(
        "invoiced_quantity IS NOT NULL OR invoice_date IS NOT NULL"
    ).drop("stock_item_id")


def _with_item_keys(
    lines: DataFrame,
    sources: Sources,
    table: str,
    dimensions: Dimensions,
    columns: Collection[str],
) -> DataFrame:
    if "stock_item_key" not in columns:
        return lines
    items = dimensions("dim_stock_item").selectExpr("stock_item_id", "stock_item_key")
    return sources.look_up(table, lines, items, "stock_item_id")


def _with_party_keys(
    headers: DataFrame,
    sources: Sources,
    table: str,
    date_column: str,
    dimensions: Dimensions,
    columns: Collection[str],
) -> DataFrame:
    """Look up the requested customer, city and employee surrogate keys for order or invoice headers."""

    def join_customer_version(
        df: DataFrame, versions: DataFrame, join_key: str
    ) -> DataFrame:
        joined = sources.look_up(
            table,
            df,
            versions,
            join_key,
            as_of=date_column,
            sized_like=dimensions("dim_customer"),
        )
        return joined.drop(*_VALIDITY)

    if _contains_any(columns, "customer_key", "city_key"):
        versions = dimensions("dim_customer").selectExpr(
            "customer_id", "customer_key", "delivery_city_id", *_VALIDITY
        )
        if "city_key" in columns:
            cities = dimensions("dim_city").selectExpr(
                "city_id AS delivery_city_id", "city_key"
            )
            versions = lookup(versions, cities, "delivery_city_id").drop(
                "delivery_city_id"
            )
            if not fits_broadcast(get_fact_input(sources, table)):
                # Materialize first, or Spark shuffles all headers before it learns how small this join result is.
                versions = materialize(versions)
        headers = join_customer_version(headers, versions, "customer_id")
    if "bill_to_customer_key" in columns:
        bill_to_customers = dimensions("dim_customer").selectExpr(
            "customer_id AS bill_to_customer_id",
            "customer_key AS bill_to_customer_key",
            *_VALIDITY,
        )
        headers = join_customer_version(
            headers, bill_to_customers, "bill_to_customer_id"
        )
    for key_column, id_column in (
        ("salesperson_key", "salesperson_person_id"),
        ("picker_key", "picked_by_person_id"),
    ):
        if key_column in columns:
            employees = dimensions("dim_employee").selectExpr(
                f"person_id AS {id_column}", f"employee_key AS {key_column}"
            )
            headers = sources.look_up(table, headers, employees, id_column)
    return headers
