"""Streaming jobs for orders, invoices and invoice lines.

Each micro-batch is first deduplicated against a staging table and appended to it. The result table commits the
last staging version it processed atomically with its own rows. This gives exactly-once processing no matter
where the job is interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.calendar import UNKNOWN, date_from_key
from starloom.functions.measures import total
from starloom.operators.frames import aggregate, alias_exprs, union_all
from starloom.operators.joins import lookup, named_by
from starloom.session import run_concurrently
from starloom.sources.tables import Sources, typed
from starloom.storage.scratch import materialize
from starloom.storage.table import StoredTable
from starloom.streaming.increments import Trigger, for_each_increment, id_range
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.facts import invoice_headers, with_unknown_keys
from starloom.warehouse.star import Star

DAILY_TERRITORY_SALES = "daily_territory_sales"
INVOICED_WITHIN_DAYS = 30

_ORDERS = "streamed_orders"
_INVOICES = "streamed_invoices"
_MATCHES = "order_invoice_matches"


def _append_unseen_rows(table: StoredTable, df: DataFrame, key: str) -> None:
    """Append the rows whose ``key`` is not already in ``table``."""
    table.append_new(df, key, stored_where=id_range(df, key))


def get_invoice_territories(sources: Sources, star: Star) -> DataFrame:
    """Return each invoice's date and customer territory as of that date, materialized once for all micro-batches."""
    keys = ["invoice_id", "invoice_date_key", "city_key"]
    invoices = with_unknown_keys(invoice_headers(sources, star.dimension, keys), keys)
    with_territory = lookup(
        invoices,
        star.dimension("dim_city").selectExpr("city_key", "sales_territory"),
        "city_key",
    )
    derived_exprs = alias_exprs(
        invoice_date=date_from_key("invoice_date_key"), is_known_invoice="true"
    )
    return materialize(
        with_territory.selectExpr("invoice_id", "sales_territory", *derived_exprs)
    )


def aggregate_by_territory(
    lines: DataFrame,
    warehouse: Warehouse,
    territories: DataFrame,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Aggregate streamed lines into ``DAILY_TERRITORY_SALES``, using the :func:`get_invoice_territories` lookup."""
    lines_table = warehouse.staging("streamed_invoice_lines")
    totals_table = warehouse.table(DAILY_TERRITORY_SALES)
    delta_exprs = alias_exprs(
        sales_territory=f"IF(is_known_invoice, sales_territory, '{UNKNOWN}')",
        line_count="1L",
        sales_excluding_tax="extended_price - tax_amount",
        profit="line_profit",
    )

    def aggregate_batch(batch_df: DataFrame) -> None:
        _append_unseen_rows(lines_table, batch_df, "invoice_line_id")
        new_lines = lines_table.added_since(totals_table.notes.get("lines_version", 0))
        territory_lookup = named_by(territories, new_lines, "invoice_id")
        delta_df = lookup(new_lines, territory_lookup, "invoice_id").selectExpr(
            "invoice_date", *delta_exprs
        )
        combined_df = (
            union_all([delta_df, totals_table.read()])
            if totals_table.exists()
            else delta_df
        )
        updated_totals = aggregate(
            combined_df,
            ["invoice_date", "sales_territory"],
            line_count="sum(line_count)",
            sales_excluding_tax=total("sales_excluding_tax"),
            profit=total("profit"),
        )
        totals_table.replace(updated_totals, lines_version=lines_table.version)

    line_amounts = typed(lines, "invoice_lines").selectExpr(
        "invoice_line_id", "invoice_id", "extended_price", "tax_amount", "line_profit"
    )
    return for_each_increment(
        line_amounts, warehouse, DAILY_TERRITORY_SALES, aggregate_batch, trigger
    )


def match_invoices(
    orders: DataFrame,
    invoices: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Join each dated order to its invoices from the following 30 days, regardless of which arrives first."""
    orders_table, invoices_table, matches_table = (
        warehouse.staging(name) for name in (_ORDERS, _INVOICES, _MATCHES)
    )
    within_window = (
        f"datediff(invoice_date, order_date) BETWEEN 0 AND {INVOICED_WITHIN_DAYS}"
    )

    def join_batch(batch_df: DataFrame) -> None:
        batch_orders = batch_df.filter("order_date IS NOT NULL").select(
            "order_id", "order_date"
        )
        batch_invoices = batch_df.filter("invoice_date IS NOT NULL").drop("order_date")
        run_concurrently(
            warehouse.spark,
            lambda: _append_unseen_rows(orders_table, batch_orders, "order_id"),
            lambda: _append_unseen_rows(invoices_table, batch_invoices, "invoice_id"),
        )
        checkpoint = {"orders_version": 0, "invoices_version": 0, **matches_table.notes}
        new_orders = orders_table.added_since(checkpoint["orders_version"])
        new_invoices = invoices_table.added_since(checkpoint["invoices_version"])
        candidate_orders = orders_table.read().filter(
            id_range(new_invoices, "order_id")
        )
        old_invoices = (
            invoices_table.read(checkpoint["invoices_version"])
            if matches_table.exists()
            else new_invoices.limit(0)
        )
        candidate_invoices = old_invoices.filter(id_range(new_orders, "order_id"))
        new_matches = union_all(
            [
                lookup(
                    new_invoices,
                    candidate_orders,
                    "order_id",
                    "inner",
                    where=within_window,
                ),
                lookup(
                    candidate_invoices,
                    new_orders,
                    "order_id",
                    "inner",
                    where=within_window,
                ),
            ]
        )
        matches_table.append(
            new_matches,
            orders_version=orders_table.version,
            invoices_version=invoices_table.version,
        )

    combined_stream = union_all(
        [
            typed(orders, "sales_orders").select("order_id", "order_date"),
            typed(invoices, "invoices").select(
                "order_id", "invoice_id", "invoice_date"
            ),
        ]
    )
    return for_each_increment(combined_stream, warehouse, _MATCHES, join_batch, trigger)


def read_orders_with_matches(warehouse: Warehouse) -> DataFrame:
    """Return the order-invoice matches found so far, plus unmatched orders with null invoice columns."""
    matches_table = warehouse.staging(_MATCHES)
    orders = warehouse.staging(_ORDERS).read(matches_table.notes["orders_version"])
    unmatched_orders = orders.join(
        matches_table.read().select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_all([matches_table.read(), unmatched_orders]).selectExpr(
        "order_id",
        "invoice_id",
        "order_date",
        "invoice_date",
        "datediff(invoice_date, order_date) AS days_order_to_invoice",
    )
