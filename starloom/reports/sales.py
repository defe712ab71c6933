"""Sales reports by period, product, customer, location and salesperson.

The fact table is pre-aggregated by surrogate key before joining a dimension, so the join processes one row per
dimension member regardless of sales volume. Each invoice has one customer, city and salesperson, so invoice
counts are additive across those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.calendar import UNKNOWN
from starloom.functions.measures import percent, total
from starloom.operators.frames import aggregate, alias_exprs, sum_exprs
from starloom.operators.joins import lookup
from starloom.operators.numbering import (
    dense_numbers,
    descending_order,
    single_partition_rank,
    with_population_rank,
)
from starloom.reports.common import (
    INVOICE_COUNT_EXPR,
    sort_in_single_partition,
    join_date_dimension,
)
from starloom.warehouse.catalog import BRIDGE
from starloom.warehouse.star import ITEM_TOTALS, Star

_NET = "sales_excluding_tax"
_GROSS = "sales_including_tax"
_MARGIN = f"{percent('profit', _NET)} AS profit_margin_pct"


def by_fiscal_month(star: Star) -> DataFrame:
    """Return monthly invoice count, quantity, sales and profit, sorted by fiscal period."""
    measures = ("quantity_sold", _NET, _GROSS, "profit")
    period_columns = ("fiscal_year_label", "fiscal_month_number")
    invoices = star.invoice_totals("invoice_date_key", *measures)
    with_dates = join_date_dimension(
        invoices,
        star,
        "invoice_date_key",
        *period_columns,
        "year_month AS calendar_month",
    )
    return sort_in_single_partition(
        aggregate(
            with_dates,
            [*period_columns, "calendar_month"],
            invoices=INVOICE_COUNT_EXPR,
            **sum_exprs(*measures),
        ),
        *period_columns,
    )


def by_day(star: Star) -> DataFrame:
    """Return daily and fiscal year-to-date sales for every calendar date, including dates without sales."""
    measures = ("quantity_sold", _NET, "profit")
    invoices = star.invoice_totals("invoice_date_key", *measures).withColumnRenamed(
        "invoice_date_key", "date_key"
    )
    daily_totals = aggregate(
        invoices, "date_key", invoices=INVOICE_COUNT_EXPR, **sum_exprs(*measures)
    )
    return (
        star.dimension("dim_date")
        .join(daily_totals, "date_key", "left")
        .fillna(0, "invoices")
        .selectExpr(
            "*",
            f"sum({_NET}) OVER (PARTITION BY fiscal_year ORDER BY date_key) AS fiscal_year_to_date_sales",
        )
        .orderBy("date_key")
    )


def top_products(star: Star, limit: int = 20) -> DataFrame:
    """Return the top products by sales, with their sales and profit ranks among all products.

    Items with the same name, brand and color count as one product.
    """
    product_columns = ("stock_item_name", "brand", "color_name")
    items = star.item_totals().join(star.dimension("dim_stock_item"), "stock_item_key")
    products = aggregate(items, product_columns, **sum_exprs(*ITEM_TOTALS))
    sort_order = descending_order(_NET, *product_columns)
    top_rows = (
        products.orderBy(*sort_order)
        .limit(limit)
        .selectExpr("*", f"{single_partition_rank(_NET)} AS sales_rank")
    )
    return with_population_rank(top_rows, products, "profit", "profit_rank").orderBy(
        *sort_order
    )


def by_product_category(star: Star) -> DataFrame:
    """Rank product categories by sales and profit. An item counts in full in each of its categories."""
    categories = star.dimension(BRIDGE).selectExpr(
        "stock_item_key", "stock_group_name AS product_category"
    )
    return (
        aggregate(
            star.item_totals().join(categories, "stock_item_key"),
            "product_category",
            **sum_exprs(*ITEM_TOTALS),
        )
        .selectExpr(
            "*",
            *alias_exprs(
                sales_rank=single_partition_rank(_NET),
                profit_rank=single_partition_rank("profit"),
            ),
        )
        .orderBy(*descending_order(_NET, "product_category"))
    )


def allocated_to_categories(star: Star) -> DataFrame:
    """Allocate each item's sales and profit evenly across its categories, so that category totals are additive.

    Each allocation is the difference of two rounded cumulative amounts, so no cents are lost. Uncategorized items
    are reported under ``Unknown``. Window partitions are small: an item's categories come from a lookup table.
    """
    categories = star.dimension(BRIDGE).selectExpr(
        "stock_item_key",
        "stock_group_name",
        "row_number() OVER (PARTITION BY stock_item_key ORDER BY stock_group_id) AS place",
        "count(*) OVER (PARTITION BY stock_item_key) AS places",
    )

    def sum_allocated(measure: str) -> str:
        allocation_expr = f"round({measure} * place / places, 2) - round({measure} * (place - 1) / places, 2)"
        return total(f"IF(place IS NULL, {measure}, {allocation_expr})")

    item_categories = star.item_totals().join(categories, "stock_item_key", "left")
    labelled = item_categories.selectExpr(
        "*", f"IF(place IS NULL, '{UNKNOWN}', stock_group_name) AS product_category"
    )
    category_totals = aggregate(
        labelled,
        "product_category",
        sales_excluding_tax=sum_allocated(_NET),
        profit=sum_allocated("profit"),
    )
    return category_totals.orderBy(*descending_order(_NET, "product_category"))


def _aggregate_by_customer(star: Star, *attributes: str) -> DataFrame:
    version_totals = star.totals_per("customer_key").join(
        star.dimension("dim_customer"), "customer_key"
    )
    return aggregate(
        version_totals, attributes, **sum_exprs("invoices", _NET, "profit")
    )


def top_customers(star: Star, limit: int = 20) -> DataFrame:
    """Return the top customers by sales, summed across all versions of each customer."""
    sort_order = descending_order(_NET, "customer_id")
    top_rows = (
        _aggregate_by_customer(star, "customer_id", "customer_name")
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_rows.selectExpr(
        "*", f"{single_partition_rank(_NET)} AS sales_rank"
    ).orderBy(*sort_order)


def by_customer_category(star: Star) -> DataFrame:
    """Return sales and percentage of total sales by customer category as of the invoice date."""
    # The unpartitioned window is safe: it covers only one row per category name in the lookup table.
    return (
        _aggregate_by_customer(star, "customer_category_name")
        .selectExpr("*", f"sum({_NET}) OVER () AS all_sales")
        .selectExpr(
            "* EXCEPT (all_sales)", f"{percent(_NET, 'all_sales')} AS pct_of_sales"
        )
        .orderBy(*descending_order(_NET, "customer_category_name"))
    )


def _aggregate_by_location(star: Star, *attributes: str) -> DataFrame:
    city_totals = star.totals_per("city_key").join(
        star.dimension("dim_city"), "city_key"
    )
    return aggregate(city_totals, attributes, **sum_exprs(_NET, "profit"))


def _aggregate_by_region(star: Star, *attributes: str) -> DataFrame:
    return sort_in_single_partition(
        _aggregate_by_location(star, *attributes), *descending_order(_NET, *attributes)
    ).selectExpr("*", _MARGIN)


def by_territory(star: Star) -> DataFrame:
    """Return sales, profit and margin by the customer's territory as of the invoice date."""
    return _aggregate_by_region(star, "sales_territory")


def by_state(star: Star) -> DataFrame:
    """Return sales, profit and margin by the customer's state or province as of the invoice date."""
    return _aggregate_by_region(star, "state_province_name", "sales_territory")


def top_cities(star: Star, limit: int = 25) -> DataFrame:
    """Return the top delivery cities by sales, combining cities with the same name and state."""
    city_columns = ("city_name", "state_province_name", "sales_territory")
    return (
        _aggregate_by_location(star, *city_columns)
        .orderBy(*descending_order(_NET, *city_columns))
        .limit(limit)
    )


def by_salesperson(star: Star) -> DataFrame:
    """Return order and invoice totals by salesperson, ranked by invoiced sales.

    If a salesperson has no lines in one of the two fact tables, its measures are null.
    """
    order_totals = aggregate(
        star.order_totals("salesperson_key", "order_value_including_tax"),
        "salesperson_key",
        orders="count(order_id)",
        ordered_value_including_tax="sum(order_value_including_tax)",
    )
    invoices = star.invoice_totals("salesperson_key", _GROSS, "profit")
    invoice_totals = aggregate(
        invoices,
        "salesperson_key",
        invoices=INVOICE_COUNT_EXPR,
        **sum_exprs(_GROSS, "profit"),
    )
    employees = star.dimension("dim_employee").selectExpr(
        "employee_key AS salesperson_key", "person_id", "full_name AS salesperson"
    )
    salespeople = employees.join(
        order_totals.join(invoice_totals, "salesperson_key", "full"), "salesperson_key"
    ).drop("salesperson_key")
    numbered = dense_numbers(
        salespeople, "place", descending_order(_GROSS, "person_id")
    )
    ranks = aggregate(numbered, _GROSS, sales_rank="min(place)")
    return (
        lookup(numbered, ranks, _GROSS, match_nulls=True).orderBy("place").drop("place")
    )


def by_bill_to_customer(star: Star) -> DataFrame:
    """Return invoice count, customers served and sales including tax by bill-to customer and fiscal year."""
    invoices = star.invoice_totals(
        "bill_to_customer_key", "customer_key", "invoice_date_key", _GROSS
    )
    customer_pair_totals = aggregate(
        join_date_dimension(
            invoices, star, "invoice_date_key", "fiscal_year_label AS fiscal_year"
        ),
        ["bill_to_customer_key", "customer_key", "fiscal_year"],
        invoices=INVOICE_COUNT_EXPR,
        **sum_exprs(_GROSS),
    )
    customers = star.dimension("dim_customer").selectExpr("customer_key", "customer_id")
    bill_to_customers = star.dimension("dim_customer").selectExpr(
        *(
            f"{column} AS bill_to_{column}"
            for column in ("customer_key", "customer_id", "customer_name")
        )
    )
    return aggregate(
        lookup(
            lookup(customer_pair_totals, customers, "customer_key"),
            bill_to_customers,
            "bill_to_customer_key",
        ),
        ["bill_to_customer_id", "fiscal_year", "bill_to_customer_name"],
        invoices="sum(invoices)",
        customers_served="count(DISTINCT customer_id)",
        **sum_exprs(_GROSS),
    )
