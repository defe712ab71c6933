"""Check report handling of ties, null amounts and null groups against hand-calculated results."""

from __future__ import annotations

import pytest

from starloom.reports import orders, sales
from starloom.sources.schema import CUSTOMERS
from starloom.warehouse.build import build_star
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.records import Run
from starloom.warehouse.star import DerivedStar, Star, StoredStar
from tests.shop import make_line_amounts, make_customer, make_shop_tables
from tests.support import create_sources


@pytest.fixture(scope="module", params=["derived", "stored"])
def star(request, spark) -> Star:
    """Build a star schema in which each invoice has its own product and salesperson.

    The first two invoices tie on sales, the third has null amounts, and the last has unmatched dimension keys.
    """
    tables = make_shop_tables()
    tables["stock_items"] = [
        {"stock_item_id": key, "stock_item_name": name}
        for key, name in enumerate("BA", start=1)
    ]
    tables["stock_items"].append({"stock_item_id": 3})
    tables["people"] = [
        {"person_id": key, "full_name": "Sam", "is_salesperson": "1"}
        for key in (1, 2, 3)
    ]
    tables["cities"].append({"city_id": 3, "city_name": "Stateless"})
    tables[CUSTOMERS] = [
        make_customer(1),
        make_customer(2, delivery_city_id=3, customer_category_id=None),
    ]
    for line, invoice, overrides in zip(
        tables["invoice_lines"],
        tables["invoices"],
        (
            {},
            {"line_profit": "1"},
            dict.fromkeys(make_line_amounts(0)),
            make_line_amounts(2),
        ),
    ):
        line.update(stock_item_id=line["invoice_id"], **overrides)
        invoice["salesperson_person_id"] = invoice["invoice_id"]
    if request.param == "derived":
        return DerivedStar(create_sources(spark, **tables))
    warehouse = Warehouse(spark)
    build_star(warehouse, create_sources(spark, **tables), Run())
    stored_star = StoredStar(warehouse)
    stored_star.share_totals()
    return stored_star


def test_tied_products_share_rank_and_limit_breaks_ties_by_name(star):
    columns = "stock_item_name", "sales_excluding_tax", "sales_rank", "profit_rank"
    expected = [
        ("A", 40, 1, 3),
        ("B", 40, 1, 1),
        ("Unknown", 20, 3, 2),
        (None, None, 4, 4),
    ]
    for limit in (1, 20):
        assert (
            sales.top_products(star, limit).select(*columns).collect()
            == expected[:limit]
        )


def test_salespeople_with_same_name_stay_distinct_and_null_sales_rank_last(star):
    ranking = sales.by_salesperson(star).select(
        "person_id", "orders", "sales_including_tax", "sales_rank"
    )
    assert ranking.collect() == [
        (1, 4, 44, 1),
        (2, None, 44, 1),
        (None, None, 22, 3),
        (3, None, None, 4),
    ]


def test_null_territory_is_distinct_from_unknown(star):
    assert sales.by_territory(star).collect() == [
        ("Territory 1", 80, 17, 21.25),
        ("Unknown", 20, 8, 40),
        (None,) * 4,
    ]


def test_missing_category_counts_as_unknown(star):
    shares = sales.by_customer_category(star).select(
        "customer_category_name", "invoices", "pct_of_sales"
    )
    assert shares.collect() == [("customer_category 1", 2, 80), ("Unknown", 2, 20)]


def test_top_orders_break_ties_by_id(star):
    for report in (orders.top_orders, orders.top_backordered_orders):
        assert report(star, limit=2).select("order_id").collect() == [(1,), (2,)]
