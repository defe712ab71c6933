"""Test data for a small synthetic wholesaler whose extract passes every data quality check."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from starloom.sources.schema import CODE_LISTS, CUSTOMERS

FIRST_EXTRACT = date(1900, 1, 1)
SECOND_EXTRACT = date(2016, 1, 1)

# Maps each order ID to its customer ID and date, which also apply to the invoice with the same ID.
SALES = {
    1: (1, "31/12/2015"),
    2: (1, "1/1/2016"),
    3: (2, "15/2/2016"),
    4: (3, "1/11/2016"),
}


def make_customer(
    customer_id: int, effective_date: date = FIRST_EXTRACT, **overrides: object
) -> dict:
    """Build a customer extract row with optional column overrides."""
    return {
        "customer_id": customer_id,
        "effective_date": effective_date,
        "customer_name": f"Customer {customer_id}",
        "bill_to_customer_id": 1,
        "customer_category_id": 1,
        "delivery_city_id": 1,
        "phone_number": "555-0101",
        **overrides,
    }


def make_second_extract() -> list[dict]:
    """Build an extract where customer 1 changes category and name, 2 changes phone, 3 is unchanged and 4 is new."""
    return [
        make_customer(
            1, SECOND_EXTRACT, customer_category_id=2, customer_name="Renamed"
        ),
        make_customer(2, SECOND_EXTRACT, phone_number="555-0199"),
        make_customer(3, SECOND_EXTRACT),
        make_customer(4, SECOND_EXTRACT),
    ]


def make_line_amounts(quantity: int) -> dict:
    """Return invoice line amounts as strings for ``quantity`` units at 10.00 each plus 10% tax."""
    amounts = dict(
        quantity=quantity,
        unit_price=10,
        tax_rate=10,
        tax_amount=quantity,
        extended_price=11 * quantity,
    )
    return {
        name: str(value)
        for name, value in {**amounts, "line_profit": 4 * quantity}.items()
    }


def make_change(
    change_id: int,
    line_id: int,
    *,
    batch: int,
    minute: int,
    quantity: int | None,
    invoice: int = 1,
) -> dict:
    """Build a CDC record: an upsert, or a delete if ``quantity`` is None.

    The record is modified ``minute`` minutes after midnight and lands ``batch`` hours after midnight.
    """
    midnight = datetime(2017, 7, 1)
    metadata = {
        "change_id": change_id,
        "invoice_line_id": line_id,
        "batch_id": batch,
        "modified_when": midnight + timedelta(minutes=minute),
        "landed_at": midnight + timedelta(hours=batch),
    }
    if quantity is None:
        return {**metadata, "change_type": "D"}
    return {
        **metadata,
        "change_type": "U",
        "invoice_id": invoice,
        "stock_item_id": 1,
        **make_line_amounts(quantity),
    }


def file_lines(
    layout,
    *records: str,
    drop_id: int = 1,
    folder: str = "base",
    header: str | None = None,
) -> list[dict]:
    """Build one row per line of a landed source file. The header defaults to the layout's columns."""
    lines = [";".join(layout.columns) if header is None else header, *records]
    file_metadata = {
        "drop_id": drop_id,
        "folder": folder,
        "file_name": layout.file_name,
    }
    return [
        {**file_metadata, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines)
    ]


def make_shop_tables() -> dict[str, list[dict]]:
    """Build source tables with three customers and four single-line orders.

    Each line has five units ordered, of which four are picked and invoiced.
    """
    headers = [
        {"order_id": key, "customer_id": customer_id, "salesperson_person_id": 1}
        for key, (customer_id, _) in SALES.items()
    ]
    return {
        "lookups": [
            {"list_name": name, "lookup_id": code, "lookup_name": f"{name} {code}"}
            | (
                {"country_id": 1, "sales_territory": f"Territory {code}"}
                if name == "state_province"
                else {}
            )
            for name in CODE_LISTS
            for code in (1, 2)
        ],
        "cities": [
            {"city_id": key, "city_name": f"City {key}", "state_province_id": key}
            for key in (1, 2)
        ],
        "people": [{"person_id": 1, "full_name": "Sam Seller", "is_salesperson": "1"}],
        "stock_items": [
            {
                "stock_item_id": 1,
                "stock_item_name": 'Mug, "large";\nblue',
                "supplier_id": 1,
            }
        ],
        "stock_item_groups": [
            {
                "stock_item_stock_group_id": key,
                "stock_item_id": 1,
                "stock_group_id": key,
            }
            for key in (1, 2)
        ],
        CUSTOMERS: [make_customer(1), make_customer(2), make_customer(3)],
        "sales_orders": [
            {**header, "order_date": SALES[header["order_id"]][1]} for header in headers
        ],
        "order_lines": [
            {
                "order_line_id": key,
                "order_id": key,
                "stock_item_id": 1,
                "quantity": "5",
                "picked_quantity": "4",
                "unit_price": "10",
                "tax_rate": "10",
            }
            for key in SALES
        ],
        "invoices": [
            {
                **header,
                "invoice_id": key,
                "bill_to_customer_id": 1,
                "invoice_date": SALES[key][1],
            }
            for key, header in zip(SALES, headers)
        ],
        "invoice_lines": [
            {
                "invoice_line_id": key,
                "invoice_id": key,
                "stock_item_id": 1,
                **make_line_amounts(4),
            }
            for key in SALES
        ],
    }
