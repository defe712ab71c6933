"""Source table definitions for the order system: columns, column parsers and keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from starloom.functions.readings import (
    ColumnParser,
    day,
    flag,
    integer,
    measurement,
    moment,
    money,
    rate,
    text,
)

ID = "BIGINT"

CUSTOMERS = "customer_extracts"
CHANGES = "invoice_line_changes"

# The key a change record applies to, and the delete predicate. All other change types carry the full new invoice line.
LINE = "invoice_line_id"
IS_DELETE = "change_type = 'D'"


@dataclass(frozen=True)
class SourceTable:
    """A source table definition. Each column maps to a parser, if it arrives as a string, or to its raw SQL type.

    If ``has_repeats`` is set, rows with the same key are exact duplicates.
    """

    key: tuple[str, ...]
    columns: Mapping[str, ColumnParser | str]
    has_repeats: bool = False

    @property
    def delivered_schema(self) -> str:
        """The schema of the table before cleaning, as DDL."""
        return ", ".join(
            f"{name} {'STRING' if callable(spec) else spec}"
            for name, spec in self.columns.items()
        )

    def typed(self, column: str) -> str:
        """Return the SQL expression that parses a raw column into its target type."""
        spec = self.columns[column]
        return f"{spec(column)} AS {column}" if callable(spec) else column


_INVOICE_LINE_AMOUNTS = dict(
    quantity=integer,
    unit_price=money,
    tax_rate=rate,
    tax_amount=money,
    line_profit=money,
    extended_price=money,
)

TABLES = {
    "sales_orders": SourceTable(
        key=("order_id",),
        has_repeats=True,
        columns=dict(
            order_id=ID,
            customer_id=ID,
            salesperson_person_id=ID,
            picked_by_person_id=ID,
            backorder_order_id=ID,
            order_date=day,
            expected_delivery_date=day,
            customer_purchase_order_number=text,
            is_undersupply_backordered=flag,
            picking_completed_when=moment,
        ),
    ),
    "order_lines": SourceTable(
        key=("order_line_id",),
        has_repeats=True,
        columns=dict(
            order_line_id=ID,
            order_id=ID,
            stock_item_id=ID,
            description=text,
            package_type_id=ID,
            quantity=integer,
            unit_price=money,
            tax_rate=rate,
            picked_quantity=integer,
            picking_completed_when=moment,
        ),
    ),
    "invoices": SourceTable(
        key=("invoice_id",),
        has_repeats=True,
        columns=dict(
            invoice_id=ID,
            customer_id=ID,
            bill_to_customer_id=ID,
            order_id=ID,
            delivery_method_id=ID,
            salesperson_person_id=ID,
            invoice_date=day,
            customer_purchase_order_number=text,
            delivery_instructions=text,
            total_dry_items=integer,
            total_chiller_items=integer,
            confirmed_delivery_time=moment,
            confirmed_received_by=text,
        ),
    ),
    "invoice_lines": SourceTable(
        key=("invoice_line_id",),
        has_repeats=True,
        columns=dict(
            invoice_line_id=ID,
            invoice_id=ID,
            stock_item_id=ID,
            description=text,
            package_type_id=ID,
            **_INVOICE_LINE_AMOUNTS,
        ),
    ),
    CHANGES: SourceTable(
        key=("change_id",),
        has_repeats=True,
        columns=dict(
            change_id=ID,
            batch_id=ID,
            landed_at="TIMESTAMP_NTZ",
            modified_when="TIMESTAMP_NTZ",
            change_type="STRING",
            invoice_line_id=ID,
            invoice_id=ID,
            stock_item_id=ID,
            **_INVOICE_LINE_AMOUNTS,
        ),
    ),
    CUSTOMERS: SourceTable(
        key=("customer_id", "effective_date"),
        has_repeats=True,
        columns=dict(
            customer_id=ID,
            effective_date="DATE",
            customer_name=text,
            bill_to_customer_id=ID,
            customer_category_id=ID,
            buying_group_id=ID,
            primary_contact_person_id=ID,
            delivery_method_id=ID,
            delivery_city_id=ID,
            credit_limit=money,
            account_opened_date=day,
            standard_discount_percentage=rate,
            is_on_credit_hold=flag,
            payment_days=integer,
            phone_number=text,
            website_url=text,
            delivery_address_line=text,
        ),
    ),
    "stock_items": SourceTable(
        key=("stock_item_id",),
        columns=dict(
            stock_item_id=ID,
            stock_item_name=text,
            supplier_id=ID,
            color_id=ID,
            unit_package_id=ID,
            outer_package_id=ID,
            brand=text,
            item_size=text,
            lead_time_days=integer,
            quantity_per_outer=integer,
            is_chiller_stock=flag,
            barcode=text,
            tax_rate=rate,
            unit_price=money,
            recommended_retail_price=money,
            typical_weight_per_unit=rate,
        ),
    ),
    "stock_item_groups": SourceTable(
        key=("stock_item_stock_group_id",),
        columns=dict(stock_item_stock_group_id=ID, stock_item_id=ID, stock_group_id=ID),
    ),
    "people": SourceTable(
        key=("person_id",),
        columns=dict(
            person_id=ID,
            full_name=text,
            preferred_name=text,
            search_name=text,
            is_employee=flag,
            is_salesperson=flag,
        ),
    ),
    "cities": SourceTable(
        key=("city_id",),
        columns=dict(
            city_id=ID,
            city_name=text,
            state_province_id=ID,
            latitude=measurement,
            longitude=measurement,
            latest_recorded_population=integer,
        ),
    ),
    "lookups": SourceTable(
        key=("list_name", "lookup_id"),
        columns=dict(
            lookup_id=ID,
            list_name="STRING",
            lookup_name=text,
            state_province_code=text,
            sales_territory=text,
            country_id=ID,
            formal_name=text,
            continent=text,
            region=text,
            subregion=text,
        ),
    ),
    "extract_lines": SourceTable(
        key=("drop_id", "folder", "file_name", "line_no"),
        columns=dict(
            drop_id=ID,
            folder="STRING",
            file_name="STRING",
            line_no=ID,
            line_text="STRING",
        ),
    ),
}

# The four large tables.
TRANSACTIONS = ("order_lines", "invoice_lines", "sales_orders", "invoices")

# The source tables for the star schema.
WAREHOUSE_SOURCES = (
    *TRANSACTIONS,
    CUSTOMERS,
    "stock_items",
    "stock_item_groups",
    "people",
    "cities",
    "lookups",
)

# The small, static code lists stored in the ``lookups`` table.
CODE_LISTS = (
    "customer_category",
    "buying_group",
    "delivery_method",
    "color",
    "package_type",
    "stock_group",
    "supplier",
    "state_province",
    "country",
)
