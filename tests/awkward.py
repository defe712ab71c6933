"""Small synthetic source tables covering every data quality issue the order system may produce.

They include ids that are negative, very large or equal to the Unknown key, overflowing amounts, dates far outside
the calendar, names that collide with warehouse defaults, and skew: one parent has a third of the child rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from starloom.functions import readings
from starloom.sources.line_files import LAYOUTS
from starloom.sources.schema import CHANGES, CODE_LISTS, CUSTOMERS, TABLES

EXTRACT_DATES = (
    date(2013, 6, 1),
    date(2016, 1, 1),
    date(2016, 1, 2),
    date(2016, 9, 15),
)

_MISSING_VALUES = (None, "", "  ", "NULL", " NULL ")
_EDGE_CASE_VALUES = {
    readings.text: (
        "Unknown",
        "N/A",
        "null",
        "a;b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\rlf\r\n",
        "\ttab",
        "Ünï 🚚",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "a,b",
        "#hash",
        "a|b",
        "long " * 3000,
    ),
    readings.integer: (
        "0",
        "-3",
        "2.5",
        "-2.5",
        "1e1",
        "5,0",
        "2147483647",
        "-2147483648",
        "2147483648",
        "x",
        "\t1",
    ),
    readings.identifier: (
        "7.000",
        " 7",
        "6.5",
        "999999999999999.4",
        "1000000000000000",
        "x",
    ),
    readings.money: (
        "0",
        "-4.20",
        "1.005",
        "1e2",
        "1,50",
        "9999999999999999.99",
        "-9999999999999999.99",
        "1e16",
        ".",
    ),
    readings.rate: ("0", "-5", "12.3456", "999.999", "15,0", "1e-9"),
    readings.measurement: ("1,5", "-0.0", "1e400", "NaN", "Infinity", "1.5d", " 2 "),
    readings.day: (
        "31/12/2011",
        "1/1/2012",
        "2030-12-31",
        "2031-1-1",
        "31/12/1899",
        "1/1/1900",
        "2016-01-01 10:00",
        "2/1/2016",
        "31/12/2015",
        "31/02/2014",
        "2013",
        "9999-12-31",
        "5/10/1582",
    ),
    readings.moment: (
        "2016-02-29",
        "2102-01-01T00:00:00",
        "1996-05-05 23:59:59.9999999",
        "2015-01-01 24:00:00",
        "?",
    ),
    readings.flag: ("TRUE", "t", "F", "yes", " 1 "),
}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def ids(self, count: int) -> list[int]:
        return [*range(-2, count - 4), 2**53 + 1, 2**63 - 1]

    def link(self, ids: list[int]) -> int | None:
        return self.random.choices(
            [ids[1], self.random.choice(ids), None, 999_999], [30, 60, 5, 5]
        )[0]

    def value(self, parser: readings.ColumnParser) -> str | None:
        choice = self.random.choice
        day = date(2015, 1, 1) + timedelta(self.random.randrange(900))
        typical_values = {
            readings.text: choice(
                ("Alder", "alder", " Alder ", "Birch", "Cedar", "Elm")
            ),
            readings.integer: str(self.random.randint(1, 6)),
            readings.identifier: str(self.random.randint(1, 40)),
            readings.money: choice(("0.05", "10.00", "12.50", "99.99")),
            readings.rate: choice(("10", "15.000")),
            readings.measurement: "47.25",
            readings.day: f"{day:%d/%m/%Y}",
            readings.moment: f"{day} 07:05:00.1234567",
            readings.flag: choice("01"),
        }
        return self.random.choices(
            [
                typical_values[parser],
                choice(_EDGE_CASE_VALUES[parser]),
                choice(_MISSING_VALUES),
            ],
            [70, 22, 8],
        )[0]

    def row(
        self, table_name: str, parents: dict[str, list[int]], **overrides: object
    ) -> dict:
        values = {
            name: self.value(column_type)
            for name, column_type in TABLES[table_name].columns.items()
            if callable(column_type)
        }
        return {
            **values,
            **{column: self.link(ids) for column, ids in parents.items()},
            **overrides,
        }

    def table(
        self, table_name: str, ids: list[int], **parents: list[int]
    ) -> list[dict]:
        return [
            self.row(table_name, parents, **{TABLES[table_name].key[0]: key})
            for key in ids
        ]

    def extracts(self, customer_ids: list[int], **parents: list[int]) -> list[dict]:
        rows = []
        for customer_id in customer_ids:
            current_row = self.row(CUSTOMERS, parents, customer_id=customer_id)
            for extract_date in EXTRACT_DATES:
                new_values = self.row(CUSTOMERS, parents)
                current_row.update(
                    {
                        column: new_values[column]
                        for column in new_values
                        if self.random.random() < 0.15
                    }
                )
                if self.random.random() < 0.8:
                    rows.append({**current_row, "effective_date": extract_date})
        return rows

    def changes(self, line_ids: list[int], **parents: list[int]) -> list[dict]:
        rows = self.table(CHANGES, self.ids(150), **parents)
        for row in rows:
            batch_id = self.random.choice((-1, 0, 3, 4, 20, 2**40))
            landed_at = datetime(2017, 7, 1) + timedelta(hours=min(batch_id, 23))
            latency = timedelta(
                seconds=self.random.choice(
                    (-60, 0, 0.000001, 3600, 7200, 7200.5, 90_000)
                )
            )
            row.update(
                batch_id=batch_id,
                landed_at=landed_at,
                modified_when=landed_at - latency,
            )
            row.update(change_type=self.random.choice(("I", "U", "U", "D", "d", " D")))
            row.update(
                invoice_line_id=self.link(line_ids) or self.random.randrange(5000, 5004)
            )
            if batch_id != 3:
                row.update(
                    quantity="2", unit_price="1", tax_amount=None, stock_item_id=None
                )
                row.update(invoice_id=self.random.choice(parents["invoice_id"]))
        return rows

    def file_lines(self) -> list[dict]:
        rows = []
        for drop_id in (-1, 0, 1, 2, 3, 2**40):
            for folder in ("base", "batch2", "other"):
                for layout in self.random.sample(LAYOUTS, self.random.randint(2, 3)):
                    file_name = (
                        layout.file_name
                        if self.random.random() < 0.95
                        else layout.file_name.lower()
                    )
                    file_metadata = {
                        "drop_id": drop_id,
                        "folder": folder,
                        "file_name": file_name,
                    }
                    lines = self._file(layout.columns)
                    rows += [
                        {**file_metadata, "line_no": 3 * index - 5, "line_text": line}
                        for index, line in enumerate(lines)
                    ]
        return rows

    def _file(self, columns: dict) -> list[str]:
        column_names = [*columns, "Extra", next(iter(columns))]
        self.random.shuffle(column_names)
        defect = self.random.choices(
            ["none", "empty", "column", "no records"], [70, 10, 10, 10]
        )[0]
        if defect == "empty":
            return [""]
        header = self.random.choice(("", "\N{ZERO WIDTH NO-BREAK SPACE}")) + ";".join(
            column_names
        )

        def generate_field(name: str) -> str:
            value = self.value(columns.get(name, readings.text)) or ""
            is_quoted = self.random.random() < (
                0.9 if set(value) & set(';"\r\n') else 0.1
            )
            return '"' + value.replace('"', '""') + '"' if is_quoted else value

        suffixes = self.random.choices(
            ["", ";", '"', " "], [85, 5, 5, 5], k=0 if defect == "no records" else 12
        )
        records = [
            ";".join(map(generate_field, column_names)) + suffix for suffix in suffixes
        ]
        return [
            header.replace("ID", "Id") if defect == "column" else header,
            *records,
            *records[:1],
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table in random order, with duplicates where the table allows them."""
    generator = _EdgeCaseGenerator(seed)
    codes, cities, people, items, customers = (
        generator.ids(count) for count in (7, 40, 14, 45, 40)
    )
    orders = generator.ids(120)
    invoices = generator.ids(120)
    lines = generator.ids(400)
    tables = {
        "lookups": [
            generator.row(
                "lookups", {"country_id": codes}, list_name=name, lookup_id=code
            )
            for name in CODE_LISTS
            for code in codes
        ],
        "cities": generator.table("cities", cities, state_province_id=codes),
        "people": generator.table("people", people),
        "stock_items": generator.table(
            "stock_items",
            items,
            supplier_id=codes,
            color_id=codes,
            unit_package_id=codes,
            outer_package_id=codes,
        ),
        "stock_item_groups": generator.table(
            "stock_item_groups",
            generator.ids(120),
            stock_item_id=items,
            stock_group_id=codes,
        ),
        CUSTOMERS: generator.extracts(
            customers,
            bill_to_customer_id=customers,
            customer_category_id=codes,
            buying_group_id=codes,
            primary_contact_person_id=people,
            delivery_method_id=codes,
            delivery_city_id=cities,
        ),
        "sales_orders": generator.table(
            "sales_orders",
            orders,
            customer_id=customers[:20],
            salesperson_person_id=people,
            picked_by_person_id=people,
            backorder_order_id=orders,
        ),
        "order_lines": generator.table(
            "order_lines",
            lines,
            order_id=orders,
            stock_item_id=items,
            package_type_id=codes,
        ),
        "invoices": generator.table(
            "invoices",
            invoices,
            customer_id=customers,
            bill_to_customer_id=customers,
            order_id=orders,
            delivery_method_id=codes,
            salesperson_person_id=people,
        ),
        "invoice_lines": generator.table(
            "invoice_lines", lines, invoice_id=invoices, stock_item_id=items
        ),
        CHANGES: generator.changes(lines, invoice_id=invoices, stock_item_id=items),
        "extract_lines": generator.file_lines(),
    }
    for name, rows in tables.items():
        if TABLES[name].has_repeats:
            rows += generator.random.sample(rows, 10) + rows[:1] * (len(rows) // 2)
        generator.random.shuffle(rows)
    return tables
