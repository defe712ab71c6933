"""Test the date dimension and the rounding of monetary amounts and ratios."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from starloom.functions import measures
from starloom.functions.naming import header_case, snake_case
from starloom.operators.frames import create_literal_df
from starloom.reports.common import aggregate_with_total
from starloom.warehouse.dimensions import build_date_dimension
from tests.support import collect_sorted


def test_date_dimension_has_expected_attributes_for_every_day(spark):
    def make_expected_row(day: date) -> tuple:
        fiscal_year = day.year + (day.month >= 11)
        fiscal_month = (day.month + 1) % 12 + 1
        return (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            f"{day:%Y-%m}",
            day.day,
            day.isoweekday() % 7,
            f"{day:%A}",
            day.isoweekday() > 5,
            fiscal_year,
            f"FY{fiscal_year}",
            (fiscal_month + 2) // 3,
            fiscal_month,
        )

    unknown_member, *date_rows = collect_sorted(build_date_dimension(spark))
    assert date_rows == [
        make_expected_row(date(2012, 1, 1) + timedelta(offset))
        for offset in range(6940)
    ]
    assert set(unknown_member) == {-1, "Unknown", None}


def test_tax_rounds_half_a_cent_away_from_zero(spark):
    amounts_df = create_literal_df(
        spark,
        [(Decimal(text),) for text in ("-0.05", "0.04", "0.05", "1.15")],
        "net decimal(18,2)",
    )
    taxes = collect_sorted(amounts_df, "net", measures.tax("net", "10.000"))
    assert [str(tax) for _, tax in taxes] == ["-0.01", "0.00", "0.01", "0.12"]


def test_percent_rounds_once_and_returns_null_on_division_by_zero(spark):
    cases = {
        ("1", "800"): 0.13,
        ("-1", "800"): -0.13,
        ("124999999.99", "100000000000"): 0.12,
        ("1", "0"): None,
    }
    df = create_literal_df(
        spark,
        [tuple(map(Decimal, case)) for case in cases],
        "part decimal(38,2), whole decimal(38,2)",
    )
    assert [
        row[0] for row in df.selectExpr(measures.percent("part", "whole")).collect()
    ] == list(cases.values())


def test_shortage_is_never_negative_or_null(spark):
    lines_df = create_literal_df(
        spark,
        [(5, 3), (5, 7), (5, None), (None, 1), (2**31 - 1, -1)],
        "ordered int, picked int",
    )
    assert [
        row[0]
        for row in lines_df.selectExpr(measures.shortage("ordered", "picked")).collect()
    ] == [2, 0, 0, 0, 2**31]


def test_total_row_sorts_last_and_is_distinct_from_null_period(spark):
    df = create_literal_df(spark, [("Z", 1), (None, 2)], "period string, amount int")
    totals_df = aggregate_with_total(df, "period", "All", amount="sum(amount)")
    assert list(map(tuple, totals_df.collect())) == [(None, 2), ("Z", 1), ("All", 3)]
    assert collect_sorted(
        aggregate_with_total(df.filter("amount > 5"), "period", "All", rows="count(*)")
    ) == [("All", 0)]


def test_header_and_column_names_round_trip():
    for header, column in [
        ("BillToCustomerID", "bill_to_customer_id"),
        ("WebsiteURL", "website_url"),
    ]:
        assert (snake_case(header), header_case(column)) == (column, header)
