"""Join and rollup helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from starloom.operators.frames import alias_exprs, union_all
from starloom.warehouse.star import Star

ALL_YEARS = "All years"

# Counts the invoices in the invoice totals, excluding rows for lines with a null invoice_id.
INVOICE_COUNT_EXPR = "count(invoice_id)"


def join_date_dimension(
    rows: DataFrame, star: Star, date_key_col: str, *attributes: str
) -> DataFrame:
    """Join the date dimension on ``date_key_col``. The dimension has a fixed size, so it is broadcast."""
    return rows.join(
        broadcast(
            star.dimension("dim_date").selectExpr(
                f"date_key AS {date_key_col}", *attributes
            )
        ),
        date_key_col,
    )


def sort_in_single_partition(rows: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort in a single partition to avoid range sampling and a shuffle.

    Use it only for groups bounded by the calendar or a code list.
    """
    return rows.coalesce(1).orderBy(*order_by)


def aggregate_with_total(
    rows: DataFrame, period_col: str, total_label: str, /, **measures: str
) -> DataFrame:
    """Aggregate the measures by calendar period and append a grand total row with the label ``total_label``.

    A rollup of empty input has no total row, so a fallback total is added and kept only if it is the sole row.
    The unpartitioned window that checks this covers only one row per period.
    """
    agg_exprs = alias_exprs(is_total=f"grouping({period_col}) = 1", **measures)
    rollup_df = rows.rollup(period_col).agg(*map(expr, agg_exprs))
    fallback_total_df = rows.limit(0).selectExpr(
        *alias_exprs(is_total="true", is_stand_in="true", **measures)
    )
    return (
        union_all([rollup_df, fallback_total_df])
        .selectExpr("*", "count(*) OVER () = 1 AS stands_alone")
        .filter("is_stand_in IS NULL OR stands_alone")
        .orderBy("is_total", period_col)
        .selectExpr(
            f"IF(is_total, '{total_label}', {period_col}) AS {period_col}", *measures
        )
    )


def aggregate_by_fiscal_year(
    rows: DataFrame, star: Star, date_key_col: str, /, **measures: str
) -> DataFrame:
    """Aggregate the measures by the fiscal year of ``date_key_col`` and append a total row for all years."""
    with_fiscal_year_df = join_date_dimension(
        rows, star, date_key_col, "fiscal_year_label AS fiscal_year"
    )
    return aggregate_with_total(
        with_fiscal_year_df, "fiscal_year", ALL_YEARS, **measures
    )
