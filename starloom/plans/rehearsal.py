"""Generate a second customer extract with known changes, to test an incremental load before real data arrives."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from starloom.analytics.orders import find_customers_spanning_cutoff
from starloom.operators.frames import create_literal_df
from starloom.sources.delimited import write_csv
from starloom.sources.deliveries import write_delivery
from starloom.sources.schema import CUSTOMERS
from starloom.sources.tables import Sources

CUTOFF = date(2016, 1, 1)

# Number of customers to update per column, assigned in customer id order, and the dummy replacement phone number.
CHANGES_PER_COLUMN = {
    "customer_category_id": 6,
    "buying_group_id": 3,
    "delivery_city_id": 3,
    "phone_number": 2,
}
NEW_PHONE_NUMBER = "(415) 555-0100"

_CHANGE_LOG_SCHEMA = "customer_id bigint, column_name string, old_value string, new_value string, scd_type string"


class ChangeLogEntry(NamedTuple):
    """A change log entry. An SCD ``Type 2`` change must create a new version and a ``Type 1`` change must not."""

    customer_id: int
    column_name: str
    old_value: str | None
    new_value: str | None
    scd_type: str


def _next_ids(ids_df: DataFrame, current_ids: list[int | None]) -> list[int | None]:
    """Return the next higher id in ``ids_df`` for each of ``current_ids``, wrapping around to the smallest."""
    next_id_exprs = (
        f"coalesce(min(IF(id > {'NULL' if current_id is None else current_id}, id, NULL)), min(id))"
        for current_id in current_ids
    )
    return list(ids_df.selectExpr(*next_id_exprs).first())


def plan_changes(sources: Sources, cutoff: date = CUTOFF) -> list[ChangeLogEntry]:
    """Plan one change each for the lowest-id customers with orders on both sides of ``cutoff``.

    Their fact rows will reference both versions. Returns an empty list if too few customers qualify.
    """
    columns = [
        column
        for column, customer_count in CHANGES_PER_COLUMN.items()
        for _ in range(customer_count)
    ]
    selected_customers = (
        sources.raw(CUSTOMERS)
        .selectExpr("customer_id", *CHANGES_PER_COLUMN)
        .distinct()
        .join(
            find_customers_spanning_cutoff(sources.typed("sales_orders"), cutoff),
            "customer_id",
            "left_semi",
        )
        .orderBy("customer_id")
        .take(len(columns))
    )
    if len(selected_customers) < len(columns):
        return []
    category_ids_df = sources.codes("customer_category", "id")
    city_ids_df = sources.raw("cities").selectExpr("city_id AS id")
    new_values = {
        "customer_category_id": _next_ids(
            category_ids_df, [row.customer_category_id for row in selected_customers]
        ),
        "buying_group_id": [
            2 if row.buying_group_id == 1 else 1 for row in selected_customers
        ],
        "delivery_city_id": _next_ids(
            city_ids_df, [row.delivery_city_id for row in selected_customers]
        ),
        "phone_number": [NEW_PHONE_NUMBER] * len(selected_customers),
    }
    changes = []
    for index, (row, column) in enumerate(zip(selected_customers, columns)):
        old_value, new_value = (
            None if value is None else str(value)
            for value in (row[column], new_values[column][index])
        )
        changes.append(
            ChangeLogEntry(
                row.customer_id,
                column,
                old_value,
                new_value,
                "Type 1" if column == "phone_number" else "Type 2",
            )
        )
    return changes


def write_change_batch(
    sources: Sources, output_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Write the single customer extract in ``sources`` with the planned changes, and the change log, to ``output_dir``."""
    changes = plan_changes(sources, cutoff)
    customers_df = sources.raw(CUSTOMERS)
    update_exprs = {name: col(name) for name in CHANGES_PER_COLUMN}
    for change in changes:
        new_value = lit(change.new_value).cast(
            customers_df.schema[change.column_name].dataType
        )
        is_target_customer = expr(f"customer_id = {change.customer_id}")
        update_exprs[change.column_name] = when(
            is_target_customer, new_value
        ).otherwise(update_exprs[change.column_name])
    write_delivery(
        sources.replacing(**{CUSTOMERS: customers_df.withColumns(update_exprs)}),
        output_dir,
        [CUSTOMERS],
    )
    change_log_df = create_literal_df(sources.spark, changes, _CHANGE_LOG_SCHEMA)
    write_csv(change_log_df.coalesce(1), f"{output_dir}/change_log")
    return change_log_df
