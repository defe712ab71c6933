"""Test the slowly changing customer dimension: type 2 versions, type 1 overwrites and full reloads."""

from __future__ import annotations

from datetime import date

import pytest
from starloom.operators.versions import END_OF_TIME
from starloom.sources.schema import CUSTOMERS
from starloom.warehouse.customers import HistoryError, load_customers, stage_customers
from starloom.warehouse.records import Run
from tests.shop import (
    FIRST_EXTRACT,
    SECOND_EXTRACT,
    make_customer,
    make_second_extract,
    make_shop_tables,
)
from tests.support import collect_sorted, create_sources


def stage_customer_rows(spark, rows):
    return stage_customers(
        create_sources(spark, **{**make_shop_tables(), CUSTOMERS: rows})
    )


def merge_customer_rows(table, rows, **options) -> Run:
    run = Run()
    load_customers(
        table,
        stage_customer_rows(table.spark, rows),
        [rows[0]["effective_date"]],
        run,
        **options,
    )
    return run


@pytest.fixture
def history(warehouse):
    table = warehouse.table("dim_customer")
    merge_customer_rows(table, make_shop_tables()[CUSTOMERS])
    return table


def test_scd2_changes_add_versions_and_scd1_changes_overwrite(history):
    run = merge_customer_rows(history, make_second_extract())
    columns = (
        "customer_key",
        "customer_name",
        "phone_number",
        "effective_start_date",
        "effective_end_date",
    )
    assert collect_sorted(
        history.read(), *columns, f"loaded_run_id = '{run.run_id}'"
    ) == [
        (-1, "Unknown", None, FIRST_EXTRACT, END_OF_TIME, False),
        (1, "Renamed", "555-0101", FIRST_EXTRACT, date(2015, 12, 31), False),
        (2, "Customer 2", "555-0199", FIRST_EXTRACT, END_OF_TIME, False),
        (3, "Customer 3", "555-0101", FIRST_EXTRACT, END_OF_TIME, False),
        (4, "Renamed", "555-0101", SECOND_EXTRACT, END_OF_TIME, True),
        (5, "Customer 4", "555-0101", SECOND_EXTRACT, END_OF_TIME, True),
    ]
    version = history.version
    merge_customer_rows(history, make_second_extract())
    assert history.version == version


def test_new_customer_does_not_rewrite_existing_files(history):
    existing_files = set(history.read().inputFiles())
    merge_customer_rows(
        history, [make_customer(1, SECOND_EXTRACT), make_customer(4, SECOND_EXTRACT)]
    )
    assert existing_files < set(history.read().inputFiles())
    assert collect_sorted(history.added_since(1), "customer_key", "customer_id") == [
        (4, 4)
    ]


def test_rejects_non_increasing_effective_date_before_writing(history):
    merge_customer_rows(history, make_second_extract())
    version = history.version
    with pytest.raises(HistoryError):
        merge_customer_rows(
            history, [make_customer(1, SECOND_EXTRACT, delivery_city_id=2)]
        )
    assert history.version == version


def test_full_reload_discards_history(history):
    merge_customer_rows(history, [make_customer(9, SECOND_EXTRACT)], start_over=True)
    assert collect_sorted(
        history.read(), "customer_key", "customer_id", "effective_start_date"
    ) == [
        (-1, None, FIRST_EXTRACT),
        (1, 9, FIRST_EXTRACT),
    ]
