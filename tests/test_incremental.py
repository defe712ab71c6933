"""Test incremental merges into the stored sales fact, including out-of-order changes and failure recovery."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from starloom.incremental import feed, hourly, jobs, monthly_summary, sale_fact
from starloom.sources.schema import CHANGES, CUSTOMERS
from starloom.sources.tables import Sources
from starloom.storage.table import StoredTable
from starloom.warehouse import facts
from starloom.warehouse.build import build_star, store_dimensions, store_facts
from starloom.warehouse.catalog import DIMENSIONS, Warehouse
from starloom.warehouse.records import Run
from tests.shop import make_change, make_second_extract, make_shop_tables
from tests.support import collect_sorted, create_sources, write_tables

CHANGE_FEED = [
    make_change(1, 1, batch=1, minute=30, quantity=7, invoice=3),
    make_change(2, 2, batch=1, minute=30, quantity=None),
    make_change(3, 9, batch=1, minute=30, quantity=1),
    # This batch fails the hourly refresh's data quality check.
    make_change(4, 3, batch=2, minute=90, quantity=0, invoice=3),
    # Two stale, late-arriving changes that must be ignored, and one that wins a timestamp tie on change ID.
    make_change(5, 1, batch=3, minute=10, quantity=2),
    make_change(6, 2, batch=3, minute=10, quantity=2),
    make_change(7, 9, batch=3, minute=30, quantity=3),
]
LINE_COLUMNS = ("invoice_line_id", "invoice_month", "quantity", "last_change_id")
EXPECTED_AFTER_ALL_CHANGES = [
    (1, 201602, 7, 1),
    (3, 201602, 0, 4),
    (4, 201611, 4, None),
    (9, 201512, 3, 7),
]
EXPECTED_AFTER_ACCEPTED_CHANGES = [
    (1, 201602, 7, 1),
    (3, 201602, 4, None),
    (4, 201611, 4, None),
    (9, 201512, 3, 7),
]
EXPECTED_BATCH_OUTCOMES = [
    (1, "merged", 3, 4, 176),
    (2, "held", 1, 4, 176),
    (3, "merged", 3, 4, 198),
]


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    return Sources.in_folder(
        spark,
        write_tables(
            tmp_path_factory.mktemp("shop"),
            {**make_shop_tables(), CHANGES: CHANGE_FEED * 2},
        ),
    )


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build_star(warehouse, sources, Run(), [*DIMENSIONS, "fact_sale"], reused=())
    return warehouse.root


@pytest.fixture
def fact(built, warehouse) -> StoredTable:
    """Return the shop's sales fact table from a per-test copy of the warehouse."""
    shutil.copytree(built, warehouse.root)
    return warehouse.table("fact_sale")


def list_partition_files(table: StoredTable, month: int) -> list[str]:
    return sorted(file for file in table.read().inputFiles() if f"={month}/" in file)


def test_merge_is_order_independent_and_idempotent(warehouse, sources, fact):
    files_before = list_partition_files(fact, 201611)
    for batch_ids in ("3", "1, 2", "3"):
        sale_fact.merge_changes(
            warehouse,
            sources,
            sources.typed(CHANGES).filter(f"batch_id IN ({batch_ids})"),
        )
    assert collect_sorted(fact.read(), *LINE_COLUMNS) == EXPECTED_AFTER_ALL_CHANGES
    assert list_partition_files(fact, 201611) == files_before


def test_hourly_refresh_lands_invalid_batch_without_merging_it(
    warehouse, sources, fact
):
    runs = [
        hourly.refresh(warehouse, sources, sources.raw(CHANGES), max_batches=1)
        for _ in range(4)
    ]
    assert runs == [[1], [2], [3], []]
    assert (
        collect_sorted(hourly.read_batch_outcomes(warehouse)) == EXPECTED_BATCH_OUTCOMES
    )
    assert collect_sorted(fact.read(), *LINE_COLUMNS) == EXPECTED_AFTER_ACCEPTED_CHANGES
    assert feed.landing_table(warehouse).read().count() == len(CHANGE_FEED)
    dq_results = (
        warehouse.records.read("dq_results")
        .filter("severity = 'CRITICAL'")
        .orderBy("table_name")
    )
    assert [row.status for row in dq_results.filter("stage = 'batch'").collect()] == [
        "PASS",
        "FAIL",
        "PASS",
    ]
    assert [row.status for row in dq_results.filter("stage = 'merge'").collect()] == [
        "PASS",
        "PASS",
    ]


@pytest.mark.parametrize("stopped_at", ["olap/fact_sale", "staging/batch_outcomes"])
def test_refresh_recovers_after_write_failure(
    warehouse, sources, fact, monkeypatch, stopped_at
):
    original_write = StoredTable.replace_parts

    def write_then_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if table.path.endswith(stopped_at):
            raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "replace_parts", write_then_fail)
        hourly.refresh(warehouse, sources, sources.raw(CHANGES))
    assert (
        collect_sorted(sale_fact.read_merged_fact(warehouse), "quantity") == [(4,)] * 4
    )
    assert hourly.refresh(
        warehouse, sources, sources.raw(CHANGES), batches_per_merge=2
    ) == [1, 2, 3]
    assert collect_sorted(hourly.read_batch_outcomes(warehouse)) == [
        (1, "merged", 3, None, None),
        *EXPECTED_BATCH_OUTCOMES[1:],
    ]
    assert collect_sorted(fact.read(), *LINE_COLUMNS) == EXPECTED_AFTER_ACCEPTED_CHANGES


def test_out_of_order_batch_and_late_change_are_landed_and_merged(
    warehouse, sources, fact
):
    predicates = (
        "batch_id = 3",
        "change_id IN (2, 3)",
        "change_id = 1",
        "batch_id <> 2",
    )
    runs = [
        hourly.refresh(warehouse, sources, sources.raw(CHANGES).filter(predicate))
        for predicate in predicates
    ]
    assert runs == [[3], [1], [1], []]
    assert collect_sorted(
        hourly.read_batch_outcomes(warehouse), "batch_id", "changes"
    ) == [(1, 3), (3, 3)]
    assert collect_sorted(fact.read(), *LINE_COLUMNS) == EXPECTED_AFTER_ACCEPTED_CHANGES


def test_concurrent_merge_between_batches_is_not_overwritten(
    spark, warehouse, sources, fact, monkeypatch
):
    newer_change = create_sources(
        spark, **{CHANGES: [make_change(8, 9, batch=4, minute=200, quantity=5)]}
    ).typed(CHANGES)
    original_released = warehouse.released
    seen_versions = []

    def get_versions_then_merge() -> dict[str, int]:
        versions = original_released()
        if "staging/batch_outcomes" in versions and not seen_versions:
            seen_versions.append(versions)
            sale_fact.merge_changes(warehouse, sources, newer_change)
        return versions

    monkeypatch.setattr(warehouse, "released", get_versions_then_merge)
    assert hourly.refresh(warehouse, sources, sources.raw(CHANGES)) == [1, 2, 3]
    assert collect_sorted(fact.read(), *LINE_COLUMNS) == [
        *EXPECTED_AFTER_ACCEPTED_CHANGES[:-1],
        (9, 201512, 5, 8),
    ]


def test_refresh_skips_unaffected_files(warehouse, sources, fact):
    (unaffected_file,) = (part for part in fact.manifest().parts if "=201611/" in part)
    Path(fact.path, "data", unaffected_file).write_bytes(b"unreadable on purpose")
    hourly.refresh(warehouse, sources, sources.raw(CHANGES), max_batches=1)
    assert (
        collect_sorted(hourly.read_batch_outcomes(warehouse))
        == EXPECTED_BATCH_OUTCOMES[:1]
    )


def test_merge_failing_reconciliation_raises_and_is_not_published(
    warehouse, sources, fact, monkeypatch
):
    original_with_month = facts.with_invoice_month
    monkeypatch.setattr(
        facts,
        "with_invoice_month",
        lambda df: original_with_month(df.filter("invoice_line_id <> 9")),
    )
    with pytest.raises(sale_fact.MergeError, match="rows, priced_rows, sales"):
        hourly.refresh(warehouse, sources, sources.raw(CHANGES))
    assert collect_sorted(
        warehouse.records.read("dq_results").filter("stage = 'merge'"), "status"
    ) == [("FAIL",)]
    assert (
        collect_sorted(sale_fact.read_merged_fact(warehouse), "quantity") == [(4,)] * 4
    )
    assert hourly.read_batch_outcomes(warehouse).isEmpty()


def test_rebuilt_fact_includes_only_accepted_changes(warehouse, sources, fact):
    hourly.refresh(warehouse, sources, sources.raw(CHANGES), batches_per_merge=3)
    store_facts(warehouse, sources, ["fact_sale"])
    assert collect_sorted(fact.read(), *LINE_COLUMNS) == EXPECTED_AFTER_ACCEPTED_CHANGES


def test_billing_refresh_handles_lines_moved_between_orders(spark, warehouse, tmp_path):
    folder = write_tables(
        tmp_path / "tables", {**make_shop_tables(), CHANGES: CHANGE_FEED}
    )
    billing = jobs.fact_order_billing_refresh(spark, folder, warehouse.root)
    assert collect_sorted(
        billing.drop("order_id", "stock_item_key", "ordered_quantity")
    ) == [
        (1, 3, 20151231, 0, True),
        (2, 0, -1, None, True),
        (3, 7, 20160215, 0, True),
        (4, 4, 20161101, 0, False),
    ]


def test_backfill_rekeys_only_rows_in_date_range(spark, warehouse, sources, fact):
    updated_sources = create_sources(
        spark, **{**make_shop_tables(), CUSTOMERS: make_second_extract()}
    )
    with warehouse.updating(warehouse.table("dim_customer")):
        store_dimensions(
            warehouse, updated_sources, Run(), ["dim_customer"], start_over=False
        )
    files_before = list_partition_files(fact, 201611)
    for rekeyed_count in (1, 0):
        months = sale_fact.backfill(
            warehouse, sources, date(2015, 12, 1), date(2016, 2, 14)
        )
        assert months == [201512, 201601, 201602]
        assert collect_sorted(fact.read(), "invoice_id", "bill_to_customer_key") == [
            (1, 1),
            (2, 4),
            (3, 1),
            (4, 1),
        ]
        assert collect_sorted(sale_fact.summarize_backfill(warehouse, months)) == [
            ("2015-12", True, 1, 0, 0, 44),
            ("2016-01", True, 1, rekeyed_count, 0, 44),
            ("2016-02", True, 1, 0, 0, 44),
            ("2016-11", False, 1, 0, 0, 44),
        ]
    assert list_partition_files(fact, 201611) == files_before


def test_summary_refresh_rewrites_only_affected_partitions(warehouse, sources):
    summary = monthly_summary.summary_table(warehouse)
    changes = sources.typed(CHANGES)
    assert sorted(
        monthly_summary.refresh_summary(
            warehouse, sources, changes.filter("batch_id < 3")
        )
    ) == [
        201512,
        201601,
        201602,
    ]
    files_before = [list_partition_files(summary, month) for month in (201602, 201611)]
    assert monthly_summary.refresh_summary(warehouse, sources, changes) == [201512]
    assert collect_sorted(summary.read()) == [
        (201512, 1, 1, 30),
        (201602, 2, 1, 70),
        (201611, 1, 1, 40),
    ]
    assert [
        list_partition_files(summary, month) for month in (201602, 201611)
    ] == files_before


def test_high_water_mark_persists_between_runs(warehouse, sources):
    watermark_table = warehouse.staging("marks")
    for predicate in ("batch_id = 2", "change_id > 1", "true", "true"):
        feed.advance_high_water_mark(
            watermark_table, sources.clean(CHANGES).filter(predicate)
        )
    assert collect_sorted(
        watermark_table.read(), "batch_id", "new_changes", "late_changes"
    ) == [(1, 3, 0), (2, 1, 0), (3, 0, 3)]
    assert watermark_table.notes["mark"] == "2017-07-01T01:30:00"
