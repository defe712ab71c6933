"""Test shuffle volume and file rewrites for loads, checks and merges on synthetic data."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from starloom.incremental import hourly, jobs, sale_fact
from starloom.operators.repeats import deduplicate
from starloom.sources.schema import CHANGES, TABLES, TRANSACTIONS
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize
from starloom.storage.table import MERGED_AT_ONCE
from starloom.warehouse import build, facts
from starloom.warehouse.catalog import DIMENSIONS, Warehouse
from starloom.warehouse.records import Run
from starloom.warehouse.star import DerivedStar, StoredStar
from tests.shop import make_change, make_shop_tables
from tests.support import collect_sorted, settings, create_source_df, write_tables

LINES = 12_000


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total shuffle records written by its physical plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    """Return shop sources with many lines on the first order and invoice.

    In each line table, one line is duplicated and one references an unknown product.
    """
    tables = make_shop_tables()
    for name in ("order_lines", "invoice_lines"):
        tables[name] = [
            {**tables[name][0], TABLES[name].key[0]: line_id}
            for line_id in (*range(LINES), 7)
        ]
        tables[name][100]["stock_item_id"] = 2
    return Sources.in_folder(
        spark, write_tables(tmp_path_factory.mktemp("many_lines"), tables)
    )


def test_cleaning_shuffles_only_rows_with_ids_near_duplicates(sources):
    cleaned_df = facts.get_full_fact_input(sources, "order_lines")
    assert 0 < count_shuffled_rows(cleaned_df) <= 64
    assert collect_sorted(cleaned_df) == collect_sorted(
        facts.get_fact_input(sources, "order_lines")
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_deduplicate_handles_null_negative_and_boundary_ids(spark, threshold):
    ids = "NULL, NULL, 0, -1, -1, 63, 64, 127, 127, 500, -9223372036854775808, 9223372036854775807"
    df = spark.range(1).selectExpr(f"explode(array({ids})) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted(deduplicate(df, "id")) == collect_sorted(df.distinct())


def test_large_file_is_rewritten_only_after_many_rows_are_superseded(spark, warehouse):
    def create_invoices_df(start: int, end: int, state: int) -> DataFrame:
        return spark.range(start, end).selectExpr(
            "id AS invoice_id", f"{state} AS state"
        )

    table = warehouse.staging("invoices")
    table.replace(create_invoices_df(0, 2 * LINES, 0))
    (large_part,) = table.manifest().parts
    table.upsert(create_invoices_df(0, 2, 1), create_invoices_df(0, 4, 1))
    table.upsert(create_invoices_df(1, 3, 2), create_invoices_df(1, 3, 2))
    assert large_part in table.manifest().parts
    reloaded_df = Warehouse(spark, warehouse.root).tables_in("staging")["invoices"]
    for df in (
        table.read(),
        table.read_parts(),
        table.find(create_invoices_df(0, 5, 0)),
        reloaded_df,
    ):
        assert collect_sorted(df.filter("invoice_id < 5"), "invoice_id", "state") == [
            (0, 1),
            (1, 2),
            (2, 2),
            (4, 0),
        ]
    assert table.read().count() == table.totals()["rows"] == 2 * LINES - 1
    assert collect_sorted(table.read(1), "count(*)", "sum(state)") == [(2 * LINES, 0)]
    table.upsert(
        create_invoices_df(LINES, 2 * LINES, 1), create_invoices_df(LINES, 2 * LINES, 1)
    )
    assert large_part not in table.manifest().parts
    assert collect_sorted(table.read(), "count(*)", "sum(state)") == [
        (2 * LINES - 1, LINES + 5)
    ]


def test_small_files_are_compacted_only_after_multiple_writes(spark, warehouse):
    table = warehouse.staging("invoices")
    ids_df = spark.range(1000).toDF("invoice_id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.replace(ids_df.filter(f"invoice_id >= {MERGED_AT_ONCE}"))
    initial_parts = table.manifest().parts.keys()
    assert len(initial_parts) >= MERGED_AT_ONCE
    for invoice_id in range(MERGED_AT_ONCE):
        assert initial_parts <= table.manifest().parts.keys()
        new_row_df = ids_df.filter(f"invoice_id = {invoice_id}")
        table.upsert(new_row_df, new_row_df)
    assert len(table.manifest().parts) == 1
    assert collect_sorted(table.read()) == collect_sorted(ids_df)


def test_order_lines_join_billing_and_orders_in_one_shuffle(spark, sources):
    columns = ["order_line_id", "order_date_key", "invoiced_quantity"]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        fact_df = DerivedStar(
            build.materialize_clean_sources(sources, TRANSACTIONS)
        ).orders(*columns)
        # Invoice lines are shuffled once, to join their invoices, and order lines are shuffled once.
        assert 2 * LINES <= count_shuffled_rows(fact_df) < 2.1 * LINES
        assert collect_sorted(fact_df.filter("invoiced_quantity > 0")) == [
            (0, 20151231, 4 * (LINES - 1)),
            (100, 20151231, 4),
        ]
        rows_per_partition = Counter(
            partition_id
            for partition_id, *_ in collect_sorted(
                fact_df, "spark_partition_id()", *columns
            )
        )
    assert (
        rows_per_partition.total() == LINES
        and max(rows_per_partition.values()) < LINES / 3
    )


def test_hourly_batches_do_not_rewrite_large_month_partition(spark, warehouse, sources):
    build.build_star(warehouse, sources, Run(), [*DIMENSIONS, "fact_sale"], reused=())
    fact_table = warehouse.table("fact_sale")
    (month_part,) = fact_table.manifest().parts
    changes = [
        make_change(1, 5, batch=1, minute=30, quantity=6),
        make_change(2, 5, batch=2, minute=90, quantity=None),
    ]
    hourly.refresh(warehouse, sources, create_source_df(spark, CHANGES, changes))
    outcomes = collect_sorted(
        hourly.read_batch_outcomes(warehouse),
        "batch_id",
        "fact_rows",
        "sales_including_tax",
    )
    assert outcomes == [(1, LINES, 44 * LINES + 22), (2, LINES - 1, 44 * (LINES - 1))]
    assert collect_sorted(
        fact_table.read(), "count(*)", "sum(total_including_tax)"
    ) == [outcomes[-1][1:]]
    assert month_part in fact_table.manifest().parts


def test_later_refresh_batches_do_not_rescan_large_tables(
    spark, warehouse, sources, monkeypatch
):
    header_tables = ["invoices", "sales_orders"]
    cleaned_sources = build.build_star(
        warehouse, sources, Run(), [*DIMENSIONS, "fact_sale"], reused=header_tables
    )
    large_dfs = [
        *map(cleaned_sources.clean, header_tables),
        *(warehouse.table(name).read() for name in (*DIMENSIONS, "fact_sale")),
    ]
    files = [Path(urlparse(file).path) for df in large_dfs for file in df.inputFiles()]
    original_contents = {file: file.read_bytes() for file in files}
    original_release = warehouse.release

    def release_and_corrupt_files(*tables) -> None:
        original_release(*tables)
        for file in files:
            file.write_bytes(b"unreadable on purpose")

    monkeypatch.setattr(warehouse, "release", release_and_corrupt_files)
    changes = [
        make_change(1, 5, batch=1, minute=30, quantity=6),
        make_change(2, 5, batch=2, minute=90, quantity=None),
        make_change(3, 6, batch=2, minute=90, quantity=1, invoice=3),
        make_change(4, 5, batch=3, minute=60, quantity=9),
        make_change(5, 5, batch=4, minute=200, quantity=2),
    ]
    hourly.refresh(
        warehouse, cleaned_sources, create_source_df(spark, CHANGES, changes)
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    delta_exprs = (
        "batch_id",
        f"fact_rows - {LINES}",
        f"sales_including_tax - {44 * LINES}",
    )
    assert collect_sorted(hourly.read_batch_outcomes(warehouse), *delta_exprs) == [
        (1, 0, 22),
        (2, -1, -77),
        (3, -1, -77),
        (4, 0, -55),
    ]
    stored_df = warehouse.table("fact_sale").read().filter("invoice_line_id IN (5, 6)")
    assert collect_sorted(
        stored_df, "invoice_line_id", "invoice_month", "last_change_id"
    ) == [(5, 201512, 5), (6, 201602, 3)]


def test_sequential_ids_compress_to_under_one_byte_each(spark, warehouse):
    table = warehouse.source("numbers")
    table.replace(spark.range(0, LINES, numPartitions=1))
    assert (
        sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet")) < LINES
    )
    assert collect_sorted(table.read()) == [(number,) for number in range(LINES)]


def test_incremental_billing_reuses_cleaned_invoice_lines(
    spark, warehouse, tmp_path, monkeypatch
):
    shuffled_row_counts = []
    original_draft_billing = sale_fact.draft_billing

    def draft_billing_spy(
        target: Warehouse, input_sources: Sources, latest_changes_df: DataFrame
    ) -> None:
        shuffled_row_counts.append(
            count_shuffled_rows(facts.get_fact_input(input_sources, "invoice_lines"))
        )
        original_draft_billing(target, input_sources, latest_changes_df)

    monkeypatch.setattr(sale_fact, "draft_billing", draft_billing_spy)
    tables = {
        **make_shop_tables(),
        CHANGES: [make_change(1, 1, batch=1, minute=30, quantity=2)],
    }
    billing_df = jobs.fact_order_billing_refresh(
        spark, write_tables(tmp_path / "tables", tables), warehouse.root
    )
    assert collect_sorted(
        billing_df.filter("is_rebilled"), "order_line_id", "invoiced_quantity"
    ) == [(1, 2)]
    assert shuffled_row_counts == [0]


def test_orders_join_small_customer_dimension_without_shuffle(spark, sources):
    star = DerivedStar(sources)
    first_order_df = (
        facts.get_fact_input(sources, "sales_orders")
        .filter("order_id = 1")
        .drop("order_id")
    )
    orders_df = materialize(
        spark.range(LINES)
        .selectExpr("xxhash64(id) AS order_id")
        .crossJoin(first_order_df)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        headers_df = facts.order_headers(
            sources.with_staged(sales_orders=orders_df), star.dimension, ["city_key"]
        )
        assert count_shuffled_rows(headers_df) == 0
        assert headers_df.filter("city_key > 0").count() == LINES


def test_shared_report_totals_are_stored_compactly(spark, warehouse):
    columns = (
        f"{'id' if column.endswith('_id') else 1} AS {column}"
        for column in facts.SALE_COLUMNS
    )
    warehouse.table("fact_sale").replace(
        facts.with_invoice_month(spark.range(LINES).selectExpr(*columns))
    )
    star = StoredStar(warehouse, draft=True)
    star.share_totals()
    totals_df = star.invoice_totals("quantity_sold")
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in totals_df.inputFiles())
        < 5 * LINES
    )
    assert collect_sorted(totals_df) == [(invoice_id, 1) for invoice_id in range(LINES)]


def test_removes_exact_duplicates_without_full_shuffle(sources):
    lines_df = sources.raw("invoice_lines")
    lines_df = lines_df.union(
        lines_df.filter("invoice_line_id = 7").fillna("another", "description")
    )
    deduplicated_df = deduplicate(lines_df, "invoice_line_id")
    assert 0 < count_shuffled_rows(deduplicated_df) < LINES / 10
    assert collect_sorted(deduplicated_df) == collect_sorted(lines_df.distinct())
