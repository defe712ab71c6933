"""Build the star schema: stage cleaned copies of the large sources, then write the dimensions, then the facts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from starloom.operators.frames import union_all
from starloom.session import map_concurrently, run_concurrently
from starloom.sources.schema import IS_DELETE, LINE, TRANSACTIONS
from starloom.sources.tables import Sources
from starloom.storage.scratch import COMPACT_PARQUET_OPTIONS, materialize
from starloom.storage.table import StoredTable
from starloom.warehouse import customers, dimensions, facts
from starloom.warehouse.catalog import (
    ACCEPTED_CHANGES,
    BRIDGE,
    DIMENSIONS,
    FACTS,
    STAR_TABLES,
    Warehouse,
)
from starloom.warehouse.records import Run
from starloom.warehouse.star import StoredStar


def stage_transactions(warehouse: Warehouse) -> Sources:
    """Stage cleaned orders, invoices and their lines, and return sources that read them for all downstream steps.

    A staging table built from the current source version is reused, so incremental loads do not repeat the cleaning.
    """
    sources = warehouse.sources()

    def stage_table(name: str) -> StoredTable:
        table = warehouse.staging(name)
        source_version = warehouse.source(name).version
        if table.notes.get("source_version") != source_version:
            table.replace(
                facts.get_full_fact_input(sources, name), source_version=source_version
            )
        return table

    return sources.with_stored(
        **dict(
            zip(
                TRANSACTIONS,
                map_concurrently(warehouse.spark, stage_table, TRANSACTIONS),
            )
        )
    )


def materialize_clean_sources(
    sources: Sources, table_names: Collection[str]
) -> Sources:
    """Like :func:`stage_transactions`, but for sources outside a warehouse and scoped to this Spark application."""

    def clean_table(name: str) -> DataFrame:
        return materialize(
            facts.get_full_fact_input(sources, name), **COMPACT_PARQUET_OPTIONS
        )

    return sources.with_staged(
        **dict(
            zip(table_names, map_concurrently(sources.spark, clean_table, table_names))
        )
    )


def apply_line_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply ``latest_changes`` (at most one per line) to cleaned invoice ``lines``, recording ``last_change_id``."""
    columns = [column for column in lines.columns if column != "last_change_id"]
    upserts = latest_changes.filter(f"NOT {IS_DELETE}").selectExpr(
        *columns, "change_id AS last_change_id"
    )
    return union_all(
        [lines.join(latest_changes.select(LINE), LINE, "left_anti"), upserts]
    )


def with_accepted_changes(warehouse: Warehouse, sources: Sources) -> Sources:
    """Return the sources with all changes merged by refreshes and streaming jobs applied to the invoice lines."""
    changes_table = warehouse.staging(ACCEPTED_CHANGES)
    if not (version := warehouse.released_version(changes_table)):
        return sources
    lines = facts.get_fact_input(sources, "invoice_lines")
    return sources.with_staged(
        invoice_lines=apply_line_changes(lines, changes_table.read(version))
    )


def store_dimensions(
    warehouse: Warehouse,
    sources: Sources,
    run: Run,
    table_names: Collection[str] = (*DIMENSIONS, BRIDGE),
    *,
    start_over: bool = True,
) -> None:
    """Write drafts of the given dimensions concurrently, and of the bridge once stock items have surrogate keys.

    With ``start_over``, customer history is rebuilt from the extracts; otherwise they are merged into the existing one.
    """

    def store_dimension(name: str) -> None:
        table = warehouse.table(name)
        if name == "dim_customer":
            staged_customers, extract_dates = run_concurrently(
                warehouse.spark,
                lambda: customers.stage_customers(sources),
                lambda: sources.extract_dates,
            )
            customers.load_customers(
                table, staged_customers, extract_dates, run, start_over=start_over
            )
            return
        dim_df = dimensions.build_dimension(name, sources)
        write_tasks = [lambda: table.replace(dim_df)]
        if name == "dim_stock_item" and BRIDGE in table_names:
            write_tasks.append(
                lambda: warehouse.table(BRIDGE).replace(
                    dimensions.build_stock_item_group_bridge(sources, dim_df)
                )
            )
        run_concurrently(warehouse.spark, *write_tasks)

    map_concurrently(
        warehouse.spark,
        store_dimension,
        [name for name in table_names if name in DIMENSIONS],
    )


def store_facts(
    warehouse: Warehouse, sources: Sources, table_names: Collection[str] = FACTS
) -> None:
    """Write drafts of the given facts concurrently, applying all accepted changes and using the latest dimensions."""
    read_dimension = StoredStar(warehouse, draft=True).dimension
    changes_version = warehouse.released_version(warehouse.staging(ACCEPTED_CHANGES))
    sources = with_accepted_changes(warehouse, sources)

    def store_fact(name: str) -> None:
        if name == "fact_order":
            fact_df = facts.with_order_month(facts.order_fact(sources, read_dimension))
        else:
            columns = (
                facts.CHANGED_SALE_COLUMNS if changes_version else facts.SALE_COLUMNS
            )
            fact_df = facts.with_invoice_month(
                facts.sale_fact(sources, read_dimension, columns)
            )
        warehouse.table(name).replace(fact_df, changes_version=changes_version)

    map_concurrently(
        warehouse.spark, store_fact, [name for name in table_names if name in FACTS]
    )


def publish_star(warehouse: Warehouse) -> None:
    """Atomically release all dimension and fact drafts. Raise if a fact table would miss an accepted change."""
    changes_version = warehouse.released_version(warehouse.staging(ACCEPTED_CHANGES))
    if any(
        warehouse.table(name).notes.get("changes_version", changes_version)
        != changes_version
        for name in FACTS
    ):
        raise RuntimeError(
            "changes were merged while the facts were being built; build them again"
        )
    warehouse.release(*map(warehouse.table, STAR_TABLES))


def build_star(
    warehouse: Warehouse,
    sources: Sources,
    run: Run,
    table_names: Collection[str] = STAR_TABLES,
    reused: Collection[str] = TRANSACTIONS,
) -> Sources:
    """Build and release the given tables with full customer history, skipping ingestion and validation.

    Rebuilt dimensions get new surrogate keys, so any existing bridge and fact tables are rebuilt too.
    The ``reused`` source tables are cleaned once while the dimensions build. Returns sources backed by those copies.
    """
    table_names = {
        *table_names,
        *(name for name in (BRIDGE, *FACTS) if warehouse.table(name).exists()),
    }
    clean_sources, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize_clean_sources(sources, reused),
        lambda: store_dimensions(warehouse, sources, run, table_names),
    )
    store_facts(warehouse, clean_sources, table_names)
    publish_star(warehouse)
    return clean_sources
