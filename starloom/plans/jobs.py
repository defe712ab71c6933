"""Jobs that ingest landed source files or generate a delivery from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.file_ingest import get_active_files, ingest_files
from starloom.plans.rehearsal import write_change_batch
from starloom.sources.line_files import BASE, REPLACEMENTS, describe_files
from starloom.sources.tables import Sources
from starloom.storage.scratch import generate_shared_path
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.records import INCREMENTAL_LOAD, INITIAL_LOAD, Run


def _ingest_folder(
    warehouse: Warehouse, source_dir: str, folder: str, load_no: int
) -> DataFrame:
    lines_df = (
        Sources.in_folder(warehouse.spark, source_dir)
        .raw("extract_lines")
        .filter(f"folder = '{folder}'")
    )
    valid_files_df = describe_files(lines_df).filter("status = 'ok'")
    return ingest_files(
        warehouse,
        lines_df,
        valid_files_df,
        Run(load_no),
        start_over=load_no == INITIAL_LOAD,
    )


def source_file_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the source tables with the valid base files and reconcile each file's source and loaded row counts."""
    return _ingest_folder(
        Warehouse(spark, warehouse_dir), source_dir, BASE, INITIAL_LOAD
    ).drop("folder")


def source_overlay_reload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the base files, reload only those with a valid replacement, and return the active files."""
    warehouse = Warehouse(spark, warehouse_dir)
    _ingest_folder(warehouse, source_dir, BASE, INITIAL_LOAD)
    _ingest_folder(warehouse, source_dir, REPLACEMENTS, INCREMENTAL_LOAD)
    return get_active_files(warehouse)


def customer_change_batch(
    spark: SparkSession, source_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """Write the earliest customer extract with 14 synthetic changes to a new directory and return the change log."""
    sources = Sources.in_folder(spark, source_dir).only_first_extract()
    return write_change_batch(
        sources, delivery_dir or generate_shared_path(spark, "change-batch")
    )
