"""Streaming ingestion of source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.file_ingest import SOURCE_FILE_PATH, ingest_files
from starloom.sources.line_files import BASE, describe_files
from starloom.streaming.increments import Trigger, for_each_increment
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.records import Run


def ingest_arrivals(
    lines: DataFrame, warehouse: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Validate each base file against its own header, load it if valid, and log the outcome either way.

    All lines of a file must arrive in the same micro-batch. Files already in the ingestion log are skipped.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        logged_files = warehouse.records.read("ingestion_log").select("source_file")
        batch_files = describe_files(batch_df).selectExpr(
            "*", f"{SOURCE_FILE_PATH} AS source_file"
        )
        ingest_files(
            warehouse,
            batch_df,
            batch_files.join(logged_files, "source_file", "left_anti"),
            Run(),
        )

    return for_each_increment(
        lines.filter(f"folder = '{BASE}'"),
        warehouse,
        "ingest_files",
        ingest_batch,
        trigger,
    )
