"""Ingest landed source files into their tables, partitioned by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.readings import identifier
from starloom.operators.frames import aggregate, alias_exprs, union_all
from starloom.session import map_concurrently
from starloom.sources.layouts import FileLayout
from starloom.sources.line_files import FILE_KEY, LAYOUTS, parse_loadable_rows
from starloom.storage.scratch import materialize
from starloom.storage.table import StoredTable
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.records import Run

SOURCE_FILE_PATH = f"concat_ws('/', {', '.join(FILE_KEY)})"
REJECTED = "REJECTED"

_DELIVERY_FILE_KEYS = ["drop_id", "file_name"]


def _table(warehouse: Warehouse, layout: FileLayout) -> StoredTable:
    return warehouse.source(layout.table_name, partition_by="drop_id")


def ingest_files(
    warehouse: Warehouse,
    lines_df: DataFrame,
    files_df: DataFrame,
    run: Run,
    *,
    start_over: bool = False,
) -> DataFrame:
    """Load the files in ``files_df``, at most one per delivery and file name, and append a log record for each.

    A valid file overwrites only its delivery's partition, so reloading it is idempotent and other deliveries are
    not rewritten. ``start_over`` overwrites the whole tables instead. Returns one row per file with its
    loaded row count and a ``status``: ``PASS``, ``FAIL`` if records were malformed, or ``REJECTED``.
    """
    warehouse.create_schemas()
    files_df = materialize(files_df)
    valid_files_df = files_df.filter("status = 'ok'")

    def load_table(layout: FileLayout) -> DataFrame:
        table = _table(warehouse, layout)
        parsed_df = parse_loadable_rows(lines_df, valid_files_df, layout)
        previous_version = table.version
        if start_over or not previous_version:
            table.replace(parsed_df)
        else:
            affected_partitions = (
                valid_files_df.filter(f"file_name = '{layout.file_name}'")
                .selectExpr("drop_id")
                .collect()
            )
            table.replace_partitions(
                parsed_df, [partition for (partition,) in affected_partitions]
            )
        return table.added_since(previous_version).selectExpr(
            "drop_id", f"'{layout.file_name}' AS file_name"
        )

    loaded_counts_df = aggregate(
        union_all(map_concurrently(warehouse.spark, load_table, LAYOUTS)),
        _DELIVERY_FILE_KEYS,
        stored="count(*)",
    )
    result_exprs = alias_exprs(
        rows_loaded="coalesce(stored, 0)",
        status=f"IF(status = 'ok', IF(rows_in_file = rows_loaded, 'PASS', 'FAIL'), '{REJECTED}')",
    )
    file_counts_df = files_df.join(loaded_counts_df, _DELIVERY_FILE_KEYS, "left")
    results_df = materialize(
        file_counts_df.selectExpr(
            *FILE_KEY, "table_name", "rows_in_file", *result_exprs
        )
    )
    warehouse.records.append(
        "ingestion_log",
        run,
        results_df.selectExpr("*", f"{SOURCE_FILE_PATH} AS source_file"),
    )
    return results_df


def _read_ingestion_log(warehouse: Warehouse) -> DataFrame:
    """Read the ingestion log entries for landed files, splitting each path into delivery id, folder and file name."""
    log_df = warehouse.records.read("ingestion_log").filter(
        r"source_file RLIKE r'^-?\d+/[^/]*/[^/]*$'"
    )
    return log_df.selectExpr(
        "*",
        "bigint(split_part(source_file, '/', 1)) AS drop_id",
        "split_part(source_file, '/', 2) AS folder",
        "split_part(source_file, '/', 3) AS file_name",
    )


def get_active_files(warehouse: Warehouse) -> DataFrame:
    """Return the folder, row count and key range of the latest loaded file for each delivery and file name."""

    def read_keys(layout: FileLayout) -> DataFrame:
        columns = alias_exprs(
            file_name=f"'{layout.file_name}'", key=identifier(layout.key)
        )
        return _table(warehouse, layout).read().selectExpr("drop_id", *columns)

    accepted_df = _read_ingestion_log(warehouse).filter(f"status <> '{REJECTED}'")
    latest_files_df = aggregate(
        accepted_df, _DELIVERY_FILE_KEYS, folder="max_by(folder, ingested_at)"
    )
    file_stats_df = aggregate(
        union_all(map(read_keys, LAYOUTS)),
        _DELIVERY_FILE_KEYS,
        rows_loaded="count(*)",
        min_key="min(key)",
        max_key="max(key)",
    )
    return latest_files_df.join(file_stats_df, _DELIVERY_FILE_KEYS, "left").fillna(
        0, "rows_loaded"
    )


def ingestion_totals(warehouse: Warehouse) -> DataFrame:
    """Summarize the ingestion log per table, counting loaded and rejected files and loaded and malformed rows."""
    is_accepted = f"status <> '{REJECTED}'"
    return aggregate(
        _read_ingestion_log(warehouse),
        "table_name",
        files_loaded=f"count_if({is_accepted})",
        files_rejected=f"count_if(NOT {is_accepted})",
        rows_loaded="sum(rows_loaded)",
        rows_malformed=f"sum(IF({is_accepted}, rows_in_file - rows_loaded, 0))",
    )
