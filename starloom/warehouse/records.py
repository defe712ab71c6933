"""Append-only audit tables for pipeline runs, steps, ingested files, row counts and data quality checks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from starloom.operators.frames import create_literal_df
from starloom.session import map_concurrently
from starloom.sources.delimited import write_csv
from starloom.storage.folder import Folder
from starloom.storage.scratch import NO_SUCCESS_MARKER

INITIAL_LOAD = 1
INCREMENTAL_LOAD = 2

SUCCESS = "SUCCESS"
FAILED = "FAILED"

RECORD_TABLES = {
    "pipeline_run": dict(
        run_id="string",
        load_no="int",
        effective_date="date",
        started_at="timestamp",
        finished_at="timestamp",
        status="string",
        message="string",
    ),
    "step_log": dict(
        run_id="string",
        step_no="int",
        step_name="string",
        status="string",
        started_at="timestamp",
        finished_at="timestamp",
        message="string",
        failed_checks="bigint",
        warnings="bigint",
    ),
    "ingestion_log": dict(
        run_id="string",
        load_no="int",
        table_name="string",
        source_file="string",
        rows_in_file="bigint",
        rows_loaded="bigint",
        status="string",
        ingested_at="timestamp",
    ),
    "table_counts": dict(
        run_id="string",
        load_no="int",
        table_name="string",
        row_count="bigint",
        table_version="int",
    ),
    "dq_results": dict(
        run_id="string",
        stage="string",
        check_name="string",
        table_name="string",
        severity="string",
        status="string",
        failed_rows="bigint",
        checked_at="timestamp",
    ),
}


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """One execution of a job. Its id is stored on every audit record and customer version it creates."""

    load_no: int = INITIAL_LOAD
    effective_date: date | None = None
    started_at: datetime = field(default_factory=now)
    run_id: str = field(
        default_factory=lambda: f"{now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


class RunRecords:
    """The audit tables under a root path. Each run writes to its own subdirectory, so writes never conflict."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        """Read the records for ``run_id``, or for all runs if it is omitted."""
        folder = f"{table}/{run_id}" if run_id else table
        if not self._root.exists(folder):
            return create_literal_df(self.spark, [], _get_schema_ddl(table))
        return self.spark.read.schema(_get_schema_ddl(table)).parquet(
            f"{self._root.path}/{folder}", recursiveFileLookup=True
        )

    def append(self, table: str, run: Run, df: DataFrame) -> None:
        """Append ``df``, filling in the run id, load number and timestamps. It must have all other table columns."""
        schema = RECORD_TABLES[table]
        audit_df = df.withColumns(
            {
                name: lit(value)
                for name, value in _get_audit_defaults(run).items()
                if name in schema
            }
        )
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
        self._write(table, run, audit_df.selectExpr(*cast_exprs))

    def note(self, table: str, run: Run, records: Iterable[Mapping[str, Any]]) -> None:
        """Append a small batch of dictionaries as one file. Missing columns get their audit default, or null."""
        defaults = _get_audit_defaults(run)
        rows = [
            [record.get(name, defaults.get(name)) for name in RECORD_TABLES[table]]
            for record in records
        ]
        self._write(
            table,
            run,
            create_literal_df(self.spark, rows, _get_schema_ddl(table)).coalesce(1),
        )

    def export(self, run: Run, output_dir: str) -> None:
        """Export the run's records from every audit table as CSV."""

        def export_table(table: str) -> None:
            write_csv(
                self.read(table, run.run_id).hint("rebalance"), f"{output_dir}/{table}"
            )

        map_concurrently(self.spark, export_table, RECORD_TABLES)

    def previous_successful_run(self, run: Run) -> Row | None:
        """Return the latest successful run with the same load number that started before ``run``, if any."""
        earlier_runs = self.read("pipeline_run").filter(
            col("started_at") < run.started_at
        )
        successful_runs = earlier_runs.filter(
            f"load_no = {run.load_no} AND status = '{SUCCESS}'"
        )
        return successful_runs.orderBy(desc("started_at")).first()

    def _write(self, table: str, run: Run, df: DataFrame) -> None:
        df.write.mode("append").options(**NO_SUCCESS_MARKER).parquet(
            f"{self._root.path}/{table}/{run.run_id}"
        )


def _get_schema_ddl(table: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_TABLES[table].items()
    )


def _get_audit_defaults(run: Run) -> dict[str, Any]:
    """Return default audit column values from the run and the current time."""
    return {**asdict(run), "ingested_at": now(), "checked_at": now()}
