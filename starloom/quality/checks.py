"""Data quality check definitions, single-pass evaluation, and the quality gate that decides whether a load proceeds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from starloom.operators.frames import alias_exprs
from starloom.session import map_concurrently
from starloom.warehouse.records import Run, RunRecords

log = logging.getLogger(__name__)

CRITICAL = "CRITICAL"
WARNING = "WARNING"
INFO = "INFO"

# A suite builds one DataFrame per group of checks, each with one result row per check.
Suite = Callable[[], list[DataFrame]]

RESULT_COLUMNS = ("check_name", "table_name", "severity", "failed_rows", "status")

_STATUS = (
    f"CASE WHEN severity = '{INFO}' THEN 'INFO' WHEN failed_rows = 0 THEN 'PASS' "
    f"WHEN severity = '{CRITICAL}' THEN 'FAIL' ELSE 'WARN' END"
)


@dataclass(frozen=True)
class Check:
    """A data quality check. ``failed_rows`` is a SQL aggregate expression over the rows being checked.

    A fact-to-source reconciliation check also sets the two aggregates it compares, which are included in its result.
    """

    name: str
    table: str
    severity: str
    failed_rows: str
    fact_value: str | None = None
    source_value: str | None = None


def compute_check_results(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in a single pass and return one result row per check, even if ``df`` is empty."""
    comparison_columns = (
        ["fact_value", "source_value"]
        if any(check.fact_value for check in checks)
        else []
    )

    def build_result_struct(check: Check) -> str:
        fields = alias_exprs(
            check_name=f"'{check.name}'",
            table_name=f"'{check.table}'",
            severity=f"'{check.severity}'",
            failed_rows=f"coalesce(bigint({check.failed_rows}), 0)",
            **{
                column: f"CAST({getattr(check, column) or 'NULL'} AS DECIMAL(38, 2))"
                for column in comparison_columns
            },
        )
        return f"struct({', '.join(fields)})"

    results_df = df.selectExpr(
        f"array({', '.join(map(build_result_struct, checks))}) AS results"
    ).selectExpr("inline(results)")
    return results_df.selectExpr(
        *RESULT_COLUMNS[:-1], f"{_STATUS} AS status", *comparison_columns
    )


@dataclass(frozen=True)
class ValidationResult:
    """The result of a validation stage. Warnings are counted but never fail the quality gate."""

    failures: tuple[str, ...]
    warnings: int

    @property
    def gate_open(self) -> bool:
        """True if no critical check failed."""
        return not self.failures


def run_check_suites(
    records: RunRecords, run: Run, stage: str, suites: Iterable[Suite]
) -> ValidationResult:
    """Build and run all suites concurrently, without stopping on failed checks, and record one result per check."""

    def run_suite(suite: Suite) -> list[list[Row]]:
        return map_concurrently(
            records.spark, lambda df: df.selectExpr(*RESULT_COLUMNS).collect(), suite()
        )

    results = [
        result
        for suite_results in map_concurrently(records.spark, run_suite, suites)
        for group in suite_results
        for result in group
    ]
    records.note(
        "dq_results", run, [{"stage": stage, **result.asDict()} for result in results]
    )
    for check_name, table_name, _, failed_rows, status in results:
        if status in ("FAIL", "WARN"):
            log.warning(
                "%s: %s on %s, %s rows", status, check_name, table_name, failed_rows
            )
    return ValidationResult(
        tuple(
            f"{result.check_name} on {result.table_name}"
            for result in results
            if result.status == "FAIL"
        ),
        sum(result.status == "WARN" for result in results),
    )


def read_check_results(
    records: RunRecords, run: Run, validation_result: ValidationResult
) -> DataFrame:
    """Read a run's stored check results and add the quality gate decision as ``gate_open``."""
    results_df = records.read("dq_results", run.run_id)
    return results_df.selectExpr(
        "stage", *RESULT_COLUMNS, f"{validation_result.gate_open} AS gate_open"
    )
