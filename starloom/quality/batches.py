"""Validate each hourly batch of invoice line changes against an error rate threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate
from starloom.operators.joins import lookup
from starloom.quality.checks import CRITICAL, INFO, WARNING
from starloom.quality.rules import BAD_FORMULA, BAD_PRICE, BAD_QUANTITY
from starloom.sources.tables import Sources
from starloom.warehouse.records import Run, RunRecords

ERROR_TOLERANCE_PERCENT = 10

_ERROR_CONDITIONS = {
    "bad_quantity": BAD_QUANTITY,
    "bad_price": BAD_PRICE,
    "bad_formula": BAD_FORMULA,
    "bad_reference": "(invoice_id IS NOT NULL AND known_invoice_id IS NULL "
    "OR stock_item_id IS NOT NULL AND known_stock_item_id IS NULL)",
}


def compute_batch_quality(
    changes_df: DataFrame,
    sources: Sources,
    max_error_percent: int = ERROR_TOLERANCE_PERCENT,
) -> DataFrame:
    """Count the cleaned changes in each batch and the errors among its non-delete rows.

    A batch fails if more than ``max_error_percent`` of those rows have an error, and otherwise warns if any do.
    """
    invoices_df = sources.named_by("invoices", changes_df)
    for parent_df, join_key in (
        (invoices_df, "invoice_id"),
        (sources.clean("stock_items"), "stock_item_id"),
    ):
        changes_df = lookup(
            changes_df,
            parent_df.selectExpr(join_key, f"true AS known_{join_key}"),
            join_key,
        )
    conditions = {
        "checked": "true",
        **_ERROR_CONDITIONS,
        "failed": f"({' OR '.join(_ERROR_CONDITIONS.values())})",
    }
    count_exprs = {
        name: f"count_if(change_type <> 'D' AND {condition})"
        for name, condition in conditions.items()
    }
    return aggregate(
        changes_df, "batch_id", changes="count(*)", **count_exprs
    ).selectExpr(
        "*",
        f"CASE WHEN failed * 100 > checked * {max_error_percent} THEN 'FAIL' WHEN failed > 0 THEN 'WARN' "
        "ELSE 'PASS' END AS status",
    )


def record_batch_quality(records: RunRecords, run: Run, quality_df: DataFrame) -> None:
    """Append check results for each batch: one row each for the checked count, the threshold and every error type."""
    stack_rows = [
        f"'checked', '{INFO}', 'INFO', checked",
        f"'faulty_share_tolerated', '{CRITICAL}', status, failed",
    ]
    stack_rows += [
        f"'{error_type}', '{WARNING}', IF({error_type} = 0, 'PASS', 'WARN'), {error_type}"
        for error_type in _ERROR_CONDITIONS
    ]
    results_df = quality_df.selectExpr(
        "'batch' AS stage",
        "concat('invoice_line_changes/batch_id=', batch_id) AS table_name",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (check_name, severity, status, failed_rows)",
    )
    records.append("dq_results", run, results_df)
