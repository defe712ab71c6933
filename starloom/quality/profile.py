"""Profile silent data loss: values lost during a warehouse load without failing any check."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from starloom.functions.calendar import FIRST_DAY, LAST_DAY, in_calendar, literal
from starloom.functions.readings import day, moment, text
from starloom.operators.frames import alias_exprs
from starloom.sources.schema import TABLES
from starloom.sources.tables import Sources, deduplicate

_OUTCOMES = ("missing_values", "unreadable_values", "readable_values")


def _aggregate_per_column(
    df: DataFrame,
    table: str,
    columns: Iterable[str],
    build_metric_exprs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per column with the aggregates from ``build_metric_exprs``, computed in a single pass."""

    def build_profile_struct(column: str) -> str:
        fields = alias_exprs(
            table_name=f"'{table}'",
            column_name=f"'{column}'",
            **build_metric_exprs(column),
        )
        return f"struct({', '.join(fields)})"

    return df.selectExpr(
        f"array({', '.join(map(build_profile_struct, columns))}) AS profiles"
    ).selectExpr("inline(profiles)")


def profile_cleaning_losses(sources: Sources, table: str) -> DataFrame:
    """Count distinct rows with a missing, unparseable or parseable value per numeric, date, timestamp or boolean column.

    Values are mapped to outcome codes before deduplication to avoid shuffling the raw strings.
    """
    parsers = {
        name: column_type
        for name, column_type in TABLES[table].columns.items()
        if callable(column_type) and column_type is not text
    }
    outcome_exprs = {
        name: f"CASE WHEN {parse(name)} IS NOT NULL THEN 2 WHEN {text(name)} IS NOT NULL THEN 1 ELSE 0 END"
        for name, parse in parsers.items()
    }
    outcomes_df = deduplicate(
        sources.raw(table).selectExpr(
            *TABLES[table].key, *alias_exprs(**outcome_exprs)
        ),
        table,
    )

    def build_count_exprs(column: str) -> dict[str, str]:
        return {
            outcome: f"count_if({column} = {code})"
            for code, outcome in enumerate(_OUTCOMES)
        }

    return _aggregate_per_column(outcomes_df, table, parsers, build_count_exprs)


def profile_calendar_coverage(sources: Sources, table: str) -> DataFrame:
    """Return each date or timestamp column's range and its distinct row counts inside and outside the calendar.

    Rows outside the calendar get the Unknown date key and are excluded from all reports by period.
    """

    def build_coverage_exprs(column: str) -> dict[str, str]:
        date_expr = f"date({column})"
        return dict(
            earliest=f"min({date_expr})",
            latest=f"max({date_expr})",
            undated=f"count_if({column} IS NULL)",
            before_calendar=f"count_if({date_expr} < {literal(FIRST_DAY)})",
            within_calendar=f"count_if({in_calendar(date_expr)})",
            after_calendar=f"count_if({date_expr} > {literal(LAST_DAY)})",
        )

    date_columns = [
        name
        for name, column_type in TABLES[table].columns.items()
        if column_type in (day, moment)
    ]
    return _aggregate_per_column(
        sources.clean(table), table, date_columns, build_coverage_exprs
    )
