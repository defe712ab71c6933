"""Source files that were landed as a table, one row per header or record.

Every file has its own header, so columns may differ in order and number from file to file. Headers are
found by aggregation and joined to the records, which are split in the JVM. One large file is
spread over as many tasks as its rows are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from starloom.functions.readings import identifier
from starloom.operators.frames import aggregate, create_literal_df
from starloom.operators.joins import lookup
from starloom.sources.dialect import (
    BYTE_ORDER_MARK,
    DELIMITER,
    NULL_TOKEN,
    is_well_formed,
    unquote_field,
    with_fields,
)
from starloom.sources.layouts import (
    CUSTOMER_TRANSACTIONS,
    STOCK_ITEM_TRANSACTIONS,
    VEHICLE_TEMPERATURES,
    FileLayout,
)
from starloom.storage.scratch import materialize

BASE = "base"
REPLACEMENTS = "batch2"

FILE_KEY = ("drop_id", "folder", "file_name")

# The files that every delivery is expected to hold.
LAYOUTS = (CUSTOMER_TRANSACTIONS, STOCK_ITEM_TRANSACTIONS, VEHICLE_TEMPERATURES)


def _to_sql_list(words: Iterable[str]) -> str:
    return ", ".join(f"'{word}'" for word in words)


_EXPECTED_NAMES = _to_sql_list(layout.file_name for layout in LAYOUTS)


def _build_layout_case_expr(value: Callable[[FileLayout], str]) -> str:
    """An expression that picks ``value(layout)`` by the row's file name."""
    cases = " ".join(
        f"WHEN '{layout.file_name}' THEN {value(layout)}" for layout in LAYOUTS
    )
    return f"CASE file_name {cases} END"


def describe_files(lines: DataFrame) -> DataFrame:
    """One row per file with an expected name: what its header says and whether it can be loaded.

    ``status`` is ``ok``, ``empty`` or ``columns_not_found``. ``positions`` tells where in a record each
    required column stands, counting from 0, and ``width`` how many fields a record must have.
    """
    files = aggregate(
        lines.filter(f"file_name IN ({_EXPECTED_NAMES})"),
        FILE_KEY,
        header_line_no="min(line_no)",
        header="min_by(line_text, line_no)",
        rows_in_file="count(*) - 1",
    ).selectExpr(
        "*",
        f"split(regexp_replace(header, '^{BYTE_ORDER_MARK}', ''), '{DELIMITER}') AS names",
        f"{_build_layout_case_expr(lambda layout: f'array({_to_sql_list(layout.columns)})')} AS required",
        "nullif(array_join(array_except(required, names), ','), '') AS missing",
    )
    return files.selectExpr(
        *FILE_KEY,
        f"{_build_layout_case_expr(lambda layout: _to_sql_list([layout.table_name]))} AS table_name",
        "CASE WHEN header = '' AND rows_in_file = 0 THEN 'empty' "
        "WHEN missing IS NOT NULL THEN 'columns_not_found' ELSE 'ok' END AS status",
        "IF(status = 'columns_not_found', missing, NULL) AS missing_columns",
        "header_line_no",
        "rows_in_file",
        "size(names) AS width",
        "transform(required, name -> CAST(array_position(names, name) - 1 AS INT)) AS positions",
    )


def get_loadable_files(lines: DataFrame) -> DataFrame:
    """The files that can be loaded, written out so that their size decides how they are joined to the records."""
    return materialize(describe_files(lines).filter("status = 'ok'"))


def get_file_statuses(lines: DataFrame) -> DataFrame:
    """For each delivery and expected file: ``missing``, ``empty``, ``columns_not_found`` or ``ok``."""
    deliveries = lines.select("drop_id").distinct()
    expected = deliveries.selectExpr(
        "drop_id", f"explode(array({_EXPECTED_NAMES})) AS file_name"
    )
    found = describe_files(lines.filter(f"folder = '{BASE}'"))
    return expected.join(found, ["drop_id", "file_name"], "left").selectExpr(
        "drop_id",
        "file_name",
        "coalesce(status, 'missing') AS status",
        "missing_columns",
    )


def build_failure_messages(statuses: DataFrame) -> DataFrame:
    """One message for each delivery with problems, naming all of them: at most one per expected file."""
    problems = (
        "sort_array(collect_list(concat_ws(': ', file_name, status, missing_columns)))"
    )
    return aggregate(
        statuses.filter("status <> 'ok'"),
        "drop_id",
        message=f"array_join({problems}, '; ')",
    )


def _parse_well_formed_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The records that keep the quoting rule and are as wide as their header, split into ``fields``."""
    headers = files.select(*FILE_KEY, "header_line_no", "width", "positions")
    records = lookup(
        lines, headers, FILE_KEY, "inner", where="line_no > header_line_no"
    )
    return with_fields(records, "line_text").filter(
        is_well_formed("line_text", "width")
    )


def _get_required_field(position: int) -> str:
    """The value of the layout's required column number ``position``, wherever this file has it."""
    return unquote_field(f"fields[positions[{position}]]")


def parse_text_rows(
    lines: DataFrame, files: DataFrame, layout: FileLayout
) -> DataFrame:
    """The well-formed records of those ``files`` that have this layout: required columns, unquoted, not cleaned."""
    of_layout = f"file_name = '{layout.file_name}'"
    values = (
        f"{_get_required_field(position)} AS {column}"
        for position, column in enumerate(layout.headers)
    )
    records = _parse_well_formed_records(
        lines.filter(of_layout), files.filter(of_layout)
    )
    return records.selectExpr("drop_id", "folder", "line_no", *values)


def parse_loadable_rows(
    lines: DataFrame, files: DataFrame, layout: FileLayout
) -> DataFrame:
    """The :func:`text_rows` as they are stored, for which some layouts turn the null word into null."""
    rows = parse_text_rows(lines, files, layout)
    return (
        rows.replace(NULL_TOKEN, None, list(layout.headers))
        if layout.loads_null_word_as_null
        else rows
    )


def parse_typed_rows(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """The well-formed records of this layout's usable base files, with their readings."""
    lines = lines.filter(f"folder = '{BASE}' AND file_name = '{layout.file_name}'")
    return parse_text_rows(lines, get_loadable_files(lines), layout).selectExpr(
        "drop_id", "line_no", *layout.typed_columns
    )


def check_keys(lines: DataFrame) -> DataFrame:
    """Per source, over all base files: its records, those without a key, and the keys that occur more than once."""
    lines = lines.filter(f"folder = '{BASE}'")
    keys = (
        _parse_well_formed_records(lines, get_loadable_files(lines))
        .selectExpr("file_name", f"{_get_required_field(0)} AS written")
        .selectExpr("file_name", f"{identifier('written')} AS key")
    )
    counts = dict(
        rows_loaded="sum(records)",
        null_keys="sum(IF(key IS NULL, records, 0))",
        repeated_keys="count_if(records > 1)",
    )
    found = aggregate(
        aggregate(keys, ["file_name", "key"], records="count(*)"), "file_name", **counts
    )
    names = [(layout.file_name, layout.table_name) for layout in LAYOUTS]
    return (
        create_literal_df(
            lines.sparkSession, names, "file_name string, table_name string"
        )
        .join(found, "file_name", "left")
        .fillna(0, list(counts))
        .selectExpr(
            "table_name",
            *counts,
            "IF(null_keys + repeated_keys = 0, 'PASS', 'FAIL') AS status",
        )
    )
