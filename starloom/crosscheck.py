"""DuckDB reference queries that independently recompute job results, to validate them on a sample of the sources.

Each query is a file in a package's ``sql`` directory, named after its result. It reads the source tables as
views of the same name, can reference other queries by name, and can use the macros below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_CLEAN_TEXT_SQL = "nullif(nullif(trim({0}, ' '), ''), 'NULL')"
_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_NORMALIZED_DECIMAL_SQL = f"replace({_CLEAN_TEXT_SQL}, ',', '.')"
_IN_CALENDAR_SQL = "year({0}) BETWEEN 2012 AND 2030"


def _parse_decimal_sql(scale: int) -> str:
    return f"CASE WHEN regexp_full_match({_CLEAN_TEXT_SQL}, {_NUMBER_PATTERN}) THEN TRY_CAST({_CLEAN_TEXT_SQL} AS DECIMAL(18, {scale})) END"


MACROS = {
    "read_text": _CLEAN_TEXT_SQL,
    "read_money": _parse_decimal_sql(2),
    "read_rate": _parse_decimal_sql(3),
    "read_integer": f"TRY_CAST(round({_parse_decimal_sql(3)}) AS INTEGER)",
    "read_id": f"CAST(round({_parse_decimal_sql(3)}) AS BIGINT)",
    "read_measurement": f"CASE WHEN regexp_full_match({_NORMALIZED_DECIMAL_SQL}, {_NUMBER_PATTERN}) "
    f"AND isfinite(TRY_CAST({_NORMALIZED_DECIMAL_SQL} AS DOUBLE)) THEN TRY_CAST({_NORMALIZED_DECIMAL_SQL} AS DOUBLE) END",
    "read_day": rf"CAST(coalesce(try_strptime(regexp_extract({_CLEAN_TEXT_SQL}, '^\d\d?/\d\d?/\d\d\d\d$'), '%d/%m/%Y'), "
    rf"try_strptime(regexp_extract({_CLEAN_TEXT_SQL}, '^(\d\d\d\d-\d\d?-\d\d?)($|[ T])', 1), '%Y-%m-%d')) AS DATE)",
    "read_moment": f"CASE WHEN regexp_full_match(left({_CLEAN_TEXT_SQL}, 26), "
    r"'\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?') "
    f"THEN TRY_CAST(left({_CLEAN_TEXT_SQL}, 26) AS TIMESTAMP) END",
    "read_flag": f"CASE WHEN lower({_CLEAN_TEXT_SQL}) IN ('1', 'true', 't') THEN true "
    f"WHEN lower({_CLEAN_TEXT_SQL}) IN ('0', 'false', 'f') THEN false END",
    "calendar_day": f"CASE WHEN {_IN_CALENDAR_SQL} THEN {{0}} END",
    "date_key_of": f"CASE WHEN {_IN_CALENDAR_SQL} THEN strftime({{0}}, '%Y%m%d')::INTEGER ELSE -1 END",
    "month_of": f"CASE WHEN {_IN_CALENDAR_SQL} THEN strftime({{0}}, '%Y-%m') ELSE 'Unknown' END",
    "fiscal_year_of": f"CASE WHEN {_IN_CALENDAR_SQL} THEN 'FY' || year({{0}} + INTERVAL 2 MONTH) ELSE 'Unknown' END",
    "rounded_ratio": "(sign({0}) * sign({1}) * ((abs(({0}) * 100)::HUGEINT * 200 + abs(({1}) * 100)::HUGEINT) "
    "// nullif(abs(({1}) * 100)::HUGEINT * 2, 0)) / 100)",
    "status_of": "CASE WHEN {0} = 'INFO' THEN 'INFO' WHEN {1} = 0 THEN 'PASS' "
    "WHEN {0} = 'WARNING' THEN 'WARN' ELSE 'FAIL' END",
}

_MACRO_CALL = re.compile(rf"\b({'|'.join(MACROS)})\(((?:[^()]|\([^()]*\))*)\)")
_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class QueryLibrary(Mapping[str, str]):
    """Mapping of query name to self-contained SQL, loaded from this package and ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._files = {
            path.stem: path
            for directory in search_dirs
            for path in directory.rglob("*.sql")
        }

    def __getitem__(self, name: str) -> str:
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        return (
            "WITH "
            + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
            + f"\nSELECT * FROM {name}"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._files)

    def __len__(self) -> int:
        return len(self._files)

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        sql = self._files[name].read_text()
        for table in _TABLE_REFERENCE.findall(sql):
            if table in self._files and table not in ctes:
                self._gather(table, ctes)
        ctes[name] = _MACRO_CALL.sub(
            lambda match: MACROS[match[1]].format(*match[2].split(", ")), sql
        )
