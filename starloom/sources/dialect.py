"""The order system's extract dialect, with SQL expressions for serializing and parsing records.

Fields containing the delimiter, a quote or a line break are quoted, and embedded quotes are escaped by doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# An extract's delimiter, line terminator, null token and optional UTF-8 byte order mark (BOM).
DELIMITER = ";"
LINE_END = "\r\n"
NULL_TOKEN = "NULL"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# _VALUE matches a quoted or unquoted field. _FIELD adds the delimiter and anchors at the end of the previous match.
_VALUE = rf'"[^"]*+(?:""[^"]*+)*+"|[^{DELIMITER}"\r\n]*+'
_FIELD = rf"\G({_VALUE}){DELIMITER}"
_CHARS_REQUIRING_QUOTES = ('"', r"\r", r"\n")


def _contains_any(expr: str, *characters: str) -> str:
    return " OR ".join(f"contains({expr}, '{character}')" for character in characters)


def quote_field(expr: str) -> str:
    """Build a SQL expression that quotes and escapes a string if required."""
    quoted_expr = f"""concat('"', replace({expr}, '"', '""'), '"')"""
    return f"IF({_contains_any(expr, DELIMITER, *_CHARS_REQUIRING_QUOTES)}, {quoted_expr}, {expr})"


def unquote_field(field: str) -> str:
    """Build a SQL expression that unquotes and unescapes a well-formed field."""
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def with_fields(df: DataFrame, record_column: str) -> DataFrame:
    """Add a ``fields`` array of the raw fields in ``record_column``, stopping at the first quoting error."""
    regex_expr = (
        f"regexp_extract_all(concat({record_column}, '{DELIMITER}'), r'{_FIELD}', 1)"
    )
    fields_expr = f"IF({_contains_any(record_column, *_CHARS_REQUIRING_QUOTES)}, {regex_expr}, split({record_column}, '{DELIMITER}'))"
    # explode() stops the optimizer from inlining the split into downstream filters, which would re-evaluate it.
    return df.selectExpr("*", f"explode(array({fields_expr})) AS fields")


def has_valid_quoting(expr: str) -> str:
    """Build a SQL predicate that checks whether a string consists of complete, correctly quoted fields."""
    return rf"regexp_like({expr}, r'\A(?>{_VALUE})(?:{DELIMITER}(?>{_VALUE}))*+\z')"


def is_well_formed(record_column: str, field_count: str | int) -> str:
    """Build a SQL predicate that checks whether ``fields`` covers the whole record and has ``field_count`` elements."""
    is_fully_parsed = f"NOT ({_contains_any(record_column, *_CHARS_REQUIRING_QUOTES)}) OR concat_ws('{DELIMITER}', fields) = {record_column}"
    return f"(size(fields) = {field_count} AND ({is_fully_parsed}))"
