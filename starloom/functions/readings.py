"""Parsers that convert raw extract strings to typed values. Invalid input becomes null and never raises an error.

Spark's casts are more permissive than the extract format (tabs around numbers, ``2013`` as a date, ``yes`` as a
boolean), so every cast is guarded by a format check.
"""

from __future__ import annotations

from collections.abc import Callable

ColumnParser = Callable[[str], str]

# Accepted number, date and timestamp formats. Possessive quantifiers prevent backtracking on long malformed input.
_DIGITS = r"(?:\d++\.?+\d*+|\.\d++)"
_ZERO_MANTISSA = r"[0.]*+[eE]"
_DECIMAL_PATTERN = (
    rf"^ *+[+-]?+(?!{_ZERO_MANTISSA}){_DIGITS}(?:[eE][+-]?+0*\d{{1,4}})? *+\z"
)
# A zero mantissa with any exponent, or a negative exponent so large that expanding it would stall the cast.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"^ *+[+-]?+(?:(?={_ZERO_MANTISSA}){_DIGITS}[eE][+-]?+|{_DIGITS}[eE]-)\d++ *+\z"
)
_FLOAT_PATTERN = r"^ *+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?+\d++)? *+\z"
_YEAR = r"(?!0000)\d{4}"
_DAY_FIRST_PATTERN = rf"^ *+\d\d?+/\d\d?+/{_YEAR} *+\z"
_YEAR_FIRST_PATTERN = rf"^ *+{_YEAR}-\d\d?+-\d\d?+(?:[ T]|\z)"
_TIMESTAMP_PATTERN = rf"^{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)?\z"
_MICROSECOND_LENGTH = len("yyyy-mm-dd hh:mm:ss.ffffff")


def text(column: str) -> str:
    """Trim surrounding spaces and convert empty strings and the string ``NULL`` to null."""
    return f"CASE WHEN trim({column}) NOT IN ('', 'NULL') THEN trim({column}) END"


def _can_cast_directly(column: str) -> str:
    """Return a predicate that checks for an ASCII string with no exponent and no surrounding whitespace.

    Spark's numeric casts handle such strings exactly as the regexes would. This fast path covers nearly all
    values at a fraction of the cost of a regex match.
    """
    return (
        f"({column} >= '+' AND substr({column}, -1) >= '.' AND length({column}) = octet_length({column}) "
        f"AND NOT contains({column}, 'e') AND NOT contains({column}, 'E'))"
    )


def _parse_decimal(column: str, scale: int) -> str:
    validated_expr = (
        f"CASE WHEN {_can_cast_directly(column)} OR {column} RLIKE r'{_DECIMAL_PATTERN}' THEN {column} "
        f"WHEN {column} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN '0' END"
    )
    return f"try_cast({validated_expr} AS DECIMAL(18, {scale}))"


def money(column: str) -> str:
    """Parse an amount to two decimals, rounded half away from zero. A decimal comma is invalid."""
    return _parse_decimal(column, 2)


def rate(column: str) -> str:
    """Parse a rate or weight to three decimals."""
    return _parse_decimal(column, 3)


def integer(column: str) -> str:
    """Parse a 32-bit integer with rounding: ``5.000`` becomes 5 and ``2.5`` becomes 3."""
    return f"try_cast(round({rate(column)}) AS INT)"


def identifier(column: str) -> str:
    """Parse a 64-bit ID using the same rules as :func:`integer`."""
    return f"CAST(round({rate(column)}) AS BIGINT)"


def key(column: str) -> str:
    """Parse an ID, supporting the full 64-bit range for plain integers and falling back to :func:`identifier`."""
    is_plain_integer = f"{_can_cast_directly(column)} AND NOT contains({column}, '.')"
    # The lambda makes Spark generate one method per column. One method for all ID columns is too large to JIT-compile.
    fallback_expr = f"transform(array({column}), written -> {identifier('written')})[0]"
    return f"CASE WHEN {is_plain_integer} THEN try_cast({column} AS BIGINT) ELSE {fallback_expr} END"


def measurement(column: str) -> str:
    """Parse a finite double, accepting a point or a comma as the decimal separator."""
    parsed = f"CAST(replace({column}, ',', '.') AS DOUBLE)"
    return f"CASE WHEN {column} RLIKE r'{_FLOAT_PATTERN}' THEN IF(abs({parsed}) < double('inf'), {parsed}, NULL) END"


def day(column: str) -> str:
    """Parse a date in ``d/m/yyyy`` or ``yyyy-m-d`` format, ignoring any time component after the latter."""
    day_and_month = f"substring_index(ltrim({column}), '/', 2)"
    year_first_expr = (
        f"concat_ws('-', substring_index(rtrim({column}), '/', -1), "
        f"substring_index({day_and_month}, '/', -1), substring_index({day_and_month}, '/', 1))"
    )
    return (
        f"try_cast(CASE WHEN {column} RLIKE r'{_DAY_FIRST_PATTERN}' THEN {year_first_expr} "
        f"WHEN {column} RLIKE r'{_YEAR_FIRST_PATTERN}' THEN {column} END AS DATE)"
    )


def moment(column: str) -> str:
    """Parse a timestamp without time zone, truncated to microseconds. Date-only values become midnight."""
    truncated = f"substr(trim({column}), 1, {_MICROSECOND_LENGTH})"
    return f"CASE WHEN {truncated} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({truncated} AS TIMESTAMP_NTZ) END"


def flag(column: str) -> str:
    """Parse a case-insensitive boolean: ``1``, ``true`` or ``t`` is true; ``0``, ``false`` or ``f`` is false."""
    return (
        rf"CASE WHEN {column} RLIKE r'(?i)^ *+(?:1|true|t) *+\z' THEN true "
        rf"WHEN {column} RLIKE r'(?i)^ *+(?:0|false|f) *+\z' THEN false END"
    )
