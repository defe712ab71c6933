"""SQL expressions for the reporting calendar: date range, date keys and fiscal periods."""

from __future__ import annotations

from datetime import date

FIRST_DAY = date(2012, 1, 1)
LAST_DAY = date(2030, 12, 31)
FISCAL_YEAR_START_MONTH = 11

UNKNOWN_KEY = -1
UNKNOWN = "Unknown"


def literal(day: date | None) -> str:
    """Convert a Python date to a SQL literal, or ``None`` to a typed null."""
    return f"DATE'{day.isoformat()}'" if day else "CAST(NULL AS DATE)"


def in_calendar(day: str) -> str:
    """Return a predicate that checks whether the date is within the calendar range."""
    return f"({day} >= {literal(FIRST_DAY)} AND {day} <= {literal(LAST_DAY)})"


def calendar_day(day: str) -> str:
    """Return the date, or null if it is outside the calendar range."""
    return f"IF({in_calendar(day)}, {day}, NULL)"


def date_key(day: str) -> str:
    """Return the ``yyyymmdd`` key, or the Unknown key if out of range. Fact tables compute it to avoid a join."""
    return f"IF({in_calendar(day)}, year({day}) * 10000 + month({day}) * 100 + day({day}), {UNKNOWN_KEY})"


def date_from_key(key: str) -> str:
    """Convert a date key to a date, or to null for the Unknown key."""
    return f"IF({key} = {UNKNOWN_KEY}, NULL, make_date({key} div 10000, {key} div 100 % 100, {key} % 100))"


def month_from_key(key: str) -> str:
    """Convert a date key to the fact tables' ``yyyymm`` partition key, preserving the Unknown key."""
    return f"IF({key} = {UNKNOWN_KEY}, {UNKNOWN_KEY}, CAST({key} div 100 AS INT))"


def month_label(month: str) -> str:
    """Format a ``yyyymm`` month key as ``yyyy-MM``, or ``Unknown`` for the Unknown key."""
    return f"IF({month} = {UNKNOWN_KEY}, '{UNKNOWN}', format_string('%d-%02d', {month} div 100, {month} % 100))"


def calendar_month(day: str) -> str:
    """Format a date as ``yyyy-MM``, or ``Unknown`` if it is outside the calendar range."""
    return f"IF({in_calendar(day)}, substr(CAST({day} AS STRING), 1, 7), '{UNKNOWN}')"


def fiscal_year(day: str) -> str:
    """Return the calendar year in which the date's fiscal year ends."""
    return f"year(add_months({day}, {(13 - FISCAL_YEAR_START_MONTH) % 12}))"


def fiscal_month_number(day: str) -> str:
    """Return the fiscal month number, from 1 to 12."""
    return f"(pmod(month({day}) - {FISCAL_YEAR_START_MONTH}, 12) + 1)"


def fiscal_year_label(day: str) -> str:
    """Return a label such as ``FY2013``, or ``Unknown`` if the date is outside the calendar range."""
    return f"IF({in_calendar(day)}, concat('FY', {fiscal_year(day)}), '{UNKNOWN}')"
