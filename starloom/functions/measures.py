"""Monetary arithmetic in exact decimals, so that totals and rounding do not depend on row order."""

from __future__ import annotations


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used in fact tables, returning null on overflow."""
    return f"try_cast({amount} AS DECIMAL(18, 2))"


def total(amount: str) -> str:
    """Sum an amount, ignoring nulls, and cast it to the decimal type used in reports."""
    return f"CAST(sum({amount}) AS DECIMAL(38, 2))"


def tax(amount: str, rate_percent: str) -> str:
    """Compute the tax on an amount, rounded half away from zero to cents."""
    return f"(round(try_multiply({amount}, {rate_percent})) * 0.01)"


def shortage(ordered_qty: str, picked_qty: str) -> str:
    """Compute a line's unpicked quantity, or 0 if it was over-picked or either quantity is null."""
    return f"greatest(CAST({ordered_qty} AS BIGINT) - {picked_qty}, 0)"


def ratio(dividend: str, divisor: str, times: int = 1) -> str:
    """Compute ``times * dividend / divisor``, rounded half away from zero to two decimals; null for a zero divisor.

    Decimal division rounds implicitly, and double rounding can change a result that is close to a tie. The
    quotient is therefore first truncated to three decimals, which is exact.
    """
    scaled_dividend = f"(CAST({dividend} AS DECIMAL(38, 2)) * {1000 * times})"
    thousandths = f"try_divide({scaled_dividend} - try_mod({scaled_dividend}, {divisor}), {divisor})"
    return f"CAST(round({thousandths} / 1000, 2) AS DOUBLE)"


def percent(part: str, whole: str) -> str:
    """Compute ``part`` as a percentage of ``whole``, rounded like :func:`ratio`."""
    return ratio(part, whole, times=100)


def mean(column: str) -> str:
    """Compute the mean of an integer column, rounded half away from zero to two decimals."""
    return ratio(f"sum({column})", f"count({column})")
