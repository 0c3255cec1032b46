"""Exact money arithmetic.

Prices are stored as doubles with at most two decimals.  Every amount is
carried as DECIMAL so sums are exact and do not depend on partitioning, and
ratios are rounded half away from zero with whole-number arithmetic instead
of floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(38,2)"
CENTS_TYPE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_price(value: str | Column) -> Column:
    """Stored double price as DECIMAL(12,2), rounded half away from zero to the cent."""
    return _col(value).cast(PRICE_TYPE)


def to_amount(value: str | Column) -> Column:
    return _col(value).cast(AMOUNT_TYPE)


def to_cents(amount: str | Column) -> Column:
    """An amount with two decimals as a whole number of cents, DECIMAL(38,0)."""
    return (_col(amount) * F.lit(100)).cast(CENTS_TYPE)


def cents_to_amount(cents: str | Column) -> Column:
    """Whole cents back to a DECIMAL(38,2) amount (exact)."""
    return (_col(cents).cast(CENTS_TYPE) / F.lit(100)).cast(AMOUNT_TYPE)


def _exact_quotient(a: Column, b: Column) -> Column:
    """floor(a / b) for whole, non-negative a and positive b, without rounding."""
    return ((a - F.pmod(a, b)) / b).cast(CENTS_TYPE)


def div_round_half_away(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator rounded half away from zero, for whole-number inputs.

    Computes ``sign(n) * sign(d) * floor((2|n| + |d|) / 2|d|)`` exactly, so
    3499.995 rounds to 3500.00 however large the operands.  NULL when the
    denominator is NULL or zero.
    """
    n = _col(numerator).cast(CENTS_TYPE)
    d = F.nullif(_col(denominator).cast(CENTS_TYPE), F.lit(0).cast(CENTS_TYPE))
    a = (F.abs(n) * F.lit(2) + F.abs(d)).cast(CENTS_TYPE)
    b = (F.abs(d) * F.lit(2)).cast(CENTS_TYPE)
    return (F.signum(n) * F.signum(d)).cast(CENTS_TYPE) * _exact_quotient(a, b)


def mean_amount(total: str | Column, count: str | Column) -> Column:
    """Exact mean of amounts, rounded half away from zero to the cent."""
    return cents_to_amount(div_round_half_away(to_cents(total), count))


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) * 100 / previous, rounded half away from zero to 2 decimals.

    NULL when previous is NULL or zero.
    """
    change_bp = (to_cents(current) - to_cents(previous)) * F.lit(10000)
    return cents_to_amount(div_round_half_away(change_bp, to_cents(previous)))


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """part * 100 / whole for amounts, rounded half away from zero to 2 decimals; NULL when whole is 0 or NULL."""
    return cents_to_amount(div_round_half_away(to_cents(part) * F.lit(10000), to_cents(whole)))
