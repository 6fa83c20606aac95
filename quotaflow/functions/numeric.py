"""Column expressions for money, ratios and publication rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, including NULL, are unchanged."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True for NULL and for NaN, the two ways a measure can be absent."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even, unscale.

    This is the rounding of a double as published reports do it
    (0.125 -> 0.12, 1.005 -> 1.0, 1.015 -> 1.01, 2.345 -> 2.35): the double is
    multiplied first, so the representation error of the input decides near-ties.
    NULL stays NULL and NaN stays NaN.
    """
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is NULL or zero."""
    return F.try_divide(col_of(numerator), col_of(denominator))


def sum_or_zero(c: str | Column) -> Column:
    """Sum that skips NULL and NaN and is 0 when nothing remains."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0))
