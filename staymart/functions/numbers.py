"""Rounding, ratios and growth rates. A null operand or a zero divisor yields null, never 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

MONEY_DECIMALS = 2
SHARE_DECIMALS = 4

_GUARD_DECIMALS = 6


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round to `decimals` places, with ties rounded away from zero.

    The mean of 99.99 and 100 can fall just below 99.995, depending on task completion order.
    Rounding with guard digits first removes this floating-point error, so ties round consistently.
    """
    return F.round(F.round(value, decimals + _GUARD_DECIMALS), decimals)


def rounded_share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts to four decimals. A single division needs no guard digits."""
    return F.round(try_divide(numerator, denominator), SHARE_DECIMALS)


def relative_change(current: str, base: str) -> Column:
    """Return the change from `base` to `current` as a fraction of `base`."""
    return try_divide(col(current) - col(base), base)


def annualized_factor(ratio: Column, years: Column) -> Column:
    """Return the annual growth factor that compounds to `ratio`, or null if undefined."""
    return when((years > 0) & (ratio >= 0), F.pow(ratio, try_divide(lit(1.0), years)))
