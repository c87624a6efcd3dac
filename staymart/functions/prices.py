"""Expressions that select which prices in the listing fact table are used for price metrics.

A price is *valid* if it is present and not an outlier, and *comparable* if it is valid and for an
entire home, so that a shift in the room type mix is not mistaken for a price change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_VALID_PRICE_SQL = "has_price and not is_price_outlier"
_COMPARABLE_PRICE_SQL = f"{_VALID_PRICE_SQL} and is_entire_home"


def has_valid_price() -> Column:
    """Return true for rows with a price at or below the price cap."""
    return expr(_VALID_PRICE_SQL)


def is_comparable() -> Column:
    """Return true for entire homes with a valid price."""
    return expr(_COMPARABLE_PRICE_SQL)


def valid_price() -> Column:
    """Return the price if it is valid, otherwise null."""
    return expr(f"if({_VALID_PRICE_SQL}, price_eur, null)")


def comparable_price() -> Column:
    """Return the price if it is comparable, otherwise null."""
    return expr(f"if({_COMPARABLE_PRICE_SQL}, price_eur, null)")
