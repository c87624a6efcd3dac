"""Warehouse table grains and their composite string keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

SNAPSHOT_KEYS = ("city", "snapshot_date")
DISTRICT_KEYS = ("city", "district")
DISTRICT_SNAPSHOT_KEYS = ("city", "district", "snapshot_date")
# Listing ids are not unique across cities. The id comes first because Spark sorts fastest on a
# high-cardinality numeric column.
LISTING_KEYS = ("listing_id", "city")
OBSERVATION_KEYS = (*LISTING_KEYS, "snapshot_date")

# Separator for composite keys, and the placeholder for a null district in a district key.
KEY_SEPARATOR = "|"
UNKNOWN_DISTRICT = "unbekannt"


def _concat_key_parts(*parts: str) -> Column:
    """Concatenate key parts. Unlike `concat_ws`, return null if any part is null."""
    return expr(f" || '{KEY_SEPARATOR}' || ".join(f"string({part})" for part in parts))


def district_key(district_col: str = "district") -> Column:
    """Build a key from city and district, using a placeholder for a null district."""
    return _concat_key_parts("city", f"coalesce({district_col}, '{UNKNOWN_DISTRICT}')")


def listing_key(listing_id_col: str = "listing_id") -> Column:
    """Build a key from city and listing id; null if the id is null."""
    return _concat_key_parts("city", listing_id_col)


def listing_snapshot_key() -> Column:
    """Build a key from city, ISO snapshot date and listing id; null if the id is null."""
    return _concat_key_parts("city", "snapshot_date", "listing_id")
