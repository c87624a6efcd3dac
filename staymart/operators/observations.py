"""Deduplicate repeated and corrected source rows to one row per listing and snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc, row_number

from staymart.functions.keys import LISTING_KEYS, OBSERVATION_KEYS


def drop_null_listing_ids(listings: DataFrame) -> DataFrame:
    """Drop rows with a null listing id."""
    return listings.filter("listing_id is not null")


def get_latest_rows(df: DataFrame, keys: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the latest row per key according to `order_cols`.

    Spark also applies the window group limit before the shuffle, so a heavily duplicated key
    shuffles only one row per task.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    ranked = df.withColumn("_age", row_number().over(newest_first))
    return ranked.filter("_age = 1").drop("_age")


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per listing and snapshot, dropping null listing ids."""
    return get_latest_rows(
        drop_null_listing_ids(listings), OBSERVATION_KEYS, "loaded_at"
    )


def deduplicate_detail(detail: DataFrame, *columns: str) -> DataFrame:
    """Select detail feed columns once per listing and snapshot; the feed's duplicates are exact."""
    return drop_null_listing_ids(detail).select(*OBSERVATION_KEYS, *columns).distinct()


def listing_window() -> WindowSpec:
    """Return a per-listing window ordered by date; the snapshot count bounds its partition size."""
    return Window.partitionBy(*LISTING_KEYS).orderBy("snapshot_date")
