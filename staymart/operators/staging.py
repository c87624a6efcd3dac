"""Staging transformations: standardize districts across cities and add room labels and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, nullif, trim

from staymart.settings import ENTIRE_HOME

_ADDED_BY_STAGING = (
    "analysis_district",
    "analysis_level",
    "room_type_de",
    "room_category",
    "has_price",
    "is_entire_home",
    "is_commercial_host",
)


def resolve_area(df: DataFrame) -> DataFrame:
    """Add the analysis district and level, falling back to subdistrict for single-level cities."""
    level = expr("if(district is null, 'neighbourhood', 'neighbourhood_group')")
    return df.withColumns(
        {
            "analysis_district": coalesce("district", "subdistrict"),
            "analysis_level": level,
        }
    )


def add_listing_flags(listings: DataFrame) -> DataFrame:
    """Flag whether a row has a price, is an entire home, and has a host with multiple listings."""
    return listings.withColumns(
        {
            "has_price": isnotnull("price_eur"),
            "is_entire_home": expr(f"room_type = '{ENTIRE_HOME}'"),
            "is_commercial_host": expr("(host_listings_count > 1) is true"),
        }
    )


def add_room_labels(listings: DataFrame, room_types: DataFrame) -> DataFrame:
    """Add each room type's label and category; unknown types keep their row and get nulls."""
    return listings.join(room_types, "room_type", "left")


def stage_listings(listings: DataFrame, room_types: DataFrame) -> DataFrame:
    """Enrich every loaded row with its analysis district, room labels and flags."""
    source = listings.drop("loaded_at")
    staged = add_room_labels(add_listing_flags(resolve_area(source)), room_types)
    return staged.select(*source.columns, *_ADDED_BY_STAGING)


def normalize_area_lists(area_lists: DataFrame) -> DataFrame:
    """Normalize published area lists to city, district and subdistrict, dropping blank entries."""
    return area_lists.filter(trim("neighbourhood") != "").select(
        "city",
        nullif("neighbourhood_group", lit("")).alias("district"),
        col("neighbourhood").alias("subdistrict"),
    )


def stage_areas(areas: DataFrame) -> DataFrame:
    """Add the analysis district to each raw area, dropping areas without one."""
    return resolve_area(areas).drop("analysis_level").dropna(subset="analysis_district")
