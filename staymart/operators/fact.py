"""The listing fact: one row per loaded row, with keys and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staymart.functions.keys import district_key, listing_snapshot_key
from staymart.operators.staging import add_listing_flags, resolve_area, add_room_labels
from staymart.settings import DEFAULTS

# Stored beside the fact's columns to tell a correction from the row it corrects.
LOADED_AT = "_loaded_at"

LISTING_ATTRIBUTES = (
    "room_type",
    "room_type_de",
    "room_category",
    "is_entire_home",
    "is_commercial_host",
    "host_id",
    "host_listings_count",
    "price_eur",
    "has_price",
    "is_price_outlier",
    "min_nights",
    "availability_365",
    "review_count",
    "reviews_ltm",
    "reviews_per_month",
    "last_review_date",
    "latitude",
    "longitude",
)
FACT_COLUMNS = (
    "listing_snapshot_key",
    "district_key",
    "listing_id",
    "city",
    "snapshot_date",
    "district",
    "subdistrict",
    "analysis_level",
    *LISTING_ATTRIBUTES,
)


def flag_outliers(
    listings: DataFrame, price_cap: float = DEFAULTS.price_cap
) -> DataFrame:
    """Mark prices above the cap. The rows stay, so that outliers can be counted."""
    return listings.withColumn("is_price_outlier", col("price_eur") > price_cap)


def add_composite_keys(rows: DataFrame) -> DataFrame:
    """Add the text keys of the row and of its district."""
    return rows.withColumns(
        {"listing_snapshot_key": listing_snapshot_key(), "district_key": district_key()}
    )


def build_fact_rows(
    listings: DataFrame, price_cap: float = DEFAULTS.price_cap
) -> DataFrame:
    """Rows of either feed as the measures expect them; `district` becomes the analysis district.

    This is the fact without its room labels: a plain projection, of which a query computes only
    the columns it uses.
    """
    staged = add_listing_flags(resolve_area(listings))
    placed = staged.drop("district").withColumnRenamed("analysis_district", "district")
    return add_composite_keys(flag_outliers(placed, price_cap))


def listing_fact(
    listings: DataFrame, room_types: DataFrame, price_cap: float = DEFAULTS.price_cap
) -> DataFrame:
    """The fact as it is stored: `FACT_COLUMNS` and the load time."""
    labelled = add_room_labels(build_fact_rows(listings, price_cap), room_types)
    return labelled.select(*FACT_COLUMNS, col("loaded_at").alias(LOADED_AT))
