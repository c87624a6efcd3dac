"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = """
    listing_id bigint, city string, snapshot_date date, source_file string, listing_name string,
    host_id bigint, host_name string, district string, subdistrict string, latitude double,
    longitude double, room_type string, price_eur double, min_nights bigint, review_count bigint,
    last_review_date date, reviews_per_month double, host_listings_count bigint,
    availability_365 bigint, reviews_ltm bigint, license string
"""
DETAIL_SCHEMA = f"""{LISTING_SCHEMA},
    host_is_superhost boolean, property_type string, accommodates bigint, bedrooms double,
    beds double, bathrooms_text string, review_scores_rating double, occupancy_l365d double,
    revenue_l365d double, scrape_id bigint, last_scraped date
"""

SCHEMAS = {
    "listings_all": f"{LISTING_SCHEMA}, loaded_at timestamp_ntz",
    "listings_detail": DETAIL_SCHEMA,
    "landed_files": "file_path string, landed_at timestamp_ntz, content string",
    "archive_manifest": """
        file_path string, city string, snapshot_date date,
        overrides array<struct<target_column: string, source_column: string>>
    """,
    "neighbourhoods": "city string, neighbourhood_group string, neighbourhood string",
    "cities": "city string, slug string, base_date date, end_date date, span_years double",
    "room_types": "room_type string, room_type_de string, room_category string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without inferring its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))
