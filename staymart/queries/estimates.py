"""Jobs for mix-adjusted price indices, location zones and model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.dates import in_period
from staymart.models import delisting, missing_prices, occupancy, price_indices, zones
from staymart.operators.rankings import compute_price_spread
from staymart.queries.common import REPORTING_MONTH, read_fact, read_listings
from staymart.settings import Period
from staymart.sources.inputs import read_input
from staymart.sources.scratch import create_scratch_folder


def same_listing_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matched-listing and overall price changes between snapshots."""
    return price_indices.same_listing_price_change(read_fact(spark, data_dir))


def repeat_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per city from repeated observations of the same listings."""
    return price_indices.repeat_price_index(read_fact(spark, data_dir))


def hedonic_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per city, controlling for district and room type mix."""
    return price_indices.hedonic_price_index(read_fact(spark, data_dir))


def location_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing with coordinates to one of its city's twelve compact zones."""
    return zones.location_zones(read_listings(spark, data_dir))


def area_price_spread(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_MONTH
) -> DataFrame:
    """Compute each city's price spread across districts and across zones for the given period."""
    fact_df = read_fact(spark, data_dir).filter(in_period(period))
    return compute_price_spread(fact_df, location_zones(spark, data_dir))


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every observation and impute the missing ones."""
    model_dir = create_scratch_folder(spark, "price-model")
    return missing_prices.impute_prices(read_fact(spark, data_dir), model_dir)


def occupancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict booked nights for every observation with a model trained on the detail feed."""
    detail_df = read_input(spark, data_dir, "listings_detail")
    model_dir = create_scratch_folder(spark, "occupancy-model")
    return occupancy.estimate_occupancy(
        read_listings(spark, data_dir), detail_df, model_dir
    )


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a listing is delisted after each observation."""
    model_dir = create_scratch_folder(spark, "delisting-model")
    return delisting.delisting_risk(read_fact(spark, data_dir), model_dir)
