"""Jobs that build each warehouse table independently from the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.operators import dimensions, districts, fact, report_tables, staging
from staymart.operators.numbering import file_stretch
from staymart.plans.incremental import partition_by_date
from staymart.queries.common import (
    create_empty_warehouse,
    read_areas,
    read_fact,
    read_listings,
)
from staymart.session import run_concurrently
from staymart.sources.inputs import read_input
from staymart.sources.scratch import materialize


def _read_labelled_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    room_types_df = read_input(spark, data_dir, "room_types")
    return fact.listing_fact(read_listings(spark, data_dir), room_types_df)


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the analysis district, room labels and flags to every loaded row."""
    room_types_df = read_input(spark, data_dir, "room_types")
    return staging.stage_listings(read_listings(spark, data_dir), room_types_df)


def stage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every named area with its analysis district."""
    return staging.stage_areas(read_areas(spark, data_dir))


def listing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the listing fact table and return its rows."""
    warehouse = create_empty_warehouse(spark)
    partition_by_date(warehouse.table("listing_fact")).replace(
        _read_labelled_fact(spark, data_dir)
    )
    return warehouse.read("listing_fact")


def area_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per district in the area lists, with its subdistrict count and centre."""
    resolved_df = staging.resolve_area(read_listings(spark, data_dir))
    return dimensions.area_dimension(stage_areas(spark, data_dir), resolved_df)


def snapshot_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot date dimension with a sequential surrogate key and calendar columns."""
    return dimensions.snapshot_dimension(read_listings(spark, data_dir))


def district_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supply, price, availability and host metrics per district and snapshot."""
    return districts.district_kpis(read_fact(spark, data_dir))


def district_snapshot_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district snapshot dimension with surrogate keys, all metrics and price changes."""
    profile_df = districts.build_profile_with_ids(read_fact(spark, data_dir))
    return districts.district_snapshot_dimension(profile_df)


def availability_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of availability buckets and price, keyed by district snapshot ID."""
    profile_df = districts.build_profile_with_ids(read_fact(spark, data_dir))
    return districts.availability_dimension(profile_df)


def weighted_availability_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up district availability shares to city snapshots."""
    return districts.compute_weighted_shares(
        districts.compute_availability_profile(read_fact(spark, data_dir))
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's change in median nightly price since its previous priced snapshot."""
    return districts.price_trend(
        districts.compute_district_prices(read_fact(spark, data_dir))
    )


def wide_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table with district attributes and calendar columns."""
    areas_df = area_dimension(spark, data_dir)
    return report_tables.wide_listings(_read_labelled_fact(spark, data_dir), areas_df)


def report_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report fact table with row IDs and the district snapshot foreign key."""
    fact_df = read_fact(spark, data_dir).withColumnRenamed("loaded_at", fact.LOADED_AT)
    fact_with_ids_df, district_ids_df, areas_df = run_concurrently(
        spark,
        lambda: report_tables.listing_snapshot_ids(fact_df, file_stretch()),
        lambda: districts.assign_district_snapshot_ids(
            districts.get_district_snapshots(fact_df)
        ),
        lambda: materialize(area_dimension(spark, data_dir), "areas"),
    )
    labelled_df = staging.add_room_labels(
        fact_with_ids_df, read_input(spark, data_dir, "room_types")
    )
    return report_tables.report_fact(labelled_df, district_ids_df, areas_df)
