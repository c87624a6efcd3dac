"""Data quality queries: check reports, violations and snapshot profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.keys import SNAPSHOT_KEYS, district_key
from staymart.operators import audits, checks, staging
from staymart.operators.frames import union_tagged
from staymart.plans import build, quality
from staymart.queries.common import (
    create_empty_warehouse,
    read_areas,
    read_fact,
    read_listings,
    read_build_inputs,
)
from staymart.settings import ROOM_TYPES
from staymart.sources.feeds import SUMMARY_FIELDS
from staymart.sources.inputs import read_input


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every check on the raw and staged tables."""
    tables = read_build_inputs(spark, data_dir).for_checks()
    return quality.build_quality_report(quality.SOURCE_CHECKS, tables.__getitem__)


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact, dimensions and marts, and report the status of every check on them."""
    warehouse = create_empty_warehouse(spark)
    checked_tables = {check.table for check in quality.MART_CHECKS}
    build.build_warehouse(
        read_build_inputs(spark, data_dir),
        warehouse,
        select=checked_tables,
        run_checks=False,
    )
    return quality.build_quality_report(quality.MART_CHECKS, warehouse.read)


def check_freshness(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 10, 24)
) -> DataFrame:
    """Report the age of the latest load, per city and overall."""
    return checks.check_freshness(read_listings(spark, data_dir), now)


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that are duplicated within a snapshot."""
    return checks.check_grain(read_listings(spark, data_dir))


def check_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null listing ID, host ID or district, along with their source file."""
    keys = ("listing_id", "host_id", "district")
    violations = checks.check_not_null(read_fact(spark, data_dir), *keys)
    return violations.select("source_file", *SNAPSHOT_KEYS, *keys)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate fact keys with their row counts."""
    return checks.check_unique(read_fact(spark, data_dir), "listing_snapshot_key")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unconfigured cities and unknown room types with their row counts."""
    listings = read_listings(spark, data_dir)
    accepted_values = {
        "city": read_input(spark, data_dir, "cities"),
        "room_type": ROOM_TYPES,
    }
    violations = {
        column: checks.check_accepted(listings, column, values).toDF(
            "bad_value", "row_count"
        )
        for column, values in accepted_values.items()
    }
    return union_tagged(violations, "column_name").select(
        "column_name", "bad_value", "row_count"
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose district has no match in the area lists."""
    areas = staging.stage_areas(read_areas(spark, data_dir))
    districts = areas.select(district_key("analysis_district").alias("district_key"))
    orphans = checks.check_references(
        read_fact(spark, data_dir), districts, "district_key"
    )
    return orphans.select("district_key", *SNAPSHOT_KEYS, "listing_id")


def check_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative prices and district snapshots that have prices but no median."""
    return checks.check_prices(read_fact(spark, data_dir))


def check_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots with an anomalous change in row count from the city's previous snapshot."""
    return checks.check_volume_drift(read_listings(spark, data_dir))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row count, price coverage, outliers and blocked listings per city snapshot."""
    return audits.snapshot_profile(read_fact(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each feed column per city snapshot."""
    columns = [field.name for field in SUMMARY_FIELDS]
    return audits.column_completeness(read_listings(spark, data_dir), columns)


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the detail feed against the summary feed for each snapshot."""
    detail = read_input(spark, data_dir, "listings_detail")
    return audits.reconcile_sources(read_listings(spark, data_dir), detail)
