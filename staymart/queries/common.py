"""Input readers and reporting dates shared by the predefined jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staymart.operators.fact import build_fact_rows
from staymart.operators.staging import normalize_area_lists
from staymart.plans.build import RawTables
from staymart.settings import Period
from staymart.sources.inputs import read_input
from staymart.sources.landing import land_files
from staymart.sources.scratch import create_scratch_folder
from staymart.sources.warehouse import Warehouse

# Hardcoded rather than read from the system clock, so that results are reproducible.
RUN_TIME = datetime(2027, 1, 5)
REPORTING_MONTH = Period.month(2026, 6)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all summary feed rows loaded so far."""
    return read_input(spark, data_dir, "listings_all")


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded listings as fact rows for computing metrics."""
    return build_fact_rows(read_listings(spark, data_dir))


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the area lists and normalize them to the raw area schema."""
    return normalize_area_lists(read_input(spark, data_dir, "neighbourhoods"))


def read_build_inputs(spark: SparkSession, data_dir: str) -> RawTables:
    """Read all input tables for a warehouse build."""
    return RawTables(
        read_listings(spark, data_dir),
        read_areas(spark, data_dir),
        read_input(spark, data_dir, "room_types"),
        read_input(spark, data_dir, "cities"),
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def restore_landing_dir(spark: SparkSession, data_dir: str) -> str:
    """Write the files in `landed_files` to a new landing directory and return its path."""
    landing_dir = create_scratch_folder(spark, "landing")
    land_files(read_input(spark, data_dir, "landed_files"), landing_dir)
    return landing_dir
