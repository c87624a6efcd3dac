"""Periodic refresh pipeline, from landed files to exported report tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from staymart.plans.build import RawTables, build_warehouse
from staymart.plans.export import Export, export_csv
from staymart.plans.load import (
    RAW_AREAS,
    RAW_LISTINGS,
    load_raw_layer,
    get_logged_loads,
)
from staymart.settings import DEFAULTS, Settings
from staymart.sources.warehouse import Warehouse


def read_raw_tables(
    warehouse: Warehouse, room_types: DataFrame, cities: DataFrame
) -> RawTables:
    """Read the raw-layer tables from the warehouse."""
    listings_df = warehouse.read(RAW_LISTINGS)
    areas_df = warehouse.read(RAW_AREAS)
    return RawTables(
        listings_df, areas_df, room_types, cities, get_logged_loads(warehouse)
    )


def refresh(
    landing_dir: str,
    warehouse: Warehouse,
    export_target: str,
    *,
    cities: DataFrame,
    manifest: DataFrame,
    room_types: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> Export:
    """Load all missing snapshots regardless of age, then build, validate and export.

    The raw, fact and history tables each detect their missing snapshots independently. An
    interrupted run is therefore completed by the next one, and no snapshot is loaded twice.
    """
    load_raw_layer(landing_dir, warehouse, cities, manifest, now, incremental=True)
    raw_tables = read_raw_tables(warehouse, room_types, cities)
    build_warehouse(raw_tables, warehouse, replace(settings, load_mode="missing"))
    return export_csv(warehouse, export_target)
