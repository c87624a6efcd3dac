"""Ingest files from a landing folder into the raw tables and maintain their load logs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.dates import utc_literal
from staymart.functions.keys import SNAPSHOT_KEYS
from staymart.operators.audits import detail_audit, load_audit
from staymart.operators.increments import new_snapshots
from staymart.operators.staging import normalize_area_lists
from staymart.plans.incremental import partition_by_date
from staymart.session import run_concurrently
from staymart.sources import feeds
from staymart.sources.csv_files import read_headers
from staymart.sources.scope import KeyScope
from staymart.sources.warehouse import Warehouse

RAW_LISTINGS = "raw_listings"
RAW_DETAIL = "raw_detail"
RAW_AREAS = "raw_areas"
LOAD_LOG = "load_log"
DETAIL_LOAD_LOG = "detail_load_log"


def _write_log(warehouse: Warehouse, entries: DataFrame) -> None:
    warehouse.table(LOAD_LOG).replace(
        entries, str(warehouse.table(RAW_LISTINGS).version())
    )


def get_current_log(warehouse: Warehouse) -> DataFrame:
    """Return the load log, recomputed from the raw listings if an interrupted run left it stale."""
    raw = warehouse.table(RAW_LISTINGS)
    log = warehouse.table(LOAD_LOG)
    return log.read() if log.origin() == str(raw.version()) else load_audit(raw.read())


def get_logged_loads(warehouse: Warehouse) -> DataFrame:
    """Derive the raw listings' `snapshot_loads` from the load log."""
    per_snapshot = get_current_log(warehouse).groupBy(*SNAPSHOT_KEYS)
    return per_snapshot.agg(
        F.sum("row_count").alias("row_count"), F.max("loaded_at").alias("loaded_at")
    )


def append_listings(
    warehouse: Warehouse, listings: DataFrame, files: DataFrame
) -> None:
    """Append to the raw listings and update the load log, scanning only the dates in `files`."""
    raw = partition_by_date(warehouse.table(RAW_LISTINGS))
    previous_log = get_current_log(warehouse) if raw.exists() else None
    raw.append(listings)
    affected = KeyScope(files, SNAPSHOT_KEYS)
    entries = load_audit(affected.inside(raw.read()))
    _write_log(
        warehouse,
        (
            entries.unionByName(affected.outside(previous_log))
            if previous_log
            else entries
        ),
    )


def load_areas(
    landing: str,
    warehouse: Warehouse,
    cities: DataFrame | None = None,
    *,
    if_any: bool = False,
) -> None:
    """Overwrite the raw area table with the area lists in the landing folder.

    With `if_any`, an existing table is left unchanged when no areas are found.
    """
    table = warehouse.table(RAW_AREAS)
    areas = normalize_area_lists(feeds.scan_areas(warehouse.spark, landing, cities))
    if not (if_any and table.exists() and areas.isEmpty()):
        table.replace(areas)


def load_raw_layer(
    landing: str,
    warehouse: Warehouse,
    cities: DataFrame,
    manifest: DataFrame,
    now: datetime,
    *,
    incremental: bool = False,
) -> DataFrame:
    """Load the summary feed, the manifest's archives and the area lists, and return the load log.

    A full load overwrites the raw tables. An `incremental` load keeps the existing listings and
    reads only the files of missing city snapshots; existing areas are kept if none have landed.

    Raises:
        FileNotFoundError: The folder is missing, or a full load finds no snapshot file in it.
    """
    files = feeds.listing_files(landing, cities, manifest)
    raw = partition_by_date(warehouse.table(RAW_LISTINGS))
    if incremental:
        files = new_snapshots(
            files, get_current_log(warehouse) if raw.exists() else None
        )
    elif (
        files.filter("not optional").isEmpty()
        and read_headers(files, landing).isEmpty()
    ):
        raise FileNotFoundError(f"No snapshot file lies in {landing}")

    def load_listings() -> None:
        listings = feeds.read_listings(files, landing).withColumn(
            "loaded_at", utc_literal(now)
        )
        if incremental:
            append_listings(warehouse, listings, files)
        else:
            raw.replace(listings)
            _write_log(warehouse, load_audit(raw.read()))

    load_area_lists = partial(
        load_areas, landing, warehouse, cities, if_any=incremental
    )
    run_concurrently(warehouse.spark, load_listings, load_area_lists)
    return warehouse.read(LOAD_LOG)


def write_detail_log(
    detail: DataFrame, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Overwrite the detail feed's load log and return it."""
    warehouse.table(DETAIL_LOAD_LOG).replace(detail_audit(detail, now))
    return warehouse.read(DETAIL_LOAD_LOG)


def load_detail(
    landing: str, warehouse: Warehouse, cities: DataFrame, now: datetime
) -> DataFrame:
    """Overwrite the raw detail table with the landed detail feed and return its load log."""
    partition_by_date(warehouse.table(RAW_DETAIL)).replace(
        feeds.scan_detail(landing, cities)
    )
    return write_detail_log(warehouse.read(RAW_DETAIL), warehouse, now)
