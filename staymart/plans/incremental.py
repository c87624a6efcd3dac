"""Incremental updates to stored tables.

Each step commits once, so it is atomic and safe to rerun after an interruption. Tables are
partitioned by snapshot date, and a step rewrites only the partitions in which an existing city
snapshot changes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from staymart.functions.keys import OBSERVATION_KEYS, SNAPSHOT_KEYS
from staymart.operators.districts import district_kpis
from staymart.operators.fact import LOADED_AT, add_composite_keys, build_fact_rows
from staymart.operators.history import (
    history_changes,
    scd2_history,
    versions_of,
    with_key_and_start,
)
from staymart.operators.increments import new_snapshots, upsert_by_key
from staymart.operators.observations import drop_null_listing_ids, get_latest_rows
from staymart.settings import DEFAULTS, LoadMode
from staymart.sources.scope import KeyScope
from staymart.sources.scratch import materialize, scratch_context
from staymart.sources.warehouse import SchemaChange, StoredTable, rebalance_for_write

logger = logging.getLogger(__name__)

# The listing columns needed to compute the district metrics.
KPI_INPUTS = (
    *SNAPSHOT_KEYS,
    "district",
    "subdistrict",
    "room_type",
    "price_eur",
    "availability_365",
    "reviews_ltm",
    "host_id",
    "host_listings_count",
    "listing_id",
)
# Clustering similar rows improves compression, both in the files and in downstream shuffles.
_FILE_SORT_COLUMNS = ("city", "district", "subdistrict", "room_type", "host_id")


def partition_by_date(table: StoredTable) -> StoredTable:
    """Return the table configured to partition by snapshot date."""
    return table.partitioned_by("snapshot_date")


def as_prepartitioned(table: StoredTable) -> StoredTable:
    """Like `partition_by_date`, for fact or history rows already repartitioned by date."""
    return table.partitioned_by(
        "snapshot_date", gathered=True, order=_FILE_SORT_COLUMNS
    )


def repartition_fact(fact: DataFrame) -> DataFrame:
    """Repartition fact rows by date, adding composite keys afterwards to avoid shuffling them."""
    return add_composite_keys(rebalance_for_write(fact, "snapshot_date"))


def repartition_history(history: DataFrame) -> DataFrame:
    """Like `repartition_fact`, for history rows."""
    return with_key_and_start(rebalance_for_write(history, "snapshot_date"))


def _merge_snapshots(
    table: StoredTable,
    snapshots: DataFrame,
    merge: Callable[[DataFrame | None], DataFrame],
    repartition: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the city snapshots in `snapshots` with the result of `merge` on their stored rows.

    New snapshots are appended without rewriting existing files. When a date partition must be
    rewritten, the rows of its other cities are copied without a shuffle.
    """
    existing = table.read_if_any()
    if existing is None:
        as_prepartitioned(table).append(repartition(merge(None)))
        return
    affected = KeyScope(snapshots, SNAPSHOT_KEYS).present_in(existing)

    def merge_partitions(stored: DataFrame | None) -> DataFrame:
        if stored is None:
            return repartition(merge(None))
        return repartition(merge(affected.inside(stored))).unionByName(
            affected.outside(stored)
        )

    as_prepartitioned(table).rewrite(affected.keys, merge_partitions)


@scratch_context()
def append_new_snapshots(
    table: StoredTable, source: DataFrame, mode: LoadMode = "missing"
) -> SchemaChange:
    """Sync the table's schema with the source, then append the source's new snapshots."""
    schema_change = table.sync_columns(source.schema)
    partition_by_date(table).append(get_new_snapshot_rows(table, source, mode))
    return schema_change


def get_new_snapshot_rows(
    table: StoredTable, source: DataFrame, mode: LoadMode
) -> DataFrame:
    """Like `new_snapshots`, but take the high-water mark from partition values to avoid a scan."""
    if mode == "high_water" and (dates := table.partitions()):
        return source.filter(col("snapshot_date") > max(map(date.fromisoformat, dates)))
    return new_snapshots(source, table.read_if_any(), mode)


@scratch_context()
def replace_snapshots(
    table: StoredTable,
    snapshots: DataFrame,
    rows: DataFrame,
    batch_id: int | None = None,
) -> None:
    """Overwrite the given city snapshots with `rows`."""

    def merge(stored: DataFrame | None) -> DataFrame:
        if stored is None:
            return rows
        return rows.unionByName(KeyScope(snapshots, SNAPSHOT_KEYS).outside(stored))

    partition_by_date(table).rewrite(snapshots, merge, batch_id)


@scratch_context()
def replace_fact_snapshots(
    table: StoredTable, snapshots: DataFrame, rows: DataFrame
) -> None:
    """Like `replace_snapshots`, for the fact table. Only `rows` are shuffled."""
    _merge_snapshots(table, snapshots, lambda _stored: rows, repartition_fact)


@scratch_context()
def upsert_fact(table: StoredTable, batch: DataFrame) -> int:
    """Upsert a batch into the fact table, replacing stored rows with matching keys.

    The batch is not materialized, so it is read twice: once for its keys, which identify null ids,
    the snapshots to merge and the rows to replace, and once for its full rows.

    Returns:
        The number of batch rows dropped because their listing id is null.
    """
    key_counts = batch.groupBy(*OBSERVATION_KEYS).count()
    if table.exists():
        key_counts = materialize(key_counts, "keys")
    if (
        null_id_count := key_counts.filter(isnull("listing_id"))
        .agg(F.sum("count"))
        .first()[0]
        or 0
    ):
        logger.warning(
            "%d rows without a listing id were left out of %s",
            null_id_count,
            table.location,
        )
    keys = drop_null_listing_ids(key_counts)

    def merge(stored: DataFrame | None) -> DataFrame:
        return upsert_by_key(
            stored, drop_null_listing_ids(batch), OBSERVATION_KEYS, keys
        )

    _merge_snapshots(table, keys, merge, repartition_fact)
    return null_id_count


@scratch_context()
def merge_latest_into_fact(table: StoredTable, batch: DataFrame) -> None:
    """Keep the latest fact row per listing and snapshot, by load time rather than arrival order."""
    valid_rows = drop_null_listing_ids(batch)

    def merge(stored: DataFrame | None) -> DataFrame:
        candidates = valid_rows if stored is None else valid_rows.unionByName(stored)
        return get_latest_rows(candidates, OBSERVATION_KEYS, LOADED_AT)

    _merge_snapshots(table, valid_rows, merge, repartition_fact)


def _get_affected_versions(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return versions that had not expired before their city's earliest date in `snapshots`."""
    min_date = F.min("snapshot_date")
    start_dates = snapshots.groupBy(col("city").alias("_city")).agg(
        min_date.alias("_start")
    )

    def not_expired_before(cutoff: Column) -> Column:
        return isnull("valid_to") | (col("valid_to") >= cutoff.cast("timestamp_ntz"))

    # Push the overall earliest date down to the scan so it can skip old files.
    recent = history.filter(not_expired_before(lit(snapshots.agg(min_date).first()[0])))
    join_condition = (col("city") == col("_city")) & not_expired_before(col("_start"))
    return recent.join(materialize(start_dates, "history"), join_condition, "left_semi")


@scratch_context()
def merge_into_history(
    table: StoredTable,
    listings: DataFrame,
    batch: int | None = None,
    replacing: DataFrame | None = None,
) -> None:
    """Merge new, late-arriving and corrected rows into the SCD Type 2 listing history.

    The stored versions of the city snapshots in `replacing` are dropped first.
    """
    history = table.read_if_any()
    if history is None:
        as_prepartitioned(table).append(
            repartition_history(scd2_history(listings, batch))
        )
        return

    new_versions = materialize(versions_of(listings, batch), "history")
    snapshots = KeyScope(
        new_versions if replacing is None else replacing, SNAPSHOT_KEYS
    )

    def drop_replaced(versions: DataFrame) -> DataFrame:
        return versions if replacing is None else snapshots.outside(versions)

    city_history = KeyScope(snapshots.keys, ["city"]).inside(history)
    affected_versions = drop_replaced(
        _get_affected_versions(city_history, snapshots.keys)
    )
    changed_versions = history_changes(affected_versions, new_versions).select(
        *new_versions.columns, "valid_to"
    )
    changes = with_key_and_start(materialize(changed_versions, "history"))

    def merge(stored: DataFrame | None) -> DataFrame:
        if stored is None:
            return changes
        return changes.unionByName(
            drop_replaced(stored).join(changes, list(OBSERVATION_KEYS), "left_anti")
        )

    changed_snapshots = changes.select(*SNAPSHOT_KEYS)
    affected_snapshots = (
        changed_snapshots
        if replacing is None
        else changed_snapshots.union(snapshots.keys)
    )
    _merge_snapshots(table, affected_snapshots, merge, repartition_history)


@scratch_context()
def refresh_district_kpis(
    rows: StoredTable,
    kpis: StoredTable,
    listings: DataFrame,
    batch_id: int,
    price_cap: float = DEFAULTS.price_cap,
) -> None:
    """Append a batch of listings and recompute the metrics of the affected snapshots.

    Medians and distinct counts are not additive, so they are recomputed from all rows of those
    snapshots. `refreshed_in` records the batch id.
    """
    partition_by_date(rows).append(listings.select(*KPI_INPUTS), batch_id)
    affected_snapshots = materialize(
        listings.select(*SNAPSHOT_KEYS).distinct(), "snapshots"
    )
    metrics = district_kpis(
        build_fact_rows(
            KeyScope(affected_snapshots, SNAPSHOT_KEYS).inside(rows.read()), price_cap
        )
    )
    replace_snapshots(
        kpis,
        affected_snapshots,
        metrics.withColumn("refreshed_in", lit(batch_id)),
        batch_id,
    )
