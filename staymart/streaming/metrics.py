"""Streaming jobs that maintain metrics and data quality warnings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staymart.functions.keys import SNAPSHOT_KEYS
from staymart.operators.audits import load_activity
from staymart.operators.checks import snapshot_sizes, volume_drift
from staymart.plans.incremental import KPI_INPUTS, refresh_district_kpis
from staymart.settings import DEFAULTS
from staymart.sources.warehouse import StoredTable
from staymart.streaming.runner import start_job


def maintain_district_kpis(
    listings: DataFrame,
    kpi_table: StoredTable,
    state_table: StoredTable,
    trigger_interval: str | None = None,
    price_cap: float = DEFAULTS.price_cap,
) -> StreamingQuery:
    """Maintain exact district KPIs; `state_table` stores the rows needed to recompute a snapshot."""

    def refresh_kpis(batch_df: DataFrame, batch_id: int) -> None:
        refresh_district_kpis(state_table, kpi_table, batch_df, batch_id, price_cap)

    return start_job(
        listings.select(*KPI_INPUTS),
        kpi_table,
        refresh_kpis,
        trigger_interval,
        also=[state_table],
    )


def _upsert_counts(
    counts_df: DataFrame,
    key_columns: Sequence[str],
    table: StoredTable,
    trigger_interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert a streaming aggregate's changed rows into a table with one row per city and day."""

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        def merge(existing_df: DataFrame | None) -> DataFrame:
            if existing_df is None:
                return transform(updates_df)
            unchanged_df = existing_df.select(updates_df.columns).join(
                updates_df, list(key_columns), "left_anti"
            )
            return transform(updates_df.unionByName(unchanged_df))

        # Evaluating the batch commits its state, so evaluate it once per attempt, even on replay.
        updates_df.persist()
        try:
            table.rewrite(updates_df, merge)
        finally:
            updates_df.unpersist()

    return start_job(
        counts_df, table, upsert_batch, trigger_interval, output_mode="update"
    )


def maintain_volume_drift(
    listings: DataFrame,
    table: StoredTable,
    trigger_interval: str | None = None,
    drift_limit: float = DEFAULTS.drift_limit,
) -> StreamingQuery:
    """Maintain per-snapshot volume drift warnings; late rows or snapshots can set or clear them."""
    return _upsert_counts(
        snapshot_sizes(listings),
        SNAPSHOT_KEYS,
        table,
        trigger_interval,
        lambda sizes: volume_drift(sizes, drift_limit),
    )


def maintain_load_activity(
    listings: DataFrame, table: StoredTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain loaded row counts and ingestion lag per city and day."""
    return _upsert_counts(
        load_activity(listings), ["city", "load_date"], table, trigger_interval
    )
