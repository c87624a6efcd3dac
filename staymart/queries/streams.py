"""Streaming jobs that replay the input tables out of order until all data is processed."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staymart.functions.keys import SNAPSHOT_KEYS
from staymart.plans.incremental import KPI_INPUTS
from staymart.plans.load import RAW_LISTINGS
from staymart.queries.common import create_empty_warehouse, read_listings
from staymart.session import run_concurrently
from staymart.sources.inputs import read_input
from staymart.sources.landing import land_files
from staymart.sources.scratch import create_scratch_folder
from staymart.sources.warehouse import drop_internal_columns
from staymart.streaming import landing, listings, metrics
from staymart.streaming.replay import replay_input


def _read_summary_stream(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return replay_input(spark, data_dir, "listings_all", columns)


def _split_into_batches(files_df: DataFrame) -> list[DataFrame]:
    """Split the files into up to three batches of similar size, ordered by landing time."""
    landed_at = col("landed_at").cast("timestamp").cast("double")
    quantiles = files_df.select(landed_at.alias("at")).approxQuantile(
        "at", [1 / 3, 2 / 3], 0.01
    )
    bounds = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    return [
        files_df.filter((landed_at > low) & (landed_at <= high))
        for low, high in pairwise(bounds)
    ]


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the summary feed with a file stream that resumes after each batch of files lands."""
    warehouse = create_empty_warehouse(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    cities_df = read_input(spark, data_dir, "cities")
    for batch_df in _split_into_batches(read_input(spark, data_dir, "landed_files")):
        land_files(batch_df, landing_dir)
        landing.load_landed_files(landing_dir, warehouse, cities_df).awaitTermination()
    return warehouse.read(RAW_LISTINGS).drop("loaded_at")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert listings and corrections into the fact table, one row per listing and snapshot."""
    table = create_empty_warehouse(spark).table("listing_fact")
    unused_columns = ("source_file", "listing_name", "host_name", "license")
    input_columns = read_listings(spark, data_dir).drop(*unused_columns).columns
    stream = _read_summary_stream(spark, data_dir, input_columns)
    room_types_df = read_input(spark, data_dir, "room_types")
    listings.maintain_fact(stream, room_types_df, table).awaitTermination()
    return drop_internal_columns(table.read())


def stream_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing history from snapshots that may arrive out of order."""
    table = create_empty_warehouse(spark).table("listing_history")
    stream = _read_summary_stream(spark, data_dir, listings.HISTORY_INPUTS)
    listings.maintain_history(stream, table).awaitTermination()
    return drop_internal_columns(table.read())


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state and last known price of each listing."""
    table = create_empty_warehouse(spark).table("current_listings")
    stream = _read_summary_stream(spark, data_dir, listings.CURRENT_INPUTS)
    listings.maintain_current_listings(stream, table).awaitTermination()
    return drop_internal_columns(table.read())


def stream_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the summary stream to the detail stream to add capacity, occupancy and revenue."""
    warehouse = create_empty_warehouse(spark)
    streams = run_concurrently(
        spark,
        lambda: _read_summary_stream(spark, data_dir, listings.SUMMARY_INPUTS),
        lambda: replay_input(
            spark, data_dir, "listings_detail", listings.DETAIL_INPUTS
        ),
    )
    pairs_table = warehouse.table("feed_pairs")
    listings.join_feeds(
        *streams, pairs_table, warehouse.table("feed_rows")
    ).awaitTermination()
    return pairs_table.read()


def stream_district_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact district KPIs, updating them after each micro-batch."""
    warehouse = create_empty_warehouse(spark)
    kpis = warehouse.table("district_kpis")
    stream = _read_summary_stream(spark, data_dir, KPI_INPUTS)
    metrics.maintain_district_kpis(
        stream, kpis, warehouse.table("kpi_rows")
    ).awaitTermination()
    return kpis.read().drop("refreshed_in")


def stream_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's row count and drift warning after all late rows have arrived."""
    table = create_empty_warehouse(spark).table("volume_drift")
    stream = _read_summary_stream(spark, data_dir, SNAPSHOT_KEYS)
    metrics.maintain_volume_drift(stream, table).awaitTermination()
    return table.read()


def stream_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and snapshot-to-load lag per city and load date."""
    table = create_empty_warehouse(spark).table("load_activity")
    stream = _read_summary_stream(spark, data_dir, [*SNAPSHOT_KEYS, "loaded_at"])
    metrics.maintain_load_activity(stream, table).awaitTermination()
    return table.read()
