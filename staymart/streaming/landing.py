"""Streaming ingestion of summary files from the landing directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staymart.functions.dates import utc_literal
from staymart.functions.keys import SNAPSHOT_KEYS
from staymart.plans.incremental import partition_by_date
from staymart.plans.load import LOAD_LOG, RAW_LISTINGS, append_listings, get_current_log
from staymart.sources import feeds
from staymart.sources.file_tasks import empty_file_listing, watch_files
from staymart.sources.warehouse import Warehouse
from staymart.streaming.runner import start_job


def load_landed_files(
    landing_dir: str,
    warehouse: Warehouse,
    cities: DataFrame,
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> StreamingQuery:
    """Append each new summary file to the raw listings once, and log it if it contains records.

    Files already in the raw listings are skipped. This covers both replayed micro-batches and
    files previously ingested by a batch load.
    """
    raw_table = partition_by_date(warehouse.table(RAW_LISTINGS))
    log_table = warehouse.table(LOAD_LOG)

    def read_files(files: DataFrame, loaded_at: datetime) -> DataFrame:
        return feeds.read_listings(files, landing_dir).withColumn(
            "loaded_at", utc_literal(loaded_at)
        )

    def load_batch(files: DataFrame, _batch_id: int) -> None:
        new_files = files.join(
            get_current_log(warehouse), ["source_file", *SNAPSHOT_KEYS], "left_anti"
        )
        append_listings(warehouse, read_files(new_files, clock()), files)

    if not raw_table.exists():
        raw_table.replace(
            read_files(
                feeds.summary_files(empty_file_listing(warehouse.spark), cities),
                clock(),
            )
        )
    paths = watch_files(warehouse.spark, landing_dir, feeds.SUMMARY_FOLDER)
    return start_job(
        feeds.summary_files(paths, cities),
        raw_table,
        load_batch,
        trigger_interval,
        also=[log_table],
    )
