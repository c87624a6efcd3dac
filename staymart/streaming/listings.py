"""Streaming jobs that maintain listing-level tables, regardless of row arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit
from pyspark.sql.streaming import StreamingQuery

from staymart.functions.keys import LISTING_KEYS, OBSERVATION_KEYS, SNAPSHOT_KEYS
from staymart.operators.fact import listing_fact
from staymart.operators.frames import union_tagged
from staymart.operators.history import TRACKED
from staymart.operators.observations import drop_null_listing_ids
from staymart.plans.incremental import (
    partition_by_date,
    merge_into_history,
    merge_latest_into_fact,
)
from staymart.settings import DEFAULTS
from staymart.sources.scope import KeyScope
from staymart.sources.warehouse import StoredTable, drop_internal_columns
from staymart.streaming.runner import start_job

_STATE_COLUMNS = ("host_id", "room_type", "price_eur", "availability_365")
_SUMMARY_VALUE_COLUMNS = ("loaded_at", "room_type", "price_eur")
_DETAIL_VALUE_COLUMNS = (
    "accommodates",
    "occupancy_l365d",
    "revenue_l365d",
    "last_scraped",
)
# Loads arrive per city, so the current listings are hash-partitioned by city.
_SHARD_EXPR = "pmod(hash(city), 64) as _shard"

# Required input columns for each job.
HISTORY_INPUTS = (*OBSERVATION_KEYS, "loaded_at", *TRACKED)
CURRENT_INPUTS = (*OBSERVATION_KEYS, "loaded_at", *_STATE_COLUMNS)
SUMMARY_INPUTS = (*OBSERVATION_KEYS, *_SUMMARY_VALUE_COLUMNS)
DETAIL_INPUTS = (*OBSERVATION_KEYS, *_DETAIL_VALUE_COLUMNS)


def maintain_fact(
    listings: DataFrame,
    room_types: DataFrame,
    table: StoredTable,
    trigger_interval: str | None = None,
    price_cap: float = DEFAULTS.price_cap,
) -> StreamingQuery:
    """Maintain a fact table with the most recently loaded row per listing and snapshot."""
    fact_df = listing_fact(listings, room_types, price_cap)
    return start_job(
        fact_df,
        table,
        lambda batch_df, _: merge_latest_into_fact(table, batch_df),
        trigger_interval,
    )


def maintain_history(
    listings: DataFrame, table: StoredTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the SCD Type 2 history, with one open version per listing after every batch."""
    input_df = listings.select(*HISTORY_INPUTS)
    return start_job(
        input_df, table, partial(merge_into_history, table), trigger_interval
    )


def _merge_current(
    stored: DataFrame | None, listings: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch into each listing's earliest, latest and latest priced records.

    Min/max aggregation makes the result independent of arrival order. Each record tracks its
    source batch ID, and the earliest batch takes precedence among duplicates.
    """
    sort_fields = f"snapshot_date, loaded_at, {-batch_id}L as seniority"
    state_df = listings.selectExpr(
        *LISTING_KEYS,
        f"struct(snapshot_date, {batch_id}L as batch_id) as _first",
        f"struct({sort_fields}, {', '.join(_STATE_COLUMNS)}) as _last",
        f"if(price_eur is null, null, struct({sort_fields}, price_eur)) as _priced",
    )
    if stored is not None:
        state_df = state_df.unionByName(stored.select(state_df.columns))
    merged_df = state_df.groupBy(*LISTING_KEYS).agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max("_priced").alias("_priced"),
    )
    return merged_df.selectExpr(
        "city",
        "listing_id",
        "_first.snapshot_date as first_date",
        "_last.snapshot_date as last_date",
        *(f"_last.{name}" for name in _STATE_COLUMNS),
        "_priced.price_eur as last_known_price",
        "_priced.snapshot_date as last_priced_date",
        "greatest(_first.batch_id, -_last.seniority, -_priced.seniority) as _changed_in",
        *("_first", "_last", "_priced", _SHARD_EXPR),
    )


def maintain_current_listings(
    listings: DataFrame, table: StoredTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each listing's latest state and last known price. Delisted listings are retained."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge = partial(_merge_current, listings=batch_df, batch_id=batch_id)
        table.partitioned_by("_shard").rewrite(
            batch_df.selectExpr(_SHARD_EXPR), merge, batch_id
        )

    return start_job(
        drop_null_listing_ids(listings).select(*CURRENT_INPUTS),
        table,
        upsert_batch,
        trigger_interval,
    )


def read_changed_listings(table: StoredTable, after_batch: int) -> DataFrame:
    """Return the current listings that changed after `after_batch`, for incremental consumers."""
    return drop_internal_columns(table.read().filter(col("_changed_in") > after_batch))


def _find_new_pairs(seen_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
    """Return the summary-detail pairs in which at least one row first appears in this batch."""
    combined_df = batch_df.withColumn("is_new", lit(True))
    if seen_df is not None:
        previous_df = KeyScope(batch_df, SNAPSHOT_KEYS).inside(seen_df)
        combined_df = combined_df.unionByName(
            previous_df.withColumn("is_new", lit(False))
        )
    summary_df, detail_df = (
        combined_df.filter(col("feed") == feed)
        .groupBy(*columns)
        .agg(every("is_new").alias(feed))
        for feed, columns in (("summary", SUMMARY_INPUTS), ("detail", DETAIL_INPUTS))
    )
    pairs_df = summary_df.join(detail_df, list(OBSERVATION_KEYS)).filter(
        col("summary") | col("detail")
    )
    return pairs_df.select(
        *SNAPSHOT_KEYS, "listing_id", *_SUMMARY_VALUE_COLUMNS, *_DETAIL_VALUE_COLUMNS
    )


def join_feeds(
    listings: DataFrame,
    detail: DataFrame,
    pairs_table: StoredTable,
    state_table: StoredTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join the summary and detail streams, appending each pair once regardless of arrival order.

    Either side may arrive years late, so a stream-stream join would hold both feeds in the state
    store indefinitely. Rows are buffered in `state_table` instead. That table is written last, so
    a replayed batch produces the same pairs.
    """

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_by_date(pairs_table).append(
            _find_new_pairs(state_table.read_if_any(), batch_df), batch_id
        )
        partition_by_date(state_table).append(batch_df, batch_id)

    feeds = {
        "summary": listings.select(*SUMMARY_INPUTS),
        "detail": detail.select(*DETAIL_INPUTS),
    }
    return start_job(
        drop_null_listing_ids(union_tagged(feeds, "feed")),
        pairs_table,
        join_batch,
        trigger_interval,
        also=[state_table],
    )
