"""Test streaming jobs, including recovery from a failure between a write and its checkpoint."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from staymart.plans.load import LOAD_LOG, RAW_LISTINGS, load_raw_layer
from staymart.sources.folders import VersionLog
from staymart.sources.inputs import SCHEMAS, input_path
from staymart.streaming import landing, listings, metrics
from staymart.streaming.replay import replay_input
from staymart.streaming.runner import start_job
from tests.rows import (
    cities,
    day,
    make_df,
    make_listing,
    make_priced_listings,
    room_types,
    values,
)


class FileStreamFeed:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, source_dir, table="listings_all"):
        source_dir.mkdir()
        self._spark = spark
        self._folder = str(source_dir)
        self._table = table
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(self._folder)

    def deliver(self, rows):
        make_df(self._spark, rows, self._table).coalesce(1).write.parquet(
            self._folder, mode="append"
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path / "feed")


@pytest.fixture
def stop_and_resume(monkeypatch):
    original_publish = VersionLog.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError("stopped by the test")

    def run_with_restart(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(VersionLog, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restart


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(
    spark, warehouse, tmp_path, files
):
    rows = [make_listing(i, f"2026-06-{i:02d}") for i in range(1, 31)]
    make_df(spark, rows, "listings_all").repartition(files).write.parquet(
        input_path(tmp_path, "listings_all")
    )
    table = warehouse.table("copy")
    stream_df = replay_input(
        spark, tmp_path, "listings_all", ["listing_id"], in_place=files > 1
    )
    query = start_job(stream_df, table, table.append)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert table.read().columns == ["listing_id"]
    assert values(table.read(), "listing_id") == list(range(1, 31))


def test_each_landed_file_is_loaded_and_logged_once(
    spark, warehouse, tmp_path, stop_and_resume
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def start_query():
        return landing.load_landed_files(landing_dir, warehouse, cities(spark))

    start_query().awaitTermination()
    assert warehouse.read(RAW_LISTINGS).isEmpty()

    (landing_dir / "vis").mkdir()
    (landing_dir / "vis/alby-2026-12-01-listings.csv").write_text("id,price\n1,10\n")
    start_query().awaitTermination()
    backdated_file = landing_dir / "vis/alby-2014-01-01-listings.csv"
    backdated_file.write_text("PRICE,ID\n20,2\n")
    os.utime(backdated_file, (1e9, 1e9))
    (landing_dir / "vis/alby-2026-12-02-listings.csv").write_text("id,price\n")
    stop_and_resume(start_query)

    assert values(warehouse.read(RAW_LISTINGS), "listing_id", "price_eur") == [
        (1, 10),
        (2, 20),
    ]
    assert values(warehouse.read(LOAD_LOG), "snapshot_date", "row_count") == [
        (day("2014-01-01"), 1),
        (day("2026-12-01"), 1),
    ]


def test_streaming_load_skips_files_already_loaded_by_batch_job(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "vis").mkdir(parents=True)
    (landing_dir / "vis/alby-2026-12-01-listings.csv").write_text("id\n1\n")
    empty_manifest_df = make_df(spark, [], "archive_manifest")
    load_raw_layer(
        landing_dir, warehouse, cities(spark), empty_manifest_df, datetime(2027, 1, 5)
    )

    (landing_dir / "vis/alby-2026-12-02-listings.csv").write_text("id\n2\n")
    landing.load_landed_files(landing_dir, warehouse, cities(spark)).awaitTermination()
    assert values(warehouse.read(RAW_LISTINGS), "listing_id") == [1, 2]
    assert values(warehouse.read(LOAD_LOG), "row_count") == [1, 1]


def test_late_snapshot_clears_volume_drift_warning(feed, warehouse, stop_and_resume):
    table = warehouse.table("drift")
    feed.deliver(
        [
            *make_priced_listings("2026-01-01", [None] * 10),
            *make_priced_listings("2026-03-01", [None] * 15),
        ]
    )
    metrics.maintain_volume_drift(feed.stream, table).awaitTermination()
    assert values(table.read(), "listing_count", "is_warning") == [
        (10, False),
        (15, True),
    ]

    feed.deliver(
        [
            *make_priced_listings("2026-02-01", [None] * 13),
            make_listing(99, "2026-03-01"),
        ]
    )
    stop_and_resume(lambda: metrics.maintain_volume_drift(feed.stream, table))
    drift_rows = values(table.read(), "listing_count", "is_warning")
    assert drift_rows == [(10, False), (13, False), (16, False)]


def test_fact_upsert_is_idempotent_on_replay(spark, feed, warehouse, stop_and_resume):
    table = warehouse.table("fact")
    feed.deliver(make_priced_listings("2026-06-26", [10.0, 20.0]))
    listings.maintain_fact(feed.stream, room_types(spark), table).awaitTermination()
    feed.deliver(
        [
            make_listing(1, loaded="2026-08-01"),
            make_listing(3, price=30.0),
            make_listing(None),
        ]
    )
    stop_and_resume(
        lambda: listings.maintain_fact(feed.stream, room_types(spark), table)
    )
    assert values(table.read(), "listing_id", "price_eur") == [
        (1, None),
        (2, 20.0),
        (3, 30.0),
    ]


def test_load_activity_counts_replayed_batch_once(feed, warehouse, stop_and_resume):
    table = warehouse.table("activity")
    feed.deliver(make_priced_listings("2026-06-26", [None] * 2))
    metrics.maintain_load_activity(feed.stream, table).awaitTermination()
    feed.deliver([make_listing(3), make_listing(1, loaded="2026-08-01")])
    stop_and_resume(lambda: metrics.maintain_load_activity(feed.stream, table))
    load_counts = values(table.read(), "load_date", "row_count")
    assert load_counts == [(day("2026-06-26"), 3), (day("2026-08-01"), 1)]


def test_streaming_job_compacts_small_files(feed, warehouse, monkeypatch):
    monkeypatch.setattr("staymart.streaming.runner.BATCHES_PER_UPKEEP", 2)
    table = warehouse.table("copy")
    for listing_id in (1, 2):
        feed.deliver([make_listing(listing_id)])
        start_job(feed.stream, table, table.append).awaitTermination()
    assert (values(table.read(), "listing_id"), len(table.read().inputFiles())) == (
        [1, 2],
        1,
    )


def test_district_kpis_count_replayed_batch_once(feed, warehouse, stop_and_resume):
    kpis_table = warehouse.table("kpis")
    rows_table = warehouse.table("rows")
    feed.deliver(make_priced_listings("2026-06-26", [10.0, 20.0]))
    stop_and_resume(
        lambda: metrics.maintain_district_kpis(feed.stream, kpis_table, rows_table)
    )
    assert values(kpis_table.read(), "listing_count", "median_price_eur") == [(2, 15.0)]


def test_scd2_history_has_one_open_version_after_each_batch(
    feed, warehouse, stop_and_resume
):
    table = warehouse.table("history")
    feed.deliver([make_listing(1, "2026-01-01")])
    listings.maintain_history(feed.stream, table).awaitTermination()
    assert values(table.read(), "valid_to") == [None]

    feed.deliver(
        [
            make_listing(1, "2014-01-01", loaded="2026-09-01"),
            make_listing(1, "2026-01-01"),
        ]
    )
    stop_and_resume(lambda: listings.maintain_history(feed.stream, table))
    assert values(table.read(), "valid_to") == [None, datetime(2026, 1, 1)]


def test_only_changed_listings_are_republished(feed, warehouse):
    table = warehouse.table("current")
    first_batch = [
        make_listing(i, f"{year}-01-01") for i in (1, 2, 3) for year in (2025, 2026)
    ]
    second_batch = [
        make_listing(1, "2026-01-01"),
        make_listing(2, "2025-06-01"),
        make_listing(3, "2025-06-01", 80.0),
    ]
    for rows in (first_batch, second_batch):
        feed.deliver(rows)
        listings.maintain_current_listings(feed.stream, table).awaitTermination()
    changed_df = listings.read_changed_listings(table, after_batch=0)
    assert values(changed_df, "listing_id", "price_eur", "last_known_price") == [
        (3, None, 80.0)
    ]


def test_feed_join_emits_each_match_once_regardless_of_arrival_order(
    spark, feed, warehouse, tmp_path, stop_and_resume
):
    detail_feed = FileStreamFeed(spark, tmp_path / "detail", "listings_detail")
    joined_table = warehouse.table("pairs")

    def start_query():
        return listings.join_feeds(
            feed.stream, detail_feed.stream, joined_table, warehouse.table("seen")
        )

    feed.deliver([make_listing(1), make_listing(3), make_listing(None)])
    detail_feed.deliver([make_listing(2), make_listing(3), make_listing(None)])
    start_query().awaitTermination()
    feed.deliver(
        [
            make_listing(2),
            make_listing(3),
            make_listing(3, price=5.0, loaded="2026-08-01"),
            make_listing(4),
        ]
    )
    detail_feed.deliver([make_listing(1), make_listing(1), make_listing(3)])
    stop_and_resume(start_query)
    joined_rows = values(joined_table.read(), "listing_id", "price_eur")
    assert joined_rows == [(1, None), (2, None), (3, None), (3, 5.0)]
