"""Tests for incremental loads into stored tables."""

import re

import pytest

from staymart.operators.fact import listing_fact
from staymart.plans import incremental
from staymart.sources.warehouse import StoredTable
from tests.rows import make_listing, listings, make_priced_listings, room_types, values


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table")


@pytest.mark.parametrize(
    ("mode", "loaded"), [("high_water", [1, 3]), ("missing", [1, 2, 3])]
)
def test_late_snapshot_of_another_city_is_loaded_only_in_missing_mode(
    spark, table, mode, loaded
):
    initial_rows = [make_listing(1, "2026-06-29", city="Birk")]
    extended_rows = [
        *initial_rows,
        make_listing(2, "2026-06-26"),
        make_listing(3, "2026-09-19"),
    ]
    late_row = make_listing(4, "2026-06-29", city="Birk")
    for rows in ([], initial_rows, extended_rows, [*extended_rows, late_row]):
        incremental.append_new_snapshots(table, listings(spark, rows), mode)
    assert values(table.read(), "listing_id") == loaded


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, table):
    def upsert(rows):
        return incremental.upsert_fact(
            table, listing_fact(listings(spark, rows), room_types(spark))
        )

    assert (
        upsert(
            [
                *make_priced_listings("2026-06-26", [10.0, 20.0]),
                make_listing(1, price=30.0, city="Birk"),
            ]
        )
        == 0
    )
    for _ in range(2):
        assert upsert([make_listing(1), make_listing(1), make_listing(None)]) == 1
    assert values(table.read(), "city", "listing_id", "price_eur") == [
        ("Alby", 1, None),
        ("Alby", 1, None),
        ("Alby", 2, 20.0),
        ("Birk", 1, 30.0),
    ]


def test_older_load_does_not_overwrite_newer_record(spark, table):
    for row in (
        make_listing(1, price=20.0, loaded="2026-08-01"),
        make_listing(1, price=10.0),
    ):
        batch_df = listing_fact(listings(spark, [row]), room_types(spark))
        incremental.merge_latest_into_fact(table, batch_df)
    assert values(table.read(), "price_eur") == [20.0]


@pytest.mark.parametrize("step", ["fact", "history"])
def test_new_snapshot_for_all_cities_preserves_older_partitions(
    spark, table, step, capsys
):
    def load_snapshots(*dates):
        listings_df = listings(
            spark,
            [
                make_listing(1, day, city=city)
                for day in dates
                for city in ("Alby", "Birk")
            ],
        )
        if step == "fact":
            incremental.upsert_fact(table, listing_fact(listings_df, room_types(spark)))
        else:
            incremental.merge_into_history(table, listings_df)
        return set(table.read().inputFiles())

    unchanged_files = load_snapshots(
        "2025-09-01", "2025-12-01", "2026-03-01"
    ) & load_snapshots("2026-06-01")
    # The history merge rewrites the previous snapshot's partition to close its open versions.
    expected_dates = ["2025-09-01", "2025-12-01", "2026-03-01"][
        : 3 if step == "fact" else 2
    ]
    assert (
        sorted(file.split("snapshot_date=")[1][:10] for file in unchanged_files)
        == expected_dates
    )

    table.read().filter("snapshot_date >= '2026-06-01'").explain("formatted")
    assert re.search(
        r"PartitionFilters: .*snapshot_date#\d+ >= 2026", capsys.readouterr().out
    )


def test_batch_retried_after_partial_write_is_counted_once(spark, table, warehouse):
    inputs_table = warehouse.table("rows")
    first_batch_df = listings(
        spark, [make_listing(1, price=10.0), make_listing(1, price=99.0, city="Birk")]
    )
    second_batch_df = listings(
        spark, make_priced_listings("2026-06-26", [20.0, 70.0], first_id=2)
    )
    incremental.refresh_district_kpis(inputs_table, table, first_batch_df, 1)
    inputs_table.append(second_batch_df.select(*incremental.KPI_INPUTS), 2)
    incremental.refresh_district_kpis(inputs_table, table, second_batch_df, 2)
    assert values(
        table.read(), "city", "listing_count", "median_price_eur", "refreshed_in"
    ) == [
        ("Alby", 3, 20.0, 2),
        ("Birk", 1, 99.0, 1),
    ]
