"""Tests for input scan counts and edge-case row handling in warehouse steps."""

import pytest
from pyspark.sql.functions import udf
from staymart.plans import build, incremental, quality
from staymart.sources.warehouse import StoredTable
from tests.rows import make_listing, listings, make_priced_listings, values
from tests.test_build import make_raw_tables
from tests.test_data_movement import make_listing_fact


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    return (
        df.repartition(2).filter(udf(count_row, "boolean").asNondeterministic()()),
        rows_read,
    )


def test_upsert_scans_batch_twice(spark, warehouse):
    table = warehouse.table("fact")
    incremental.upsert_fact(
        table, make_listing_fact(spark, [make_listing(1), make_listing(2)])
    )
    batch_df, rows_read = with_read_counter(
        make_listing_fact(
            spark, [make_listing(1, price=30.0), make_listing(3), make_listing(None)]
        )
    )
    assert incremental.upsert_fact(table, batch_df) == 1
    assert rows_read.value == 2 * 3
    assert values(table.read(), "listing_id", "price_eur") == [
        (1, 30.0),
        (2, None),
        (3, None),
    ]


def test_upsert_preserves_duplicates_and_counts_all_null_id_rows(spark, warehouse):
    table = warehouse.table("fact")

    def upsert(*rows):
        return incremental.upsert_fact(table, make_listing_fact(spark, 2 * rows))

    assert upsert(make_listing(1), make_listing(2), make_listing(None)) == 2
    assert (
        upsert(
            make_listing(1, price=30.0),
            make_listing(None),
            make_listing(None, city="Birk"),
        )
        == 4
    )
    files_before = table.read().inputFiles()
    assert upsert(make_listing(None)) == 2
    assert upsert() == 0
    assert table.read().inputFiles() == files_before
    assert values(table.read(), "listing_id", "price_eur") == 2 * [(1, 30.0)] + 2 * [
        (2, None)
    ]


def build_report_tables(warehouse, rows):
    raw_tables = make_raw_tables(warehouse.spark, rows)
    table_names = ["snapshot_dimension", "report_fact"]
    build.build_warehouse(raw_tables, warehouse, select=table_names, run_checks=False)


def test_report_tables_scan_fact_three_times(warehouse, monkeypatch):
    counters, original_read = [], StoredTable.read

    def read_spy(table):
        if not table.location.endswith("listing_fact"):
            return original_read(table)
        df, counter = with_read_counter(original_read(table))
        counters.append(counter)
        return df

    monkeypatch.setattr(StoredTable, "read", read_spy)
    build_report_tables(warehouse, [make_listing(1), make_listing(2)])
    assert sum(counter.value for counter in counters) == 3 * 2


SKEWED_SNAPSHOTS = [
    *make_priced_listings("2026-06-26", range(24)),
    *8 * [make_listing(7, price=6.0)],
    *2
    * [
        make_listing(None),
        make_listing(3, city="Birk", district=None, room_type="Tent"),
    ],
    make_listing(1, "2026-03-01", district="", room_type=None),
]


def test_drift_check_shares_staging_scan_with_other_checks(spark):
    staged_df = listings(spark, SKEWED_SNAPSHOTS)
    checks = quality.get_table_checks("stage_listings")
    instrumented_df, rows_read = with_read_counter(staged_df)
    report_df = quality.build_quality_report(checks, lambda _: instrumented_df)
    assert values(report_df, "check_kind", "column_name", "failures") == [
        ("accepted_values", "room_type", 1),
        ("grain", "listing_id", 3),
        ("not_null", "city", 0),
        ("not_null", "listing_id", 2),
        ("not_null", "snapshot_date", 0),
        ("volume_drift", "snapshot_date", 1),
    ]
    assert rows_read.value == 2 * len(SKEWED_SNAPSHOTS)
