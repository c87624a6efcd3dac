"""Tests for the shuffle and write behavior of warehouse steps."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from staymart.operators.fact import listing_fact
from staymart.plans import build, incremental
from staymart.settings import Settings
from tests.compare import assert_same_rows
from tests.rows import make_fact, make_listing, listings, room_types, values
from tests.test_build import make_raw_tables


def get_shuffle_columns(df):
    """Return the input column names of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return written_dfs


def test_unpartitioned_table_is_compacted_without_shuffle(spark, warehouse, written):
    table = warehouse.table("numbers")
    table.replace(spark.range(60, numPartitions=6))
    table.compact()
    (file,) = table.read().inputFiles()
    assert get_shuffle_columns(written[-1]) == [] and file.endswith(".zstd.parquet")
    assert values(table.read(), "id") == list(range(60))


def make_varied_listings(count, **overrides):
    """Create listings with varying price, host and availability."""
    return [
        make_listing(
            n,
            price=n % 7 * 200.0 or None,
            host_id=n % 5,
            availability_365=n % 4,
            **overrides,
        )
        for n in range(count)
    ]


def make_listing_fact(spark, rows):
    return listing_fact(listings(spark, rows), room_types(spark))


def built(warehouse, table_name, rows):
    raw_tables = make_raw_tables(warehouse.spark, rows)
    build.build_warehouse(raw_tables, warehouse, select=[table_name], run_checks=False)
    return warehouse.table(table_name).read()


def test_build_appends_new_city_without_rewriting_date_partition(spark, warehouse):
    rows = [
        make_listing(1),
        make_listing(1, city="Birk"),
        make_listing(2, loaded="2026-07-01"),
    ]
    files_before = built(warehouse, "listing_fact", rows[:1]).inputFiles()
    assert set(files_before) < set(
        built(warehouse, "listing_fact", rows[:2]).inputFiles()
    )
    with_late_row_df = built(warehouse, "listing_fact", rows)
    assert_same_rows(
        with_late_row_df.toArrow(), make_listing_fact(spark, rows).toArrow()
    )


def test_fact_files_are_sorted_by_city_and_district(warehouse):
    rows = [
        make_listing(n, city=f"City {n % 3}", district=f"Area {n % 5}")
        for n in range(60)
    ]
    stored_df = built(warehouse, "listing_fact", rows)
    sort_keys = stored_df.select("city", "district").collect()
    assert len(stored_df.inputFiles()) == 1 and sort_keys == sorted(sort_keys)


def test_initial_build_shuffles_fact_once_without_string_keys(warehouse, written):
    stored_df = built(warehouse, "listing_fact", [make_listing(1)])
    (fact_df,) = (df for df in written if "listing_snapshot_key" in df.columns)
    (shuffle_columns,) = get_shuffle_columns(fact_df)
    key_columns = ("listing_snapshot_key", "district_key")
    assert shuffle_columns.isdisjoint(key_columns)
    assert values(stored_df, *key_columns) == [("Alby|2026-06-26|1", "Alby|North")]


def assert_other_cities_untouched(spark, table, apply_batch):
    apply_batch(
        table,
        make_listing_fact(
            spark, [make_listing(1, price=10.0), make_listing(2, price=20.0)]
        ),
    )
    files_before = table.read().inputFiles()
    apply_batch(
        table, make_listing_fact(spark, [make_listing(1, price=30.0, city="Birk")])
    )
    assert set(files_before) < set(table.read().inputFiles())

    apply_batch(table, make_listing_fact(spark, [make_listing(1, loaded="2026-08-01")]))
    assert values(table.read(), "listing_snapshot_key", "price_eur") == [
        ("Alby|2026-06-26|1", None),
        ("Alby|2026-06-26|2", 20.0),
        ("Birk|2026-06-26|1", 30.0),
    ]


def test_micro_batch_merges_only_affected_snapshots(spark, warehouse):
    table = warehouse.table("fact")
    assert_other_cities_untouched(spark, table, incremental.merge_latest_into_fact)


def test_upsert_writes_batch_once_without_rewriting_other_cities(
    spark, warehouse, written
):
    assert_other_cities_untouched(
        spark, warehouse.table("fact"), incremental.upsert_fact
    )
    assert sum("price_eur" in df.columns for df in written) == 3


def test_upsert_build_joins_loaded_rows_to_snapshots_once(warehouse, written):
    initial_rows = [
        make_listing(1),
        make_listing(1, "2026-03-01"),
        make_listing(1, city="Birk"),
    ]
    new_rows = [
        make_listing(2, "2026-03-01", loaded="2026-08-01"),
        make_listing(2, city="Cove"),
    ]
    for rows in (initial_rows, initial_rows + new_rows):
        raw_tables = make_raw_tables(warehouse.spark, rows)
        settings = Settings(load_mode="upsert")
        build.build_warehouse(
            raw_tables, warehouse, settings, select=["listing_fact"], run_checks=False
        )
    (keys_df,) = (df for df in written if {"listing_id", "count"} <= set(df.columns))
    assert "LeftSemi" not in keys_df._jdf.queryExecution().optimizedPlan().toString()
    expected_df = make_listing_fact(warehouse.spark, initial_rows + new_rows)
    assert_same_rows(
        warehouse.table("listing_fact").read().toArrow(), expected_df.toArrow()
    )
