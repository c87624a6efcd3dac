"""Tests for catalog row and null counts, which are read from Parquet footers when reliable."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staymart.plans.catalog import store_catalog
from tests.rows import day, make_df, values

SCHEMA = "id long, name string, price double, snapshot_date date"
JUNE = day("2026-06-26")
ROWS = [
    (1, "", float("nan"), JUNE),
    *2 * [(None, None, None, JUNE)],
    (2, None, 5.0, JUNE),
]


def get_catalog_counts(warehouse):
    return values(
        store_catalog(warehouse, ["rows"]), "column_name", "row_count", "null_count"
    )


def compute_expected_counts(warehouse):
    table = warehouse.read("rows").toArrow()
    return sorted(
        (name, len(table), table[name].null_count) for name in table.column_names
    )


def test_counts_stored_table_without_scanning_rows(spark, warehouse):
    warehouse.table("rows").partitioned_by("snapshot_date").replace(
        make_df(spark, ROWS, SCHEMA)
    )
    expected = compute_expected_counts(warehouse)
    original_conf = spark.conf.getAll

    # Deliberately corrupt the file: zero out the data but keep the footer, so no row can be read.
    (file,) = Path(warehouse.location).rglob("part-*.parquet")
    data = file.read_bytes()
    footer_size = pq.read_metadata(file).serialized_size + 8
    file.write_bytes(
        data[:4] + bytes(len(data) - footer_size - 4) + data[-footer_size:]
    )
    file.with_name(f".{file.name}.crc").unlink()

    assert get_catalog_counts(warehouse) == expected
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("partition_by", [None, "snapshot_date"])
@pytest.mark.parametrize(
    "rows",
    [[], [*ROWS, (3, "a", 1.0, None)], [*ROWS, (3, 9000 * "a", 1.0, JUNE)]],
    ids=["empty", "undated", "long text"],
)
def test_counts_are_exact_for_edge_case_tables(spark, warehouse, rows, partition_by):
    warehouse.table("rows").partitioned_by(partition_by).replace(
        make_df(spark, rows, SCHEMA)
    )
    assert get_catalog_counts(warehouse) == compute_expected_counts(warehouse)


def test_counts_are_exact_for_reordered_added_and_nested_columns_and_views(
    spark, warehouse
):
    table = warehouse.table("rows")
    df = make_df(spark, ROWS, SCHEMA)
    table.replace(df)
    table.append(df.select(df.columns[::-1]))
    assert get_catalog_counts(warehouse) == compute_expected_counts(warehouse)

    table.replace(df)
    table.sync_columns(df.withColumnRenamed("id", "host").schema)
    assert get_catalog_counts(warehouse) == compute_expected_counts(warehouse)

    table.replace(df.selectExpr("struct(id, name) as pair", "snapshot_date"))
    assert get_catalog_counts(warehouse) == compute_expected_counts(warehouse)

    table.replace(df)
    warehouse.expose("rows", df.filter("id is null"))
    assert get_catalog_counts(warehouse) == compute_expected_counts(warehouse)


def test_file_with_multiple_row_groups_is_counted_once(plain_spark, warehouse):
    plain_spark.conf.set("parquet.block.size", 2048)
    plain_spark.conf.set("spark.sql.files.maxPartitionBytes", 2048)
    warehouse.spark = plain_spark
    df = plain_spark.range(5000, numPartitions=1).selectExpr(
        "if(id % 5 = 0, null, id) as id"
    )
    warehouse.table("rows").replace(df)
    (file,) = Path(warehouse.location).rglob("part-*.parquet")
    assert pq.read_metadata(file).num_row_groups > 1
    assert get_catalog_counts(warehouse) == [("id", 5000, 1000)]
