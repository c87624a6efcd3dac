from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, upper

from staymart.sources.folders import ConcurrentWriteError, VersionLog
from staymart.sources.scope import KeyScope
from staymart.sources.scratch import CHECKPOINT_DIR, materialize, create_scratch_folder
from staymart.sources.warehouse import SchemaChange, StoredTable
from tests.rows import make_df, values


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "a table")


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, "city string, n int").coalesce(1)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        "assert_true(id < 99, 'stopped') is null"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert values(table.read(), "id") == [0, 1, 2]


def test_reads_have_snapshot_isolation(table, pairs):
    table.replace(pairs(("a", 1)))
    original_df = table.read()
    table.replace(original_df.withColumn("n", col("n") + 1))
    assert (values(original_df, "n"), values(table.read(), "n")) == ([1], [2])


def test_append_is_idempotent_per_batch_id(table, pairs):
    for batch_id in (0, 0, 1, 0, 1):
        table.append(pairs(("a", batch_id)), batch_id)
    assert values(table.read(), "n") == [0, 1]


def test_compaction_preserves_rows_and_last_batch_id(table, pairs):
    for batch_id in range(3):
        table.append(pairs(("a", batch_id)), batch_id)
    table.compact()
    table.append(pairs(("a", 2)), 2)
    assert values(table.read(), "n") == [0, 1, 2]
    assert len(table.read().inputFiles()) == 1


def test_rewrite_replaces_only_affected_partitions(table, pairs):
    table.partitioned_by("n").append(pairs(("a", 1), ("b", 1), ("c", 2)))
    files_before = set(table.read().inputFiles())
    table.rewrite(pairs(("x", 1)), lambda df: df.withColumn("city", upper("city")))
    assert values(table.read(), "city", "n") == [("A", 1), ("B", 1), ("c", 2)]
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "/n=2/" in unchanged_file and table.partitions() == ["1", "2"]


def test_maintenance_compacts_small_files_and_respects_retention(table, pairs):
    for city in "abc":
        table.partitioned_by("n").append(pairs((city, 1), *[("z", 2)] * (city == "a")))
    expected_rows = values(table.read(), "city", "n")
    table.compact()
    assert table.expire(timedelta(hours=1)) == [] and table.usage()[0] == 5
    assert table.expire(timedelta(0)) == [] and table.usage()[0] == 2

    version = table.version()
    table.compact()
    assert (table.version(), values(table.read(), "city", "n")) == (
        version,
        expected_rows,
    )


def test_expire_reports_but_does_not_delete_files_from_earlier_runs(
    table, pairs, monkeypatch
):
    table.replace(pairs(("a", 1)))
    monkeypatch.setattr("staymart.sources.warehouse._own_writes", {})
    table.replace(pairs(("b", 2)))
    (stale_dir,) = table.expire(timedelta(0))
    assert list(Path(stale_dir).glob("*.parquet")) and values(table.read(), "city") == [
        "b"
    ]


def test_latest_version_is_found_without_directory_listing(spark, tmp_path):
    version_log = VersionLog(spark, tmp_path)
    for version in range(10):
        assert version_log.latest() == version
        version_log.publish(version + 1, {})


@pytest.mark.parametrize("max_listed", [0, 1000])
def test_key_scope_splits_rows_by_key(pairs, max_listed):
    stored_df = pairs(("a", 1), ("a", 2), ("b", 3))
    scope = KeyScope(pairs(("a", 1)), ["city"], max_listed)
    assert (
        values(scope.inside(stored_df), "n"),
        values(scope.outside(stored_df), "n"),
    ) == ([1, 2], [3])


def test_large_key_scope_pushes_down_low_cardinality_filters(table, pairs, capsys):
    batch_df = pairs(("a", 1), ("a", 2), ("b", 3))
    table.replace(batch_df)
    KeyScope(batch_df, ["city", "n"], max_listed=2).inside(table.read()).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "In(city, " in plan and "In(n, " not in plan


def test_rewrite_fails_on_concurrent_write(table, pairs):
    table.replace(pairs(("a", 1)))

    def simulate_concurrent_append(df):
        table.append(pairs(("b", 2)))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(pairs(("a", 0)), simulate_concurrent_append)
    assert values(table.read(), "n") == [1, 2]


def test_sync_columns_evolves_schema(spark, table, pairs):
    table.replace(pairs(("7", 1)))
    files_before = table.read().inputFiles()
    new_schema_df = make_df(spark, [("8", 2.5)], "city string, x double")
    with pytest.raises(ValueError, match="sync_columns"):
        table.append(new_schema_df)

    assert table.sync_columns(new_schema_df.schema) == SchemaChange(["x"], ["n"], [])
    assert table.read().inputFiles() == files_before
    table.append(new_schema_df)
    reopened_table = StoredTable(spark, table.location)
    assert values(reopened_table.read(), "city", "x") == [("7", None), ("8", 2.5)]

    table.sync_columns(pairs().schema)
    assert values(table.read(), "n") == [None, None]
    assert table.sync_columns(
        make_df(spark, [], "city long, n int").schema
    ).retyped == ["city"]
    assert values(table.read(), "city") == [7, 8]


def test_reading_missing_table(table):
    assert table.read_if_any() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR) in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
