import pytest

from staymart.__main__ import main
from staymart.plans import build
from staymart.settings import Settings
from tests.rows import cities, day, make_df, make_listing, listings, room_types, values


def make_raw_tables(spark, rows):
    areas = make_df(
        spark,
        [("Alby", "North", "Dock")],
        "city string, district string, subdistrict string",
    )
    return build.RawTables(
        listings(spark, rows), areas, room_types(spark), cities(spark)
    )


def test_select_builds_missing_dependencies_and_full_refresh_applies_new_price_cap(
    spark, warehouse
):
    raw = make_raw_tables(spark, [make_listing(1, price=500.0)])

    def run_build(table, *settings, **options):
        result = build.build_warehouse(
            raw, warehouse, *settings, select=[table], run_checks=False, **options
        )
        return result.built

    assert run_build("snapshot_dimension") == [
        "stage_listings",
        "listing_fact",
        "snapshot_dimension",
    ]
    assert run_build("snapshot_dimension") == ["snapshot_dimension"]
    assert values(spark.table("stage_listings"), "analysis_district") == ["North"]

    for full_refresh in (False, True):
        run_build("listing_fact", Settings(price_cap=400), full_refresh=full_refresh)
        assert values(warehouse.read("listing_fact"), "is_price_outlier") == [
            full_refresh
        ]
    with pytest.raises(ValueError, match="Unknown tables: facts"):
        run_build("facts")


def test_changed_mode_backfills_rows_skipped_by_upsert(spark, warehouse):
    raw = make_raw_tables(spark, [make_listing(1), make_listing(None)])
    for mode, expected in (("upsert", [1]), ("changed", [None, 1])):
        settings = Settings(load_mode=mode)
        build.build_warehouse(
            raw, warehouse, settings, select=["listing_fact"], run_checks=False
        )
        assert values(warehouse.read("listing_fact"), "listing_id") == expected


def test_cli_reports_truncation_and_writes_full_output(spark, tmp_path, capsys):
    options = [f"--warehouse={tmp_path}", "--rows=2", f"--output={tmp_path}/all"]
    assert main(["sql", "--query=select * from range(5)", *options]) == 0
    assert "Only the first 2 rows" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/all").count() == 5
