import csv
import gzip
import io
from datetime import datetime

import pytest

from staymart.plans import load
from tests.rows import cities, day, make_df, values

NOW = datetime(2027, 1, 5)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "land ing"
    (landing_dir / "vis").mkdir(parents=True)
    return landing_dir


def test_full_load_overwrites_previous_load(spark, landing, warehouse):
    (landing / "old.csv").write_text("id,neighbourhood\n1,North\n2,North\n")
    (landing / "areas/Groß Birk").mkdir(parents=True)
    (landing / "areas/Groß Birk/list.csv").write_text(
        "neighbourhood_group,neighbourhood\n,Quay\n,\n"
    )
    manifest_df = make_df(
        spark, [("old.csv", "Alby", day("2014-01-01"))], "archive_manifest"
    )

    for _ in range(2):
        log_df = load.load_raw_layer(
            landing, warehouse, cities(spark), manifest_df, NOW
        )
    assert values(log_df, *log_df.columns) == [
        ("old.csv", "Alby", day("2014-01-01"), 2, NOW)
    ]
    areas_df = warehouse.read(load.RAW_AREAS)
    assert values(areas_df, *areas_df.columns) == [("Groß Birk", None, "Quay")]


def test_incremental_load_reads_only_new_snapshots_and_preserves_areas(
    spark, landing, warehouse
):
    warehouse.table(load.RAW_AREAS).replace(make_df(spark, [("Alby",)], "city string"))
    load_args = (
        landing,
        warehouse,
        cities(spark),
        make_df(spark, [], "archive_manifest"),
        NOW,
    )
    (landing / "vis/alby-2026-12-01-listings.csv").write_text("id\n1\n")
    load.load_raw_layer(*load_args, incremental=True)

    # Corrupt the already loaded file so that reading it again would fail.
    (landing / "vis/alby-2026-12-01-listings.csv").write_bytes(b"\xff")
    (landing / "vis/alby-2014-01-01-listings.csv").write_text("id\n2\n")
    load.load_raw_layer(*load_args, incremental=True)
    assert values(warehouse.read(load.RAW_LISTINGS), "listing_id") == [1, 2]
    assert values(warehouse.read(load.RAW_AREAS), "city") == ["Alby"]
