"""Property tests that check invariants on random rows with frequent key collisions."""

import random
from itertools import groupby

import pytest

from staymart.operators import districts
from staymart.operators.fact import listing_fact
from staymart.plans import incremental
from tests.compare import assert_same_rows
from tests.rows import make_fact, make_listing, listings, room_types, values

SNAPSHOTS = ["2015-09-01", "2025-12-27", "2026-03-28", "2026-06-26"]


@pytest.fixture(scope="module")
def rows():
    choice, rows_by_key = random.Random(9).choice, {}

    def make_random_row():
        key = (
            choice([None, *range(12)]),
            choice(SNAPSHOTS),
            choice(["2026-07-01", "2026-08-01"]),
        )
        row = make_listing(
            *key[:2],
            price=choice([None, None, 0.0, 49.99, 50.0, 80.5, 2000.0]),
            loaded=key[2],
            city=choice(["Alby", "Alby", "Birk"]),
            district=choice([None, "North", "South"]),
            host_id=choice([None, 1, 2, 3]),
            availability_365=choice([None, 0, 120, 365]),
        )
        # Rows with the same listing, snapshot and load date are exact duplicates.
        return rows_by_key.setdefault((*key, row["city"]), row)

    return [make_random_row() for _ in range(200)]


def test_incremental_load_matches_full_refresh(spark, rows, warehouse):
    table = warehouse.table("fact")
    for cutoff_date in [*SNAPSHOTS[1:], SNAPSHOTS[-1]]:
        available_rows = [
            row for row in rows if str(row["snapshot_date"]) <= cutoff_date
        ]
        full_fact_df = listing_fact(listings(spark, available_rows), room_types(spark))
        incremental.append_new_snapshots(table, full_fact_df, "high_water")
    assert_same_rows(table.read().toArrow(), full_fact_df.toArrow())


def test_dimension_matches_price_trend_on_priced_snapshots(spark, rows):
    profile_df = districts.build_profile_with_ids(make_fact(spark, rows))
    dimension_df = districts.district_snapshot_dimension(profile_df)
    priced_df = dimension_df.filter("district_median_price_eur is not null")
    grain = ("city", "district", "snapshot_date")
    expected = values(districts.price_trend(profile_df), *grain, "price_change_share")
    assert values(priced_df, *grain, "district_price_change_share") == expected


def test_metrics_do_not_depend_on_partitioning(spark, rows):
    single_partition_df, multi_partition_df = (
        districts.district_kpis(make_fact(spark, rows).repartition(n)) for n in (1, 13)
    )
    assert set(single_partition_df.collect()) == set(multi_partition_df.collect())
