"""Tests for metrics and measures on small datasets with known results."""

import pytest

from staymart.functions.keys import DISTRICT_KEYS
from staymart.operators import diagnostics, districts, measures, rankings, trends
from staymart.settings import Period
from tests.rows import (
    day,
    make_fact,
    make_df,
    make_listing,
    make_priced_listings,
    values,
)

JUNE = Period.month(2026, 6)
SEPTEMBER = Period.month(2026, 9)

# Both cities have an old first snapshot. Alby has an unpriced date and Birk a September peak.
SERIES = {
    "Alby": {
        "2015-09-01": 65,
        "2025-12-27": None,
        "2026-06-26": 155,
        "2026-09-19": 155,
    },
    "Birk": {"2020-05-24": 95, "2026-03-30": 182, "2026-06-29": 178, "2026-09-23": 250},
}


@pytest.fixture
def two_cities(spark):
    rows = [
        make_listing(1, snapshot, price, city=city)
        for city, prices in SERIES.items()
        for snapshot, price in prices.items()
    ]
    return make_fact(spark, rows)


def values_by_date(df, column):
    return [row[-1] for row in values(df, "city", "snapshot_date", column)]


def values_by_city(df, column):
    return [row[-1] for row in values(df, "city", column)]


def test_price_index_starts_at_100(two_cities):
    index = values_by_date(trends.price_index(two_cities, ["city"]), "price_index")
    assert index == pytest.approx(
        [100, None, 238.5, 238.5, 100, 191.6, 187.4, 263.2], abs=0.05
    )


def test_annual_index_is_null_at_baseline(two_cities):
    index = values_by_date(trends.annual_index(two_cities, ["city"]), "annual_index")
    expected = [None, None, 108.37, 108.18, None, 111.76, 110.85, 116.51]
    assert index == pytest.approx(expected, abs=0.005)


def test_growth_rate_excludes_peak_after_end_date(spark, two_cities):
    city_rows = [
        ("Alby", "a", None, day("2026-09-19"), 11.05),
        ("Birk", "b", None, day("2026-06-29")),
    ]
    full_growth_df = trends.annual_growth(two_cities, ["city"])
    endpoint_growth_df = trends.compute_growth_to_endpoint(
        two_cities, make_df(spark, city_rows, "cities")
    )
    assert values_by_city(full_growth_df, "annual_growth") == pytest.approx(
        [0.0818, 0.1651], abs=5e-5
    )
    assert values_by_city(endpoint_growth_df, "annual_growth") == pytest.approx(
        [0.0818, 0.1085], abs=5e-5
    )


def test_change_to_period_and_period_gap(two_cities):
    change_df = trends.compute_change_to_period(two_cities, ["city"], JUNE)
    assert values_by_city(change_df, "change_share") == pytest.approx(
        [1.3846, 0.8737], abs=5e-5
    )
    assert values_by_city(
        trends.compute_period_gap(two_cities, ["city"], JUNE, SEPTEMBER), "gap_eur"
    ) == [0, 72]


def test_measures_support_empty_grouping_keys(two_cities):
    assert values(measures.median_price(two_cities, []), "median_price") == [155]
    overall_df = trends.compute_first_to_last_change(two_cities, [])
    assert values(overall_df, "first_median", "last_median") == [(65, 250)]


def test_price_change_measures_handle_unpriced_snapshots_differently(spark):
    prices = {"2026-01-01": 50.0, "2026-02-01": None, "2026-03-01": 75.0}
    fact_df = make_fact(
        spark, [make_listing(1, *snapshot) for snapshot in prices.items()]
    )
    medians_df = districts.compute_district_prices(fact_df)
    assert values_by_date(districts.price_trend(medians_df), "price_change_share") == [
        None,
        0.5,
    ]
    with_previous_df = districts.add_previous_priced_snapshot(medians_df)
    assert values_by_date(with_previous_df, "price_change_share") == [None, None, 0.5]
    assert (
        values_by_date(
            trends.compute_change_vs_previous(fact_df, DISTRICT_KEYS), "change_share"
        )
        == [None] * 3
    )


def test_outliers_count_towards_coverage_but_not_mean_or_median(spark):
    kpis_df = districts.district_kpis(
        make_fact(
            spark, make_priced_listings("2026-06-26", [100.0, 101.0, 5000.0, None])
        )
    )
    price_columns = (
        "median_price_eur",
        "avg_price_eur",
        "price_coverage_share",
        "price_outlier_count",
    )
    assert values(kpis_df, *price_columns, "commercial_host_share") == [
        (100.5, 100.5, 0.75, 1, None)
    ]


def test_availability_bucket_bounds_are_inclusive(spark):
    available_days = [0, 1, 89, 90, 299, 300, 365, None]
    profile_df = districts.compute_availability_profile(
        make_fact(spark, [make_listing(1, availability_365=n) for n in available_days])
    )
    assert values(profile_df, *districts.AVAILABILITY_BUCKETS) == [
        (0.125, 0.25, 0.25, 0.25)
    ]


def test_top_districts_include_ties_at_cutoff(spark):
    prices = dict(zip("ABCDEFG", [10.0, 20.0, 30.0, 40.0, 50.0, 50.0, 60.0]))
    fact_df = make_fact(
        spark,
        [make_listing(1, price=price, district=name) for name, price in prices.items()],
    )
    cheapest_df = rankings.get_top_districts(fact_df, ["city"]).filter(
        "side = 'cheapest'"
    )
    assert values(cheapest_df, "district", "price_rank") == list(
        zip("ABCDEF", [1, 2, 3, 4, 5, 5])
    )


def test_extreme_districts_require_thirty_priced_listings(spark):
    rows = [
        *make_priced_listings("2026-06-26", [900.0] * 29, district="Small"),
        *make_priced_listings("2026-06-26", [336.0, 337.0] * 15, district="Old Town"),
        *make_priced_listings(
            "2026-06-26", [336.5] * 29 + [5000.0], district="Harbour"
        ),
    ]
    extremes_df = rankings.get_extreme_districts(make_fact(spark, rows), ["city"])
    assert values(extremes_df, "label") == ["Harbour – 337 € / Old Town – 337 €"] * 2


def test_expensive_listings_skew_district_mean_above_median(spark):
    fact_df = make_fact(
        spark, make_priced_listings("2026-06-26", [50.0, 60.0, 400.0, 5000.0])
    )
    diagnostics_df = diagnostics.mean_median_diagnostics(fact_df, DISTRICT_KEYS)
    assert values(
        diagnostics_df, "median_all", "median_capped", "mean_minus_median"
    ) == [(230, 60, 110)]
