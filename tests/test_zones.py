import math

import numpy as np
import pandas as pd
import pytest

from staymart.models import zones
from staymart.operators.rankings import compute_price_spread
from tests.rows import make_fact, make_df, make_listing, listings, values


def make_listings_at(city, points):
    return [
        make_listing(listing_id, city=city, latitude=latitude, longitude=longitude)
        for listing_id, (latitude, longitude) in enumerate(points)
    ]


def assert_converged(city_pdf, num_zones):
    points = city_pdf[["latitude", "longitude"]].to_numpy()
    centroids = city_pdf.groupby("zone")[["latitude", "longitude"]].mean()
    assert list(centroids.index) == list(
        range(1, min(num_zones, len(np.unique(points, axis=0))) + 1)
    )
    assert np.allclose(
        city_pdf[["zone_latitude", "zone_longitude"]],
        centroids.loc[city_pdf.zone],
        rtol=1e-12,
    )

    scale = [1, math.cos(math.radians(points[:, 0].mean()))]
    squared_distances = (((points[:, None] - centroids.to_numpy()) * scale) ** 2).sum(
        axis=2
    )
    is_misassigned = (
        squared_distances.min(axis=1)
        < squared_distances[np.arange(len(city_pdf)), city_pdf.zone - 1]
    )
    assert is_misassigned.sum() <= 0.01 * len(city_pdf)


@pytest.fixture(scope="module")
def cloud():
    return (
        np.random.default_rng(6)
        .normal([60, 10], [0.02, 0.05], (400, 2))
        .round(5)
        .tolist()
    )


def test_clustering_converges_to_same_zones_regardless_of_partitioning(spark, cloud):
    rows = [
        *make_listings_at("Alby", [*cloud, (-10.0, 170.0), *[cloud[0]] * 200]),
        *make_listings_at("Birk", [(1.0, 1.0), (1.0, 1.0), (2.0, 1.0), (None, 3.0)]),
        make_listing(0, "2025-01-01", city="Birk", latitude=50.0, longitude=50.0),
        make_listing(0, "2026-12-01", city="Birk", latitude=50.0),
        make_listing(None, city="Cove", latitude=1.0, longitude=1.0),
    ]
    baseline_df, repartitioned_df = (
        zones.location_zones(listings(spark, rows).repartition(n)) for n in (1, 5)
    )
    assert values(baseline_df, *baseline_df.columns) == values(
        repartitioned_df, *baseline_df.columns
    )

    pdfs_by_city = dict(list(baseline_df.toPandas().groupby("city")))
    assert {city: len(city_pdf) for city, city_pdf in pdfs_by_city.items()} == {
        "Alby": 601,
        "Birk": 3,
    }
    assert pdfs_by_city["Birk"].latitude.max() == 2.0
    for city_pdf in pdfs_by_city.values():
        assert_converged(city_pdf, 12)


def test_large_city_spans_multiple_partitions_without_aqe(plain_spark, cloud):
    listings_df = listings(
        plain_spark,
        [*make_listings_at("Alby", cloud), *make_listings_at("Birk", cloud[:5])],
    )
    zoned_df = zones.location_zones(listings_df, zones=3).selectExpr(
        "*", "spark_partition_id() as task"
    )
    pdfs_by_city = dict(list(zoned_df.toPandas().groupby("city")))
    assert pdfs_by_city["Alby"].task.value_counts().max() < len(cloud) / 3
    for city_pdf in pdfs_by_city.values():
        assert_converged(city_pdf, 3)


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    state_schema = "city string, scale double, centres array<struct<latitude: double, longitude: double>>"
    bad_centroids_df = make_df(
        spark, [("Alby", 1.0, [(0.0, 0.0), (80.0, 80.0)])], state_schema
    )
    monkeypatch.setattr(zones, "_starting_centres", lambda *_: bad_centroids_df)
    listings_df = listings(
        spark, make_listings_at("Alby", [(0.0, 0.0), (0.0, 0.1), (0.0, 5.0)])
    )
    assert_converged(zones.location_zones(listings_df, zones=2).toPandas(), 2)


def test_price_spread_matches_pandas_and_is_wider_by_zone_than_by_district(
    spark, cloud
):
    rows = [
        row
        | {"price_eur": 100 + 400 * (row["longitude"] - 9.8), "district": "AB"[i % 2]}
        for i, row in enumerate(make_listings_at("Alby", cloud))
    ]
    rows += [
        rows[0],
        make_listing(None, price=5.0, district="A"),
        make_listing(900, price=7.0, district=None, latitude=60.0, longitude=10.0),
        make_listing(901, price=5000.0, district="C"),
        make_listing(902, price=9.0, district="C", room_type=None),
    ]
    zoned_df = zones.location_zones(listings(spark, rows))
    zone_by_listing_id = dict(values(zoned_df, "listing_id", "zone"))
    homes_pdf = pd.DataFrame(rows[:-2]).assign(
        zone=lambda pdf: pdf.listing_id.map(zone_by_listing_id)
    )

    spread_by_division = {
        row.division: row
        for row in compute_price_spread(make_fact(spark, rows), zoned_df).collect()
    }
    for division in ("district", "zone"):
        medians = homes_pdf.groupby(division).price_eur.median()
        expected = (
            len(medians),
            medians.min(),
            medians.max(),
            medians.max() - medians.min(),
        )
        assert spread_by_division[division][2:] == pytest.approx(expected)
    assert (
        spread_by_division["zone"].spread_eur
        > 10 * spread_by_division["district"].spread_eur
    )
