"""Cluster each city's listings into the same number of compact zones using k-means.

Official districts vary too much in size to compare their price ranges across cities. All cities
are clustered together. Each iteration of Lloyd's algorithm makes one pass over the listings to
evaluate the previous assignment and compute the next, until every city has converged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    count,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    radians,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from staymart.functions.keys import LISTING_KEYS
from staymart.operators.observations import drop_null_listing_ids, get_latest_rows
from staymart.sources.scratch import materialize, release

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_MAX_ITERATIONS = 300
# Salt the listing-to-centroid join so that a large city is spread over this many tasks.
_NUM_SALT_BUCKETS = 128


def _deterministic_mean(column: str) -> Column:
    """Average as decimals, whose sum is order-independent, so zones are reproducible."""
    decimal_mean = avg(col(column).try_cast("decimal(24,18)")).cast("double")
    return when(F.max(F.abs(column)) < 1e5, decimal_mean).otherwise(avg(column))


def _starting_centres(positions: DataFrame, zones: int) -> DataFrame:
    """Compute each city's longitude `scale` and sample `centres` from its distinct points."""
    hash_window = Window.partitionBy("city").orderBy(
        xxhash64(*_COORDINATE_COLUMNS), *_COORDINATE_COLUMNS
    )
    points = positions.select("city", *_COORDINATE_COLUMNS).distinct()
    sampled = points.withColumn("place", row_number().over(hash_window)).filter(
        col("place") <= zones
    )
    centroids = sort_array(collect_list(struct(*_COORDINATE_COLUMNS))).alias("centres")
    scales = positions.groupBy("city").agg(
        cos(radians(_deterministic_mean("latitude"))).alias("scale")
    )
    return scales.join(sampled.groupBy("city").agg(centroids), "city")


def _centroid_distances(centroids_col: str, zones: int) -> Column:
    """Build an array of distances to each centroid, unrolled to allow Spark code generation."""
    lat_deltas, lon_deltas = (
        [f"({axis} - get({centroids_col}, {zone}).{axis})" for zone in range(zones)]
        for axis in _COORDINATE_COLUMNS
    )
    distances = (
        f"hypot({dlat}, {dlon} * scale)" for dlat, dlon in zip(lat_deltas, lon_deltas)
    )
    return expr(f"array({', '.join(distances)})")


def _nearest_centroid(distances_col: str) -> Column:
    return expr(f"int(array_position({distances_col}, array_min({distances_col})))")


def _assign_zones(positions: DataFrame, cities: DataFrame, zones: int) -> DataFrame:
    """Join each position to its city's k-means state and assign the nearest centroid's `zone`."""
    salted = positions.withColumn(
        "salt", pmod(F.hash("listing_id"), lit(_NUM_SALT_BUCKETS))
    )
    replicated = cities.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    joined = salted.join(replicated.hint("shuffle_hash"), ["city", "salt"])
    return joined.withColumn("gaps", _centroid_distances("centres", zones)).withColumn(
        "zone", _nearest_centroid("gaps")
    )


def _update_centroids(
    positions: DataFrame, cities: DataFrame, zones: int, tolerance: float
) -> DataFrame:
    """Mark cities with stable assignments as converged; move the others' centroids to `means`.

    An empty cluster is reseeded at the city's point farthest from any centroid. As at the start,
    `means` then differs from the true cluster means, which blocks convergence until `is_exact`.
    """
    active = cities.filter("not is_settled")
    with_distances = _assign_zones(positions, active, zones).withColumn(
        "gaps", _centroid_distances("means", zones)
    )
    next_zones = with_distances.groupBy(
        "city", _nearest_centroid("gaps").alias("next_zone")
    ).agg(
        struct(
            *(_deterministic_mean(axis).alias(axis) for axis in _COORDINATE_COLUMNS)
        ).alias("mean"),
        count("*").alias("listings"),
        expr("count_if(array_min(gaps) < try_element_at(gaps, zone)) as astray"),
        expr(
            "max(struct(array_min(gaps), struct(latitude, longitude) as point)) as remotest"
        ),
    )
    city_stats = next_zones.groupBy("city").agg(
        expr("sort_array(collect_list(struct(next_zone, mean))).mean as next_means"),
        (F.sum("astray") <= tolerance * F.sum("listings")).alias("fits"),
        F.max("remotest")["point"].alias("remotest"),
    )
    is_converged = "is_exact and fits"
    has_all_zones = "size(next_means) = wanted"
    reseeded_means = (
        f"if({has_all_zones}, next_means, array_append(next_means, remotest))"
    )
    updated = active.join(city_stats, "city").selectExpr(
        *("city", "scale", "wanted"),
        f"if({is_converged}, centres, means) as centres",
        f"if({is_converged}, means, {reseeded_means}) as means",
        f"{has_all_zones} as is_exact",
        f"{is_converged} as is_settled",
    )
    return updated.unionByName(cities.filter("is_settled")).hint("rebalance")


def location_zones(
    listings: DataFrame, zones: int = 12, tolerance: float = 0.01
) -> DataFrame:
    """Return each geolocated listing's last known position, zone and zone centroid.

    A city converges once the fraction of listings closer to another zone's mean than to their own
    is at most `tolerance`. A city with fewer distinct points than `zones` gets one zone per point.
    """
    geolocated = drop_null_listing_ids(listings).filter(
        "latitude is not null and longitude is not null"
    )
    latest = get_latest_rows(geolocated, LISTING_KEYS, "snapshot_date", "loaded_at")
    positions = materialize(
        latest.select("city", "listing_id", *_COORDINATE_COLUMNS), "zones"
    )

    initial_state = _starting_centres(positions, zones).selectExpr(
        "*",
        "size(centres) as wanted",
        "centres as means",
        "false is_exact",
        "false is_settled",
    )
    cities = materialize(initial_state, "zones")
    for _ in range(_MAX_ITERATIONS):
        if cities.filter("not is_settled").isEmpty():
            break
        previous = cities
        cities = materialize(
            _update_centroids(positions, cities, zones, tolerance), "zones"
        )
        release(previous)
    else:
        raise RuntimeError(f"The zones did not settle within {_MAX_ITERATIONS} steps")

    centroid = element_at("means", col("zone"))
    return _assign_zones(positions, cities, zones).select(
        *positions.columns,
        "zone",
        *(centroid[name].alias(f"zone_{name}") for name in _COORDINATE_COLUMNS),
    )
