"""Rank districts and listings by price. Ties always share a rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    rank,
    sort_array,
    transform,
    when,
)

from staymart.functions.keys import LISTING_KEYS, SNAPSHOT_KEYS
from staymart.functions.notation import whole_euros
from staymart.functions.prices import has_valid_price, is_comparable, valid_price
from staymart.operators import medians
from staymart.operators.frames import join_null_safe
from staymart.operators.measures import median_price, compute_entire_home_median
from staymart.operators.medians import count_of, compute_group_medians


def _rank_top_and_bottom(
    districts: DataFrame, keys: Sequence[str], top_n: int
) -> DataFrame:
    """Return each group's `top_n` highest- and lowest-priced districts, labelled by `side`."""
    price = col("median_price")
    sort_key = when(col("side") == "dearest", -price).otherwise(price)
    return (
        districts.withColumn("side", explode(lit(["dearest", "cheapest"])))
        .withColumn(
            "price_rank",
            rank().over(Window.partitionBy(*keys, "side").orderBy(sort_key)),
        )
        .filter(col("price_rank") <= top_n)
    )


def get_top_districts(
    fact: DataFrame, keys: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return each group's top and bottom `top_n` districts by median comparable price."""
    homes = fact.filter(is_comparable() & col("district").isNotNull())
    ranked = _rank_top_and_bottom(
        compute_entire_home_median(homes, [*keys, "district"]), keys, top_n
    )
    return ranked.select(
        *keys, "side", "district", "price_rank", "median_price", "comparable_count"
    )


def get_extreme_districts(
    fact: DataFrame, keys: Sequence[str], min_priced_rows: int = 30
) -> DataFrame:
    """Return each group's highest- and lowest-priced district, formatted for a KPI card.

    A district needs at least `min_priced_rows` priced rows, so small samples cannot rank first.
    """
    districts = compute_group_medians(
        fact.filter(col("has_price") & col("district").isNotNull()),
        [*keys, "district"],
        {"median_price": valid_price()},
        {"priced": count_of()},
    )
    candidates = districts.filter(
        (col("priced") >= min_priced_rows) & col("median_price").isNotNull()
    )
    extremes = (
        _rank_top_and_bottom(candidates, keys, 1)
        .groupBy(*keys, "side", "median_price")
        .agg(sort_array(collect_list("district")).alias("names"))
    )
    price_suffix = concat(lit(" – "), whole_euros("median_price"))
    labels = transform("names", lambda name: concat(name, price_suffix))
    return extremes.select(
        *keys,
        "side",
        array_join("names", " / ").alias("districts"),
        "median_price",
        array_join(labels, " / ").alias("label"),
    )


def compute_price_spread(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each city's range of median comparable prices per `division` (district or zone).

    Large districts smooth out more variation than small ones, so only the range over
    `location_zones` can be compared between cities.
    """
    homes = fact.filter(is_comparable()).join(
        zones.select(*LISTING_KEYS, "zone"), list(LISTING_KEYS), "left"
    )
    unpivoted = homes.selectExpr(
        "*",
        "explode(map('district', district, 'zone', string(zone))) as (division, area)",
    )
    area_medians = median_price(
        unpivoted.filter("area is not null"), ["city", "division", "area"]
    )
    min_median = F.min("median_price")
    max_median = F.max("median_price")
    return area_medians.groupBy("city", "division").agg(
        count("*").alias("area_count"),
        min_median.alias("cheapest_median"),
        max_median.alias("dearest_median"),
        (max_median - min_median).alias("spread_eur"),
    )


def compute_price_ranks(observations: DataFrame) -> DataFrame:
    """Rank each validly priced observation within its snapshot, district and room type.

    Ranks are computed per distinct price and joined back, so no task sorts a whole peer group.
    """
    peer_keys = [*SNAPSHOT_KEYS, "district", "room_type"]
    priced = observations.filter(has_valid_price())
    cheaper_count = col(medians.THROUGH) - col(medians.FREQUENCY)
    price_ranks = medians.build_cumulative_histogram(
        priced, peer_keys, "price_eur"
    ).select(
        *peer_keys,
        col(medians.VALUE).alias("price_eur"),
        col(medians.SIZE).alias("peer_count"),
        medians.histogram_median(over=peer_keys).alias("peer_median"),
        (cheaper_count / col(medians.SIZE)).alias("cheaper_share"),
    )
    listings = priced.select(
        *SNAPSHOT_KEYS, "listing_id", "district", "room_type", "price_eur"
    )
    return join_null_safe(listings, price_ranks, [*peer_keys, "price_eur"])
