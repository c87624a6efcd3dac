"""Occupancy and revenue from the detail feed.

Both are the source's estimates for the trailing 365 days at each row's scrape date. The periods of
successive snapshots overlap, so nothing here is summed across snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, try_divide, when

from staymart.functions.keys import DISTRICT_SNAPSHOT_KEYS, SNAPSHOT_KEYS
from staymart.functions.prices import valid_price
from staymart.operators.medians import (
    MergeableAggregate,
    count_of,
    compute_group_medians,
    sum_of,
)
from staymart.operators.observations import deduplicate_detail
from staymart.sources.scope import KeyScope

ESTIMATE_DAYS = 365

_SEGMENT_KEYS = ("property_type", "accommodates", "host_is_superhost")


def compute_occupancy_by_district(detail: DataFrame) -> DataFrame:
    """Aggregate nights and revenue per district snapshot; medians cover occupied listings only."""
    deduplicated = deduplicate_detail(
        detail, "district", "occupancy_l365d", "revenue_l365d", "last_scraped"
    )
    nights = col("occupancy_l365d")
    revenue = col("revenue_l365d")
    is_occupied = nights > 0
    counts = {"listing_count": count_of(), "occupied_count": count_of(is_occupied)}
    medians = {
        "median_occupancy": when(is_occupied, nights),
        "median_revenue": when(is_occupied, revenue),
    }
    aggregates = {
        "total_nights": sum_of(nights),
        "total_revenue": sum_of(revenue),
        "period_start": MergeableAggregate(
            F.min, date_sub("last_scraped", ESTIMATE_DAYS)
        ),
        "period_end": MergeableAggregate(F.max, col("last_scraped")),
    }
    metrics = compute_group_medians(
        deduplicated,
        DISTRICT_SNAPSHOT_KEYS,
        medians,
        counts | aggregates,
        open_ended=True,
    )
    return metrics.select(*DISTRICT_SNAPSHOT_KEYS, *counts, *medians, *aggregates)


def compute_segment_performance(detail: DataFrame) -> DataFrame:
    """Aggregate price, rating, nights and revenue by segment for each city's latest snapshot."""
    latest_snapshots = detail.groupBy("city").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    latest_detail = (
        KeyScope(latest_snapshots, SNAPSHOT_KEYS)
        .inside(detail)
        .withColumn("price", valid_price())
    )
    deduplicated = deduplicate_detail(
        latest_detail,
        *_SEGMENT_KEYS,
        "price",
        "review_scores_rating",
        "occupancy_l365d",
        "revenue_l365d",
    )
    rating = col("review_scores_rating")
    nights = col("occupancy_l365d")
    keys = ["city", *_SEGMENT_KEYS, "snapshot_date"]
    metrics = compute_group_medians(
        deduplicated,
        keys,
        {"median_price": col("price"), "median_revenue": col("revenue_l365d")},
        {
            "listing_count": count_of(),
            "rating_sum": sum_of(rating),
            "rated": count_of(rating.isNotNull()),
            "night_sum": sum_of(nights),
            "estimated": count_of(nights.isNotNull()),
        },
        open_ended=True,
    )
    return metrics.select(
        *keys,
        "listing_count",
        "median_price",
        try_divide("rating_sum", "rated").alias("avg_rating"),
        try_divide("night_sum", "estimated").alias("avg_occupancy"),
        "median_revenue",
    )
