"""Listing churn, scrape gaps and cohort retention across snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    get,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from staymart.functions.keys import LISTING_KEYS, SNAPSHOT_KEYS


def _count_listings_by_presence(listings: DataFrame, *timeline_cols: str) -> DataFrame:
    """Count the `listings` present in each snapshot, grouped by `timeline_cols`.

    Available columns are `cohort_date` (first seen), `seen_before` (previous observation) and
    `last_seen`. Each listing's date set is bounded by the number of snapshots and is partially
    aggregated before the only large shuffle. Rows with a null id are not counted, but their
    snapshot still appears in the result.
    """
    timelines = listings.groupBy(*LISTING_KEYS).agg(
        sort_array(collect_set("snapshot_date")).alias("dates")
    )
    observations = timelines.select(
        "*", posexplode("dates").alias("step", "snapshot_date")
    )
    enriched = observations.withColumns(
        {
            "cohort_date": get("dates", 0),
            "seen_before": get("dates", col("step") - 1),
            "last_seen": element_at("dates", -1),
        }
    )
    return enriched.groupBy(*SNAPSHOT_KEYS, *timeline_cols).agg(
        count("listing_id").alias("listings")
    )


def _count_listings_where(condition: Column) -> Column:
    return F.sum(when(condition, col("listings")).otherwise(0))


def compute_listing_churn(listings: DataFrame) -> DataFrame:
    """Count retained, new, returning and churned listings per snapshot."""
    date_window = Window.partitionBy("city").orderBy(unix_date("snapshot_date"))
    preceding_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    seen_before = col("seen_before")
    previous_date = col("previous_date")
    snapshot_counts = (
        _count_listings_by_presence(listings, "seen_before")
        .withColumn("previous_date", F.max("snapshot_date").over(preceding_window))
        .groupBy(*SNAPSHOT_KEYS, "previous_date")
        .agg(
            F.sum("listings").alias("present_count"),
            _count_listings_where(seen_before == previous_date).alias("stayed_count"),
            _count_listings_where(seen_before.isNull()).alias("new_count"),
            _count_listings_where(seen_before < previous_date).alias("returned_count"),
        )
    )
    previous_count = lag("present_count", default=0).over(date_window)
    return snapshot_counts.withColumn(
        "left_count", previous_count - col("stayed_count")
    )


def count_scrape_gaps(listings: DataFrame) -> DataFrame:
    """Count listings missing from a snapshot but present both before and after it.

    These gaps indicate an incomplete scrape rather than a shrinking market.
    """
    snapshot_date = col("snapshot_date")
    snapshot_counts = (
        _count_listings_by_presence(listings, "cohort_date", "last_seen")
        .repartition("city")
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.sum("listings").alias("present_count"),
            _count_listings_where(col("cohort_date") == snapshot_date).alias("opening"),
            _count_listings_where(col("last_seen") == snapshot_date).alias("closing"),
        )
    )
    running_window = Window.partitionBy("city").orderBy("snapshot_date")
    expected_count = F.sum(col("opening") - col("closing")).over(running_window) + col(
        "closing"
    )
    gap_count = expected_count - col("present_count")
    return snapshot_counts.select(
        *SNAPSHOT_KEYS,
        "present_count",
        gap_count.alias("gap_count"),
        try_divide(gap_count, expected_count).alias("gap_share"),
    )


def compute_cohort_retention(listings: DataFrame) -> DataFrame:
    """Compute retention per snapshot for each cohort of listings first seen on the same date."""
    city_dates = collect_set("snapshot_date").over(Window.partitionBy("city"))
    cohorts = (
        _count_listings_by_presence(listings, "cohort_date")
        .withColumn("city_dates", sort_array(city_dates))
        .groupBy("city", "cohort_date", "city_dates")
        .agg(
            F.max("listings").alias("cohort_size"),
            map_from_entries(collect_list(struct("snapshot_date", "listings"))).alias(
                "seen"
            ),
        )
        .filter(col("cohort_size") > 0)
    )
    present_count = coalesce(try_element_at("seen", "snapshot_date"), lit(0))
    return (
        cohorts.withColumn("snapshot_date", explode("city_dates"))
        .filter(col("snapshot_date") >= col("cohort_date"))
        .select(
            "city",
            "cohort_date",
            "snapshot_date",
            "cohort_size",
            present_count.alias("present_count"),
            (present_count / col("cohort_size")).alias("retention_share"),
        )
    )
