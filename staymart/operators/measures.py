"""Report measures: prices, coverage and availability for any grouping of the fact table.

`by` corresponds to a report visual's axes, and filters on `fact` correspond to its slicers. All
groups are computed together and results are not rounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from staymart.functions.dates import month_key, month_label
from staymart.functions.keys import DISTRICT_SNAPSHOT_KEYS, SNAPSHOT_KEYS
from staymart.functions.prices import (
    comparable_price,
    has_valid_price,
    is_comparable,
    valid_price,
)
from staymart.operators import sizing
from staymart.operators.levels import AREA_KEYS, aggregate_levels
from staymart.operators.medians import count_of, compute_group_medians, sum_of
from staymart.settings import ENTIRE_HOME


def median_price(
    fact: DataFrame, by: Sequence[str], output_col: str = "median_price"
) -> DataFrame:
    """Compute the median valid price per group across all room types."""
    return compute_group_medians(fact, by, {output_col: valid_price()})


def compute_entire_home_median(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the median comparable price, its sample size and the entire-home price coverage."""
    medians = compute_group_medians(
        fact,
        by,
        {"median_price": comparable_price()},
        {
            "comparable_count": count_of(is_comparable()),
            "homes": count_of(col("is_entire_home")),
        },
    )
    coverage = try_divide("comparable_count", "homes").alias("coverage_share")
    return medians.select(*by, "comparable_count", coverage, "median_price")


def compute_price_coverage(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute total, priced and outlier row counts and the price coverage per group."""
    return fact.groupBy(*by).agg(
        count("*").alias("listing_count"),
        count_if("has_price").alias("priced_count"),
        count_if("is_price_outlier").alias("outlier_count"),
        try_divide(count_if("has_price"), count("*")).alias("price_coverage_share"),
    )


def compare_to_city_median(fact: DataFrame) -> DataFrame:
    """Compare each district snapshot's median with the city median computed from listing rows."""
    medians = median_price(fact, [*AREA_KEYS, "snapshot_date"], "district_median")
    is_city = col("level") == "city"
    city_median = F.max(when(is_city, col("district_median"))).over(
        Window.partitionBy(*SNAPSHOT_KEYS)
    )
    districts = medians.withColumn("city_median", city_median).filter(~is_city)
    ratio = try_divide("district_median", "city_median").alias("price_ratio")
    return districts.select(
        *DISTRICT_SNAPSHOT_KEYS, "district_median", "city_median", ratio
    )


def compute_price_measures_by_slice(fact: DataFrame) -> DataFrame:
    """Compute counts and medians per city over the cube of month, district and room type.

    Rows are aggregated by price once, and only those counts are replicated to the eight grouping
    sets. Repartitioning by price first lets the replicas merge within each partition. The partition
    count scales with the input size, which bounds the number of replicated rows per task.
    """
    dimensions = {
        "by_month": "snapshot_month",
        "by_district": "district",
        "by_room_type": "room_type",
    }
    count_cols = ("listing_count", "priced_count", "outlier_count")
    df = fact.withColumns({"snapshot_month": month_key(), "price": valid_price()})
    num_partitions = sizing.tasks_for(fact)
    price_counts = compute_price_coverage(df, ["city", *dimensions.values(), "price"])
    repartitioned = price_counts.repartition(num_partitions, "city", "price")

    grouping_sets = [
        struct(
            *(
                lit(is_grouped).alias(flag)
                for flag, is_grouped in zip(dimensions, combination)
            )
        )
        for combination in product((False, True), repeat=len(dimensions))
    ]
    exploded = repartitioned.select("*", inline(array(grouping_sets))).withColumns(
        {column: when(col(flag), col(column)) for flag, column in dimensions.items()}
    )
    keys = ["city", *dimensions, *dimensions.values()]
    partition_cols = [key for key in keys if key not in ("by_room_type", "room_type")]
    aggregated = compute_group_medians(
        exploded,
        keys,
        {"median_price": col("price")},
        {name: sum_of(col(name)) for name in count_cols},
        weight="listing_count",
        colocate=partition_cols,
        tasks=num_partitions,
    )

    # Slices across all room types take the entire-home median from the matching room-type slice.
    home_median = when(col("room_type") == ENTIRE_HOME, col("median_price"))
    rollup_home_median = F.max(home_median).over(Window.partitionBy(partition_cols))
    return aggregated.select(
        *keys,
        *count_cols,
        (col("priced_count") / col("listing_count")).alias("price_coverage_share"),
        "median_price",
        when(col("by_room_type"), home_median)
        .otherwise(rollup_home_median)
        .alias("median_price_entire"),
    )


def build_latest_snapshot_cards(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return counts, coverage and a caption for each group's latest snapshot, even if unpriced.

    Pass `fact` without a date filter. Outliers do not count towards coverage here.
    """
    count_conditions = {
        "valid_price_count": has_valid_price(),
        "entire_home_count": col("is_entire_home"),
        "comparable_count": is_comparable(),
    }
    snapshot_counts = aggregate_levels(
        fact,
        [*by, "snapshot_date"],
        [
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        [F.sum(name).alias(name) for name in count_conditions],
    )
    latest = snapshot_counts.groupBy(*by).agg(
        F.max("snapshot_date").alias("latest_date"),
        *(max_by(name, "snapshot_date").alias(name) for name in count_conditions),
    )
    return latest.withColumns(
        {
            "coverage_share": try_divide("comparable_count", "entire_home_count"),
            "caption": concat(lit("Stand "), month_label("latest_date")),
        }
    )


def compute_availability_measures(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute entire-home availability and median price. Availability includes unpriced listings."""
    days = col("availability_365")
    aggregated = compute_group_medians(
        fact.filter("is_entire_home"),
        by,
        {"median_price": valid_price(), "median_availability": days},
        {
            "entire_home_count": count_of(),
            "priced": count_of(col("has_price")),
            "active": count_of(days > 0),
            "active_days": sum_of(when(days > 0, days.cast("double"))),
        },
    )
    return aggregated.select(
        *by,
        "entire_home_count",
        "median_availability",
        try_divide("active_days", "active").alias("avg_availability_active"),
        "median_price",
        try_divide("priced", "entire_home_count").alias("price_coverage_share"),
    )
