"""Diagnostics for how sensitive reported prices are to the aggregation method."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    min_by,
    rank,
    struct,
    try_divide,
    when,
)

from staymart.functions.dates import in_period
from staymart.functions.keys import DISTRICT_KEYS, DISTRICT_SNAPSHOT_KEYS, SNAPSHOT_KEYS
from staymart.functions.prices import has_valid_price, is_comparable, valid_price
from staymart.operators import medians
from staymart.operators.frames import combine_aggregates
from staymart.operators.measures import median_price
from staymart.operators.medians import count_of, compute_group_medians, sum_of
from staymart.settings import Period


def _mean_and_median(
    df: DataFrame, by: Sequence[str], values: dict[str, Column]
) -> DataFrame:
    """Compute `mean_<name>` and `median_<name>` per group for each entry in `values`."""
    totals = {}
    for name, value in values.items():
        totals |= {
            f"sum_{name}": sum_of(value),
            f"count_{name}": count_of(value.isNotNull()),
        }
    median_cols = {f"median_{name}": value for name, value in values.items()}
    stats = compute_group_medians(df, by, median_cols, totals, open_ended=True)
    mean_cols = {
        f"mean_{name}": try_divide(f"sum_{name}", f"count_{name}") for name in values
    }
    return stats.withColumns(mean_cols).drop(*totals)


def mean_median_diagnostics(
    fact: DataFrame, by: Sequence[str] = SNAPSHOT_KEYS
) -> DataFrame:
    """Compare the mean and median of all prices, valid prices and district medians."""
    listing_stats = _mean_and_median(
        fact, by, {"all": col("price_eur"), "capped": valid_price()}
    )
    by_district = by if "district" in by else [*by, "district"]
    district_medians = median_price(fact.filter(has_valid_price()), by_district)
    district_stats = _mean_and_median(
        district_medians, by, {"of_district_medians": col("median_price")}
    )
    return combine_aggregates(by, listing_stats, district_stats).select(
        *by,
        "mean_all",
        "median_all",
        "mean_capped",
        "median_capped",
        (col("mean_capped") - col("median_capped")).alias("mean_minus_median"),
        "mean_of_district_medians",
        "median_of_district_medians",
    )


def _rank_in_city(median_col: str) -> Column:
    city_window = Window.partitionBy("city").orderBy(desc_nulls_last(median_col))
    return when(col(median_col).isNotNull(), rank().over(city_window))


def pooling_bias(fact: DataFrame, period: Period) -> DataFrame:
    """Compare district medians and ranks pooled over all snapshots with those of one period.

    Older snapshots have lower prices and can be large, so a pooled ranking reflects the snapshot
    mix rather than the price level. The result includes each district's largest snapshot.
    """
    homes = fact.filter(is_comparable() & col("district").isNotNull())
    price = col("price_eur")
    district_medians = compute_group_medians(
        homes,
        DISTRICT_KEYS,
        {"pooled_median": price, "period_median": when(in_period(period), price)},
    )
    snapshot_counts = homes.groupBy(*DISTRICT_SNAPSHOT_KEYS).count()
    largest_first = struct(-col("count"), "snapshot_date")
    largest_snapshots = snapshot_counts.groupBy(*DISTRICT_KEYS).agg(
        min_by("snapshot_date", largest_first).alias("main_snapshot_date"),
        (F.max("count") / F.sum("count")).alias("main_snapshot_share"),
    )
    return combine_aggregates(
        DISTRICT_KEYS, district_medians, largest_snapshots
    ).select(
        *DISTRICT_KEYS,
        "pooled_median",
        _rank_in_city("pooled_median").alias("pooled_rank"),
        "period_median",
        _rank_in_city("period_median").alias("period_rank"),
        "main_snapshot_date",
        "main_snapshot_share",
    )


def median_confidence_interval(
    fact: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute a bootstrap interval (`low`, `high`) for each group's median comparable price.

    No resampling is needed. The median of n draws is the group's empirical quantile at the median
    of n uniform variates, which is approximately normal with mean 1/2 and variance
    1 / (4 * (n + 2)). The bounds are the ranked prices at that distribution's quantiles.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    size = medians.SIZE
    low_rank = f"greatest(ceil({size} / 2 * (1 - {z} / sqrt({size} + 2))), 1)"
    histogram = medians.build_cumulative_histogram(
        fact.filter(is_comparable()), by, "price_eur"
    )
    return histogram.groupBy(*by).agg(
        F.max(size).alias("price_count"),
        medians.histogram_median().alias("median_price"),
        medians.value_at_rank(low_rank).alias("low"),
        medians.value_at_rank(f"{size} + 1 - {low_rank}").alias("high"),
    )


def coverage_adjusted_price(
    fact: DataFrame,
    margins: Sequence[str] = ("district", "room_type"),
    iterations: int = 10,
) -> DataFrame:
    """Compute each snapshot's mean price, reweighting priced rows to represent all rows (raking).

    Each iteration scales the weights to the row counts of each margin in turn. Rows with the same
    margin values always share a weight, so raking runs on aggregated cells, after a single shuffle.
    """
    cells = (
        fact.groupBy(*SNAPSHOT_KEYS, *margins)
        .agg(
            count("*").alias("rows"),
            count(valid_price()).alias("valid"),
            avg(valid_price()).alias("price"),
        )
        .withColumn("mass", col("valid").cast("double"))
        .repartition(*SNAPSHOT_KEYS)
    )
    weight = col("mass")
    valid_count = col("valid")
    price = col("price")
    margin_windows = [Window.partitionBy(*SNAPSHOT_KEYS, margin) for margin in margins]
    weight_updates = [
        weight * try_divide(F.sum("rows").over(w), F.sum(weight).over(w))
        for w in margin_windows
    ]
    for update in weight_updates * iterations:
        cells = cells.withColumn("mass", update)

    return (
        cells.filter(valid_count > 0)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.sum(valid_count).alias("valid_count"),
            (F.sum(valid_count * price) / F.sum(valid_count)).alias("plain_mean"),
            (F.sum(weight * price) / F.sum(weight)).alias("adjusted_mean"),
            (F.sum(weight) ** 2 / F.sum(weight * weight / valid_count)).alias(
                "effective_count"
            ),
        )
    )
