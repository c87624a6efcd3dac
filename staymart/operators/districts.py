"""Metrics per district and snapshot, and the tables derived from them.

Medians and shares are non-additive: compute coarser grains from the fact table, not these rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_date,
    when,
)

from staymart.functions.dates import month_label
from staymart.functions.keys import (
    DISTRICT_KEYS,
    DISTRICT_SNAPSHOT_KEYS,
    SNAPSHOT_KEYS,
    district_key,
)
from staymart.functions.numbers import (
    MONEY_DECIMALS,
    SHARE_DECIMALS,
    round_half_up,
    rounded_share,
)
from staymart.functions.prices import valid_price
from staymart.operators import sizing
from staymart.operators.medians import (
    FREQUENCY,
    VALUE,
    count_of,
    compute_group_medians,
    histogram_median,
    add_cumulative_counts,
)
from staymart.operators.numbering import number_rows
from staymart.sources.scope import KeyScope
from staymart.sources.scratch import materialize

_SUPPLY_AND_PRICE_COLUMNS = (
    "listing_count",
    "entire_home_count",
    "entire_home_share",
    "listings_with_price",
    "price_coverage_share",
    "median_price_eur",
    "avg_price_eur",
    "price_outlier_count",
    "avg_availability_365",
)
_REVIEW_AND_HOST_COLUMNS = (
    "avg_reviews_ltm",
    "host_count",
    "commercial_host_count",
    "commercial_host_share",
    "listings_from_commercial_hosts_share",
)
KPI_COLUMNS = (
    "district_key",
    *DISTRICT_SNAPSHOT_KEYS,
    *_SUPPLY_AND_PRICE_COLUMNS,
    *_REVIEW_AND_HOST_COLUMNS,
)

# Buckets of available days in the next year, with inclusive bounds. Listings cluster at both extremes.
AVAILABILITY_BUCKETS = {
    "share_availability_zero": (0, 0),
    "share_availability_1_89": (1, 89),
    "share_availability_90_299": (90, 299),
    "share_availability_300plus": (300, float("inf")),
}

# Shortened metric names used in the district dimension.
_METRIC_ALIASES = {
    "listings_from_commercial_hosts_share": "commercial_listings_share",
    "previous_median_price_eur": "prev_median_price_eur",
    "previous_snapshot_date": "prev_snapshot_date",
}
# Maps dimension columns to source metrics. The prefix avoids name collisions with fact columns.
DIMENSION_METRICS = {
    f"district_{_METRIC_ALIASES.get(metric, metric)}": metric
    for metric in (
        *_SUPPLY_AND_PRICE_COLUMNS,
        "median_availability_365",
        "share_availability_zero",
        "share_availability_300plus",
        "avg_availability_active",
        *_REVIEW_AND_HOST_COLUMNS,
        "previous_median_price_eur",
        "previous_snapshot_date",
        "price_change_eur",
        "price_change_share",
    )
}

# Additive aggregates per district snapshot, computed in the same pass as the price histogram.
_TOTALS = {
    "entire_home_count": "count_if(is_entire_home)",
    "listings_with_price": "count_if(has_price)",
    "price_outlier_count": "count_if(is_price_outlier)",
    "commercial_rows": "count_if(is_commercial_host)",
    "days_sum": "sum(double(availability_365))",
    "days_count": "count(availability_365)",
    "reviews_sum": "sum(double(reviews_ltm))",
    "reviews_count": "count(reviews_ltm)",
}
_BY_PRICE, _BY_HOST, _BY_DAYS = (
    f"grouping = {grouping_id}" for grouping_id in range(3)
)


def get_district_snapshots(fact: DataFrame) -> DataFrame:
    """Return the distinct district snapshots with their `district_key`, without metrics."""
    return (
        fact.select(*DISTRICT_SNAPSHOT_KEYS)
        .distinct()
        .withColumn("district_key", district_key())
    )


def count_district_rows(fact: DataFrame) -> DataFrame:
    """Return the row `count` for each district snapshot."""
    return fact.groupBy(*DISTRICT_SNAPSHOT_KEYS).count()


def compute_district_prices(fact: DataFrame) -> DataFrame:
    """Compute the median price, listing count and priced listing count per district snapshot."""
    prices = compute_group_medians(
        fact,
        DISTRICT_SNAPSHOT_KEYS,
        {"median_price_eur": valid_price()},
        {
            "listing_count": count_of(),
            "listings_with_price": count_of(col("has_price")),
        },
        colocate=DISTRICT_KEYS,
    )
    return prices.withColumn(
        "median_price_eur", round_half_up("median_price_eur", MONEY_DECIMALS)
    )


def _availability_aggregates(
    days: Column, weight: Column, total_count: Column
) -> list[Column]:
    """Build aggregate expressions over available `days`, counting each value `weight` times."""

    def weighted_count(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    active_mean = try_divide(
        F.sum(when(days > 0, days * weight)), weighted_count(days > 0)
    )
    return [
        weighted_count(days > 0).alias("active_count"),
        F.round(active_mean, 1).alias("avg_availability_active"),
        *(
            rounded_share(weighted_count(days.between(low, high)), total_count).alias(
                name
            )
            for name, (low, high) in AVAILABILITY_BUCKETS.items()
        ),
    ]


def _build_histograms(fact: DataFrame, with_days: bool, tasks: int | None) -> DataFrame:
    """Count each district snapshot's rows by price, host and optionally availability in one scan.

    Hosts are counted before repartitioning, so a skewed district sends only its distinct capped
    prices and availability values to the task that ranks them. If `tasks` is set, the raw rows are
    repartitioned by district snapshot up front instead.
    """
    if tasks:
        fact = fact.repartition(tasks, *DISTRICT_SNAPSHOT_KEYS)
    values = [valid_price(), lit(None), col("availability_365")][
        : 3 if with_days else 2
    ]
    exploded = fact.select("*", posexplode(array(values)).alias("grouping", VALUE))
    keys = [*DISTRICT_SNAPSHOT_KEYS, "grouping", VALUE]
    partial_counts = exploded.groupBy(
        *keys, F.expr(f"if({_BY_HOST}, host_id, null) as host")
    ).agg(
        count("*").alias(FREQUENCY),
        *(F.expr(f"{sql} as {name}") for name, sql in _TOTALS.items()),
    )
    merged = partial_counts.groupBy(keys).agg(
        *(F.expr(f"sum({name}) as {name}") for name in (FREQUENCY, *_TOTALS)),
        F.expr("count(host) as hosts"),
        F.expr("count(if(commercial_rows > 0, host, null)) as commercial_hosts"),
    )
    return add_cumulative_counts(
        merged if tasks else merged.repartition(*DISTRICT_SNAPSHOT_KEYS), keys[:-1]
    )


def _compute_metrics(
    fact: DataFrame, with_days: bool, tasks: int | None = None
) -> DataFrame:
    def total(expr: str) -> Column:
        return F.expr(f"sum(if({_BY_PRICE}, {expr}, null))")

    valid_price_count = total(f"if({VALUE} is null, 0, {FREQUENCY})")
    days = F.expr(f"if({_BY_DAYS}, {VALUE}, null)")
    aggregated = (
        _build_histograms(fact, with_days, tasks)
        .groupBy(*DISTRICT_SNAPSHOT_KEYS)
        .agg(
            total(FREQUENCY).alias("listing_count"),
            *(total(name).alias(name) for name in _TOTALS),
            histogram_median(_BY_PRICE).alias("median_price_eur"),
            try_divide(total(f"{VALUE} * {FREQUENCY}"), valid_price_count).alias(
                "avg_price_eur"
            ),
            F.sum("hosts").alias("host_count"),
            F.sum("commercial_hosts").alias("commercial_host_count"),
            histogram_median(_BY_DAYS).alias("median_availability_365"),
            *_availability_aggregates(days, col(FREQUENCY), total(FREQUENCY)),
        )
    )
    shares = {
        "entire_home_share": ("entire_home_count", "listing_count"),
        "price_coverage_share": ("listings_with_price", "listing_count"),
        "commercial_host_share": ("commercial_host_count", "host_count"),
        "listings_from_commercial_hosts_share": ("commercial_rows", "listing_count"),
    }
    derived_cols = {
        "district_key": district_key(),
        "median_price_eur": round_half_up("median_price_eur", MONEY_DECIMALS),
        "avg_price_eur": round_half_up("avg_price_eur", MONEY_DECIMALS),
        "avg_availability_365": F.round(try_divide("days_sum", "days_count"), 1),
        "avg_reviews_ltm": F.round(try_divide("reviews_sum", "reviews_count"), 1),
        **{name: rounded_share(*operands) for name, operands in shares.items()},
    }
    return aggregated.withColumns(derived_cols).drop(*(set(_TOTALS) - set(KPI_COLUMNS)))


def district_kpis(fact: DataFrame) -> DataFrame:
    """Compute supply, price, availability and host metrics per district and snapshot."""
    return _compute_metrics(fact, with_days=False).select(*KPI_COLUMNS)


def compute_availability_profile(fact: DataFrame) -> DataFrame:
    """Compute the distribution of listings across availability buckets per district snapshot."""
    days = col("availability_365").cast("double")
    row_count = count("*")
    return fact.groupBy(*DISTRICT_SNAPSHOT_KEYS).agg(
        row_count.alias("listing_count"),
        *_availability_aggregates(days, lit(1), row_count),
    )


def build_district_profile(fact: DataFrame, tasks: int | None = None) -> DataFrame:
    """Compute the KPIs and availability profile together, for reuse by all district tables.

    If every district snapshot fits in a single task, setting `tasks` saves two shuffles.
    """
    return _compute_metrics(fact, with_days=True, tasks=tasks)


def assign_district_snapshot_ids(profile: DataFrame) -> DataFrame:
    """Assign sequential ids. Adding a district snapshot shifts them, so never store them separately."""
    sort_cols = ["district_key", "snapshot_date", asc_nulls_last("district"), "city"]
    return number_rows(profile, sort_cols, "district_snapshot_id")


def build_profile_with_ids(
    fact: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Build the district profile with ids, the source of both district dimensions.

    A small district has more histogram entries than rows, so its raw rows are shuffled, once. Only
    snapshots with a skewed district are pre-aggregated. Pass the stored output of
    `count_district_rows` as `sizes` to identify them without scanning the fact table.
    """
    if sizes is None:
        sizes = count_district_rows(fact)
        tasks = sizing.tasks_for(fact)
    else:
        tasks = sizing.tasks_for(sizes, "count")
    skewed_scope = KeyScope(
        sizes.filter(col("count") > sizing.ROWS_PER_TASK), SNAPSHOT_KEYS
    )
    profile = build_district_profile(skewed_scope.outside(fact), tasks)
    if not skewed_scope.keys.isEmpty():
        profile = profile.unionByName(build_district_profile(skewed_scope.inside(fact)))
    return assign_district_snapshot_ids(materialize(profile, "profile"))


def add_previous_priced_snapshot(
    kpis: DataFrame, partition_cols: Sequence[str] = DISTRICT_KEYS
) -> DataFrame:
    """Add the date and median of the district's previous priced snapshot, and the price change.

    Snapshots without a median are skipped in the lookback and get null comparison columns.
    """
    lookback_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_priced = col("median_price_eur").isNotNull()
    priced_snapshot = when(is_priced, struct("snapshot_date", "median_price_eur"))
    previous_median = col("_previous.median_price_eur")
    change = col("median_price_eur") - previous_median
    return (
        kpis.withColumn(
            "_previous", when(is_priced, F.max(priced_snapshot).over(lookback_window))
        )
        .withColumns(
            {
                "previous_median_price_eur": previous_median,
                "previous_snapshot_date": col("_previous.snapshot_date"),
                "price_change_eur": round_half_up(change, MONEY_DECIMALS),
                "price_change_share": round_half_up(
                    try_divide(change, previous_median), SHARE_DECIMALS
                ),
            }
        )
        .drop("_previous")
    )


def price_trend(kpis: DataFrame) -> DataFrame:
    """Compute the change in each district's median price since its previous priced snapshot.

    Unpriced snapshots are excluded, so they appear as gaps rather than zero prices.
    """
    priced = kpis.filter(col("median_price_eur").isNotNull())
    columns = (
        *DISTRICT_SNAPSHOT_KEYS,
        "median_price_eur",
        "listing_count",
        "listings_with_price",
    )
    return add_previous_priced_snapshot(priced.select(*columns))


def _select_dimension_columns(
    numbered_profile: DataFrame, metrics: Sequence[Column | str]
) -> DataFrame:
    return numbered_profile.select(
        "district_snapshot_id",
        "district_key",
        *DISTRICT_SNAPSHOT_KEYS,
        month_label().alias("snapshot_label"),
        *metrics,
    )


def district_snapshot_dimension(numbered_profile: DataFrame) -> DataFrame:
    """Build the report's district dimension, with all metrics and the price change."""
    return _select_dimension_columns(
        add_previous_priced_snapshot(numbered_profile, ["district_key"]),
        [col(metric).alias(name) for name, metric in DIMENSION_METRICS.items()],
    )


def availability_dimension(numbered_profile: DataFrame) -> DataFrame:
    """Select availability and price metrics per district snapshot, keyed by district dimension id."""
    metrics = (
        "listing_count",
        "active_count",
        "avg_availability_365",
        "median_availability_365",
        "avg_availability_active",
        *AVAILABILITY_BUCKETS,
        "listings_with_price",
        "price_coverage_share",
        "median_price_eur",
        "avg_price_eur",
    )
    return _select_dimension_columns(numbered_profile, metrics)


def compute_weighted_shares(
    profile: DataFrame, by: Sequence[str] = SNAPSHOT_KEYS
) -> DataFrame:
    """Roll up district availability shares, weighted by listing count."""
    listing_count = col("listing_count")
    return profile.groupBy(*by).agg(
        F.sum(listing_count).alias("listing_count"),
        *(
            try_divide(F.sum(col(share) * listing_count), F.sum(listing_count)).alias(
                share
            )
            for share in AVAILABILITY_BUCKETS
        ),
    )
