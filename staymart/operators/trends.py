"""Time series measures: changes, indices and growth rates across irregular snapshot dates.

Unless stated otherwise, a price is the median comparable price of a group (`by`) on one date.
Results are not rounded, and a missing price yields null rather than a change of -100%.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    datediff,
    exp,
    explode,
    lag,
    lead,
    lit,
    ln,
    max_by,
    min_by,
    rank,
    regr_intercept,
    regr_slope,
    sort_array,
    try_divide,
    when,
)

from staymart.functions.dates import in_period, quarter_key, years_elapsed
from staymart.functions.numbers import relative_change, annualized_factor
from staymart.functions.prices import comparable_price, is_comparable, valid_price
from staymart.operators.frames import combine_aggregates
from staymart.operators.measures import compute_entire_home_median
from staymart.operators.medians import compute_group_medians
from staymart.settings import Period


def _snapshot_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("snapshot_date")


def _median_on(target_date: Column) -> Column:
    """Return an aggregate expression for the median price on exactly `target_date`."""
    return F.max(when(col("snapshot_date") == target_date, col("median_price")))


def build_price_series(
    fact: DataFrame, by: Sequence[str], price: Column | None = None
) -> DataFrame:
    """Compute `median_price` per group and snapshot date; null where no row has a price."""
    medians = {"median_price": comparable_price() if price is None else price}
    return compute_group_medians(fact, [*by, "snapshot_date"], medians, colocate=by)


def build_non_null_price_series(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the price series, filtering out rows without a comparable price before aggregating."""
    return build_price_series(fact.filter(is_comparable()), by)


def _get_series_endpoints(series: DataFrame, by: Sequence[str]) -> DataFrame:
    return series.groupBy(*by).agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        min_by("median_price", "snapshot_date").alias("first_median"),
        max_by("median_price", "snapshot_date").alias("last_median"),
    )


def _start_aggregates() -> list[Column]:
    return [
        F.min("snapshot_date").alias("start_date"),
        min_by("median_price", "snapshot_date").alias("start_median"),
    ]


def compute_change_vs_previous(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare the median across all room types with the previous snapshot's, even if null."""
    with_previous = build_price_series(fact, by, valid_price()).withColumns(
        {
            "previous_date": lag("snapshot_date").over(_snapshot_window(by)),
            "previous_median": lag("median_price").over(_snapshot_window(by)),
        }
    )
    return with_previous.withColumn(
        "change_share", relative_change("median_price", "previous_median")
    )


def compute_first_to_last_change(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's change from first to last snapshot; null if either has no price."""
    endpoints = _get_series_endpoints(build_price_series(fact, by), by)
    return endpoints.withColumn(
        "change_share", relative_change("last_median", "first_median")
    )


def compute_baseline_price(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the price series with each group's first non-null price and its date."""
    group_window = Window.partitionBy(*by)
    priced_date = when(col("median_price").isNotNull(), col("snapshot_date"))
    return build_price_series(fact, by).withColumns(
        {
            "baseline_date": F.min(priced_date).over(group_window),
            "baseline_price": min_by("median_price", priced_date).over(group_window),
        }
    )


def price_index(
    fact: DataFrame, by: Sequence[str], cities: DataFrame | None = None
) -> DataFrame:
    """Compute a price index that is 100 on each group's first date with a price.

    If `cities` is given, add a fixed-base index that is 100 on the city's configured `base_date`.
    In that case `by` must include the city.
    """
    ratio = try_divide("median_price", "baseline_price")
    indexed = compute_baseline_price(fact, by).withColumns(
        {"price_index": 100 * ratio, "total_growth": ratio - 1}
    )
    if cities is None:
        return indexed
    base_price = _median_on(col("base_date")).over(Window.partitionBy(*by))
    return indexed.join(cities.select("city", "base_date"), "city", "left").select(
        *indexed.columns,
        (100 * try_divide("median_price", base_price)).alias("fixed_base_index"),
    )


def annual_index(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Annualize the index since the baseline so series of different lengths are comparable."""
    years = years_elapsed("baseline_date", "snapshot_date")
    factor = annualized_factor(try_divide("median_price", "baseline_price"), years)
    return compute_baseline_price(fact, by).select(
        *by,
        "snapshot_date",
        "median_price",
        "baseline_price",
        years.alias("years_elapsed"),
        (100 * factor).alias("annual_index"),
    )


def annual_growth(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute total and compound annual growth between the first and last non-null prices."""
    years = years_elapsed("first_date", "last_date")
    ratio = try_divide("last_median", "first_median")
    return _get_series_endpoints(build_non_null_price_series(fact, by), by).withColumns(
        {
            "years": years,
            "total_growth": ratio - 1,
            "annual_growth": annualized_factor(ratio, years) - 1,
        }
    )


def compute_growth_to_endpoint(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each configured city's annual growth up to its `end_date`.

    The end date is chosen to avoid a seasonal peak. Growth is annualized over the city's
    `span_years`, falling back to the time between the start and end dates.
    """
    endpoints = (
        cities.join(build_non_null_price_series(fact, ["city"]), "city", "left")
        .groupBy("city", "end_date", "span_years")
        .agg(*_start_aggregates(), _median_on(col("end_date")).alias("end_median"))
    )
    years = coalesce("span_years", years_elapsed("start_date", "end_date"))
    factor = annualized_factor(try_divide("end_median", "start_median"), years)
    return endpoints.select(
        "city",
        "start_date",
        "start_median",
        "end_date",
        "end_median",
        years.alias("years"),
        (factor - 1).alias("annual_growth"),
    )


def compute_change_to_period(
    fact: DataFrame, by: Sequence[str], period: Period
) -> DataFrame:
    """Compute the change from each group's first snapshot to its pooled median over `period`."""
    start_prices = build_price_series(fact, by).groupBy(*by).agg(*_start_aggregates())
    period_medians = compute_group_medians(
        fact.filter(in_period(period)), by, {"period_median": comparable_price()}
    )
    combined = combine_aggregates(by, start_prices, period_medians)
    return combined.withColumn(
        "change_share", relative_change("period_median", "start_median")
    )


def compute_period_gap(
    fact: DataFrame, by: Sequence[str], period_a: Period, period_b: Period
) -> DataFrame:
    """Compare the price in `period_b` with that in `period_a`, for groups with rows in either."""
    medians = compute_group_medians(
        fact.filter(in_period(period_a) | in_period(period_b)),
        by,
        {
            "median_a": when(in_period(period_a), comparable_price()),
            "median_b": when(in_period(period_b), comparable_price()),
        },
    )
    return medians.withColumns(
        {
            "gap_eur": col("median_b") - col("median_a"),
            "gap_share": relative_change("median_b", "median_a"),
        }
    )


def compute_latest_gap(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the price gap between the two latest snapshots, whether or not they have prices.

    `by` must include the city. The 'global' `scope` uses the two latest dates across all cities,
    for which most cities have no snapshot. The 'city' scope uses each city's own dates.
    """
    dates = collect_set("snapshot_date")
    latest_two_dates = F.slice(sort_array(dates, asc=False), 1, 2)
    global_dates = (
        fact.select("snapshot_date").distinct().agg(latest_two_dates).scalar()
    )
    dates_by_scope = create_map(lit("global"), col("overall"), lit("city"), col("own"))
    last_date = array_max("dates")
    previous_date = array_max(array_remove("dates", last_date))
    scoped = (
        build_price_series(fact, by)
        .withColumn("own", dates.over(Window.partitionBy("city")))
        .withColumn("overall", global_dates)
        .select("*", explode(dates_by_scope).alias("scope", "dates"))
        .withColumns({"last_date": last_date, "previous_date": previous_date})
    )
    gaps = scoped.groupBy("scope", *by, "last_date", "previous_date").agg(
        _median_on(col("last_date")).alias("last_median"),
        _median_on(col("previous_date")).alias("previous_median"),
    )
    return gaps.withColumn("gap_eur", col("last_median") - col("previous_median"))


def compute_seasonal_peaks(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each price's ratio to the linear interpolation of the adjacent non-null prices."""
    window = _snapshot_window(by)
    with_adjacent = build_non_null_price_series(fact, by).withColumns(
        {
            "previous_date": lag("snapshot_date").over(window),
            "next_date": lead("snapshot_date").over(window),
            "before": lag("median_price").over(window),
            "after": lead("median_price").over(window),
        }
    )
    days_since_prev = datediff("snapshot_date", "previous_date")
    days_to_next = datediff("next_date", "snapshot_date")
    expected = (col("before") * days_to_next + col("after") * days_since_prev) / (
        days_since_prev + days_to_next
    )
    return with_adjacent.dropna(subset=["previous_date", "next_date"]).select(
        *by,
        "snapshot_date",
        "previous_date",
        "next_date",
        "median_price",
        expected.alias("expected_price"),
        try_divide("median_price", expected).alias("peak_ratio"),
    )


def forecast_prices(
    fact: DataFrame, by: Sequence[str], target_date: date, min_points: int = 3
) -> DataFrame:
    """Forecast each group's price with a log-linear least-squares fit (constant annual growth).

    Time is measured from the target date, so the fitted intercept gives the forecast.
    """
    points = build_non_null_price_series(fact, by).filter(col("median_price") > 0)
    log_price = ln("median_price")
    years = years_elapsed(lit(target_date), "snapshot_date")
    fits = points.groupBy(*by).agg(
        count("*").alias("point_count"),
        exp(regr_slope(log_price, years)).alias("yearly_factor"),
        exp(regr_intercept(log_price, years)).alias("forecast_price"),
    )
    return fits.filter(col("point_count") >= min_points)


def compute_quarterly_city_prices(fact: DataFrame) -> DataFrame:
    """Compare each city's quarterly price with its own first price and with other cities."""
    keys = ["city", "snapshot_quarter"]
    quarterly_prices = compute_entire_home_median(
        fact.withColumn("snapshot_quarter", quarter_key()), keys
    )
    start_prices = (
        build_non_null_price_series(fact, ["city"])
        .groupBy("city")
        .agg(*_start_aggregates())
        .drop("start_date")
    )

    price = col("median_price")
    price_desc_window = Window.partitionBy("snapshot_quarter").orderBy(
        price.desc_nulls_last()
    )
    return quarterly_prices.join(start_prices, "city", "left").withColumns(
        {
            "change_share": relative_change("median_price", "start_median"),
            "city_rank": when(price.isNotNull(), rank().over(price_desc_window)),
            "gap_to_dearest_eur": F.max(price).over(price_desc_window) - price,
        }
    )
