"""Queries for the report pages: price levels, trends and rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staymart.functions.dates import in_period, month_key
from staymart.functions.keys import DISTRICT_KEYS, DISTRICT_SNAPSHOT_KEYS, SNAPSHOT_KEYS
from staymart.operators import diagnostics, dimensions, measures, rankings, trends
from staymart.operators.levels import AREA_KEYS
from staymart.queries.common import REPORTING_MONTH, read_fact
from staymart.settings import Period
from staymart.sources.inputs import read_input

PEAK_MONTH = Period.month(2026, 9)


def change_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's and district's median price with the previous snapshot."""
    return trends.compute_change_vs_previous(read_fact(spark, data_dir), AREA_KEYS)


def first_to_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entire-home price change from each area's first snapshot to its last."""
    return trends.compute_first_to_last_change(read_fact(spark, data_dir), AREA_KEYS)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each area's entire-home price to its first price and to its city's base date."""
    cities = read_input(spark, data_dir, "cities")
    return trends.price_index(read_fact(spark, data_dir), AREA_KEYS, cities)


def annual_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's annualized entire-home price index relative to its first price."""
    return trends.annual_index(read_fact(spark, data_dir), AREA_KEYS)


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's total and annualized growth in entire-home prices."""
    return trends.annual_growth(read_fact(spark, data_dir), AREA_KEYS)


def growth_to_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each configured city's annualized price growth up to its end date."""
    cities = read_input(spark, data_dir, "cities")
    return trends.compute_growth_to_endpoint(read_fact(spark, data_dir), cities)


def change_to_period(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_MONTH
) -> DataFrame:
    """Compute the entire-home price change from each area's first snapshot to `period`."""
    return trends.compute_change_to_period(
        read_fact(spark, data_dir), AREA_KEYS, period
    )


def period_gap(
    spark: SparkSession,
    data_dir: str,
    period_a: Period = REPORTING_MONTH,
    period_b: Period = PEAK_MONTH,
) -> DataFrame:
    """Compare each area's entire-home price in `period_b` with its price in `period_a`."""
    return trends.compute_period_gap(
        read_fact(spark, data_dir), AREA_KEYS, period_a, period_b
    )


def latest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district price gaps between the two latest snapshots, globally and per city."""
    return trends.compute_latest_gap(read_fact(spark, data_dir), DISTRICT_KEYS)


def seasonal_price_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's price with the value interpolated from its adjacent snapshots."""
    return trends.compute_seasonal_peaks(read_fact(spark, data_dir), AREA_KEYS)


def district_price_forecast(
    spark: SparkSession, data_dir: str, target_date: date = date(2027, 6, 30)
) -> DataFrame:
    """Forecast each area's entire-home price on `target_date` from its historical growth rate."""
    return trends.forecast_prices(read_fact(spark, data_dir), AREA_KEYS, target_date)


def price_measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median, coverage and outliers for every combination of the three report filters."""
    return measures.compute_price_measures_by_slice(read_fact(spark, data_dir))


def district_vs_city_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each district's median price to the city median."""
    return measures.compare_to_city_median(read_fact(spark, data_dir))


def slice_by_month_label(
    spark: SparkSession, data_dir: str, label: str = "Juni 2026"
) -> DataFrame:
    """Filter fact rows across all cities by a month label from the date dimension."""
    fact = read_fact(spark, data_dir)
    date_dim = dimensions.snapshot_dimension(fact)
    predicate = col("snapshot_label") == label
    return dimensions.slice_by_dimension(
        fact, date_dim, "snapshot_date", predicate
    ).select(
        *SNAPSHOT_KEYS,
        "listing_id",
        "district",
        "room_type",
        "price_eur",
        "availability_365",
    )


def latest_snapshot_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, price coverage and caption for each area's latest snapshot."""
    return measures.build_latest_snapshot_cards(read_fact(spark, data_dir), AREA_KEYS)


def extreme_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least expensive districts for entire homes, per city and month."""
    entire_homes = read_fact(spark, data_dir).filter("is_entire_home")
    monthly = entire_homes.withColumn("snapshot_month", month_key())
    return rankings.get_extreme_districts(monthly, ["city", "snapshot_month"])


def top_districts(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_MONTH
) -> DataFrame:
    """Return each city's five most and five least expensive districts in `period`."""
    return rankings.get_top_districts(
        read_fact(spark, data_dir).filter(in_period(period)), ["city"]
    )


def report_price_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's quarterly entire-home price, growth and rank among cities."""
    return trends.compute_quarterly_city_prices(read_fact(spark, data_dir))


def report_availability_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entire-home availability and median price per area and month."""
    monthly = read_fact(spark, data_dir).withColumn("snapshot_month", month_key())
    return measures.compute_availability_measures(
        monthly, [*AREA_KEYS, "snapshot_month"]
    )


def mean_median_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean and median prices per snapshot: uncapped, capped and over district medians."""
    return diagnostics.mean_median_diagnostics(read_fact(spark, data_dir))


def pooling_bias(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_MONTH
) -> DataFrame:
    """Compare district rankings pooled over all snapshots with the rankings for `period`."""
    return diagnostics.pooling_bias(read_fact(spark, data_dir), period)


def median_price_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each district snapshot's entire-home median price."""
    return diagnostics.median_confidence_interval(
        read_fact(spark, data_dir), DISTRICT_SNAPSHOT_KEYS
    )


def coverage_adjusted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's mean price, reweighted for coverage by district and room type."""
    return diagnostics.coverage_adjusted_price(read_fact(spark, data_dir))
