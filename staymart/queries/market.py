"""Market analysis jobs covering listing churn, hosts and occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.operators import hosts, occupancy, rankings, relistings, sketches, supply
from staymart.operators.fact import build_fact_rows
from staymart.operators.observations import deduplicate_listings
from staymart.queries.common import create_empty_warehouse, read_fact, read_listings
from staymart.sources.inputs import read_input


def _read_detail_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact_rows(read_input(spark, data_dir, "listings_detail"))


def listing_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each priced listing by price within its snapshot, district and room type."""
    return rankings.compute_price_ranks(
        deduplicate_listings(read_fact(spark, data_dir))
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, new, returning and churned listings per snapshot."""
    return supply.compute_listing_churn(read_listings(spark, data_dir))


def scrape_gap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings missing from each snapshot that were still on the market."""
    return supply.count_scrape_gaps(read_listings(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention of each first-seen cohort at every later snapshot."""
    return supply.compute_cohort_retention(read_listings(spark, data_dir))


def relisted_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match closed listings to relistings under a new ID, with the evidence for each match."""
    return relistings.match_relistings(read_listings(spark, data_dir))


def home_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by home, so that a relisting counts as neither churned nor new."""
    listings_df = read_listings(spark, data_dir)
    matches_df = relistings.match_relistings(listings_df)
    return supply.compute_listing_churn(
        relistings.apply_home_ids(listings_df, matches_df)
    )


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's listings across cities by quarter."""
    return hosts.compute_host_portfolios(read_fact(spark, data_dir))


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each snapshot's listings held by large hosts."""
    return hosts.compute_host_concentration(read_fact(spark, data_dir))


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts by operator, based on transferred listings and shared licenses."""
    return hosts.find_operator_groups(read_listings(spark, data_dir))


def occupancy_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate estimated booked nights and revenue per district and detail snapshot."""
    return occupancy.compute_occupancy_by_district(_read_detail_fact(spark, data_dir))


def detail_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics per property segment in each city's latest detail snapshot."""
    return occupancy.compute_segment_performance(_read_detail_fact(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and the upper tail per snapshot, per city and overall."""
    return sketches.estimate_price_quantiles(read_listings(spark, data_dir))


def approx_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct host counts per snapshot, per city and overall from stored sketches."""
    table = create_empty_warehouse(spark).table("host_sketches")
    table.replace(sketches.build_host_sketches(read_listings(spark, data_dir)))
    return sketches.estimate_distinct_hosts(table.read())


def approx_dominant_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts that account for at least 0.5% of all rows."""
    return sketches.find_dominant_hosts(read_listings(spark, data_dir))
