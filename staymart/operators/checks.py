"""Data quality checks. Each returns its violations, so clean data produces no rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, isnotnull, lag, lit, when

from staymart.functions.dates import utc_literal
from staymart.functions.keys import DISTRICT_SNAPSHOT_KEYS, SNAPSHOT_KEYS, district_key
from staymart.functions.literals import quote_identifier
from staymart.functions.numbers import SHARE_DECIMALS, relative_change
from staymart.operators.frames import union_tagged
from staymart.settings import DEFAULTS


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of `columns`. Parquet skips row groups without nulls."""
    return df.filter(
        " or ".join(f"{quote_identifier(name)} is null" for name in columns)
    )


def check_grain(
    df: DataFrame, keys: Sequence[str] = (*SNAPSHOT_KEYS, "listing_id")
) -> DataFrame:
    """Return duplicate keys with their `row_count`. Nulls compare as equal."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their `row_count`."""
    return check_grain(df.filter(isnotnull(column)), [column])


def check_references(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null foreign key has no match in `parent`."""
    non_null = df.filter(isnotnull(key))
    return non_null.join(parent.select(key), key, "left_anti")


def check_accepted(
    df: DataFrame, column: str, accepted: Sequence[str] | DataFrame
) -> DataFrame:
    """Return non-null values that are not in `accepted`, with their `row_count`.

    `accepted` is either a list of values or a DataFrame with the same column.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    if isinstance(accepted, DataFrame):
        return check_references(counts, accepted, column)
    return counts.filter(col(column).isNotNull() & ~col(column).isin(*accepted))


def check_prices(fact: DataFrame) -> DataFrame:
    """Return negative prices, and district snapshots with only outlier prices and so no median."""
    negative = fact.filter(col("price_eur") < 0).select(
        col("listing_snapshot_key").alias("violation_key"), "snapshot_date", "price_eur"
    )
    without_median = (
        fact.filter("has_price")
        .groupBy(*DISTRICT_SNAPSHOT_KEYS)
        .agg(every("is_price_outlier").alias("only_outliers"))
        .filter("only_outliers")
        .select(district_key().alias("violation_key"), "snapshot_date")
    )
    return union_tagged(
        {"negative_price": negative, "no_median": without_median}, "reason"
    )


def snapshot_sizes(listings: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the `listing_count` of each city snapshot from a batch or streaming DataFrame.

    For pre-aggregated input, `weight` names the column holding each row's listing count.
    """
    count = F.sum(weight) if weight else F.count("*")
    return listings.groupBy(*SNAPSHOT_KEYS).agg(count.alias("listing_count"))


def volume_change(counts: DataFrame) -> DataFrame:
    """Add the listing count of the city's previous snapshot and the unrounded relative change."""
    previous = lag("listing_count").over(
        Window.partitionBy("city").orderBy("snapshot_date")
    )
    lagged = counts.withColumn("previous_count", previous)
    return lagged.withColumn(
        "change_share", relative_change("listing_count", "previous_count")
    )


def volume_drift(
    counts: DataFrame, threshold: float = DEFAULTS.drift_limit
) -> DataFrame:
    """Compute each snapshot's volume change, flagging it if over `threshold` before rounding."""
    return volume_change(counts).withColumns(
        {
            "change_share": F.round("change_share", SHARE_DECIMALS),
            "is_warning": coalesce(F.abs("change_share") > threshold, lit(False)),
        }
    )


def check_volume_drift(
    listings: DataFrame,
    threshold: float = DEFAULTS.drift_limit,
    weight: str | None = None,
) -> DataFrame:
    """Return snapshots whose relative volume change exceeds `threshold`.

    This usually indicates an incomplete scrape rather than a real market change.
    """
    counts = snapshot_sizes(listings, weight)
    return volume_drift(counts, threshold).filter("is_warning").drop("is_warning")


def check_freshness(
    loads: DataFrame,
    now: datetime,
    warn_after: timedelta = timedelta(days=7),
    error_after: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return the age and status of the latest load, per city and overall.

    `loads` is any table with `city` and `loaded_at`, such as the load log. If there are no loads,
    the status is `error`.
    """
    per_city = loads.groupBy("city").agg(F.max("loaded_at").alias("last_loaded_at"))
    overall = per_city.agg(F.max("last_loaded_at").alias("last_loaded_at"))
    age = (utc_literal(now) - col("last_loaded_at")).cast("long")
    status = (
        when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return union_tagged({"city": per_city, "all": overall}, "level").select(
        "level",
        "city",
        "last_loaded_at",
        age.alias("age_seconds"),
        status.alias("status"),
    )
