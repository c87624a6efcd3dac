"""Host ownership metrics. Listings can be heavily skewed by host, so they are pre-aggregated."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    translate,
    trunc,
    when,
)

from staymart.functions.dates import quarter_key
from staymart.functions.keys import LISTING_KEYS, SNAPSHOT_KEYS
from staymart.functions.prices import valid_price
from staymart.operators.components import connected_components
from staymart.operators.medians import count_of, compute_group_medians, sum_of
from staymart.operators.observations import (
    drop_null_listing_ids,
    get_latest_rows,
    deduplicate_listings,
)
from staymart.sources.scratch import materialize


def _drop_null_hosts(df: DataFrame) -> DataFrame:
    return df.filter("host_id is not null")


def compute_host_portfolios(fact: DataFrame) -> DataFrame:
    """Summarize each host's portfolio across cities, using each listing's latest row per quarter."""
    group_keys = ["host_id", "quarter"]
    by_quarter = drop_null_listing_ids(fact).withColumns(
        {"quarter": trunc("snapshot_date", "quarter"), "price": valid_price()}
    )
    latest = _drop_null_hosts(
        get_latest_rows(
            by_quarter, [*LISTING_KEYS, "quarter"], "snapshot_date", "loaded_at"
        )
    )

    # Aggregate by price and by city separately, so even the largest host produces few rows.
    counts = latest.groupingSets(
        [[*group_keys, "price"], [*group_keys, "city"]], *group_keys, "price", "city"
    ).agg(count("*").alias("listings"), count_if("is_entire_home").alias("homes"))
    is_city_row = isnotnull("city")
    totals = {
        "listing_count": sum_of(when(is_city_row, col("listings"))),
        "city_count": count_of(is_city_row),
        "entire_home_count": sum_of(when(is_city_row, col("homes"))),
    }
    median_cols = {"median_price": col("price")}
    portfolios = compute_group_medians(
        counts, group_keys, median_cols, totals, weight="listings", colocate=["host_id"]
    )
    previous_count = lag("listing_count").over(
        Window.partitionBy("host_id").orderBy("quarter")
    )
    return portfolios.select(
        "host_id",
        quarter_key("quarter").alias("snapshot_quarter"),
        *totals,
        *median_cols,
        (col("listing_count") - previous_count).alias("listing_change"),
    )


def compute_host_concentration(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute host concentration and count commercial flag mismatches per snapshot.

    `concentration_index` is the Herfindahl index. Hosts are grouped by portfolio size, which
    leaves only a few rows per snapshot to rank.
    """
    hosts = (
        _drop_null_hosts(deduplicate_listings(fact))
        .groupBy(*SNAPSHOT_KEYS, "host_id")
        .agg(count("*").alias("size"), count_if("is_commercial_host").alias("flagged"))
    )
    histogram = hosts.groupBy(*SNAPSHOT_KEYS, "size").agg(
        count("*").alias("hosts"), F.sum("flagged").alias("flagged")
    )
    size = col("size")
    host_count = col("hosts")
    flagged = col("flagged")
    larger_hosts = (
        F.sum(host_count).over(Window.partitionBy(*SNAPSHOT_KEYS).orderBy(size.desc()))
        - host_count
    )
    ranked = histogram.withColumn(
        "in_top", least(host_count, greatest(top_n - larger_hosts, lit(0)))
    )

    listings = size * host_count
    total = F.sum(listings)
    return ranked.groupBy(*SNAPSHOT_KEYS).agg(
        total.alias("listing_count"),
        F.sum(host_count).alias("host_count"),
        (F.sum(when(size > 1, listings).otherwise(0)) / total).alias(
            "multi_listing_share"
        ),
        (F.sum(size * col("in_top")) / total).alias(f"top{top_n}_share"),
        (F.sum(size**2 * host_count) / total**2).alias("concentration_index"),
        F.sum(when(size > 1, listings - flagged).otherwise(flagged)).alias(
            "flag_mismatches"
        ),
    )


def normalize_permit_number() -> Column:
    """Return the ASCII-lowercased licence, or null if it has no digit (e.g. 'not needed')."""
    lowercased = translate("license", ascii_uppercase, ascii_lowercase)
    return when(col("license").rlike("[0-9]"), lowercased)


def build_host_edges(listings: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) between hosts that share a listing id or permit within a city.

    Each host is linked only to the lowest host id for that listing or permit, avoiding all pairs.
    """
    identifiers = posexplode(
        array(col("listing_id").cast("string"), normalize_permit_number())
    )
    links = (
        _drop_null_hosts(listings)
        .select("city", identifiers.alias("kind", "tie"), "host_id")
        .dropna()
    )
    join_keys = ["city", "kind", "tie"]
    shared_keys = (
        links.groupBy(join_keys)
        .agg(F.min("host_id").alias("a"), F.max("host_id").alias("highest"))
        .filter(col("a") < col("highest"))
    )
    return links.join(materialize(shared_keys, "ties"), join_keys).select(
        "a", col("host_id").alias("b")
    )


def find_operator_groups(listings: DataFrame) -> DataFrame:
    """Group hosts into connected components of `build_host_edges`, labelled by lowest host id."""
    components = connected_components(build_host_edges(listings))
    operators = components.groupBy("component").agg(
        F.min("node").alias("operator_id"), count("*").alias("host_count")
    )
    members = components.join(materialize(operators, "operators"), "component")
    hosts = _drop_null_hosts(listings).select("host_id").distinct()
    return hosts.join(
        members.withColumnRenamed("node", "host_id"), "host_id", "left"
    ).select(
        "host_id",
        coalesce("operator_id", "host_id").alias("operator_id"),
        coalesce("host_count", lit(1)).alias("host_count"),
    )
