"""Approximate monitoring metrics from mergeable sketches of bounded size.

A single scan builds one sketch per city snapshot; coarser levels only merge sketches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from staymart.functions.keys import SNAPSHOT_KEYS

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A rank error of about 0.15% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2000
# 2^14 registers: a standard error of 0.8%.
_HOST_SKETCH_BITS = 14


def _roll_up_sketches(sketches: DataFrame, *merge_exprs: Column) -> DataFrame:
    """Roll up per-snapshot sketches to the `level`s 'snapshot', 'city' and 'all'.

    Each level is merged from the one below, so the final aggregation handles few sketches.
    """
    city_sketches = sketches.groupBy("city").agg(*merge_exprs)
    level = when(grouping("city") == 0, "city").otherwise("all").alias("level")
    rollups = city_sketches.rollup("city").agg(level, *merge_exprs)
    snapshot_sketches = sketches.withColumn("level", lit("snapshot"))
    return snapshot_sketches.unionByName(rollups, allowMissingColumns=True)


def estimate_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate price quartiles and p99, outliers included, per snapshot, per city and overall."""
    sketches = (
        listings.filter(col("price_eur").isNotNull())
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("price_count"),
            kll_sketch_agg_double("price_eur", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged = _roll_up_sketches(
        sketches,
        F.sum("price_count").alias("price_count"),
        kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = kll_sketch_get_quantile_double("sketch", lit(list(QUANTILES.values())))
    return merged.select(
        "level",
        *SNAPSHOT_KEYS,
        "price_count",
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def build_host_sketches(listings: DataFrame) -> DataFrame:
    """Build a persistable HyperLogLog `sketch` of the host ids in each city snapshot."""
    return (
        listings.filter(col("host_id").isNotNull())
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("host_id", _HOST_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts per snapshot, per city and overall.

    Needs only the output of `build_host_sketches`; unlike exact distinct counts, sketches merge.
    """
    merged = _roll_up_sketches(
        sketches,
        F.sum("row_count").alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = hll_sketch_estimate("sketch").alias("host_estimate")
    return merged.select("level", *SNAPSHOT_KEYS, "row_count", estimate)


def find_dominant_hosts(
    listings: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all hosts with at least `min_share` of rows, and none below `min_share - tolerance`.

    A frequent-items sketch is built in one pass without shuffling the rows. It is sized for an
    error below half the tolerance, and the threshold lies halfway between the two bounds.
    """
    threshold = min_share - tolerance / 2
    max_items_tracked = lit(math.ceil(10 / tolerance))
    top_k = call_function(
        "approx_top_k", "host_id", lit(math.ceil(2 / threshold)), max_items_tracked
    )
    summary = listings.filter(col("host_id").isNotNull()).agg(
        top_k.alias("frequent"), count("*").alias("total_rows")
    )
    hosts = summary.select(
        inline("frequent").alias("host_id", "row_estimate"), "total_rows"
    )
    return hosts.filter(col("row_estimate") >= threshold * col("total_rows"))
