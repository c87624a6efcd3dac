"""Price indices that control for changes in the listing mix.

Spark aggregates the rows to sums per pair of dates or room types. These are sufficient statistics
for least squares, so each city's linear system stays small regardless of listing or district count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    ln,
    try_divide,
)

from staymart.functions.keys import DISTRICT_KEYS, DISTRICT_SNAPSHOT_KEYS, SNAPSHOT_KEYS
from staymart.functions.prices import has_valid_price, is_comparable
from staymart.operators.frames import join_null_safe, union_all
from staymart.operators.medians import count_of, compute_group_medians
from staymart.operators.observations import listing_window, deduplicate_listings
from staymart.sources.scratch import materialize


def _consecutive_price_pairs(fact: DataFrame) -> DataFrame:
    """Pair each comparable positive price with the listing's previous such price and its date."""
    comparable = deduplicate_listings(fact).where(
        is_comparable() & (col("price_eur") > 0)
    )
    return comparable.select(
        *SNAPSHOT_KEYS,
        "price_eur",
        lag("snapshot_date").over(listing_window()).alias("previous_date"),
        lag("price_eur").over(listing_window()).alias("previous_price"),
    )


def same_listing_price_change(fact: DataFrame) -> DataFrame:
    """Compare consecutive snapshots by median same-listing price ratio and by ratio of medians."""
    pairs = materialize(_consecutive_price_pairs(fact), "price-steps")
    city_window = Window.partitionBy("city").orderBy("snapshot_date")
    overall = compute_group_medians(
        pairs, SNAPSHOT_KEYS, {"level": col("price_eur")}, colocate=["city"]
    ).select(
        *SNAPSHOT_KEYS,
        lag("snapshot_date").over(city_window).alias("previous_date"),
        try_divide("level", lag("level").over(city_window)).alias("overall_ratio"),
    )
    interval_keys = [*SNAPSHOT_KEYS, "previous_date"]
    matched = compute_group_medians(
        pairs.dropna(subset="previous_date"),
        interval_keys,
        {"matched_ratio": col("price_eur") / col("previous_price")},
        {"matched_count": count_of()},
        open_ended=True,
    )
    joined = overall.dropna(subset="previous_date").join(matched, interval_keys, "left")
    matched_count = coalesce("matched_count", lit(0)).alias("matched_count")
    return joined.select(
        *interval_keys, matched_count, "matched_ratio", "overall_ratio"
    )


def _solve_index(
    normal: np.ndarray, unweighted: np.ndarray, moments: np.ndarray, n_dates: int
) -> np.ndarray:
    """Solve the normal equations and convert the leading log date effects to a base-100 index.

    The index is NaN where it is not identifiable. That depends only on which cells exist, so it is
    checked on the `unweighted` equations, whose numerical rank is unaffected by skewed counts.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(unweighted)
    null_space = eigenvectors[:, eigenvalues < 1e-10 * max(eigenvalues[-1], 1.0)]
    effects = np.linalg.solve(
        normal + max(normal.max(), 1.0) * null_space @ null_space.T, moments
    )
    is_identifiable = np.abs(null_space[:n_dates] - null_space[0]).sum(axis=1) < 1e-6
    return np.where(
        is_identifiable, 100 * np.exp(effects[:n_dates] - effects[0]), np.nan
    )


def _fit_repeat_index(pairs: pd.DataFrame) -> pd.DataFrame:
    codes, dates = pd.factorize(
        pd.concat([pairs.snapshot_date, pairs.previous_date]), sort=True
    )
    later, earlier = np.eye(len(dates))[codes.reshape(2, -1)]
    design = later - earlier
    counts = pairs.pair_count.to_numpy()
    moments = design.T @ pairs.log_ratio_sum.to_numpy()
    index = _solve_index(
        design.T * counts @ design, design.T @ design, moments, len(dates)
    )
    return pd.DataFrame(
        {
            "city": pairs.city.iloc[0],
            "snapshot_date": dates,
            "pair_count": (later + earlier).astype(np.int64).T @ counts,
            "repeat_index": index,
        }
    )


def repeat_price_index(fact: DataFrame) -> DataFrame:
    """Fit a repeat-sales index per city to consecutive prices of the same listings.

    Follows Bailey, Muth and Nourse (1963). The index is null for dates that are not connected to
    the city's first date by a chain of price pairs.
    """
    log_ratio = ln("price_eur") - ln("previous_price")
    pairs = (
        _consecutive_price_pairs(fact)
        .dropna(subset="previous_date")
        .groupBy(*SNAPSHOT_KEYS, "previous_date")
        .agg(count("*").alias("pair_count"), F.sum(log_ratio).alias("log_ratio_sum"))
    )
    schema = "city string, snapshot_date date, pair_count bigint, repeat_index double"
    return pairs.groupBy("city").applyInPandas(_fit_repeat_index, schema)


def _hedonic_equations(cells: DataFrame) -> DataFrame:
    """Build the entries of each city's normal equations for the date and room type effects.

    Demeaning within districts absorbs any number of district fixed effects. Entries are `weighted`
    by price count or unweighted (`plain`), and the diagonal of `moment` holds the right-hand side.
    """
    effects = (
        "array(struct(snapshot_date day, null room), struct(null day, room_type room))"
    )
    exploded = cells.withColumn("row", explode(expr(effects)))
    cross_products = exploded.withColumn("column", explode(expr(effects))).selectExpr(
        "city",
        "row",
        "column",
        "prices as weighted",
        "1D as plain",
        "logs as moment",
        "prices",
    )

    def sum_cells(grouped: GroupedData, prefix: str = "") -> DataFrame:
        sums = {"prices": F.sum("prices"), "cells": count("*"), "logs": F.sum("logs")}
        return grouped.agg(
            *(total.alias(prefix + name) for name, total in sums.items())
        )

    row_totals = sum_cells(exploded.groupBy(*DISTRICT_KEYS, "row"))
    column_totals = sum_cells(
        exploded.groupBy(*DISTRICT_KEYS, col("row").alias("column")), "of_"
    )
    with_district_totals = join_null_safe(
        row_totals, sum_cells(cells.groupBy(*DISTRICT_KEYS), "all_"), DISTRICT_KEYS
    )
    corrections = join_null_safe(
        with_district_totals, column_totals, DISTRICT_KEYS
    ).selectExpr(
        *("city", "row", "column"),
        "-prices * (of_prices / all_prices) as weighted",
        "-cells * (of_cells / all_cells) as plain",
        "-prices * (all_logs / all_prices) as moment",
    )
    entries = (
        union_all([cross_products, corrections]).groupBy("city", "row", "column").sum()
    )
    return entries.select("city", "row.*", "column.*", *entries.columns[3:]).toDF(
        *(
            "city",
            "day",
            "room",
            "other_day",
            "other_room",
            "weighted",
            "plain",
            "moment",
            "prices",
        )
    )


def _fit_hedonic_index(entries: pd.DataFrame) -> pd.DataFrame:
    codes, dates = pd.factorize(pd.concat([entries.day, entries.other_day]), sort=True)
    room_types = pd.concat([entries.room, entries.other_room])[codes < 0]
    codes[codes < 0] = len(dates) + pd.factorize(room_types, use_na_sentinel=False)[0]
    matrices = np.zeros((4, codes.max() + 1, codes.max() + 1))
    matrices[:, *codes.reshape(2, -1)] = entries[
        ["weighted", "plain", "moment", "prices"]
    ].T
    weighted, unweighted, moments, price_counts = matrices
    return pd.DataFrame(
        {
            "city": entries.city.iloc[0],
            "snapshot_date": dates,
            "price_count": price_counts.diagonal()[: len(dates)].astype(np.int64),
            "hedonic_index": _solve_index(
                weighted, unweighted, moments.diagonal(), len(dates)
            ),
        }
    )


def hedonic_price_index(fact: DataFrame) -> DataFrame:
    """Fit a hedonic index per city by regressing log price on date, district and room type.

    The index is null for dates whose effect is confounded with a district or room type effect.
    """
    cells = (
        fact.where(has_valid_price() & (col("price_eur") > 0))
        .groupBy(*DISTRICT_SNAPSHOT_KEYS, "room_type")
        .agg(count("*").alias("prices"), F.sum(ln("price_eur")).alias("logs"))
    )
    schema = "city string, snapshot_date date, price_count bigint, hedonic_index double"
    equations = _hedonic_equations(materialize(cells, "cells"))
    return equations.groupBy("city").applyInPandas(_fit_hedonic_index, schema)
