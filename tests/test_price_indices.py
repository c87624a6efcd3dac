"""Tests comparing the fitted price indices with a row-level least-squares reference."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest

from staymart.models import price_indices
from staymart.models.price_indices import hedonic_price_index, repeat_price_index
from staymart.settings import ENTIRE_HOME
from tests.rows import make_fact, make_listing, values

DATES = ["2025-03-01", "2025-06-01", "2025-09-01", "2025-12-01"]


def make_random_panel():
    rng = random.Random(5)
    rows = []
    for listing_id in range(60):
        district = rng.choice(["North", "South", None])
        room_type = rng.choice([ENTIRE_HOME, ENTIRE_HOME, "Private room", None])
        for snapshot in sorted(rng.sample(DATES, rng.randint(1, 4))):
            price = rng.choice([None, 0.0, 5000.0, *[rng.uniform(30, 300)] * 9])
            rows.append(
                make_listing(
                    listing_id, snapshot, price, district=district, room_type=room_type
                )
            )
    return rows


def filter_valid_prices(rows):
    return [row for row in rows if row["price_eur"] and row["price_eur"] <= 1000]


def date_dummies(row):
    return np.array(
        [str(row["snapshot_date"]) == snapshot for snapshot in DATES], float
    )


def fit_least_squares_index(design_matrix, log_targets):
    date_effects = np.linalg.lstsq(np.array(design_matrix, float), log_targets)[0][
        : len(DATES)
    ]
    return list(100 * np.exp(date_effects - date_effects[0]))


def test_repeat_index_matches_least_squares(spark):
    rows = make_random_panel()
    entire_homes = [
        row for row in filter_valid_prices(rows) if row["room_type"] == ENTIRE_HOME
    ]
    pairs = [
        (prev, curr)
        for prev, curr in pairwise(entire_homes)
        if prev["listing_id"] == curr["listing_id"]
    ]
    design_matrix = [date_dummies(curr) - date_dummies(prev) for prev, curr in pairs]
    log_ratios = [
        math.log(curr["price_eur"] / prev["price_eur"]) for prev, curr in pairs
    ]
    disconnected_rows = [
        make_listing(100, "2026-03-01", 50.0),
        make_listing(100, "2026-06-01", 60.0),
    ]

    result_df = repeat_price_index(
        make_fact(spark, rows + rows[:20] + disconnected_rows)
    )
    _, pair_counts, index = zip(
        *values(result_df, "snapshot_date", "pair_count", "repeat_index")
    )
    assert list(pair_counts) == [*np.abs(design_matrix).sum(axis=0), 1, 1]
    assert index[:4] == pytest.approx(
        fit_least_squares_index(design_matrix, log_ratios), rel=1e-10
    )
    assert index[4:] == (None, None)


def test_hedonic_index_matches_least_squares(spark):
    rows = make_random_panel()
    rows += rows[:20]
    categories = sorted(
        {(column, row[column]) for row in rows for column in ("district", "room_type")},
        key=str,
    )
    design_matrix = [
        [*date_dummies(row), *(row[column] == value for column, value in categories)]
        for row in filter_valid_prices(rows)
    ]
    log_prices = [math.log(row["price_eur"]) for row in filter_valid_prices(rows)]
    confounded_rows = [
        make_listing(100, "2026-03-01", 50.0, district="Only then"),
        make_listing(101, "2026-06-01", 50.0, room_type="Only then"),
    ]

    result_df = hedonic_price_index(
        make_fact(
            spark, [*rows, *confounded_rows, make_listing(1, price=9.0, city="Birk")]
        )
    )
    index = [
        row[-1] for row in values(result_df, "city", "snapshot_date", "hedonic_index")
    ]
    assert index[:4] == pytest.approx(
        fit_least_squares_index(design_matrix, log_prices), rel=1e-10
    )
    assert index[4:] == [None, None, 100]


def test_hedonic_fit_input_stays_small_with_many_districts(plain_spark, monkeypatch):
    original_fit = price_indices._fit_hedonic_index

    def fit_with_size_check(entries):
        assert len(entries) <= (2 + 1) ** 2
        return original_fit(entries)

    monkeypatch.setattr(price_indices, "_fit_hedonic_index", fit_with_size_check)
    rows = [
        make_listing(
            listing_id,
            snapshot,
            (20 + listing_id % 300) * factor,
            district=str(listing_id),
        )
        for listing_id in range(3000)
        for snapshot, factor in zip(DATES, (1.0, 1.25))
    ]
    index = values(hedonic_price_index(make_fact(plain_spark, rows)), "hedonic_index")
    assert index == pytest.approx([100, 125], rel=1e-10)
