import random
import struct
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from staymart.functions import dates, keys, numbers
from staymart.functions.literals import isin_filter
from tests.rows import day, make_df, values


def evaluate(spark, column, inputs, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, zip(inputs), f"x {data_type}")
        .select(column)
        .collect()
    ]


def test_rounded_share_matches_decimal_rounding(spark):
    expected = [
        (Decimal(numerator) / 800).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for numerator in range(801)
    ]
    shares = evaluate(spark, numbers.rounded_share("x", lit(800)), range(801), "long")
    assert shares == [float(share) for share in expected]


def test_half_rounds_away_from_zero_despite_floating_point_error(spark):
    inputs = [np.nextafter(99.995, 0), -np.nextafter(0.295, 0), 99.99499]
    assert evaluate(spark, numbers.round_half_up("x", 2), inputs, "double") == [
        100.0,
        -0.3,
        99.99,
    ]


def test_keys_use_placeholder_for_null_district_but_not_null_id(spark):
    df = make_df(
        spark,
        [
            ("Alby", None, day("2026-03-01"), 7),
            ("Alby", "North", day("2026-03-01"), None),
        ],
        "city string, district string, snapshot_date date, listing_id long",
    )
    keys_df = df.select(
        keys.district_key(), keys.listing_snapshot_key(), keys.listing_key()
    )
    assert [tuple(row) for row in keys_df.collect()] == [
        ("Alby|unbekannt", "Alby|2026-03-01|7", "Alby|7"),
        ("Alby|North", None, None),
    ]


def test_calendar_columns(spark):
    columns = F.struct(*dates.calendar_columns("x").values(), dates.quarter_key("x"))
    (result,) = evaluate(spark, columns, [day("2026-03-31")], "date")
    assert tuple(result) == ("März 2026", 2026, 1, 3, "2026-03", "2026-Q1")


def test_timezone_aware_datetime_is_stored_as_utc(spark):
    timestamp = datetime(2026, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, dates.utc_literal(timestamp), [""]) == [
        datetime(2025, 12, 31, 23)
    ]


def test_isin_filter_handles_arbitrary_strings(spark):
    # The second value simulates a SQL injection attempt.
    edge_cases = ["", "') or true --", "Groß\\", "${x}"]
    df = make_df(spark, zip([*edge_cases, "other"]), "x string")
    assert values(df.filter(isin_filter("x", edge_cases, "string")), "x") == sorted(
        edge_cases
    )
    assert df.filter(isin_filter("x", [], "string")).isEmpty()
