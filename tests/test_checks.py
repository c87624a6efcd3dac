from datetime import datetime, timedelta

from staymart.operators import checks
from staymart.plans import quality
from staymart.settings import Settings
from tests.rows import (
    make_fact,
    make_df,
    make_listing,
    listings,
    make_priced_listings,
    values,
)


def test_volume_drift_threshold_is_exclusive(spark):
    sizes = {"Alby": 130, "Birk": 131, "Cove": 70, "Dale": 69}
    rows = [
        row
        for city, size in sizes.items()
        for snapshot, count in (("2026-03-01", 100), ("2026-06-01", size))
        for row in make_priced_listings(snapshot, [None] * count, city=city)
    ]
    drift_df = checks.check_volume_drift(listings(spark, rows))
    assert values(drift_df, "city", "change_share") == [("Birk", 0.31), ("Dale", -0.31)]


def test_freshness_thresholds_are_exclusive(spark):
    now = datetime(2026, 10, 1)
    week = timedelta(days=7)
    month = timedelta(days=30)
    second = timedelta(seconds=1)
    ages = [-1.5 * second, week + 0.9 * second, week + second, month, month + second]
    loads = [(city, now - age) for city, age in zip("abcde", ages)]
    report = checks.check_freshness(
        make_df(spark, loads, "city string, loaded_at timestamp_ntz"), now
    )
    assert values(report, "city", "age_seconds", "status") == [
        (None, -1, "pass"),
        ("a", -1, "pass"),
        ("b", 604_800, "pass"),
        ("c", 604_801, "warn"),
        ("d", 2_592_000, "warn"),
        ("e", 2_592_001, "error"),
    ]


def test_freshness_reports_error_for_empty_input(spark):
    report = checks.check_freshness(listings(spark, []), datetime(2026, 10, 1))
    assert values(report, *report.columns) == [("all", None, None, None, "error")]


def test_table_checks_detect_injected_violations(spark):
    orphan_outlier = make_listing(2, price=2000.0, district="Lost")
    rows = [
        make_listing(1, price=-5.0),
        make_listing(1),
        make_listing(None),
        orphan_outlier,
    ]
    tables = {
        "listing_fact": make_fact(spark, rows),
        "area_dimension": make_df(spark, [("Alby|North",)], "district_key string"),
    }
    suite = quality.get_table_checks("listing_fact")
    report = quality.build_quality_report(suite, tables.get)
    actual = {
        (row.column_name, row.check_kind): (row.failures, row.status)
        for row in report.collect()
    }
    assert actual == {
        ("listing_snapshot_key", "not_null"): (1, "error"),
        ("listing_snapshot_key", "unique"): (1, "error"),
        ("listing_id", "not_null"): (1, "error"),
        ("district_key", "not_null"): (0, "pass"),
        ("snapshot_date", "not_null"): (0, "pass"),
        ("district_key", "relationships"): (1, "error"),
        ("price_eur", "prices"): (2, "error"),
    }
    for check in suite:
        assert (
            quality.find_violations(check, tables.get).count()
            == actual[check.column, check.kind][0]
        )


def test_volume_drift_only_warns_and_respects_configured_threshold(spark):
    doubled_df = listings(
        spark,
        [
            make_listing(1, "2026-03-01"),
            *make_priced_listings("2026-06-01", [None, None]),
        ],
    )
    suite = [check for check in quality.SOURCE_CHECKS if check.kind == "volume_drift"]
    for limit, status in ((0.3, "warn"), (1.0, "pass")):
        report = quality.build_quality_report(
            suite, lambda _: doubled_df, Settings(drift_limit=limit)
        )
        assert values(report, "status") == [status]
