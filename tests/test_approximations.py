"""Tests that sketches and confidence intervals stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from staymart.operators import diagnostics, sketches
from tests.rows import make_fact, make_priced_listings


@pytest.fixture(scope="module")
def many(spark):
    """Return enough rows to trigger sketch compaction; one host and one city hold a third each."""
    return spark.range(300_000, numPartitions=8).selectExpr(
        "string(least(id % 3, id % 5)) as city",
        "date_add(date'2026-01-01', int(id % 2)) as snapshot_date",
        "if(id % 7 = 0, null, exp(pmod(hash(id), 100000) / 1e4)) as price_eur",
        """case when id % 3 = 1 then 1 when id % 11 = 0 then null when id % 101 = 0 then 2
            when id % 173 = 0 then 3 else 10 + id div 4 end as host_id""",
    )


def get_group_rows(pdf, result):
    for column in ("city", "snapshot_date"):
        if result[column] is not None:
            pdf = pdf[pdf[column] == result[column]]
    return pdf


def test_price_quantile_rank_error_is_within_half_a_percent(many):
    pdf = many.toPandas()
    results = sketches.estimate_price_quantiles(many).collect()
    assert Counter(result.level for result in results) == {
        "snapshot": 6,
        "city": 3,
        "all": 1,
    }
    for result in results:
        prices = get_group_rows(pdf, result).price_eur.dropna()
        assert result.price_count == len(prices)
        for name, quantile in sketches.QUANTILES.items():
            assert (prices == result[name]).any()
            assert (prices <= result[name]).mean() == pytest.approx(quantile, abs=0.005)


def test_host_estimates_roll_up_without_double_counting(many):
    pdf = many.toPandas()
    results = sketches.estimate_distinct_hosts(
        sketches.build_host_sketches(many)
    ).collect()
    assert Counter(result.level for result in results) == {
        "snapshot": 6,
        "city": 3,
        "all": 1,
    }
    for result in results:
        hosts = get_group_rows(pdf, result).host_id.dropna()
        assert result.row_count == len(hosts)
        assert result.host_estimate == pytest.approx(hosts.nunique(), rel=0.05)


def test_finds_dominant_hosts_in_long_tailed_data(many):
    counts = many.toPandas().host_id.value_counts()
    total = counts.sum()
    assert counts[3] < 0.004 * total < 0.005 * total < counts[2]

    results = sketches.find_dominant_hosts(many).collect()
    assert sorted(result.host_id for result in results) == [1, 2]
    for result in results:
        assert result.total_rows == total
        assert result.row_estimate == pytest.approx(
            counts[result.host_id], abs=0.001 * total
        )


def test_median_confidence_intervals_match_bootstrap(spark):
    rng = np.random.default_rng(7)
    groups = {
        str(size): rng.lognormal(4.5, 0.5, size).round(2)
        for size in [*range(1, 41), 150]
    }
    groups["tied"] = rng.choice([50.0, 60.0, 70.0], 20)
    rows = [
        row
        for name, prices in groups.items()
        for row in make_priced_listings("2026-06-26", prices, district=name)
    ]

    results = diagnostics.median_confidence_interval(
        make_fact(spark, rows), ["district"]
    ).collect()
    assert len(results) == len(groups)
    for result in results:
        prices = groups[result.district]
        bootstrap_medians = np.median(rng.choice(prices, (20_000, len(prices))), axis=1)
        bounds = np.quantile(
            bootstrap_medians, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf"
        )
        assert (result.price_count, result.median_price) == (
            len(prices),
            np.median(prices),
        )
        assert (
            bounds[0] <= result.low <= bounds[1]
            and bounds[2] <= result.high <= bounds[3]
        )
