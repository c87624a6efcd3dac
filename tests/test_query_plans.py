"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from staymart.operators import districts
from staymart.plans.quality import get_table_checks, build_quality_report
from staymart.queries import market, marts, quality, report
from staymart.queries.common import read_fact


@pytest.fixture
def plan_of(spark, samples, capsys):
    def explain(job):
        job(spark, f"{samples}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_price_trend_reads_five_columns_and_shuffles_only_counts(plan_of):
    plan = plan_of(marts.price_trend)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = re.findall(r"(\w+):", schema)
    assert columns == ["city", "snapshot_date", "district", "subdistrict", "price_eur"]
    assert count_shuffles(plan) == 2
    assert plan.index("partial_sum") < plan.index("hashpartitioning")
    assert "ObjectHashAggregate" not in plan


@pytest.mark.parametrize(
    "metrics", [districts.district_kpis, districts.build_district_profile]
)
def test_district_metrics_use_single_scan(plan_of, metrics):
    plan = plan_of(lambda spark, data_dir: metrics(read_fact(spark, data_dir)))
    assert plan.count("ReadSchema") == 1


def test_quality_checks_scan_fact_twice(spark, samples, capsys):
    tables = {
        "listing_fact": read_fact(spark, f"{samples}/sf0.001"),
        "area_dimension": spark.sql("select 'Alby|North' as district_key"),
    }
    build_quality_report(get_table_checks("listing_fact"), tables.get).explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("ReadSchema") == 2


def test_uncapped_price_windows_are_partitioned_by_band(plan_of):
    plan = plan_of(report.mean_median_diagnostics)
    partition_specs = re.findall(r"windowspecdefinition\(([^()]*) _value#\d+ ASC", plan)
    city_specs = [spec for spec in partition_specs if "district" not in spec]
    assert city_specs and all("_band" in spec for spec in city_specs)


def test_reporting_period_filter_is_pushed_down(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of(report.top_districts)
    )
    assert "GreaterThanOrEqual(snapshot_date,2026-06-01)" in pushed_filters
    assert "EqualTo(room_type,Entire home/apt)" in pushed_filters


def test_staging_does_not_shuffle(plan_of):
    assert count_shuffles(plan_of(marts.stage_listings)) == 0


def test_reweighting_iterations_share_one_shuffle(plan_of):
    assert count_shuffles(plan_of(report.coverage_adjusted_price)) == 2


@pytest.mark.parametrize(
    "job",
    [
        marts.report_fact,
        market.host_portfolios,
        quality.check_grain,
        report.price_index,
    ],
)
def test_job_avoids_single_partition_shuffle(plan_of, job):
    assert "SinglePartition" not in plan_of(job)
