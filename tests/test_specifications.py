"""Tests that built-in jobs match their SQL specifications on sample data plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from staymart.queries import (
    estimates,
    market,
    report,
)
from staymart.queries.common_sql import FACT, OBSERVATIONS, OBSERVED_FACT
from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import EDGE_CASE_ROWS

# SQL for the expected output keys of jobs whose values are checked by other tests.
_OBSERVATIONS = f"select city, snapshot_date, listing_id from {OBSERVATIONS}"
_ROLLUP = """
    select city, snapshot_date from listings_all where {} is not null
    group by rollup (city, snapshot_date)
"""
KEYS = {
    report.median_price_uncertainty: f"""
        select distinct city, district, snapshot_date from {FACT} where comparable is not null
    """,
    market.home_churn: "select distinct city, snapshot_date from listings_all",
    market.approx_price_quantiles: _ROLLUP.format("price_eur"),
    market.approx_host_counts: _ROLLUP.format("host_id"),
    estimates.repeat_listing_price_index: f"""
        select distinct city, snapshot_date from {OBSERVED_FACT} where comparable > 0
        qualify count(*) over (partition by city, listing_id) > 1
    """,
    estimates.hedonic_price_index: f"""
        select distinct city, snapshot_date from {FACT} where valid > 0
    """,
    estimates.location_zones: """
        select distinct city, listing_id from listings_all
        where listing_id is not null and latitude + longitude is not null
    """,
    estimates.impute_missing_prices: _OBSERVATIONS,
    estimates.occupancy_model: _OBSERVATIONS,
    estimates.delisting_risk: _OBSERVATIONS,
}


@pytest.fixture(scope="module")
def data_dir(samples, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, rows in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(f"{samples}/sf0.001/{name}.parquet")
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
        )
        pq.write_table(combined_table, input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield a future per selected job with its rows and the plans of its result and writes."""
    plans = ContextVar("plans")
    original_write = DataFrameWriter.parquet

    def record_plan(df):
        plans.get([]).append(df._jdf.queryExecution().sparkPlan().toString())

    def write_spy(writer, *args, **kwargs):
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run_job(job):
        plans.set([])
        result_df = job(spark, data_dir)
        record_plan(result_df)
        return result_df.toArrow(), "".join(plans.get())

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(3) as pool:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        yield {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


def assert_scalable(plan):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("job", KEYS)
def test_job_returns_every_key_once(job, outcomes, data_dir):
    actual, plan = outcomes[job].result()
    expected = run_sql(KEYS[job], data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert_scalable(plan)
