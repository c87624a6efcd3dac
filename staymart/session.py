"""Spark session setup and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Data can be heavily skewed by city, district or host, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording each expression's Python call site costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates several hundred classes; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few hundred date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("staymart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def get_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown, so row and value counts use Parquet footers.

    Pushdown is not enabled globally because it is only correct for `countable_by_footers` tables.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def submit[T](
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], T]
) -> Future[T]:
    """Submit an action to the pool, propagating the caller's context variables and job group."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
