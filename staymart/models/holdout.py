"""Holdout split and metrics reporting for model evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from staymart.sources.warehouse import StoredTable

logger = logging.getLogger(__name__)


def is_holdout() -> Column:
    """Flag every fifth listing ID. Splitting by listing prevents leakage across its snapshots."""
    return col("listing_id") % 5 == 0


def report_holdout(metrics: DataFrame, model_location: str) -> None:
    """Write one row of metrics to the `holdout` table under `model_location` and log it."""
    table = StoredTable(metrics.sparkSession, f"{model_location}/holdout")
    table.replace(metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info("Holdout of %s: %s", model_location, table.read().first().asDict())
