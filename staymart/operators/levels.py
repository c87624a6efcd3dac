"""Aggregation at district and city level in a single pass.

Rows are aggregated by district first, and only those partial aggregates are rolled up to the city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Grouping keys that produce a row per city (`level` 'city', null district) and per district.
AREA_KEYS = ("level", "city", "district")


def aggregate_levels(
    df: DataFrame,
    keys: Sequence[str],
    partial_aggs: Sequence[Column],
    merge_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate by `keys`, at both city and district level if they include `AREA_KEYS`.

    `partial_aggs` are applied to the input rows, and `merge_aggs` combine their results.
    """
    if "level" not in keys or "level" in df.columns:
        return df.groupBy(*keys).agg(*partial_aggs)
    districts = df.groupBy(*(key for key in keys if key != "level")).agg(*partial_aggs)
    exploded = districts.selectExpr("*", "explode(array('city', 'district')) as level")
    both_levels = exploded.withColumn(
        "district", expr("if(level = 'district', district, null)")
    )
    return both_levels.groupBy(*keys).agg(*merge_aggs)
