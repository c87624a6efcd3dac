"""Unions and joins for tables in which null is a key value like any other."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from staymart.functions.literals import quote_identifier


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames, matched by column name; a column that a frame lacks is null."""
    frames = list(frames)
    if len(frames) < 2:
        return frames[0]
    # Each union analyses all of its inputs again, so they are paired up instead of chained.
    half = len(frames) // 2
    return union_all(frames[:half]).unionByName(
        union_all(frames[half:]), allowMissingColumns=True
    )


def union_tagged(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """All rows of all frames, each with its frame's name in the column `tag`."""
    return union_all(frame.withColumn(tag, lit(name)) for name, frame in frames.items())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner or left join in which null matches null. The keys appear once."""
    twins = {key: f"_right_{key}" for key in keys}
    equal = expr(
        " and ".join(
            f"{quote_identifier(key)} <=> {quote_identifier(twins[key])}"
            for key in keys
        )
    )
    return left.join(right.withColumnsRenamed(twins), equal, how).drop(*twins.values())


def combine_aggregates(keys: Sequence[str], *aggregates: DataFrame) -> DataFrame:
    """Put aggregates of one grain side by side: a null-safe full join in a single shuffle."""
    stacked = union_all(aggregates)
    measures = [name for name in stacked.columns if name not in keys]
    return stacked.groupBy(*keys).agg(*(F.max(name).alias(name) for name in measures))
