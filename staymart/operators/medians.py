"""Exact medians that avoid collecting a group's rows in a single task.

Spark's `median` holds a group's values in one task's memory. Here rows are first aggregated into
a histogram, which allows map-side aggregation and spreads a skewed group over all tasks. Only the
histogram is then ranked. Prices and day counts have low cardinality, so it stays small even for a
huge group; for high-cardinality values, the ranking is also split into buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)

from staymart.functions.literals import quote_identifier
from staymart.operators.frames import union_all
from staymart.operators.levels import aggregate_levels

# Cumulative histogram columns: value, row count, inclusive cumulative count, group row count.
VALUE = "_value"
FREQUENCY = "_frequency"
THROUGH = "_through"
SIZE = "_size"

_MEASURE = "_measure"
_NON_NULL_FREQUENCY = f"if({VALUE} is null, null, {FREQUENCY})"
_BUCKETS_PER_LOG_UNIT = 4096


class MergeableAggregate(NamedTuple):
    """An aggregate that merges its own partial results, so it runs in the same pass as a median."""

    merge: Callable[[Column | str], Column]
    value: Column


def count_of(condition: Column | None = None) -> MergeableAggregate:
    """Count all rows, or only those matching `condition`."""
    one = lit(1)
    return MergeableAggregate(
        F.sum, one if condition is None else coalesce(when(condition, one), lit(0))
    )


def sum_of(value: Column) -> MergeableAggregate:
    """Sum the non-null values; the result is null if there are none."""
    return MergeableAggregate(F.sum, value)


def _window_specs(keys: Sequence[str], order: str) -> tuple[WindowSpec, WindowSpec]:
    """Return a running window and a full-partition window that share one sort."""
    ordered = Window.partitionBy(*keys).orderBy(order)
    return (
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def add_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's cumulative (`THROUGH`) and total (`SIZE`) count of non-null values."""
    running_window, full_window = _window_specs(keys, VALUE)
    row_count = F.sum(expr(_NON_NULL_FREQUENCY))
    return histogram.withColumns(
        {THROUGH: row_count.over(running_window), SIZE: row_count.over(full_window)}
    )


def _ranked_in_bands(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative counts, partitioning each group into narrow logarithmic buckets.

    An extra null-valued row per bucket carries the bucket's offset and the group's row count.
    """
    bucket = expr(
        f"floor(signum({VALUE}) * log1p(abs({VALUE})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    bucketed = histogram.withColumn("_band", bucket)
    bucket_keys = [*keys, "_band"]
    row_count = F.sum(expr(_NON_NULL_FREQUENCY))

    offset_window, group_window = _window_specs(keys, "_band")
    bucket_sizes = bucketed.groupBy(bucket_keys).agg(row_count.alias("_rows"))
    offsets = bucket_sizes.select(
        *bucket_keys,
        (F.sum("_rows").over(offset_window) - col("_rows")).alias("_below"),
        F.sum("_rows").over(group_window).alias(SIZE),
    )
    running_window, full_window = _window_specs(bucket_keys, VALUE)
    return union_all([bucketed, offsets]).withColumns(
        {
            THROUGH: F.max("_below").over(full_window) + row_count.over(running_window),
            SIZE: F.max(SIZE).over(full_window),
        }
    )


def build_cumulative_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with `FREQUENCY`, `THROUGH` and `SIZE`."""
    histogram = rows.groupBy(*keys, col(value_col).alias(VALUE)).agg(
        count("*").alias(FREQUENCY)
    )
    return add_cumulative_counts(histogram, keys)


def _value_at_rank_sql(rank_sql: str, predicate: str = "true") -> str:
    return f"min(if({predicate} and {THROUGH} >= {rank_sql}, {VALUE}, null))"


def value_at_rank(rank_sql: str) -> Column:
    """Aggregate a cumulative histogram to the value at a rank, given as a SQL expression."""
    return expr(_value_at_rank_sql(rank_sql))


def histogram_median(predicate: str = "true", over: Sequence[str] = ()) -> Column:
    """Return a cumulative histogram's median as an aggregate, or windowed by the keys in `over`."""
    window = (
        f" over (partition by {', '.join(map(quote_identifier, over))})" if over else ""
    )
    lower, upper = (
        _value_at_rank_sql(f"({SIZE} + {offset}) / 2", predicate) for offset in (0, 1)
    )
    return expr(f"{lower}{window} / 2 + {upper}{window} / 2")


def compute_group_medians(
    rows: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, Column],
    aggregates: Mapping[str, MergeableAggregate] | None = None,
    *,
    weight: str | None = None,
    colocate: Sequence[str] = (),
    tasks: int | None = None,
    open_ended: bool = False,
) -> DataFrame:
    """Compute exact, interpolated medians per group; null where a group has no values.

    Args:
        rows: The rows to aggregate.
        keys: The grouping columns, or those of `levels.AREA_KEYS`; null is a group of its own.
        medians: The values to take the median of, by output name. Nulls are skipped.
        aggregates: Additional aggregates to compute in the same pass, by output name.
        weight: For pre-aggregated input, the column holding each row's source row count.
        colocate: A subset of the keys to partition by, so a downstream window avoids a shuffle.
        tasks: The number of partitions for unbucketed ranking; by default Spark decides.
        open_ended: Rank in buckets. Set this if a group's values have unbounded cardinality.
    """
    aggregates = aggregates or {}
    values = [value.cast("double") for value in medians.values()]
    if len(values) == 1:
        measure_cols = [lit(0).alias(_MEASURE), values[0].alias(VALUE)]
    else:
        measure_cols = [posexplode(array(values)).alias(_MEASURE, VALUE)]
    frequency = col(weight) if weight else lit(1)
    is_first_measure = f"{_MEASURE} = 0"

    unpivoted = rows.select(
        *(key for key in keys if key in rows.columns),
        *measure_cols,
        frequency.alias(FREQUENCY),
        *(agg.value.alias(name) for name, agg in aggregates.items()),
    ).filter(f"{is_first_measure} or {VALUE} is not null")
    merge_exprs = [F.sum(FREQUENCY).alias(FREQUENCY)]
    merge_exprs += [agg.merge(name).alias(name) for name, agg in aggregates.items()]
    histogram = aggregate_levels(
        unpivoted, [*keys, _MEASURE, VALUE], merge_exprs, merge_exprs
    )
    if open_ended:
        ranked = _ranked_in_bands(histogram, [*keys, _MEASURE])
    else:
        partition_keys = colocate or keys or [_MEASURE]
        repartitioned = (
            histogram.repartition(tasks, *partition_keys)
            if tasks
            else histogram.repartition(*partition_keys)
        )
        ranked = add_cumulative_counts(repartitioned, [*keys, _MEASURE])
    return ranked.groupBy(*keys).agg(
        *(
            histogram_median(f"{_MEASURE} = {index}").alias(name)
            for index, name in enumerate(medians)
        ),
        *(
            agg.merge(
                expr(f"if({is_first_measure}, {quote_identifier(name)}, null)")
            ).alias(name)
            for name, agg in aggregates.items()
        ),
    )
