"""Utilities for merging half-open text ranges (spans) and removing them from text."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    collect_set,
    concat,
    element_at,
    expr,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from staymart.llm.corpus import KEY, bind_once

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def run_boundaries(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[np.ndarray]:
    """Return masks for the first and last range in each run of overlapping or adjacent ranges.

    All inputs must be sorted in ascending order.
    """
    is_run_start = np.ones(len(groups), bool)
    is_run_start[1:] = (groups[1:] != groups[:-1]) | (starts[1:] > stops[:-1])
    return [is_run_start, np.roll(is_run_start, -1)]


def union_per_document(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into sorted, disjoint `spans`.

    With starts and stops sorted separately, a gap precedes each start that exceeds the previous
    stop, regardless of how the ranges nest.
    """
    distinct = collect_set(struct("start", "stop"))
    sorted_bounds = [
        sort_array(distinct[name]).alias(f"{name}s") for name in ("start", "stop")
    ]
    starts = "filter(starts, (start, n) -> n = 0 or start > stops[n - 1])"
    stops = "filter(stops, (stop, n) -> (get(starts, n + 1) <= stop) is not true)"
    spans = expr(
        f"zip_with({starts}, {stops}, (a, b) -> struct(a as start, b as stop))"
    )
    return ranges.groupBy(KEY).agg(*sorted_bounds).select(*KEY, spans.alias("spans"))


def runs_per_document(ranges: DataFrame, extra_cols: Iterable[str] = ()) -> DataFrame:
    """Group each document's disjoint ranges into `runs`: arrays of adjacent ranges in text order."""

    def split_into_runs(spans: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            has_gap = get(spans, index)["start"] > get(spans, index - 1)["stop"]
            return coalesce(has_gap, lit(True))

        def split_at(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, size(bounds))
            return transform(
                ends, lambda end, i: F.slice(spans, bounds[i] + 1, end - bounds[i])
            )

        return bind_once(F.filter(sequence(lit(0), size(spans)), is_boundary), split_at)

    sorted_spans = sort_array(collect_set(struct("start", "stop", *extra_cols)))
    return ranges.groupBy(KEY).agg(
        bind_once(sorted_spans, split_into_runs).alias("runs")
    )


def covering_span(run: Column) -> Column:
    """Return the single span that covers a run."""
    return struct(run[0]["start"].alias("start"), array_max(run["stop"]).alias("stop"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def total_length(spans: Column | str) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, s: acc + s["stop"] - s["start"]
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from a string or binary column, returning a string."""

    def concat_remaining(full_text: Column) -> Column:
        def slice_before(span: Column, index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["stop"], lit(0))
            return substring(full_text, start + 1, span["start"] - start).cast("string")

        suffix = substr(full_text, element_at(spans, -1)["stop"] + 1).cast("string")
        return concat(array_join(transform(spans, slice_before), ""), suffix)

    return when(size(spans) > 0, bind_once(text, concat_remaining)).otherwise(
        text.cast("string")
    )
