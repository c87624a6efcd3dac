"""Spatial blocking to match nearby closings and openings without cross joining dense blocks.

A block has closings on one side and openings on the other. The bounding boxes of the two sides give
lower and upper bounds on all pairwise distances. Blocks entirely outside the search radius are
pruned, and blocks entirely within it need no pairwise distance checks. The rest are bisected until
one side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_if,
    explode,
    expr,
    get,
    greatest,
    hypot,
    least,
    lit,
    radians,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from staymart.operators.frames import union_all
from staymart.sources.scratch import materialize, release

METRES_PER_DEGREE = 111_195.0
# Terminal block states: one side has at most `MAX_SPARSE_ENDPOINTS`, or all pairs are in range.
SPARSE, CLOSE = "sparse", "close"
MAX_SPARSE_ENDPOINTS = 16

_UNDECIDED = "undecided"
_AXES = ("latitude", "longitude")


def distance_metres(delta_lat: Column, delta_lon: Column, lon_scale: Column) -> Column:
    """Convert an offset in degrees to a distance in metres, scaling longitude by `lon_scale`."""
    return hypot(delta_lat, delta_lon * lon_scale) * METRES_PER_DEGREE


def _value_range(value: Column, condition: Column) -> Column:
    filtered = when(condition, value)
    return struct(F.min(filtered).alias("low"), F.max(filtered).alias("high"))


def _bounding_box(side_filter: Column) -> Column:
    has_coordinates = side_filter & expr("latitude + longitude is not null")
    return struct(
        count_if(side_filter).alias("ends"),
        _value_range(col("day"), side_filter).alias("day"),
        _value_range(F.abs(cos(radians("latitude"))), has_coordinates).alias("scale"),
        *(_value_range(col(axis), has_coordinates).alias(axis) for axis in _AXES),
    )


def _box_edge(box: Column, is_closing: bool, axis: int) -> Column:
    """Return an edge's width and a `cut` that keeps both halves non-empty, even for tiny widths."""
    low = box[_AXES[axis]]["low"]
    high = box[_AXES[axis]]["high"]
    midpoint = low / 2 + high / 2
    return struct(
        (high - low).alias("width"),
        lit(is_closing).alias("is_closing"),
        lit(axis).alias("axis"),
        when(midpoint > low, midpoint).otherwise(high).alias("cut"),
    )


def _classify_blocks(endpoints: DataFrame, radius_m: float) -> DataFrame:
    """Prune blocks by date and distance; return each remaining block's `state` and `widest` edge."""
    old = col("old")
    new = col("new")
    is_closing = col("is_closing")

    def distance_bound(bound: str, opposite: str) -> Column:
        deltas = (
            greatest(
                old[a][bound] - new[a][opposite],
                new[a][bound] - old[a][opposite],
                lit(0),
            )
            for a in _AXES
        )
        return zeroifnull(distance_metres(*deltas, old["scale"][bound]))

    state = (
        when(least(old["ends"], new["ends"]) <= MAX_SPARSE_ENDPOINTS, SPARSE)
        .when(distance_bound("high", "low") <= radius_m, CLOSE)
        .otherwise(_UNDECIDED)
    )
    edges = (
        _box_edge(box, box is old, axis)
        for box in (old, new)
        for axis in range(len(_AXES))
    )
    return (
        endpoints.groupBy("block")
        .agg(
            _bounding_box(is_closing).alias("old"),
            _bounding_box(~is_closing).alias("new"),
        )
        .filter(
            expr("old.day.low < new.day.high")
            & (distance_bound("low", "high") <= radius_m)
        )
        .select("block", state.alias("state"), greatest(*edges).alias("widest"))
    )


def _bisect_blocks(endpoints: DataFrame) -> DataFrame:
    """Split the side with the `widest` edge in two and replicate the other side to both halves."""
    in_upper_half = get(array(*_AXES), col("widest.axis")) >= col("widest.cut")
    is_split_side = col("is_closing") == col("widest.is_closing")
    halves = explode(
        when(is_split_side, array(in_upper_half)).otherwise(lit([False, True]))
    )
    return endpoints.withColumn("half", halves).withColumn(
        "block", xxhash64("block", "half")
    )


def split_dense_blocks(endpoints: DataFrame, radius_m: float) -> dict[str, DataFrame]:
    """Split dense blocks and return the endpoints by state: `SPARSE` and, if present, `CLOSE`.

    Each endpoint has a `block`, `is_closing`, a `day` and coordinates. Within a block, either all
    endpoints have coordinates, or one side has none and is treated as always in range. Each closing
    still shares a block with every later opening within `radius_m` from its original block.
    """
    columns = endpoints.columns
    levels = []
    states = [{_UNDECIDED, SPARSE}]
    while _UNDECIDED in states[-1]:
        block_states = materialize(_classify_blocks(endpoints, radius_m), "crowds")
        levels.append(materialize(endpoints.join(block_states, "block"), "crowds"))
        states.append(
            {state for (state,) in block_states.select("state").distinct().collect()}
        )
        release(block_states)
        endpoints = _bisect_blocks(
            levels[-1].filter(col("state") == _UNDECIDED)
        ).select(columns)
    classified = union_all(levels)
    final_states = set().union(*states) - {_UNDECIDED}
    return {
        state: classified.filter(col("state") == state).select(columns)
        for state in sorted(final_states)
    }
