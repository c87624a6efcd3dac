"""Record linkage between closed listings and the same homes relisted under a new id.

Coordinates are jittered per listing and titles are not unique, so no single column identifies a
home. Endpoints (closings and openings) are blocked on shared attributes. Within a block they are
paired chronologically, last in, first out (LIFO), which yields one candidate per listing
regardless of block size. Candidates are then validated, and the best for both sides become links.

Blocks with a rejected or outranked candidate are matched again. Once progress slows, they are split
spatially (see `crowds`) into blocks where every candidate is valid, and blocks with so few rows on
one side that each closing can pick its best opening. No plausible pair is left with both endpoints
unmatched. False matches remain possible among nearby listings with the same title.
"""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    create_map,
    datediff,
    explode,
    expr,
    lag,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    radians,
    regexp_extract_all,
    row_number,
    struct,
    when,
    xxhash64,
)

from staymart.functions.keys import LISTING_KEYS, listing_key
from staymart.operators.components import connected_components
from staymart.operators.crowds import (
    CLOSE,
    METRES_PER_DEGREE,
    SPARSE,
    split_dense_blocks,
    distance_metres,
)
from staymart.operators.frames import union_all
from staymart.operators.hosts import normalize_permit_number
from staymart.operators.numbering import number_rows
from staymart.operators.observations import drop_null_listing_ids
from staymart.sources.scratch import materialize, materialize_result, release

MAX_DISTANCE_M = 250.0

_CLOSED = "closed_listing_id"
_REOPENED = "reopened_listing_id"
_MATCH_COLUMNS = ("host_id", "title", "permit", "latitude", "longitude")


def _get_listing_endpoints(listings: DataFrame) -> DataFrame:
    """Return two rows per listing: its attributes on its first and last (`is_closing`) `day`.

    The full title is normalized to ignore case, punctuation and word order. Title and permit are
    each hashed together with the city.
    """
    attribute_cols = ("host_id", "listing_name", "license", "latitude", "longitude")
    observation = struct(
        col("snapshot_date").alias("day"), "loaded_at", *attribute_cols
    )
    first_and_last = array(F.min(observation), F.max(observation)).alias("ends")
    spans = drop_null_listing_ids(listings).groupBy(*LISTING_KEYS).agg(first_and_last)
    endpoints = spans.select(*LISTING_KEYS, posexplode("ends").alias("side", "end"))
    tokens = regexp_extract_all(
        lower("end.listing_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    tokenized = endpoints.select(*LISTING_KEYS, "side", "end.*", tokens.alias("words"))
    return tokenized.withColumn("permit", normalize_permit_number()).selectExpr(
        *LISTING_KEYS,
        "side = 1 as is_closing",
        "day",
        "host_id",
        "if(size(words) > 0, xxhash64(city, sort_array(words)), null) as title",
        "if(permit is null, null, xxhash64(city, 'permit', permit)) as permit",
        "latitude",
        "longitude",
    )


def _explode_match_keys(endpoints: DataFrame) -> DataFrame:
    """Explode each endpoint into one row per non-null match key (`clue`): title and permit."""
    return endpoints.withColumn("clue", explode(array("title", "permit"))).filter(
        "clue is not null"
    )


def _filter_matchable_endpoints(endpoints: DataFrame) -> DataFrame:
    """Keep closings with a later opening, and openings with an earlier closing, per match key."""
    date_bounds = endpoints.groupBy("clue").agg(
        expr("min(if(is_closing, day, null)) as first_closing"),
        expr("max(if(is_closing, null, day)) as last_opening"),
    )
    matchable_keys = materialize(
        date_bounds.filter("first_closing < last_opening"), "relistings"
    )
    in_date_range = "if(is_closing, day < last_opening, day > first_closing)"
    return (
        endpoints.join(matchable_keys, "clue")
        .filter(in_date_range)
        .select(endpoints.columns)
    )


def _grid_cell_exprs(reach_m: float) -> list[str]:
    """Return SQL for a point's cell in four offset grids; points within `reach_m` share a cell."""
    height = 2 * reach_m / METRES_PER_DEGREE
    cells = []
    for lat_offset, lon_offset in product((0.0, 0.5), repeat=2):
        row = f"floor(latitude / {height} + {lat_offset})"
        width = f"{height} / greatest(cos(radians((abs(double({row})) + 1) * {height})), 0.01)"
        cells.append(
            f"{lat_offset}, {lon_offset}, {row}, floor(longitude / ({width}) + {lon_offset})"
        )
    return cells


def _assign_blocks(endpoints: DataFrame, reach_m: float) -> DataFrame:
    """Return one row per endpoint and `block`; `kind` indexes the blocking rule, strictest first.

    A closing and a later opening in the same block are a plausible match unless they are too far
    apart, and every plausible pair shares a block.
    """
    is_title_key = "clue = title"
    has_host = "host_id is not null"
    has_permit = "permit is not null"
    missing_coords = "latitude + longitude is null"
    sides = ("is_closing", "not is_closing")
    strong_title_rules = [
        (f"{is_title_key} and {has_host}", "host_id"),
        (f"{is_title_key} and {has_permit}", "permit"),
    ]
    spatial_rules = [
        (has_host, "host_id"),
        strong_title_rules[1],
        *(
            (f"{is_title_key} and ({side} or permit is null)", f"'{side}'")
            for side in sides
        ),
    ]
    blocking_rules = [
        (f"{predicate} and not {missing_coords}", f"{key}, {cell}")
        for (predicate, key), cell in product(spatial_rules, _grid_cell_exprs(reach_m))
    ]
    blocking_rules += [
        (f"{predicate} and ({side} or {missing_coords})", f"{key}, '{side}'")
        for (predicate, key), side in product(strong_title_rules, sides)
    ]
    blocks = array(
        [
            expr(f"if({predicate}, xxhash64(clue, {key}), null)")
            for predicate, key in blocking_rules
        ]
    )
    return endpoints.select("*", posexplode(blocks).alias("kind", "block")).filter(
        "block is not null"
    )


def _endpoint_struct() -> Column:
    return struct("listing_id", "day", *_MATCH_COLUMNS)


def _match_pairs_lifo(members: DataFrame) -> DataFrame:
    """Pair each opening with the latest unmatched closing in its block.

    Closings push onto a stack and openings pop from it. Stack depth is derived from daily counts,
    so each row's level is computed without any task processing the whole block.
    """
    batch_keys = ["block", "day", "is_closing"]
    members = number_rows(
        members, [*batch_keys, "latitude", "longitude", "listing_id"], "place"
    )
    delta = when(col("is_closing"), col("size")).otherwise(-col("size"))
    depth = F.sum(delta).over(Window.partitionBy("block").orderBy("day", "is_closing"))
    batches = members.groupBy(batch_keys).agg(
        count("*").alias("size"), F.min("place").alias("first")
    )
    offsets = batches.select(
        *batch_keys, (least(depth, depth - delta) - col("first")).alias("floor")
    )

    with_levels = members.join(offsets, batch_keys).withColumn(
        "level", col("floor") + col("place")
    )
    previous = lag(_endpoint_struct()).over(
        Window.partitionBy("block", "level", "city").orderBy(*batch_keys[1:])
    )
    paired = with_levels.withColumns({"old": previous, "new": _endpoint_struct()})
    return paired.filter("not is_closing and old is not null")


def _join_pairs_within_blocks(members: DataFrame) -> DataFrame:
    closings = members.filter("is_closing").withColumn("old", _endpoint_struct())
    openings = members.filter("not is_closing").select(
        "block", "city", _endpoint_struct().alias("new")
    )
    return closings.join(openings, ["block", "city"]).filter("old.day < new.day")


def _score_candidates(proposals: DataFrame, max_distance_m: float) -> DataFrame:
    """Return candidate pairs with match features, an `is_credible` flag and a 0-1 `score`."""
    old, new = col("old"), col("new")
    lat_delta, lon_delta = (new[axis] - old[axis] for axis in ("latitude", "longitude"))
    distance = distance_metres(lat_delta, lon_delta, cos(radians(old["latitude"])))
    same_host, same_title, same_permit = (
        coalesce(old[name] == new[name], lit(False))
        for name in ("host_id", "title", "permit")
    )
    permits_differ = coalesce(old["permit"] != new["permit"], lit(False))
    is_strong_match = (
        (same_host & same_title)
        | (same_host & same_permit)
        | (same_title & same_permit)
    )
    is_plausible = when(distance.isNull(), same_title & is_strong_match).otherwise(
        (distance <= max_distance_m)
        & (is_strong_match | (same_title & ~permits_differ))
    )
    proximity = coalesce(1 - distance / max_distance_m, lit(0.0))
    match_count = (
        same_host.cast("int") + same_title.cast("int") + same_permit.cast("int")
    )
    return proposals.select(
        "city",
        old["listing_id"].alias("closed_listing_id"),
        new["listing_id"].alias("reopened_listing_id"),
        old["day"].alias("last_seen"),
        new["day"].alias("first_seen"),
        distance.alias("distance_m"),
        same_host.alias("same_host"),
        same_title.alias("same_title"),
        same_permit.alias("same_permit"),
        ((match_count + proximity) / 4).alias("score"),
        struct(-match_count, "kind", datediff(new["day"], old["day"])).alias(
            "preference"
        ),
        coalesce(is_plausible, lit(False)).alias("is_credible"),
        "clue",
    )


def _generate_candidates(
    free: DataFrame, reach_m: float, in_whole_blocks: bool
) -> DataFrame:
    """Generate scored candidate pairs from the unmatched endpoints in `free`.

    Split blocks yield a candidate for every match key that has a plausible pair.
    """
    members = _assign_blocks(free, reach_m)
    if in_whole_blocks:
        return _score_candidates(_match_pairs_lifo(members), reach_m)
    matchers = {CLOSE: _match_pairs_lifo, SPARSE: _join_pairs_within_blocks}
    split_blocks = split_dense_blocks(members, reach_m)
    pairs = union_all(matchers[state](blocks) for state, blocks in split_blocks.items())
    return _score_candidates(pairs, reach_m).filter("is_credible")


def _select_best_matches(candidates: DataFrame) -> DataFrame:
    """Keep the best candidate per closing, then the best remaining candidate per opening.

    LIFO pairs from one blocking rule never conflict, so ranking by rule resolves dense blocks in
    a single pass.
    """
    for id_col in (_CLOSED, _REOPENED):
        order_cols = ("preference", xxhash64(_CLOSED, _REOPENED), _CLOSED, _REOPENED)
        rank = row_number().over(
            Window.partitionBy(id_col, "city").orderBy(*order_cols)
        )
        candidates = candidates.withColumn("rank", rank).filter("rank = 1")
    return candidates.drop("rank", "preference", "is_credible", "clue")


def _get_unmatched_endpoints(
    free: DataFrame, links: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Return unmatched endpoints whose match key produced candidates and could produce more."""
    ids_by_side = create_map(lit(True), _CLOSED, lit(False), _REOPENED)
    matched = links.select(
        "city", explode(ids_by_side).alias("is_closing", "listing_id")
    )
    match_keys = materialize(proposals.select("clue").distinct(), "relistings")
    unmatched = free.join(match_keys, "clue", "left_semi").join(
        matched, matched.columns, "left_anti"
    )
    return _filter_matchable_endpoints(unmatched)


def match_relistings(
    listings: DataFrame, max_distance_m: float = MAX_DISTANCE_M
) -> DataFrame:
    """Match closed listings to their relistings; a listing appears at most once on each side.

    The new listing first appears after the old one was last seen, within `max_distance_m`, with
    the same title or the same host and permit. Without coordinates, the title and either the host
    or the permit must match. If only the title matches, permits must not differ.
    """
    checkpoint = partial(
        materialize_result, listings.sparkSession, purpose="relistings"
    )
    unmatched = checkpoint(
        lambda: _filter_matchable_endpoints(
            _explode_match_keys(
                materialize(_get_listing_endpoints(listings), "relistings")
            )
        )
    )
    matches = []
    unmatched_count = unmatched.count()
    in_whole_blocks = True
    while unmatched_count or not matches:
        candidates = checkpoint(
            partial(_generate_candidates, unmatched, max_distance_m, in_whole_blocks)
        )
        matches.append(
            materialize(
                _select_best_matches(candidates.filter("is_credible")), "relistings"
            )
        )
        previous = unmatched
        unmatched = checkpoint(
            partial(_get_unmatched_endpoints, unmatched, matches[-1], candidates)
        )
        release(previous, candidates)
        previous_count = unmatched_count
        unmatched_count = unmatched.count()
        in_whole_blocks = in_whole_blocks and unmatched_count < 0.9 * previous_count
    return union_all(matches)


def resolve_home_ids(links: DataFrame) -> DataFrame:
    """Map each linked listing to its `home_id`, the id under which the home was first listed."""
    date_col_by_id_col = {
        "closed_listing_id": "last_seen",
        "reopened_listing_id": "first_seen",
    }
    edges = links.select([listing_key(id_col) for id_col in date_col_by_id_col]).toDF(
        "a", "b"
    )
    nodes = union_all(
        links.select(listing_key(id_col), id_col, "city", date_col).toDF(
            "node", *LISTING_KEYS, "day"
        )
        for id_col, date_col in date_col_by_id_col.items()
    )
    # Links only go forward in time, so the number of snapshot dates bounds a component's size.
    components = nodes.join(connected_components(edges), "node")
    first_id = min_by("listing_id", "day").over(Window.partitionBy("component"))
    return components.select(*LISTING_KEYS, first_id.alias("home_id")).distinct()


def apply_home_ids(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each relisting's id with the home's original id to keep its history continuous."""
    home_ids = materialize(resolve_home_ids(links), "relistings")
    joined = listings.join(home_ids, list(LISTING_KEYS), "left")
    return joined.withColumn("listing_id", coalesce("home_id", "listing_id")).drop(
        "home_id"
    )
