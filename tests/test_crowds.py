import random
from collections import defaultdict
from itertools import product
from math import cos, hypot, radians

from staymart.operators.crowds import (
    CLOSE,
    MAX_SPARSE_ENDPOINTS,
    METRES_PER_DEGREE,
    SPARSE,
    split_dense_blocks,
)

MEMBER_SCHEMA = "id int, block bigint, is_closing boolean, day int, latitude double, longitude double"


def make_member(is_closing, north_m, east_m, block=0, day=None):
    lat_offset = north_m / METRES_PER_DEGREE
    lon_offset = east_m / METRES_PER_DEGREE / cos(radians(50))
    return (
        block,
        is_closing,
        int(not is_closing) if day is None else day,
        50 + lat_offset,
        8 + lon_offset,
    )


def compute_final_blocks(spark, members):
    """Return the (closing IDs, opening IDs) of each block after splitting, grouped by state."""
    members_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(members)], MEMBER_SCHEMA
    )
    blocks_by_state = {SPARSE: [], CLOSE: []}
    for state, state_df in split_dense_blocks(members_df.coalesce(1), 250).items():
        blocks = defaultdict(lambda: ([], []))
        for row in state_df.collect():
            blocks[row.block][not row.is_closing].append(row.id)
        blocks_by_state[state] = list(blocks.values())
    return blocks_by_state


def get_candidate_pairs(blocks):
    return {pair for sides in blocks for pair in product(*sides)}


def test_splitting_keeps_pairs_within_radius_and_prunes_most_others(spark):
    rng = random.Random(3)
    # Two diagonal streets 268 m apart, with a few listings on the second shifted towards the first.
    offsets = [rng.uniform(-150, 150) for _ in range(800)]
    members = [make_member(True, offset, -offset) for offset in offsets[:400]]
    members += [
        make_member(False, 190 + offset, 190 - offset) for offset in offsets[400:795]
    ]
    members += [
        make_member(False, 175 + offset, 175 - offset) for offset in offsets[795:]
    ]

    def distance(closing_id, opening_id):
        (*_, y0, x0), (*_, y1, x1) = members[closing_id], members[opening_id]
        return hypot(y1 - y0, (x1 - x0) * cos(radians(y0))) * METRES_PER_DEGREE

    expected_pairs = {
        pair for pair in product(range(400), range(400, 800)) if distance(*pair) <= 250
    }
    blocks = compute_final_blocks(spark, members)
    assert expected_pairs and get_candidate_pairs(
        blocks[CLOSE]
    ) <= expected_pairs <= get_candidate_pairs(blocks[CLOSE] + blocks[SPARSE])
    assert all(min(map(len, sides)) <= MAX_SPARSE_ENDPOINTS for sides in blocks[SPARSE])
    assert len(get_candidate_pairs(blocks[SPARSE])) < 400 * 400 / 4


def test_dense_blocks_are_accepted_or_pruned_by_bounding_box(spark):
    within_radius = [
        make_member(True, 0, 0, block=1),
        make_member(False, 249, 0, block=1),
    ]
    too_far = [make_member(True, 0, 0, block=2), make_member(False, 251, 0, block=2)]
    too_early = [
        make_member(True, 0, 0, block=3),
        make_member(False, 0, 0, block=3, day=0),
    ]
    missing_coords = [make_member(True, 0, 0, block=4), (4, False, 1, None, 99.0)]
    mixed = [
        make_member(is_closing, north_m, 0, block=5)
        for is_closing, north_m in product([True, False], [0, 251])
    ]
    members = [*within_radius, *too_far, *too_early, *missing_coords, *mixed] * 50

    blocks = compute_final_blocks(spark, members)
    sizes = sorted(
        (members[closing_ids[0]][0], len(closing_ids), len(opening_ids))
        for closing_ids, opening_ids in blocks[CLOSE]
    )
    assert sizes == [(1, 50, 50), (4, 50, 50), (5, 50, 50), (5, 50, 50)]
    assert blocks[SPARSE] == []
