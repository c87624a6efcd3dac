import random
from itertools import product

from staymart.operators import relistings, supply
from staymart.sources.inputs import read_input
from tests.compare import run_sql
from tests.rows import make_listing, listings, values

SPRING = "2026-03-01"
SUMMER = "2026-06-01"
AUTUMN = "2026-09-01"
LINK_COLUMNS = ("closed_listing_id", "reopened_listing_id")


def make_home_listing(listing_id, snapshot, title, host=1, north_m=0.0, **overrides):
    latitude = None if north_m is None else 50 + north_m / 111_195
    coordinates = {"latitude": latitude, "longitude": 8.0}
    return make_listing(
        listing_id,
        snapshot,
        listing_name=title,
        host_id=host,
        **coordinates,
        **overrides,
    )


def test_matching_rules_link_only_listings_of_same_home(spark):
    rows = [
        # Relisted twice: first with a reformatted title, then by a different host.
        *[make_home_listing(1, SPRING, "Sunny loft, by the lock")] * 2,
        make_home_listing(2, SUMMER, "By the lock: SUNNY loft!", north_m=120),
        make_home_listing(3, AUTUMN, "Sunny loft by the lock", host=2),
        # Title changed under the same license; relisted without coordinates.
        make_home_listing(10, SPRING, "Old title", license="ab-1"),
        make_home_listing(11, SUMMER, None, license="AB-1"),
        make_home_listing(12, SPRING, "Blue door"),
        make_home_listing(13, AUTUMN, "Blue door", north_m=None),
        # Two nearby listings with the same title are disambiguated by host.
        make_home_listing(20, SPRING, "Studio", host=5),
        make_home_listing(21, SPRING, "Studio", host=6, north_m=10),
        make_home_listing(22, SUMMER, "Studio", host=6),
        make_home_listing(23, SUMMER, "Studio", host=5, north_m=10),
        # Non-matches: overlapping dates, too far apart, different city or license, no usable title.
        *[
            make_home_listing(30, SPRING, "Twin"),
            make_home_listing(30, SUMMER, "Twin"),
            make_home_listing(31, SUMMER, "Twin"),
        ],
        *[
            make_home_listing(32, SPRING, "Far"),
            make_home_listing(33, SUMMER, "Far", north_m=400),
        ],
        *[
            make_home_listing(34, SPRING, "Moved"),
            make_home_listing(35, SUMMER, "Moved", city="Birk"),
        ],
        *[
            make_home_listing(36, SPRING, "Den", license="x1"),
            make_home_listing(37, SUMMER, "Den", host=2, license="x2"),
        ],
        *[
            make_home_listing(38, SPRING, "!!"),
            make_home_listing(39, SUMMER, "??"),
            make_home_listing(None, AUTUMN, "Far"),
        ],
    ]
    links_df = relistings.match_relistings(listings(spark, rows))
    assert values(links_df, *LINK_COLUMNS) == [
        (1, 2),
        (2, 3),
        (10, 11),
        (12, 13),
        (20, 23),
        (21, 22),
    ]

    churn_df = supply.compute_listing_churn(
        relistings.apply_home_ids(listings(spark, rows[:4]), links_df)
    )
    churn_rows = values(
        churn_df, "snapshot_date", "new_count", "stayed_count", "left_count"
    )
    assert [row[1:] for row in churn_rows] == [(1, 0, 0), (0, 1, 0), (0, 1, 0)]


def test_large_group_of_similar_listings_is_fully_matched(spark):
    rng = random.Random(8)
    rows = [
        make_home_listing(
            listing_id,
            SPRING if listing_id < 500 else SUMMER,
            "Room",
            north_m=rng.uniform(0, 240),
        )
        for listing_id in range(900)
    ]
    closed_ids, reopened_ids = zip(
        *values(relistings.match_relistings(listings(spark, rows)), *LINK_COLUMNS)
    )
    assert len(set(closed_ids)) == 400 and max(closed_ids) < 500
    assert sorted(reopened_ids) == list(range(500, 900))


def test_distant_candidates_do_not_prevent_nearby_matches(spark):
    # Pairing in latitude order would put every closed and reopened pair at least 255 m apart.
    closed_offsets_m = [0] * 300 + [10] * 40
    reopened_offsets_m = [255] * 40 + [270] * 300
    rows = [
        make_home_listing(n, SPRING, "Room", north_m=offset)
        for n, offset in enumerate(closed_offsets_m)
    ]
    rows += [
        make_home_listing(n, SUMMER, "Room", north_m=offset)
        for n, offset in enumerate(reopened_offsets_m, 1000)
    ]
    closed_ids, reopened_ids = zip(
        *values(relistings.match_relistings(listings(spark, rows)), *LINK_COLUMNS)
    )
    assert (sorted(closed_ids), sorted(reopened_ids)) == (
        [*range(300, 340)],
        [*range(1000, 1040)],
    )


def test_rejected_candidate_with_same_title_does_not_prevent_valid_match(spark):
    rows = [
        make_home_listing(1, SPRING, "Den"),
        make_home_listing(3, AUTUMN, "Den", host=3, license="x3"),
    ]
    rows += [
        make_home_listing(2, snapshot, "Den", host=2, license="x2")
        for snapshot in (SPRING, SUMMER)
    ]
    assert values(
        relistings.match_relistings(listings(spark, rows)), *LINK_COLUMNS
    ) == [(1, 3)]


def is_plausible_match(old, new):
    same_host, same_title, same_license = (
        old[column] is not None and old[column] == new[column]
        for column in ("host_id", "listing_name", "license")
    )
    if old["snapshot_date"] >= new["snapshot_date"]:
        return False
    if None in (old["latitude"], new["latitude"]):
        return same_title and (same_host or same_license)
    attributes_match = same_host + same_title + same_license >= 2 or (
        same_title and None in (old["license"], new["license"])
    )
    return attributes_match and abs(old["latitude"] - new["latitude"]) * 111_195 <= 250


def test_matching_is_valid_and_maximal_on_random_listings(spark):
    choice = random.Random(2).choice
    rows = [
        make_home_listing(
            listing_id,
            choice([SPRING, SUMMER, AUTUMN]),
            choice(["Den", "Loft", "Room", None]),
            host=choice([None, 1, 2, 3, 4]),
            north_m=choice([None, *range(0, 1500, 70)]),
            license=choice([None, "a1", "b2", "c3"]),
        )
        for listing_id in range(200)
    ]
    links = values(relistings.match_relistings(listings(spark, rows)), *LINK_COLUMNS)
    closed_ids, reopened_ids = map(set, zip(*links))
    assert len(closed_ids) == len(reopened_ids) == len(links)
    assert all(
        is_plausible_match(rows[old_id], rows[new_id]) for old_id, new_id in links
    )
    unmatched_pairs = product(
        set(range(200)) - closed_ids, set(range(200)) - reopened_ids
    )
    assert not any(
        is_plausible_match(rows[old_id], rows[new_id])
        for old_id, new_id in unmatched_pairs
    )


def test_finds_all_unambiguous_relistings_in_sample(spark, samples):
    data_dir = f"{samples}/sf0.01"
    brute_force_sql = """
        with homes as (
            select city, listing_id, min(snapshot_date) as opened, max(snapshot_date) as closed,
                any_value(listing_name) as title, any_value(host_id) as host,
                any_value(latitude) as y, any_value(longitude) as x,
                count(distinct (listing_name, host_id, latitude, longitude)) = 1 as is_steady
            from listings_all where listing_id is not null group by city, listing_id
            qualify count(*) over (partition by city, title, host) = 2
        )
        select city, a.listing_id as closed_listing_id, b.listing_id as reopened_listing_id
        from homes as a join homes as b using (city, title, host)
        where a.is_steady and b.is_steady and a.closed < b.opened and regexp_matches(title, '[a-z]')
            and abs(a.y - b.y) < 0.0015 and abs(a.x - b.x) < 0.0015
    """
    expected_links = {
        tuple(row.values()) for row in run_sql(brute_force_sql, data_dir).to_pylist()
    }
    links_df = relistings.match_relistings(read_input(spark, data_dir, "listings_all"))
    assert len(expected_links) > 30 and expected_links <= set(
        values(links_df, "city", *LINK_COLUMNS)
    )
    invalid_condition = (
        "last_seen >= first_seen or distance_m > 250 or score not between 0 and 1"
    )
    assert links_df.filter(invalid_condition).isEmpty()
