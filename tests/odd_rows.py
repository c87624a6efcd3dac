"""Synthetic edge-case rows to add to the sample tables. Some are intentionally malformed."""

from datetime import datetime

from tests.rows import day, make_listing, make_priced_listings

_LISTINGS = [
    # Zero, negative, half-cent and outlier-only medians, plus an intermediate date with no prices.
    *make_priced_listings("2025-03-01", [0.0, 0.0], district="Zero"),
    *make_priced_listings("2026-06-02", [10.0], district="Zero"),
    *make_priced_listings("2026-09-03", [-4.0, -2.0], district="Zero"),
    *make_priced_listings("2025-03-01", [99.99, 100.0], 10, district="Cents"),
    *make_priced_listings("2025-12-01", [None, None], 10, district="Cents"),
    *make_priced_listings(
        "2026-06-02", [0.29, 0.3, 1000.0, 1000.01], 10, district="Cents"
    ),
    *make_priced_listings("2026-06-30", [80.0], 10, district="Cents"),
    *make_priced_listings("2026-06-02", [5000.0, 12345678.5], 20, district="Dear"),
    # Ties at both ends of a ranking, and a district one priced row below the minimum for a card.
    *make_priced_listings(
        "2026-06-02", [999.0, 1000.0] * 15, 100, district="Twin \U0001f3e0"
    ),
    *make_priced_listings(
        "2026-06-02", [999.5] * 29 + [2000.0], 200, district="Twin Ａ"
    ),
    *make_priced_listings("2026-06-02", [1000.0] * 29, 300, district="Short"),
    # The missing-district placeholder used as a real name, and a district key collision.
    make_listing(30, "2026-06-02", 50.0, district=None),
    make_listing(31, "2026-06-02", 60.0, district="unbekannt"),
    make_listing(31, "2026-09-03", 66.0, district="unbekannt"),
    make_listing(
        32, "2026-06-02", 70.0, district="East|Quay", latitude=0.0004, longitude=-0.0
    ),
    make_listing(
        32, "2026-06-02", 75.0, city="Alby|East", district="Quay", latitude=3.0
    ),
    # Strings that need CSV quoting, must stay unquoted, or look numeric.
    make_listing(
        33, "2026-06-02", district='a;"b"\r\nc', subdistrict=" pad\\ ", room_type=None
    ),
    make_listing(34, "2026-06-02", district="", subdistrict="-1.50", room_type="x\ry"),
    make_listing(-(2**63), "2026-06-02", 1.0, city="#1 50%/town", availability_365=-1),
    make_listing(2**63 - 1, "2026-06-02", 2.0, city="", availability_365=400),
    # A snapshot with only null IDs, an update to null, duplicates, and a file arriving years late.
    *[make_listing(None, "2026-03-01", 40.0)] * 3,
    make_listing(40, "2025-12-01", 90.0, host_id=1, host_listings_count=2),
    make_listing(40, "2025-12-01", None, "2026-01-01", district=None),
    *[make_listing(40, "2026-09-03", 95.0, host_id=2, license="ab-1")] * 4,
    make_listing(40, "2014-09-07", 30.0, "2026-10-24T00:00:01.5", host_id=1),
    # Permit numbers that link hosts case-insensitively, and some that match no other host.
    make_listing(41, "2026-09-03", host_id=3, license="AB-1"),
    make_listing(42, "2026-09-03", host_id=4, license="ab-1 "),
    make_listing(43, "2026-09-03", host_id=5, license="Ä1"),
    make_listing(None, "2026-09-03", host_id=6, license="ä1"),
]

_DETAIL = [
    *[
        make_listing(
            40, "2025-12-01", 90.0, last_scraped=day("2026-09-03"), occupancy_l365d=0.0
        )
    ]
    * 2,
    make_listing(10, "2025-12-01", last_scraped=day("2025-02-28"), revenue_l365d=-5.0),
    make_listing(99, "2025-12-01", occupancy_l365d=3.5),
    make_listing(None, "2026-03-01"),
    make_listing(1, "2026-08-01", city="Nowhere"),
]

_FILES = {
    "vis/alby-2026-12-01-listings.csv": (
        '\ufeff"NAME",Price,ID,extra,last_review,minimum_nights,neighbourhood\r\n'
        '"#a,""b""\nc\\","$1,200.00",9223372036854775807,x,2026-02-30, 2.5 ,  \r\n'
        '"",-5,9223372036854775808,,2026-06,-2.5, North \r\n'
        "NULL,1.2.3,26.0,,2026-06-01,NaN,\u00a0"
    ),
    "vis/alby-2026-06-02-listings.csv": "id,price\n1,500\n",
    "vis/alby-2026-12-02-listings.csv": "id, price",
    "vis/alby-2026-02-30-listings.csv": "id\n1\n",
    "detail/ALBY/2026-12-01/listings.csv.gz": (
        "id,host_is_superhost,neighbourhood\n1,T,x\n2, t,y\n3,,\n"
    ),
    "hist/_a [1] 100%.csv": "ID,price,rate,neighbourhood\n1,10,20,North\n,11,21,\n",
    "hist/plain.csv": "id,price\n1,10\n",
}
_OVERRIDES = [
    ("price_eur", "id"),
    ("price_eur", "RATE"),
    ("price_eur", None),
    ("subdistrict", "absent"),
    ("unknown", "rate"),
    (None, "rate"),
    None,
]

EDGE_CASE_ROWS = {
    "listings_all": _LISTINGS,
    "listings_detail": _DETAIL,
    "landed_files": [
        {"file_path": path, "landed_at": datetime(2026, 12, 3), "content": content}
        for path, content in _FILES.items()
    ],
    "archive_manifest": [
        {
            "file_path": path,
            "city": "Alby",
            "snapshot_date": day(date),
            "overrides": overrides,
        }
        for path, date, overrides in [
            ("hist/_a [1] 100%.csv", "2013-01-01", _OVERRIDES),
            ("hist/plain.csv", "2013-02-01", None),
            ("hist", "2013-03-01", []),
        ]
    ],
    "neighbourhoods": [
        {"city": city, "neighbourhood_group": district, "neighbourhood": subdistrict}
        for city, district, subdistrict in [
            ("Alby", "East|Quay", "Dock"),
            ("Alby|East", "", "Quay"),
            ("Alby", 'a;"b"\r\nc', " pad\\ "),
            ("Alby", " ", "\u00a0"),
            ("Alby", None, None),
            ("#1 50%/town", "North", "NULL"),
            ("", "North", "#x,y"),
            ("..", None, "Up"),
        ]
    ],
    "cities": [
        {
            "city": "Alby",
            "slug": "alby",
            "base_date": day("2025-03-01"),
            "end_date": day("2026-06-30"),
        },
        {"city": "Nowhere", "slug": "nowhere", "span_years": 0.0},
    ],
    "room_types": [],
}
