"""DuckDB reference queries for the warehouse tables."""

from staymart.queries.common_sql import FACT, month_label, rounded, share
from staymart.queries.loading_sql import RAW_AREAS

_ATTRIBUTES = """
    room_type, room_type_de, room_category, is_entire_home, is_commercial_host, host_id,
    host_listings_count, price_eur, has_price, is_price_outlier, min_nights, availability_365,
    review_count, reviews_ltm, reviews_per_month, last_review_date, latitude, longitude
"""
_CALENDAR = """
    year(snapshot_date)::int as snapshot_year, quarter(snapshot_date)::int as snapshot_quarter,
    month(snapshot_date)::int as snapshot_month
"""

LABELLED_FACT = f"(select * from {FACT} left join room_types using (room_type))"
FACT_COLUMNS = f"""
    listing_snapshot_key, district_key, listing_id, city, snapshot_date, district, subdistrict,
    analysis_level, {_ATTRIBUTES}
"""
LISTING_FACT = f"select {FACT_COLUMNS} from {LABELLED_FACT}"

STAGED_LISTINGS = """
    select loaded.* exclude (loaded_at), coalesce(district, subdistrict) as analysis_district,
        if(district is null, 'neighbourhood', 'neighbourhood_group') as analysis_level,
        room_type_de, room_category, price_eur is not null as has_price,
        room_type = 'Entire home/apt' as is_entire_home,
        (host_listings_count > 1) is true as is_commercial_host
    from listings_all as loaded left join room_types using (room_type)
"""

STAGED_AREAS = (
    f"select *, coalesce(district, subdistrict) as analysis_district from ({RAW_AREAS})"
)

AREA_DIMENSION = f"""
    with listed as (
        select city, analysis_district as district, count(distinct subdistrict) as subdistrict_count
        from ({STAGED_AREAS}) group by city, analysis_district
    )
    select city || '|' || district as district_key, city, district, subdistrict_count,
        {rounded("favg(latitude)", 6)} as centroid_latitude,
        {rounded("favg(longitude)", 6)} as centroid_longitude
    from listed left join {FACT} using (city, district) group by all
"""
_AREA_ATTRIBUTES = f"""(
    select distinct on (district_key) * exclude (city, district) from ({AREA_DIMENSION})
    order by district_key, city
)"""

SNAPSHOT_DIMENSION = f"""
    select distinct dense_rank() over (order by snapshot_date) as snapshot_key, snapshot_date,
        {month_label()} as snapshot_label, {_CALENDAR},
        strftime(snapshot_date, '%Y-%m') as snapshot_sort
    from listings_all
"""

_HOSTS = "count(distinct host_id)"
_COMMERCIAL_HOSTS = "count(distinct if(is_commercial_host, host_id, null))"
_METRICS = {
    "listing_count": "count(*)",
    "entire_home_count": "count(*) filter (is_entire_home)",
    "entire_home_share": share("is_entire_home"),
    "listings_with_price": "count(price_eur)",
    "price_coverage_share": share("has_price"),
    "median_price_eur": rounded("median(valid)", 2),
    "avg_price_eur": rounded("avg(valid)", 2),
    "price_outlier_count": "count(price_eur) - count(valid)",
    "avg_availability_365": rounded("avg(availability_365)", 1),
    "avg_reviews_ltm": rounded("avg(reviews_ltm)", 1),
    "host_count": _HOSTS,
    "commercial_host_count": _COMMERCIAL_HOSTS,
    "commercial_host_share": rounded(f"{_COMMERCIAL_HOSTS} / nullif({_HOSTS}, 0)", 4),
    "listings_from_commercial_hosts_share": share("is_commercial_host"),
}
_AVAILABILITY = {
    "active_count": "count(*) filter (availability_365 > 0)",
    "median_availability_365": "median(availability_365)",
    "avg_availability_active": rounded(
        "avg(if(availability_365 > 0, availability_365, null))", 1
    ),
    "share_availability_zero": share("availability_365 = 0"),
    "share_availability_1_89": share("availability_365 between 1 and 89"),
    "share_availability_90_299": share("availability_365 between 90 and 299"),
    "share_availability_300plus": share("availability_365 >= 300"),
}


def _district_metrics_sql(metrics: dict[str, str], fact: str = FACT) -> str:
    columns = ", ".join(
        f"{expression} as {name}" for name, expression in metrics.items()
    )
    return f"select district_key, city, district, snapshot_date, {columns} from {fact} group by all"


DISTRICT_KPIS = _district_metrics_sql(_METRICS)
_PROFILE = f"""(
    select *, {month_label()} as snapshot_label, rank() over (
        order by district_key, snapshot_date, district nulls last, city
    ) as district_snapshot_id
    from ({_district_metrics_sql(_METRICS | _AVAILABILITY)})
)"""
_IDENTITY_COLUMNS = (
    "district_snapshot_id, district_key, city, district, snapshot_date, snapshot_label"
)

_PREFIXED_METRICS = ", ".join(f"{name} as district_{name}" for name in """
        listing_count entire_home_count entire_home_share listings_with_price price_coverage_share
        median_price_eur avg_price_eur price_outlier_count avg_availability_365
        median_availability_365 share_availability_zero share_availability_300plus
        avg_availability_active avg_reviews_ltm host_count commercial_host_count
        commercial_host_share
    """.split())
DISTRICT_SNAPSHOT_DIMENSION = f"""
    with profile as {_PROFILE},
    priced as (
        select district_key as old_key, snapshot_date as old_date,
            max(median_price_eur) as old_price
        from profile where median_price_eur is not null group by all
    )
    select {_IDENTITY_COLUMNS}, {_PREFIXED_METRICS},
        listings_from_commercial_hosts_share as district_commercial_listings_share,
        old_price as district_prev_median_price_eur, old_date as district_prev_snapshot_date,
        {rounded("median_price_eur - old_price", 2)} as district_price_change_eur,
        {rounded("median_price_eur / nullif(old_price, 0) - 1", 4)} as district_price_change_share
    from profile asof left join priced
        on if(median_price_eur is null, null, district_key) = old_key and snapshot_date > old_date
"""

AVAILABILITY_DIMENSION = f"""
    select {_IDENTITY_COLUMNS}, listing_count, active_count, avg_availability_365, median_availability_365,
        avg_availability_active, columns('^share_availability'), listings_with_price,
        price_coverage_share, median_price_eur, avg_price_eur
    from {_PROFILE}
"""

WEIGHTED_AVAILABILITY_SHARES = f"""
    select city, snapshot_date, sum(listing_count)::bigint as listing_count,
        sum(columns('^share_availability') * listing_count) / sum(listing_count)
    from ({AVAILABILITY_DIMENSION}) group by city, snapshot_date
"""


def price_trend_sql(fact: str) -> str:
    """Build the price trend query for the given fact table or subquery."""
    return f"""
        select city, district, snapshot_date, median_price_eur, listing_count, listings_with_price,
            arg_max(median_price_eur, snapshot_date) over earlier as previous_median_price_eur,
            max(snapshot_date) over earlier as previous_snapshot_date,
            {rounded("median_price_eur - previous_median_price_eur", 2)} as price_change_eur,
            {rounded("median_price_eur / nullif(previous_median_price_eur, 0) - 1", 4)}
                as price_change_share
        from ({_district_metrics_sql(_METRICS, fact)}) where median_price_eur is not null
        window earlier as (
            partition by city, district order by snapshot_date
            rows between unbounded preceding and 1 preceding
        )
    """


PRICE_TREND = price_trend_sql(FACT)

_LOCATION_COLUMNS = (
    "district, subdistrict, subdistrict_count, centroid_latitude, centroid_longitude"
)
WIDE_LISTINGS = f"""
    select listing_snapshot_key, listing_id, district_key, city, snapshot_date, {_CALENDAR},
        {_LOCATION_COLUMNS}, {_ATTRIBUTES}
    from {LABELLED_FACT} left join {_AREA_ATTRIBUTES} using (district_key)
"""

REPORT_FACT = f"""
    select
        row_number() over (order by city, snapshot_date, listing_id nulls last, loaded_at)
            as listing_snapshot_id,
        dense_rank() over (order by district_key, snapshot_date, district nulls last, city)
            as district_snapshot_id,
        listing_id, district_key, city, snapshot_date, {_CALENDAR},
        {month_label()} as snapshot_label, {_LOCATION_COLUMNS}, {_ATTRIBUTES}
    from {LABELLED_FACT} left join {_AREA_ATTRIBUTES} using (district_key)
"""
