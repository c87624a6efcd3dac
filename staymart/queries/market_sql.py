"""DuckDB reference queries for the market analysis jobs."""

from staymart.queries.common_sql import DISTINCT_DETAIL, OBSERVED_FACT, fact_sql

LISTING_PRICE_POSITION = f"""
    select city, snapshot_date, listing_id, district, room_type, price_eur,
        count(*) over peers as peer_count, median(price_eur) over peers as peer_median,
        (rank() over (peers order by price_eur) - 1) / peer_count as cheaper_share
    from {OBSERVED_FACT} where valid is not null
    window peers as (partition by city, snapshot_date, district, room_type)
"""

# One row per listing and snapshot date of its city, with the dates the listing was observed.
_PANEL = """(
    select *, list_contains(seen, snapshot_date) as is_present
    from (
        select city, snapshot_date,
            lag(snapshot_date) over (partition by city order by snapshot_date) as previous_date
        from listings_all group by city, snapshot_date
    ) left join (
        select city, list(snapshot_date) as seen, min(snapshot_date) as first_date,
            max(snapshot_date) as last_date
        from listings_all where listing_id is not null group by city, listing_id
    ) using (city)
)"""

LISTING_CHURN = f"""
    select city, snapshot_date, previous_date, count(*) filter (is_present) as present_count,
        count(*) filter (is_present and list_contains(seen, previous_date)) as stayed_count,
        count(*) filter (first_date = snapshot_date) as new_count,
        present_count - stayed_count - new_count as returned_count,
        count(*) filter (not is_present and list_contains(seen, previous_date)) as left_count
    from {_PANEL} group by city, snapshot_date, previous_date
"""

SCRAPE_GAPS = f"""
    select city, snapshot_date, count(*) filter (is_present) as present_count,
        count(*) filter (not is_present and snapshot_date between first_date and last_date)
            as gap_count,
        gap_count / nullif(gap_count + present_count, 0) as gap_share
    from {_PANEL} group by city, snapshot_date
"""

COHORT_RETENTION = f"""
    select city, first_date as cohort_date, snapshot_date, count(*) as cohort_size,
        count(*) filter (is_present) as present_count, avg(is_present::int) as retention_share
    from {_PANEL} where first_date <= snapshot_date group by all
"""

HOST_PORTFOLIOS = f"""
    with held as (
        select *, year(snapshot_date) || '-Q' || quarter(snapshot_date) as snapshot_quarter
        from {OBSERVED_FACT} qualify snapshot_date
            = max(snapshot_date) over (partition by city, listing_id, snapshot_quarter)
    )
    select host_id, snapshot_quarter, count(*) as listing_count, count(distinct city) as city_count,
        count(*) filter (is_entire_home) as entire_home_count, median(valid) as median_price,
        count(*) - lag(count(*)) over (partition by host_id order by snapshot_quarter)
            as listing_change
    from held where host_id is not null group by host_id, snapshot_quarter
"""

HOST_CONCENTRATION = f"""
    with sized as (
        select *, count(*) over (partition by city, snapshot_date, host_id) as size
        from {OBSERVED_FACT} where host_id is not null
    ),
    ranked as (
        select *, dense_rank() over (
            partition by city, snapshot_date order by size desc, host_id
        ) as place
        from sized
    )
    select city, snapshot_date, count(*) as listing_count, count(distinct host_id) as host_count,
        avg((size > 1)::int) as multi_listing_share, avg((place <= 10)::int) as top10_share,
        avg(size) / count(*) as concentration_index,
        count(*) filter ((size > 1) <> is_commercial_host) as flag_mismatches
    from ranked group by all
"""

OPERATOR_GROUPS = """
    with recursive claims as (
        select city, 'listing ' || listing_id as tie, host_id from listings_all
        union
        select city, 'permit ' || translate(
            license, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), host_id
        from listings_all where regexp_matches(license, '[0-9]')
    ),
    links as (
        select distinct one.host_id as a, other.host_id as b
        from claims as one join claims as other using (city, tie) where a <> b
    ),
    reach(host_id, member) as (
        select host_id, host_id from listings_all where host_id is not null
        union
        select host_id, b from reach join links on member = a
    )
    select host_id, min(member) as operator_id, count(*) as host_count from reach group by host_id
"""

OCCUPANCY_BY_DISTRICT = f"""
    select city, district, snapshot_date, count(*) as listing_count,
        count(*) filter (occupancy_l365d > 0) as occupied_count,
        median(occupancy_l365d) filter (occupancy_l365d > 0) as median_occupancy,
        median(revenue_l365d) filter (occupancy_l365d > 0) as median_revenue,
        sum(occupancy_l365d) as total_nights, sum(revenue_l365d) as total_revenue,
        min(last_scraped) - 365 as period_start, max(last_scraped) as period_end
    from {fact_sql(DISTINCT_DETAIL)} group by all
"""

SEGMENT_PERFORMANCE = f"""
    select city, property_type, accommodates, host_is_superhost, snapshot_date,
        count(*) as listing_count, median(valid) as median_price,
        avg(review_scores_rating) as avg_rating, avg(occupancy_l365d) as avg_occupancy,
        median(revenue_l365d) as median_revenue
    from {fact_sql(DISTINCT_DETAIL)} as own
    where snapshot_date = (select max(snapshot_date) from listings_detail where city = own.city)
    group by all
"""
