"""DuckDB reference queries for the final state of streaming jobs with no batch equivalent."""

from staymart.queries.common_sql import OBSERVED_FACT
from staymart.queries.marts_sql import FACT_COLUMNS

CORRECTED_FACT = f"""
    select {FACT_COLUMNS} from {OBSERVED_FACT} left join room_types using (room_type)
"""

CURRENT_LISTINGS = """
    with newest as (
        select distinct on (city, listing_id) city, listing_id,
            min(snapshot_date) over (partition by city, listing_id) as first_date,
            snapshot_date as last_date, host_id, room_type, price_eur, availability_365
        from listings_all where listing_id is not null order by snapshot_date desc, loaded_at desc
    ),
    newest_priced as (
        select distinct on (city, listing_id) city, listing_id, price_eur as last_known_price,
            snapshot_date as last_priced_date
        from listings_all where price_eur is not null order by snapshot_date desc, loaded_at desc
    )
    select * from newest left join newest_priced using (city, listing_id)
"""

FEED_PAIRS = """
    select distinct city, snapshot_date, listing_id, loaded_at, summary.room_type,
        summary.price_eur, accommodates, occupancy_l365d, revenue_l365d, last_scraped
    from listings_all as summary join listings_detail using (city, snapshot_date, listing_id)
"""

LOAD_ACTIVITY = """
    select city, loaded_at::date as load_date, count(*) as row_count,
        count(*) filter (loaded_at::date - snapshot_date > 7) as late_count,
        max(loaded_at::date - snapshot_date)::int as max_lag_days
    from listings_all group by all
"""
