"""DuckDB reference queries for incremental loads and listing history, without replaying batches."""

from staymart.queries.common_sql import BATCH, DISTINCT_DETAIL, OBSERVATIONS
from staymart.queries.marts_sql import DISTRICT_KPIS, FACT_COLUMNS, LABELLED_FACT

_LISTING_WINDOW = (
    "window timeline as (partition by city, listing_id order by snapshot_date)"
)

HIGH_WATER_FACT = f"""
    with batched as (select *, {BATCH} as batch from {LABELLED_FACT})
    select {FACT_COLUMNS} from batched as candidate
    where snapshot_date > (
        select coalesce(max(snapshot_date), '-infinity') from batched where batch < candidate.batch
    )
"""

BACKFILLED_FACT = f"""
    select {FACT_COLUMNS} from {LABELLED_FACT}
    qualify {BATCH} = min({BATCH}) over (partition by city, snapshot_date)
"""

UPSERTED_FACT = f"""
    select {FACT_COLUMNS} from {LABELLED_FACT} where listing_id is not null
    qualify {BATCH} = max({BATCH}) over (partition by listing_snapshot_key)
"""

REDEFINED_FACT = """
    with early as (select * from listings_all where loaded_at < '2026-01-01')
    select listing_id, city, snapshot_date, price_eur, availability_365, last_review_date
    from listings_all
    where snapshot_date > (select coalesce(max(snapshot_date), '-infinity') from early)
    union all
    select listing_id, city, snapshot_date, price_eur, null, null from early
"""

REFRESHED_DISTRICT_KPIS = f"""
    select * from ({DISTRICT_KPIS}) join (
        select city, snapshot_date, max({BATCH}) as refreshed_in from listings_all group by all
    ) using (city, snapshot_date)
"""

LISTING_HISTORY = f"""
    select city || '|' || listing_id as listing_key, listing_id, city, snapshot_date,
        snapshot_date::timestamp as updated_at, district, subdistrict, room_type, price_eur,
        min_nights, availability_365, host_id, host_listings_count, updated_at as valid_from,
        lead(snapshot_date::timestamp) over timeline as valid_to
    from {OBSERVATIONS} {_LISTING_WINDOW}
"""

MERGED_HISTORY = f"""
    select * from ({LISTING_HISTORY}) join (
        select city, listing_id, snapshot_date, min({BATCH}) as first_batch
        from listings_all group by all
    ) using (city, listing_id, snapshot_date)
"""

PRICE_CHANGE_FREQUENCY = f"""
    with series as (
        select city, listing_id, count(*) as version_count, min(snapshot_date) as first_date,
            max(snapshot_date) as last_date, list(price_eur order by snapshot_date) as prices,
            [p for p in list(price_eur order by snapshot_date) if p is not null] as known
        from {OBSERVATIONS} group by city, listing_id
    )
    select * exclude (prices, known),
        len([i for i in range(1, len(prices)) if prices[i] is distinct from prices[i + 1]])
            as price_changes,
        len([i for i in range(1, len(known)) if known[i] <> known[i + 1]]) as priced_changes
    from series
"""

LISTING_CHANGE_LOG = f"""
    with seen as {OBSERVATIONS}
    select new.city, new.listing_id, new.snapshot_date, old.snapshot_date as previous_date,
        old.price_eur as previous_price_eur, new.price_eur,
        new.price_eur is distinct from old.price_eur as price_changed,
        new.host_id is distinct from old.host_id as host_changed,
        new.room_type is distinct from old.room_type as room_type_changed,
        new.min_nights is distinct from old.min_nights as min_nights_changed,
        new.district is distinct from old.district
            or new.subdistrict is distinct from old.subdistrict as area_changed
    from seen as new asof join seen as old
        on new.city = old.city and new.listing_id = old.listing_id
        and new.snapshot_date > old.snapshot_date
    where price_changed or host_changed or room_type_changed or min_nights_changed or area_changed
"""

VERSIONS_AS_OF_SCRAPE = f"""
    select detail.city, detail.listing_id, detail.snapshot_date, last_scraped,
        detail.price_eur as detail_price_eur, history.snapshot_date as version_date,
        valid_to::date as version_end, history.price_eur as version_price_eur,
        history.room_type as version_room_type
    from {DISTINCT_DETAIL} as detail asof left join ({LISTING_HISTORY}) as history
        on detail.city = history.city and detail.listing_id = history.listing_id
        and last_scraped >= history.snapshot_date
"""
