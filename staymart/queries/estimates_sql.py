"""DuckDB reference query for the only estimate that requires no model fitting."""

from staymart.queries.common_sql import OBSERVED_FACT

SAME_LISTING_PRICE_CHANGE = f"""
    with kept as (select * from {OBSERVED_FACT} where comparable > 0),
    dates as (
        select city, snapshot_date, lag(snapshot_date) over timeline as previous_date,
            median(price_eur) / lag(median(price_eur)) over timeline as overall_ratio
        from kept group by city, snapshot_date
        window timeline as (partition by city order by snapshot_date)
    )
    select dates.city, dates.snapshot_date, previous_date, count(old.listing_id) as matched_count,
        median(new.price_eur / old.price_eur) as matched_ratio, overall_ratio
    from dates join kept as new using (city, snapshot_date)
    left join kept as old on old.city = new.city and old.listing_id = new.listing_id
        and old.snapshot_date = previous_date
    where previous_date is not null group by all
"""
