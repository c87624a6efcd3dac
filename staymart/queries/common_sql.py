"""Shared DuckDB SQL for the reference queries. Each input table is a view of the same name."""


def rounded(expression: str, decimals: int) -> str:
    """Return SQL that rounds half away from zero using decimal arithmetic."""
    return f"round(({expression})::decimal(38, {decimals + 6}), {decimals})::varchar::double"


def share(condition: str) -> str:
    """Return SQL for the rounded share of a group's rows that match a condition."""
    return rounded(f"count(*) filter ({condition}) / count(*)", 4)


def month_label(date_col: str = "snapshot_date") -> str:
    """Return SQL that formats a date as its German month name and year."""
    return f"""(['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August',
        'September', 'Oktober', 'November', 'Dezember'][month({date_col})] || ' ' || year({date_col}))"""


def fact_sql(source: str) -> str:
    """Return a subquery that adds analysis district, keys, flags, and valid and comparable prices."""
    return f"""(
        select * replace (coalesce(district, subdistrict) as district),
            city || '|' || snapshot_date || '|' || listing_id as listing_snapshot_key,
            city || '|' || coalesce(district, subdistrict, 'unbekannt') as district_key,
            if(district is null, 'neighbourhood', 'neighbourhood_group') as analysis_level,
            room_type = 'Entire home/apt' as is_entire_home,
            coalesce(host_listings_count, 0) > 1 as is_commercial_host,
            price_eur is not null as has_price,
            price_eur > 1000 as is_price_outlier,
            if(price_eur <= 1000, price_eur, null) as valid,
            if(price_eur <= 1000 and room_type = 'Entire home/apt', price_eur, null) as comparable
        from {source}
    )"""


OBSERVATIONS = """(
    select distinct on (city, listing_id, snapshot_date) * from listings_all
    where listing_id is not null order by loaded_at desc
)"""
FACT = fact_sql("listings_all")
OBSERVED_FACT = fact_sql(OBSERVATIONS)
DISTINCT_DETAIL = (
    "(select distinct * from listings_detail where listing_id is not null)"
)

BATCH = "(1 + (loaded_at >= '2026-01-01')::int + (loaded_at >= '2026-07-01')::int)"
IN_JUNE = "snapshot_date between '2026-06-01' and '2026-06-30'"
