"""DuckDB reference queries for the end-to-end pipeline runs."""

from staymart.queries import marts_sql
from staymart.queries.common_sql import BATCH, fact_sql
from staymart.queries.increments_sql import LISTING_HISTORY
from staymart.queries.loading_sql import LANDED_ROWS

_REPORT_TABLES = {
    "snapshot_dimension": marts_sql.SNAPSHOT_DIMENSION,
    "district_snapshot_dimension": marts_sql.DISTRICT_SNAPSHOT_DIMENSION,
    "availability_dimension": marts_sql.AVAILABILITY_DIMENSION,
    "report_fact": marts_sql.REPORT_FACT,
}
_MARTS = _REPORT_TABLES | {
    "area_dimension": marts_sql.AREA_DIMENSION,
    "district_kpis": marts_sql.DISTRICT_KPIS,
    "wide_listings": marts_sql.WIDE_LISTINGS,
    "price_trend": marts_sql.PRICE_TREND,
}
TABLES = _MARTS | {
    "stage_listings": marts_sql.STAGED_LISTINGS,
    "stage_areas": marts_sql.STAGED_AREAS,
    "listing_fact": marts_sql.LISTING_FACT,
    "listing_history": LISTING_HISTORY,
}
_UNDATED_TABLES = ("area_dimension", "stage_areas")

TABLE_SIZES = " union all ".join(f"""
    select '{name}' as table_name, count(*) as row_count,
        (select count(*)::int from (describe {query})) as column_count,
        {"null::date" if name in _UNDATED_TABLES else "max(snapshot_date)"} as last_snapshot_date
    from ({query})
    """ for name, query in TABLES.items())

REFRESHED_PRICE_TREND = marts_sql.price_trend_sql(fact_sql(f"""(
        select * exclude (loaded_at) from listings_all
        union all
        select * from ({LANDED_ROWS}) anti join listings_all using (city, snapshot_date)
    )"""))

# Format one CSV field; DuckDB expands `columns(*)` to apply this to every column.
_CSV_FIELD = r"""
    regexp_replace(case typeof(columns(*))
        when 'BOOLEAN' then coalesce(columns(*)::varchar, 'false')
        when 'DOUBLE' then regexp_replace(
            try_cast(columns(*)::varchar as decimal(38, 22))::varchar, '(\.[0-9]+?)0*$', '\1')
        else columns(*)::varchar
    end, '^(-?[0-9]+)\.([0-9]+)$', '\1,\2')
"""
_CSV_LINE = r"""
    array_to_string([
        if(regexp_matches(f, '[;"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
        for f in list_value(*columns(*))
    ], ';')
"""

REPORT_EXPORT_LINES = " union all ".join(f"""
    select '{name}' as table_name, 0::bigint as line_no, string_agg(column_name, ';') as line
    from (describe {query})
    union all
    select '{name}', #1::bigint, {_CSV_LINE} from (select {_CSV_FIELD} from ({query}))
    """ for name, query in _REPORT_TABLES.items())

MART_EXPORT_RECORDS = " union all ".join(f"""
    select '{name}' as table_name, {_CSV_LINE} as line from (
        select {_CSV_FIELD} from ({query})
        where {"true" if name in _UNDATED_TABLES else "snapshot_date < '2026-09-01'"}
    )
    """ for name, query in _MARTS.items())

REPUBLISHED_TABLES = " union all ".join(f"""
    select {run_no} as run_no, '{name}' as table_name, '{name}' as location, count(*) as record_count,
        {"null::date" if name in _UNDATED_TABLES else "max(snapshot_date)"} as last_snapshot_date
    from ({query})
    where {"snapshot_date < '2026-09-01'" if run_no == 2 and name in _REPORT_TABLES else "true"}
    """ for run_no in (1, 2) for name, query in _MARTS.items())

# The inner `listings_all` CTE shadows the input table in the dimension query.
DISTRICTS_AFTER_UPSERTS = " union all ".join(f"""(
    with arrived as (select * from listings_all where {BATCH} <= {build_no}),
    open as (
        select city, coalesce(district, subdistrict) as district, snapshot_date from arrived
        where listing_id is not null
        qualify row_number() over (
            partition by city, listing_id order by snapshot_date desc, loaded_at desc) = 1
    )
    select {build_no} as build_no, district_snapshot_id, city, district, snapshot_date,
        district_listing_count, district_median_price_eur, district_price_change_eur,
        district_listing_count as report_rows,
        (
            select count(*) from open where open.city = d.city
                and open.snapshot_date = d.snapshot_date
                and open.district is not distinct from d.district
        ) as open_versions
    from (
        with listings_all as (
            select * from arrived where listing_id is not null
            qualify {BATCH} = max({BATCH}) over (partition by city, snapshot_date, listing_id)
        )
        from ({marts_sql.DISTRICT_SNAPSHOT_DIMENSION})
    ) as d
    )""" for build_no in (1, 2, 3))
