"""DuckDB reference queries for the data quality checks and profiles."""

from staymart.queries.common_sql import DISTINCT_DETAIL, FACT, OBSERVATIONS, rounded
from staymart.queries.loading_sql import RAW_AREAS
from staymart.queries.marts_sql import AREA_DIMENSION
from staymart.queries.runs_sql import TABLES

_ROOM_TYPES = "('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')"

FRESHNESS = """
    select if(grouping(city) = 1, 'all', 'city') as level, city, max(loaded_at) as last_loaded_at,
        date_sub('second', last_loaded_at, timestamp '2026-10-24') as age_seconds,
        case when age_seconds is null or age_seconds > 30 * 86400 then 'error'
            when age_seconds > 7 * 86400 then 'warn' else 'pass' end as status
    from listings_all group by rollup (city)
"""

REPEATED_LISTINGS = """
    select city, snapshot_date, listing_id, count(*) as row_count from listings_all
    group by all having row_count > 1
"""

ROWS_WITH_MISSING_KEYS = f"""
    select source_file, city, snapshot_date, listing_id, host_id, district from {FACT}
    where listing_id is null or host_id is null or district is null
"""

REPEATED_FACT_KEYS = f"""
    select city || '|' || snapshot_date || '|' || listing_id as listing_snapshot_key, row_count
    from ({REPEATED_LISTINGS}) where listing_id is not null
"""

UNACCEPTED_VALUES = f"""
    select 'city' as column_name, city as bad_value, count(*) as row_count
    from listings_all anti join cities using (city) group by all
    union all
    select 'room_type', room_type, count(*) from listings_all
    where room_type not in {_ROOM_TYPES} group by all
"""

ROWS_WITHOUT_DISTRICT = f"""
    select district_key, city, snapshot_date, listing_id
    from {FACT} anti join ({AREA_DIMENSION}) using (district_key)
"""

IMPLAUSIBLE_PRICES = f"""
    select listing_snapshot_key as violation_key, snapshot_date, price_eur,
        'negative_price' as reason
    from {FACT} where price_eur < 0
    union all
    select min(district_key), snapshot_date, null, 'no_median' from {FACT}
    group by city, district, snapshot_date having min(price_eur) > 1000
"""

SNAPSHOT_PROFILE = """
    select city, snapshot_date, count(*) as listing_count,
        lag(count(*)) over (partition by city order by snapshot_date) as previous_count,
        (listing_count - previous_count) / previous_count as change_share,
        count(price_eur) as priced_count, priced_count / listing_count as price_coverage_share,
        count(*) filter (price_eur > 1000) as outlier_count, max(price_eur) as max_price_eur,
        count(*) filter (availability_365 = 0) as blocked_count,
        count(*) filter (availability_365 = 0 and price_eur is null) as blocked_unpriced_count
    from listings_all group by city, snapshot_date
"""

VOLUME_WARNINGS = f"""
    select city, snapshot_date, listing_count, previous_count,
        {rounded("change_share", 4)} as change_share,
        (10 * abs(listing_count - previous_count) > 3 * previous_count) is true as is_warning
    from ({SNAPSHOT_PROFILE})
"""
VOLUME_JUMPS = (
    f"select * exclude (is_warning) from ({VOLUME_WARNINGS}) where is_warning"
)

COLUMN_COMPLETENESS = """
    select city, snapshot_date, column_name, count(*) as row_count,
        count(*) filter (is_null) as null_count, bool_and(is_null) as is_absent
    from (
        unpivot (
            select city, snapshot_date,
                columns(* exclude (city, snapshot_date, source_file, loaded_at)) is null
            from listings_all
        ) on columns(* exclude (city, snapshot_date)) into name column_name value is_null
    ) group by all
"""

FEED_RECONCILIATION = f"""
    with pairs as (
        select city, snapshot_date, summary.source_file is not null as s,
            detail.source_file is not null as d,
            summary.room_type = 'Private room' and summary.license is null as unlicensed,
            summary.price_eur is distinct from detail.price_eur as differs
        from {OBSERVATIONS} as summary
        full join {DISTINCT_DETAIL} as detail using (city, snapshot_date, listing_id)
    )
    select city, snapshot_date, count(*) filter (s and d) as in_both,
        count(*) filter (not d) as summary_only, count(*) filter (not s) as detail_only,
        detail_only = 0 as is_subset,
        count(*) filter (not d and unlicensed) as summary_only_unlicensed_rooms,
        count(*) filter (s and d and differs) as price_mismatches
    from (select distinct city, snapshot_date from listings_detail)
    left join pairs using (city, snapshot_date) group by city, snapshot_date
"""


def _check_sql(table: str, column: str, kind: str, violations_sql: str) -> str:
    return f"select '{table}', '{column}', '{kind}', count(*) from ({violations_sql})"


def _not_null_checks(table: str, columns: str) -> list[str]:
    return [
        _check_sql(table, column, "not_null", f"from {table} where {column} is null")
        for column in columns.split()
    ]


def _primary_key_checks(table: str, key: str, not_null_columns: str = "") -> list[str]:
    duplicates_sql = f"select {key} from {table} group by all having count({key}) > 1"
    return [
        *_not_null_checks(table, f"{key} {not_null_columns}"),
        _check_sql(table, key, "unique", duplicates_sql),
    ]


def _accepted_values_check(table: str, column: str, accepted_values: str) -> str:
    invalid_values_sql = (
        f"select distinct {column} from {table} where {column} not in {accepted_values}"
    )
    return _check_sql(table, column, "accepted_values", invalid_values_sql)


def _relationships_check(table: str, key: str, parent_table: str) -> str:
    orphans_sql = (
        f"from {table} anti join {parent_table} using ({key}) where {key} is not null"
    )
    return _check_sql(table, key, "relationships", orphans_sql)


def _report_sql(checks: list[str]) -> str:
    tables = TABLES | {"load_area_lists": RAW_AREAS}
    return f"""
        with {", ".join(f"{name} as ({query})" for name, query in tables.items())}
        select *, case when failures = 0 then 'pass' when check_kind = 'volume_drift' then 'warn'
            else 'error' end as status
        from ({" union all ".join(checks)}) as report(table_name, column_name, check_kind, failures)
    """


SOURCE_QUALITY_REPORT = _report_sql(
    [
        *_not_null_checks("listings_all", "listing_id city snapshot_date"),
        *_not_null_checks("stage_listings", "listing_id city snapshot_date"),
        *_not_null_checks("load_area_lists", "city subdistrict"),
        *_not_null_checks("stage_areas", "city subdistrict analysis_district"),
        _accepted_values_check("listings_all", "city", "(select city from cities)"),
        _accepted_values_check("stage_listings", "room_type", _ROOM_TYPES),
        _check_sql("stage_listings", "listing_id", "grain", REPEATED_LISTINGS),
        _check_sql("stage_listings", "snapshot_date", "volume_drift", VOLUME_JUMPS),
    ]
)

MART_QUALITY_REPORT = _report_sql(
    [
        *_primary_key_checks("area_dimension", "district_key", "city district"),
        *_primary_key_checks(
            "listing_fact",
            "listing_snapshot_key",
            "district_key listing_id snapshot_date",
        ),
        *_not_null_checks("district_kpis", "district_key snapshot_date listing_count"),
        *_not_null_checks("price_trend", "city district median_price_eur"),
        *_primary_key_checks("wide_listings", "listing_snapshot_key", "snapshot_year"),
        *_primary_key_checks(
            "district_snapshot_dimension", "district_snapshot_id", "district_key"
        ),
        *_primary_key_checks("availability_dimension", "district_snapshot_id"),
        *_primary_key_checks(
            "report_fact", "listing_snapshot_id", "district_snapshot_id snapshot_date"
        ),
        _accepted_values_check(
            "wide_listings", "room_category", "('Ganze Unterkunft', 'Zimmer')"
        ),
        _relationships_check("listing_fact", "district_key", "area_dimension"),
        _relationships_check(
            "district_snapshot_dimension", "district_key", "area_dimension"
        ),
        _relationships_check(
            "availability_dimension",
            "district_snapshot_id",
            "district_snapshot_dimension",
        ),
        _relationships_check(
            "report_fact", "district_snapshot_id", "district_snapshot_dimension"
        ),
        _check_sql("listing_fact", "price_eur", "prices", IMPLAUSIBLE_PRICES),
    ]
)
