"""DuckDB reference queries for the report measures."""

from staymart.queries.common_sql import FACT, IN_JUNE, month_label

_AREA_KEYS = "level, city, district"
_AREAS = f"""(
    select 'city' as level, * replace (null::varchar as district) from {FACT}
    union all select 'district', * from {FACT}
)"""
_SERIES = f"""(
    select {_AREA_KEYS}, snapshot_date, median(comparable) as median_price from {_AREAS} group by all
)"""
_NON_NULL_SERIES = f"(select * from {_SERIES} where median_price is not null)"
_SNAPSHOT_WINDOW = (
    f"window timeline as (partition by {_AREA_KEYS} order by snapshot_date)"
)
_WITH_BASELINE = f"""(
    select *, min(snapshot_date) filter (median_price is not null) over area as baseline_date,
        arg_min(median_price, snapshot_date) over area as baseline_price
    from {_SERIES} window area as (partition by {_AREA_KEYS})
)"""
_ENDPOINTS = """
    min(snapshot_date) as first_date, max(snapshot_date) as last_date,
    first(median_price order by snapshot_date) as first_median,
    last(median_price order by snapshot_date) as last_median
"""
_MONTH = "strftime(snapshot_date, '%Y-%m')"


def _annualized_ratio_sql(end: str, start: str, years: str) -> str:
    ratio = f"{end} / nullif({start}, 0)"
    return f"case when {years} > 0 and {ratio} >= 0 then pow({ratio}, 1 / {years}) end"


CHANGE_VS_PREVIOUS = f"""
    select {_AREA_KEYS}, snapshot_date, median(valid) as median_price,
        lag(snapshot_date) over timeline as previous_date,
        lag(median(valid)) over timeline as previous_median,
        median_price / nullif(previous_median, 0) - 1 as change_share
    from {_AREAS} group by {_AREA_KEYS}, snapshot_date {_SNAPSHOT_WINDOW}
"""

FIRST_TO_LAST_CHANGE = f"""
    select {_AREA_KEYS}, {_ENDPOINTS}, last_median / nullif(first_median, 0) - 1 as change_share
    from {_SERIES} group by {_AREA_KEYS}
"""

PRICE_INDEX = f"""
    select series.*, 100 * median_price / nullif(baseline_price, 0) as price_index,
        price_index / 100 - 1 as total_growth,
        100 * median_price / nullif(
            max(median_price) filter (snapshot_date = base_date) over (partition by {_AREA_KEYS}), 0
        ) as fixed_base_index
    from {_WITH_BASELINE} as series left join cities using (city)
"""

ANNUAL_INDEX = f"""
    select * exclude (baseline_date), (snapshot_date - baseline_date) / 365.25 as years_elapsed,
        100 * {_annualized_ratio_sql("median_price", "baseline_price", "years_elapsed")} as annual_index
    from {_WITH_BASELINE}
"""

ANNUAL_GROWTH = f"""
    select {_AREA_KEYS}, {_ENDPOINTS}, (last_date - first_date) / 365.25 as years,
        last_median / nullif(first_median, 0) - 1 as total_growth,
        {_annualized_ratio_sql("last_median", "first_median", "years")} - 1 as annual_growth
    from {_NON_NULL_SERIES} group by {_AREA_KEYS}
"""

GROWTH_TO_ENDPOINT = f"""
    select city, min(snapshot_date) as start_date,
        arg_min(median_price, snapshot_date) as start_median, end_date,
        max(median_price) filter (snapshot_date = end_date) as end_median,
        coalesce(span_years, (end_date - start_date) / 365.25) as years,
        {_annualized_ratio_sql("end_median", "start_median", "years")} - 1 as annual_growth
    from cities left join (from {_NON_NULL_SERIES} where level = 'city') using (city)
    group by city, end_date, span_years
"""

CHANGE_TO_PERIOD = f"""
    select {_AREA_KEYS}, start_date,
        median(comparable) filter (snapshot_date = start_date) as start_median,
        median(comparable) filter ({IN_JUNE}) as period_median,
        period_median / nullif(start_median, 0) - 1 as change_share
    from (select *, min(snapshot_date) over (partition by {_AREA_KEYS}) as start_date from {_AREAS})
    group by {_AREA_KEYS}, start_date
"""

PERIOD_GAP = f"""
    select {_AREA_KEYS}, median(comparable) filter ({IN_JUNE}) as median_a,
        median(comparable) filter (not {IN_JUNE}) as median_b, median_b - median_a as gap_eur,
        gap_eur / nullif(median_a, 0) as gap_share
    from {_AREAS} where {_MONTH} in ('2026-06', '2026-09') group by {_AREA_KEYS}
"""

LATEST_GAP = " union all ".join(f"""
    select '{scope}' as scope, city, district, last_date, previous_date,
        median(comparable) filter (age = 1) as last_median,
        median(comparable) filter (age = 2) as previous_median,
        last_median - previous_median as gap_eur
    from (
        select *, max(snapshot_date) over ({partition_by}) as last_date,
            max(snapshot_date) filter (age = 2) over ({partition_by}) as previous_date
        from (select *, dense_rank() over ({partition_by} order by snapshot_date desc) as age from {FACT})
    ) group by city, district, last_date, previous_date
    """ for scope, partition_by in (("global", ""), ("city", "partition by city")))

SEASONAL_PRICE_PEAKS = f"""
    select {_AREA_KEYS}, snapshot_date, lag(snapshot_date) over timeline as previous_date,
        lead(snapshot_date) over timeline as next_date, median_price,
        lag(median_price) over timeline
            + (lead(median_price) over timeline - lag(median_price) over timeline)
            * (snapshot_date - previous_date) / (next_date - previous_date) as expected_price,
        median_price / nullif(expected_price, 0) as peak_ratio
    from {_NON_NULL_SERIES} {_SNAPSHOT_WINDOW} qualify expected_price is not null
"""

PRICE_FORECAST = f"""
    select {_AREA_KEYS}, count(*) as point_count, exp(covar_pop(y, x) / var_pop(x)) as yearly_factor,
        exp(avg(y) - avg(x) * covar_pop(y, x) / var_pop(x)) as forecast_price
    from (
        select *, ln(median_price) as y, (snapshot_date - date '2027-06-30') / 365.25 as x
        from {_NON_NULL_SERIES} where median_price > 0
    ) group by {_AREA_KEYS} having count(*) >= 3
"""

PRICE_MEASURES_BY_SLICE = f"""
    select city, grouping(snapshot_month) = 0 as by_month, grouping(district) = 0 as by_district,
        grouping(room_type) = 0 as by_room_type, snapshot_month, district, room_type,
        count(*) as listing_count, count(price_eur) as priced_count,
        count(*) filter (is_price_outlier) as outlier_count,
        priced_count / listing_count as price_coverage_share, median(valid) as median_price,
        median(comparable) as median_price_entire
    from (select *, {_MONTH} as snapshot_month from {FACT})
    group by city, cube (snapshot_month, district, room_type)
"""

DISTRICT_VS_CITY_MEDIAN = f"""
    select city, district, snapshot_date, median(valid) as district_median, city_median,
        district_median / nullif(city_median, 0) as price_ratio
    from (
        select *, median(valid) over (partition by city, snapshot_date) as city_median from {FACT}
    )
    group by city, district, snapshot_date, city_median
"""

JUNE_ROWS = f"""
    select city, snapshot_date, listing_id, district, room_type, price_eur, availability_365
    from {FACT} where {IN_JUNE}
"""

LATEST_SNAPSHOT_CARDS = f"""
    select {_AREA_KEYS}, snapshot_date as latest_date, count(valid) as valid_price_count,
        count(*) filter (is_entire_home) as entire_home_count,
        count(comparable) as comparable_count,
        comparable_count / nullif(entire_home_count, 0) as coverage_share,
        'Stand ' || {month_label()} as caption
    from {_AREAS} group by {_AREA_KEYS}, snapshot_date
    qualify snapshot_date = max(snapshot_date) over (partition by {_AREA_KEYS})
"""

_RANK_DIRECTIONS = "(values ('dearest', -1), ('cheapest', 1)) as sides(side, direction)"

EXTREME_DISTRICTS = f"""
    with candidates as (
        select city, {_MONTH} as snapshot_month, district, median(valid) as median_price
        from {FACT} where is_entire_home and district is not null
        group by all having count(price_eur) >= 30 and median_price is not null
    ),
    winners as (
        select *, replace(format('{{:,}}', round(median_price)::bigint), ',', '.') as euros
        from candidates, {_RANK_DIRECTIONS} qualify direction * median_price
            = min(direction * median_price) over (partition by city, snapshot_month, side)
    )
    select city, snapshot_month, side, string_agg(district, ' / ' order by district) as districts,
        median_price,
        string_agg(district || ' – ' || euros || ' €', ' / ' order by district) as label
    from winners group by city, snapshot_month, side, median_price
"""

TOP_DISTRICTS = f"""
    select city, side, district,
        rank() over (partition by city, side order by direction * median_price)::int as price_rank,
        median_price, comparable_count
    from (
        select city, district, median(comparable) as median_price, count(*) as comparable_count
        from {FACT} where {IN_JUNE} and district is not null and comparable is not null group by all
    ), {_RANK_DIRECTIONS} qualify price_rank <= 5
"""

QUARTERLY_CITY_PRICES = f"""
    with quarters as (
        select city, year(snapshot_date) || '-Q' || quarter(snapshot_date) as snapshot_quarter,
            count(comparable) as comparable_count,
            count(comparable) / nullif(count(*) filter (is_entire_home), 0) as coverage_share,
            median(comparable) as median_price
        from {FACT} group by all
    ),
    starts as (
        select city, arg_min(median_price, snapshot_date) as start_median
        from {_NON_NULL_SERIES} where level = 'city' group by city
    )
    select *, median_price / nullif(start_median, 0) - 1 as change_share,
        if(median_price is null, null, 1 + (
            select count(*) from quarters as other
            where other.snapshot_quarter = own.snapshot_quarter
                and other.median_price > own.median_price
        ))::int as city_rank,
        max(median_price) over (partition by snapshot_quarter) - median_price as gap_to_dearest_eur
    from quarters as own left join starts using (city)
"""

MONTHLY_AVAILABILITY = f"""
    select {_AREA_KEYS}, {_MONTH} as snapshot_month, count(*) as entire_home_count,
        median(availability_365) as median_availability,
        avg(availability_365) filter (availability_365 > 0) as avg_availability_active,
        median(valid) as median_price, count(price_eur) / count(*) as price_coverage_share
    from {_AREAS} where is_entire_home group by all
"""

MEAN_MEDIAN_DIAGNOSTICS = f"""
    select * from (
        select city, snapshot_date, avg(price_eur) as mean_all, median(price_eur) as median_all,
            avg(valid) as mean_capped, median(valid) as median_capped,
            avg(valid) - median(valid) as mean_minus_median
        from {FACT} group by all
    ) join (
        select city, snapshot_date, avg(district_median) as mean_of_district_medians,
            median(district_median) as median_of_district_medians
        from ({DISTRICT_VS_CITY_MEDIAN}) group by all
    ) using (city, snapshot_date)
"""

POOLING_BIAS = f"""
    select city, district, median(comparable) as pooled_median,
        rank() over (partition by city order by pooled_median desc)::int as pooled_rank,
        median(comparable) filter ({IN_JUNE}) as period_median,
        if(period_median is null, null,
            rank() over (partition by city order by period_median desc nulls last))::int
            as period_rank,
        first(snapshot_date order by size desc, snapshot_date) as main_snapshot_date,
        max(size) / count(*) as main_snapshot_share
    from (
        select *, count(*) over (partition by city, district, snapshot_date) as size
        from {FACT} where comparable is not null and district is not null
    ) group by city, district
"""


def _build_raking_sql(iterations: int) -> str:
    query = f"""
        select city, snapshot_date, district, room_type, valid,
            (valid is not null)::double as weight
        from {FACT}
    """
    for margin in ("district", "room_type") * iterations:
        query = f"""
            select * replace (
                weight * count(*) over alike / nullif(sum(weight) over alike, 0) as weight
            ) from ({query}) window alike as (partition by city, snapshot_date, {margin})
        """
    return query


COVERAGE_ADJUSTED_PRICE = f"""
    select city, snapshot_date, count(*) as valid_count, avg(valid) as plain_mean,
        sum(weight * valid) / sum(weight) as adjusted_mean,
        sum(weight) ** 2 / sum(weight ** 2) as effective_count
    from ({_build_raking_sql(10)}) where valid is not null group by all
"""
