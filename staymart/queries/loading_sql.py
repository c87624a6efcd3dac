"""DuckDB reference queries for the loading jobs. CSV content is parsed with a regex."""

_CSV_FIELD_PATTERN = r"""'("(?:[^"]|"")*"|[^,\r\n]*)(,|\r?\n)'"""
_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?'"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_PARSERS = {
    "text": "@",
    "trimmed": "nullif(trim(@, ' '), '')",
    "integer": f"""if(regexp_full_match(trim(@, ' '), {_NUMBER_PATTERN}),
        try_cast(try_cast(@ as decimal(38, 0)) as bigint), null)""",
    "number": f"if(regexp_full_match(trim(@, ' '), {_NUMBER_PATTERN}), try_cast(@ as double), null)",
    "money": "try_cast(regexp_replace(@, '[^0-9.]', '', 'g') as double)",
    "date": f"if(regexp_full_match(@, '{_DATE_PATTERN}'), try_cast(@ as date), null)",
    "flag": "lower(@) = 't'",
}
_SUMMARY = {
    "listing_id": ("id", "integer"),
    "listing_name": ("name", "text"),
    "host_id": ("host_id", "integer"),
    "host_name": ("host_name", "text"),
    "district": ("neighbourhood_group", "trimmed"),
    "subdistrict": ("neighbourhood", "trimmed"),
    "latitude": ("latitude", "number"),
    "longitude": ("longitude", "number"),
    "room_type": ("room_type", "trimmed"),
    "price_eur": ("price", "money"),
    "min_nights": ("minimum_nights", "integer"),
    "review_count": ("number_of_reviews", "integer"),
    "last_review_date": ("last_review", "date"),
    "reviews_per_month": ("reviews_per_month", "number"),
    "host_listings_count": ("calculated_host_listings_count", "integer"),
    "availability_365": ("availability_365", "integer"),
    "reviews_ltm": ("number_of_reviews_ltm", "integer"),
    "license": ("license", "trimmed"),
}
_DETAIL = _SUMMARY | {
    "district": ("neighbourhood_group_cleansed", "trimmed"),
    "subdistrict": ("neighbourhood_cleansed", "trimmed"),
    "host_is_superhost": ("host_is_superhost", "flag"),
    "property_type": ("property_type", "trimmed"),
    "accommodates": ("accommodates", "integer"),
    "bedrooms": ("bedrooms", "number"),
    "beds": ("beds", "number"),
    "bathrooms_text": ("bathrooms_text", "trimmed"),
    "review_scores_rating": ("review_scores_rating", "number"),
    "occupancy_l365d": ("estimated_occupancy_l365d", "number"),
    "revenue_l365d": ("estimated_revenue_l365d", "number"),
    "scrape_id": ("scrape_id", "integer"),
    "last_scraped": ("last_scraped", "date"),
}

_NO_OVERRIDES = (
    "null::struct(target_column varchar, source_column varchar)[] as overrides"
)
_SUMMARY_FILES = f"""
    select file_path, content, city, try_cast(file_path[-23:-14] as date) as snapshot_date,
        file_path[5:] as source_file, {_NO_OVERRIDES}
    from landed_files
    join cities on file_path = 'vis/' || slug || '-' || file_path[-23:-14] || '-listings.csv'
    where snapshot_date::varchar = file_path[-23:-14]
"""
_DETAIL_FILES = f"""
    select file_path, content, city, split_part(file_path, '/', 3) as source_file,
        try_cast(source_file as date) as snapshot_date, {_NO_OVERRIDES}
    from landed_files join cities on slug = lower(split_part(file_path, '/', 2))
    where regexp_full_match(file_path, 'detail/[^/]+/{_DATE_PATTERN}/listings[.]csv[.]gz')
        and snapshot_date is not null
"""
_ARCHIVE_FILES = """
    select file_path, content, city, snapshot_date, split_part(file_path, '/', -1) as source_file,
        overrides
    from landed_files join archive_manifest using (file_path)
"""


def _csv_cell_ctes(files_sql: str) -> str:
    """Return CTEs defining `files` and `cells` (one row per field, with record number and header)."""
    return f"""
        files as ({files_sql}),
        texts as (
            select file_path,
                rtrim(ltrim(content, chr(65279)), chr(13) || chr(10)) || chr(10) as body
            from files
        ),
        split as (
            select file_path, regexp_extract_all(body, {_CSV_FIELD_PATTERN}, 1) as fields,
                list_position([e = ',' for e in regexp_extract_all(body, {_CSV_FIELD_PATTERN}, 2)], false)
                    as width
            from texts
        ),
        tokens as (
            select file_path, width, unnest(fields) as token, unnest(range(len(fields))) as place
            from split
        ),
        placed as (
            select file_path, place // width as record, place % width as slot,
                nullif(if(token like '"%', replace(token[2:-2], '""', '"'), token), '') as field
            from tokens
        ),
        cells as (
            select file_path, cell.record, lower(head.field) as header, cell.field
            from placed as cell join placed as head using (file_path, slot) where head.record = 0
        )
    """


def _typed_rows_sql(files_sql: str, column_specs: dict[str, tuple[str, str]]) -> str:
    default_headers = ", ".join(
        f"('{name}', '{header}')" for name, (header, _) in column_specs.items()
    )
    pivot_exprs = ", ".join(
        f"max(field) filter (target = '{name}') as {name}" for name in column_specs
    )
    listing_id_expr, *attribute_exprs = (
        f"{_PARSERS[kind].replace('@', f'records.{name}')} as {name}"
        for name, (_, kind) in column_specs.items()
    )
    return f"""
        with {_csv_cell_ctes(files_sql)},
        sources as (
            select file_path, target, lower(coalesce([
                o.source_column for o in overrides
                if o.target_column = target and o.source_column is not null
            ][-1], usual)) as header
            from files, (values {default_headers}) as fields(target, usual)
        ),
        records as (
            select file_path, record, {pivot_exprs} from cells left join sources using (file_path, header)
            where record > 0 group by file_path, record
        )
        select {listing_id_expr}, city, snapshot_date, source_file, {", ".join(attribute_exprs)}
        from records join files using (file_path)
    """


TYPED_SUMMARY_ROWS = _typed_rows_sql(_SUMMARY_FILES, _SUMMARY)
TYPED_ARCHIVE_ROWS = _typed_rows_sql(_ARCHIVE_FILES, _SUMMARY)
TYPED_DETAIL_ROWS = _typed_rows_sql(_DETAIL_FILES, _DETAIL)
LANDED_ROWS = _typed_rows_sql(f"{_SUMMARY_FILES} union all {_ARCHIVE_FILES}", _SUMMARY)

LOAD_LOG = f"""
    select source_file, city, snapshot_date, count(*) as row_count,
        timestamp '2027-01-05' as loaded_at
    from ({LANDED_ROWS}) group by all
"""

RAW_AREAS = """
    select city, nullif(neighbourhood_group, '') as district, neighbourhood as subdistrict
    from neighbourhoods where trim(neighbourhood, ' ') <> ''
"""

SUMMARY_LOAD_AUDIT = """
    select source_file, city, snapshot_date, count(*) as row_count, max(loaded_at) as loaded_at
    from listings_all group by all
"""

DETAIL_LOAD_AUDIT = """
    select source_file, city, snapshot_date, count(*) as row_count,
        count(*) filter (occupancy_l365d > 0) as occupied_count,
        occupied_count / row_count as occupied_share, count(distinct last_scraped) as scrape_days,
        min(last_scraped) as first_scraped, max(last_scraped) as last_scraped,
        timestamp '2027-01-05' as loaded_at
    from listings_detail group by source_file, city, snapshot_date
"""

HEADER_DRIFT = f"""
    with {_csv_cell_ctes(f"{_SUMMARY_FILES} union all {_ARCHIVE_FILES}")},
    present as (select file_path, header from cells where record = 0),
    expected as (
        select file_path, unnest({[header for header, _ in _SUMMARY.values()]}) as header from files
    )
    select *, 'missing' as finding from (from expected except from present)
    union all
    select *, 'extra' from (from present except from expected)
"""

CAST_LOSSES = f"with {_csv_cell_ctes(_SUMMARY_FILES)}" + " union all ".join(f"""
    select file_path, '{name}' as column_name, count(distinct record) as record_count,
        count(*) filter (header = '{header}' and trim(field, ' ') <> '') as given_count,
        count(*) filter (header = '{header}' and trim(field, ' ') <> ''
            and {_PARSERS[kind].replace("@", "field")} is null) as lost_count
    from cells where record > 0 group by file_path
    """ for name, (header, kind) in _SUMMARY.items() if kind not in ("text", "trimmed"))
