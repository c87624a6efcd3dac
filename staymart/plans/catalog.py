"""The data dictionary: what each column of the built tables means, and when it is null."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from staymart.functions.literals import array_literal, quote_identifier
from staymart.operators.districts import DIMENSION_METRICS
from staymart.operators.frames import union_all
from staymart.plans import build, quality
from staymart.session import get_aggregate_pushdown_session
from staymart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CATALOG = "catalog"

_NO_VALUE = "The feed gave no readable value"
_NO_ID = "The row has no listing id"
_NO_AREA = "The row names no area at all"
_NO_LABEL = "The room type is missing or not in the lookup"
_NO_PRICE = "No row of the district snapshot has a valid price"
_NO_DAYS = "No row of the district snapshot states its availability"
_NO_PREVIOUS = "This snapshot has no median, or no earlier one of the district has"
_UNLISTED_DISTRICT = "The district is in no area list"
_NO_COORDINATE = f"{_UNLISTED_DISTRICT}, or none of its listings has that coordinate"

# Maps each column to (description, null meaning). The null meaning is None if it is never null.
COLUMN_DOCS: dict[str, tuple[str, str | None]] = {
    "listing_id": (
        "The platform's number of the listing; unique only within a city",
        _NO_VALUE,
    ),
    "listing_key": ("Text key of a listing: city and id", None),
    "listing_snapshot_key": ("Text key of an observation: city, date and id", _NO_ID),
    "listing_snapshot_id": (
        "Row number by city, date and listing; it shifts between builds",
        None,
    ),
    "city": ("The city that the snapshot or area list covers", None),
    "source_file": ("Name of the file that the row was loaded from", None),
    "snapshot_date": ("The day for which the city's snapshot was published", None),
    "snapshot_key": ("Running number of the date, from 1", None),
    "snapshot_year": ("Calendar year of the snapshot", None),
    "snapshot_quarter": ("Quarter of the snapshot, 1 to 4", None),
    "snapshot_month": ("Month of the snapshot, 1 to 12", None),
    "snapshot_label": (
        "German month name and year, which cities of one round share",
        None,
    ),
    "snapshot_sort": ("Year and month as yyyy-MM, to sort the labels by", None),
    "listing_name": ("The listing's title as the host wrote it", _NO_VALUE),
    "license": ("Permit number or free text in its place", _NO_VALUE),
    "host_id": ("The platform's number of the host", _NO_VALUE),
    "host_name": ("The name under which the host appears", _NO_VALUE),
    "host_listings_count": (
        "The host's listings in the city, as the feed states it",
        _NO_VALUE,
    ),
    "is_commercial_host": (
        "Whether the host is stated to have more than one listing",
        None,
    ),
    "district_key": (
        "Text key of a district: city and name, 'unbekannt' without one",
        None,
    ),
    "district_snapshot_id": (
        "Number of the district and date; it shifts between builds",
        None,
    ),
    "district": (
        "The area to analyse by: the coarse one, or the fine one if it is all",
        _NO_AREA,
    ),
    "subdistrict": ("The fine area within the city", _NO_VALUE),
    "analysis_district": ("The coarse area, or else the fine one", _NO_AREA),
    "analysis_level": ("Which of the feed's two area columns gave the district", None),
    "subdistrict_count": (
        "Distinct fine areas that the area list puts in the district",
        _UNLISTED_DISTRICT,
    ),
    "latitude": ("Degrees north of the listing's blurred position", _NO_VALUE),
    "longitude": ("Degrees east of the listing's blurred position", _NO_VALUE),
    "centroid_latitude": (
        "Mean degrees north of the district's listings, all dates",
        _NO_COORDINATE,
    ),
    "centroid_longitude": (
        "Mean degrees east of the district's listings, all dates",
        _NO_COORDINATE,
    ),
    "room_type": ("What is let: an entire home or a kind of room", _NO_VALUE),
    "room_type_de": ("German label of the room type", _NO_LABEL),
    "room_category": ("Entire home or room, in German", _NO_LABEL),
    "is_entire_home": ("Whether the whole home is let", "The room type is missing"),
    "price_eur": (
        "Asking price per night in euros",
        f"{_NO_VALUE}; whole snapshots have none",
    ),
    "has_price": ("Whether there is a price, be it zero or an outlier", None),
    "is_price_outlier": ("Whether the price is above the cap", "The row has no price"),
    "min_nights": ("Shortest stay in nights", _NO_VALUE),
    "availability_365": ("Bookable days in the coming year", _NO_VALUE),
    "review_count": ("Reviews since the listing began", _NO_VALUE),
    "reviews_ltm": (
        "Reviews in the last twelve months",
        f"{_NO_VALUE}, as in old snapshots",
    ),
    "reviews_per_month": (
        "Mean reviews per month since the first",
        "There is no review",
    ),
    "last_review_date": ("The day of the newest review", "There is no review"),
    "updated_at": ("The version's snapshot date as a timestamp", None),
    "valid_from": ("Start of the version's validity, included", None),
    "valid_to": (
        "End of the version's validity, excluded",
        "It is the listing's newest version",
    ),
    "listing_count": ("Rows of the district snapshot, repeats included", None),
    "entire_home_count": ("Rows that let an entire home", None),
    "entire_home_share": ("Entire homes as a share of all rows, 0 to 1", None),
    "listings_with_price": ("Rows with a price, outliers included", None),
    "price_coverage_share": ("Rows with a price as a share of all rows, 0 to 1", None),
    "median_price_eur": ("Median nightly price in euros, without outliers", _NO_PRICE),
    "avg_price_eur": ("Mean nightly price in euros, without outliers", _NO_PRICE),
    "price_outlier_count": ("Rows with a price above the cap", None),
    "active_count": ("Rows with at least one bookable day", None),
    "avg_availability_365": ("Mean bookable days", _NO_DAYS),
    "median_availability_365": ("Median bookable days", _NO_DAYS),
    "avg_availability_active": (
        "Mean bookable days of rows that have any",
        "No row has any",
    ),
    "share_availability_zero": ("Share of all rows with no bookable day", None),
    "share_availability_1_89": ("Share of all rows with 1 to 89 bookable days", None),
    "share_availability_90_299": (
        "Share of all rows with 90 to 299 bookable days",
        None,
    ),
    "share_availability_300plus": (
        "Share of all rows with 300 or more bookable days",
        None,
    ),
    "avg_reviews_ltm": ("Mean reviews in the last twelve months", "No row states them"),
    "host_count": ("Distinct hosts", None),
    "commercial_host_count": ("Distinct hosts with more than one listing", None),
    "commercial_host_share": (
        "Commercial hosts as a share of all hosts",
        "No row names a host",
    ),
    "listings_from_commercial_hosts_share": (
        "Share of all rows with a commercial host",
        None,
    ),
    "previous_median_price_eur": (
        "Median in euros at the previous priced date",
        _NO_PREVIOUS,
    ),
    "previous_snapshot_date": (
        "The district's latest earlier date with a median",
        _NO_PREVIOUS,
    ),
    "price_change_eur": ("Median less the previous median, in euros", _NO_PREVIOUS),
    "price_change_share": (
        "The change over the previous median",
        f"{_NO_PREVIOUS}, or that was 0",
    ),
}
# In these tables, `district` still holds the raw value from the feed.
_TABLES_WITH_RAW_AREAS = ("stage_listings", "stage_areas", "listing_history")
_RAW_DISTRICT_DOC = (
    "The coarse area within the city",
    "The city has one level, or none was given",
)


def get_column_doc(table: str, column: str) -> tuple[str, str | None] | None:
    """Return a column's description and null meaning, or None if it is undocumented."""
    if column == "district" and table in _TABLES_WITH_RAW_AREAS:
        return _RAW_DISTRICT_DOC
    return COLUMN_DOCS.get(column) or COLUMN_DOCS.get(DIMENSION_METRICS.get(column))


def _build_catalog_entries(name: str, df: DataFrame) -> DataFrame:
    check_counts = Counter(check.column for check in quality.get_table_checks(name))
    column_metadata = []
    for column, data_type in df.dtypes:
        if not (doc := get_column_doc(name, column)):
            logger.warning("%s.%s has no description", name, column)
            doc = "Undocumented", "Undocumented"
        column_metadata.append([column, data_type, str(check_counts[column]), *doc])

    non_null_counts_sql = ", ".join(
        f"count({quote_identifier(column)})" for column in df.columns
    )
    counts = df.selectExpr(
        "count(*) as row_count", f"array({non_null_counts_sql}) as filled"
    )
    return counts.select(
        "*", posexplode(array_literal(column_metadata, "array<string>"))
    ).selectExpr(
        f"'{name}' as table_name",
        "col[0] as column_name",
        "pos + 1 as column_no",
        "col[1] as data_type",
        "row_count",
        "row_count - filled[pos] as null_count",
        "int(col[2]) as check_count",
        "col[3] as description",
        "col[4] as null_meaning",
    )


def _describe_from_scan(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    return union_all(
        _build_catalog_entries(name, warehouse.read(name)) for name in names
    )


def _describe_from_footers(warehouse: Warehouse, names: list[str]) -> DataFrame:
    entries = _describe_from_scan(
        Warehouse(get_aggregate_pushdown_session(warehouse.spark), warehouse.location),
        names,
    )
    try:
        return warehouse.spark.createDataFrame(entries.toArrow(), entries.schema)
    except (Py4JJavaError, PySparkException) as error:
        # Parquet omits a column's statistics if its min or max string value is very long.
        logger.warning(
            "Counting the rows, as the footers did not give all counts: %.300s", error
        )
        return _describe_from_scan(warehouse, names)


def store_catalog(
    warehouse: Warehouse, tables: Iterable[str] = build.TABLES
) -> DataFrame:
    """Overwrite the catalog with one entry per column of the warehouse's tables, and return it.

    Exact row and null counts come from Parquet footers, which avoids scanning stored tables.
    Views and tables whose files have different columns still need a scan.
    """
    names = [name for name in tables if warehouse.has(name)]
    if not names:
        raise FileNotFoundError(f"No table has been built in {warehouse.location}")
    tables_with_stats = list(filter(warehouse.countable_by_footers, names))
    entries = [
        _build_catalog_entries(name, warehouse.read(name))
        for name in names
        if name not in tables_with_stats
    ]
    if tables_with_stats:
        entries.append(_describe_from_footers(warehouse, tables_with_stats))
    warehouse.table(CATALOG).replace(union_all(entries))
    return warehouse.read(CATALOG)
