"""Date labels and intervals. Cities publish on different days, so reports align by month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    datediff,
    element_at,
    expr,
    month,
    quarter,
    year,
)

from staymart.functions.literals import array_literal
from staymart.settings import Period

# German month names, January first.
MONTH_NAMES = (
    "Januar",
    "Februar",
    "März",
    "April",
    "Mai",
    "Juni",
    "Juli",
    "August",
    "September",
    "Oktober",
    "November",
    "Dezember",
)
DAYS_PER_YEAR = 365.25


def month_label(
    date_col: str = "snapshot_date", month_names: Sequence[str] = MONTH_NAMES
) -> Column:
    """Return the month name and year, such as 'März 2026'."""
    month_name = element_at(array_literal(month_names), month(date_col))
    return concat(month_name, expr(f"' ' || year({date_col})"))


def month_key(date_col: str = "snapshot_date") -> Column:
    """Return the month as a sortable string, such as '2026-03'."""
    return expr(f"substring_index(string({date_col}), '-', 2)")


def quarter_key(date_col: str = "snapshot_date") -> Column:
    """Return the quarter as a sortable string, such as '2026-Q1'."""
    return expr(f"year({date_col}) || '-Q' || quarter({date_col})")


def calendar_columns(
    date_col: str = "snapshot_date", month_names: Sequence[str] = MONTH_NAMES
) -> dict[str, Column]:
    """Return the calendar attributes of a snapshot, keyed by column name."""
    return {
        "snapshot_label": month_label(date_col, month_names),
        "snapshot_year": year(date_col),
        "snapshot_quarter": quarter(date_col),
        "snapshot_month": month(date_col),
        "snapshot_sort": month_key(date_col),
    }


def in_period(period: Period, date_col: str = "snapshot_date") -> Column:
    """Return whether the date falls within the period. Supports predicate pushdown."""
    return col(date_col).between(period.first, period.last)


def years_elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the date difference in 365.25-day years; negative if `end` precedes `start`."""
    return datediff(end, start) / DAYS_PER_YEAR


def utc_literal(timestamp: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal, independent of the session time zone.

    Naive datetimes are treated as UTC.
    """
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"timestamp_ntz'{timestamp.isoformat()}'")
