"""Helpers for building small test inputs. All names, places and permit numbers are fictional."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from staymart.operators.fact import build_fact_rows
from staymart.settings import ENTIRE_HOME
from staymart.sources.inputs import SCHEMAS

day = date.fromisoformat


def make_listing(
    listing_id, snapshot="2026-06-26", price=None, loaded=None, **overrides
) -> dict:
    """Build a row for either feed, defaulting to an entire home loaded on its snapshot date."""
    return {
        "listing_id": listing_id,
        "city": "Alby",
        "snapshot_date": day(snapshot),
        "source_file": "listings.csv",
        "loaded_at": datetime.fromisoformat(loaded or snapshot),
        "district": "North",
        "room_type": ENTIRE_HOME,
        "price_eur": price,
        **overrides,
    }


def make_priced_listings(
    snapshot: str, prices: Iterable, first_id: int = 1, **overrides
) -> list[dict]:
    """Build one listing per price, with consecutive IDs starting at `first_id`."""
    return [
        make_listing(i, snapshot, price, **overrides)
        for i, price in enumerate(prices, first_id)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or the name of an input table."""
    struct_type = DataType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def listings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, "listings_all")


def make_fact(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return build_fact_rows(listings(spark, rows))


def room_types(spark: SparkSession) -> DataFrame:
    return make_df(
        spark, [(ENTIRE_HOME, "Ganze Unterkunft", "Ganze Unterkunft")], "room_types"
    )


def cities(spark: SparkSession) -> DataFrame:
    return make_df(spark, [("Alby", "alby"), ("Groß Birk", "gross-birk")], "cities")


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples (nulls first), or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]
