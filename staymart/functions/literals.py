"""Expressions for lists of literals, built with a constant number of JVM calls."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Return the values as a constant array column."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def isin_filter(name: str, values: Iterable, data_type: str) -> Column:
    """Build an IN filter for Parquet pushdown. Values are hex-encoded to avoid escaping."""
    literals = [
        f"cast(string(x'{str(value).encode().hex()}') as {data_type})"
        for value in values
    ]
    return expr(
        f"{quote_identifier(name)} in ({', '.join(literals)})" if literals else "false"
    )
