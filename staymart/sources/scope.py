"""Filter a large table by the keys present in a batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from staymart.functions.literals import isin_filter, quote_identifier
from staymart.sources.scratch import materialize


class KeyScope:
    """The distinct values of non-null key columns, such as the city snapshots in a batch.

    Keys are computed once, on first use. Their size is then known, so Spark broadcasts them
    only if they are small.

    Args:
        rows: The batch to extract keys from.
        columns: The key columns.
        max_listed: Columns with at most this many distinct values are also pushed down as IN
            filters, which lets Parquet skip row groups.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], max_listed: int = 1000):
        self._rows = rows
        self._columns = list(columns)
        self._max_listed = max_listed

    @property
    def keys(self) -> DataFrame:
        """The distinct keys."""
        return self._keys[0]

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in scope."""
        return self._join(rows.filter(self._listed), "left_semi")

    def around(self, rows: DataFrame) -> DataFrame:
        """Return a superset of in-scope rows using only filters, for callers that join anyway."""
        return rows.filter(self._listed)

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in scope."""
        return self._join(rows, "left_anti")

    def present_in(self, rows: DataFrame) -> KeyScope:
        """Return a scope limited to the keys that appear in `rows`."""
        return KeyScope(self.inside(rows), self._columns, self._max_listed)

    def missing_from(self, rows: DataFrame) -> KeyScope:
        """Return a scope limited to the keys that do not appear in `rows`."""
        matched_keys_df = self.inside(rows).select(self._columns).distinct()
        return KeyScope(
            self.keys.subtract(matched_keys_df), self._columns, self._max_listed
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keys_df = self.keys
        condition = " and ".join(
            f"own.{name} = scope.{name}"
            for name in map(quote_identifier, keys_df.columns)
        )
        return rows.alias("own").join(keys_df.alias("scope"), expr(condition), how)

    def _if_few(self, rows: DataFrame) -> pa.Table | None:
        head = rows.limit(self._max_listed + 1).toArrow() if self._max_listed else None
        return head if head is not None and head.num_rows <= self._max_listed else None

    @cached_property
    def _keys(self) -> tuple[DataFrame, pa.Table | None]:
        """The distinct keys, plus a driver-side copy if there are at most `max_listed`."""
        keys_df = self._rows.select(self._columns).distinct()
        if (local_keys := self._if_few(keys_df)) is None:
            return materialize(keys_df, "scope"), None
        return (
            keys_df.sparkSession.createDataFrame(local_keys, keys_df.schema),
            local_keys,
        )

    @cached_property
    def _listed(self) -> Column:
        (keys_df, local_keys), predicate = self._keys, lit(True)
        for name, data_type in keys_df.dtypes:
            values = (
                self._if_few(keys_df.select(name).distinct())
                if local_keys is None
                else local_keys
            )
            if values is not None:
                predicate &= isin_filter(
                    name, values[name].unique().to_pylist(), data_type
                )
        return predicate
