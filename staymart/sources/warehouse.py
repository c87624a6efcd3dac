"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if a job fails between the delete and the insert. Instead,
each write goes to a new folder, and a version record then lists the table's active folders::

    <table>/data/_write=3-<random>/snapshot_date=2026-06-26/part-*.parquet
    <table>/versions/0000000003.json

Only affected partitions are rewritten. An unpartitioned table is treated as a single partition.
"""

from __future__ import annotations

import time
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from staymart.functions.literals import array_literal, quote_identifier
from staymart.sources import folders
from staymart.sources.folders import ManagedFolder, VersionLog

TARGET_FILE_BYTES = 128 << 20

_WRITE, _MERGED = "_write", "-merged"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Data folders written by the current run, keyed by location. Only these are ever deleted.
_own_writes: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class _TableState:
    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    paths: list[str] = field(default_factory=list)
    dropped_columns: list[str] = field(default_factory=list)
    batch_id: int | None = None
    origin: str | None = None
    published_at: float = 0.0

    def has_applied(self, batch_id: int | None) -> bool:
        return None not in (batch_id, self.batch_id) and batch_id <= self.batch_id


@dataclass(frozen=True)
class SchemaChange:
    """The column differences between a new schema and a table's stored schema."""

    added: list[str]
    removed: list[str]
    retyped: list[str]


def _parse_partition_value(path: str) -> str:
    return path.partition("/")[2].partition("=")[2]


def _parse_version(write_dir: str) -> int:
    return int(write_dir.removeprefix(f"{_WRITE}=").partition("-")[0])


def rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Shuffle rows so that a small partition gets one file and a large one is split."""
    return df.hint("rebalance", partition_by)


def _repartition_by_file_count(
    df: DataFrame, partition_by: str | None, file_counts: dict[str, int]
) -> DataFrame:
    """Repartition a file scan into as many tasks as the total target file count."""
    num_tasks = sum(file_counts.values())
    if not partition_by and df.rdd.getNumPartitions() >= num_tasks:
        return df.coalesce(num_tasks)
    partition_value = col(partition_by).cast("string") if partition_by else lit("")
    position = array_position(array_literal(file_counts), partition_value).cast("int")
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    bucket = pmod(
        row_hash, element_at(array_literal(file_counts.values(), "int"), position)
    )
    return (
        df.withColumn("_file", bucket)
        .repartition(num_tasks, partition_value, "_file")
        .drop("_file")
    )


class StoredTable:
    """A versioned table that supports one writer at a time.

    Writes may include a monotonically increasing `batch_id`. It is committed with the data, so
    replaying a batch after a restart is idempotent.

    `partition_by` must be a non-null date or integer column. It takes effect when the table is
    created or replaced, and persists afterwards. Rows are shuffled by partition unless `gathered`
    indicates that the caller has already done so. `order` sorts the rows within each output file.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        gathered: bool = False,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = str(location)
        self._data = f"{location}/data"
        self._partition_by = partition_by
        self._gathered, self._order = gathered, order
        self._versions = VersionLog(spark, f"{location}/versions")

    def partitioned_by(
        self, column: str, *, gathered: bool = False, order: Sequence[str] = ()
    ) -> StoredTable:
        """Return a handle to the same table, configured to partition by `column`."""
        return StoredTable(self.spark, self.location, column, gathered, order)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._versions.latest()

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        state = self._state()
        return self._scan(state, state.paths)

    def read_if_any(self) -> DataFrame | None:
        """Read the current version, or return None if the table does not exist yet."""
        state = self._state()
        return self._scan(state, state.paths) if state.version else None

    def origin(self) -> str | None:
        """Return the label recorded by the last full overwrite, such as a build ID."""
        return self._state().origin

    def partitions(self) -> list[str]:
        """Return the values of all non-empty partitions as sorted strings."""
        return sorted(set(map(_parse_partition_value, self._state().paths)) - {""})

    def countable_by_footers(self) -> bool:
        """Return whether counts from Parquet footers would match those from a full scan.

        Spark resolves footer columns by position, assumes partition values are non-null, and
        returns null for an empty table. All files from a single write share the same columns.
        """
        state = self._state()
        if not state.paths or _NULL_PARTITION in map(
            _parse_partition_value, state.paths
        ):
            return False
        columns = StructType.fromJson(state.schema).names
        data_columns = [name for name in columns if name != state.partition_by]
        sample_dirs = {
            path.partition("/")[0]: f"{self._data}/{path}" for path in state.paths
        }
        return all(
            folders.read_parquet_columns(self.spark, folder) == data_columns
            for folder in sample_dirs.values()
        )

    def replace(self, df: DataFrame, origin: str | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._restart(self._state(), df, origin=origin)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without rewriting existing data."""
        state = self._state()
        if state.version == 0:
            self._restart(state, df, batch_id=batch_id)
        elif not state.has_applied(batch_id):
            self._extend(state, state.paths, df, batch_id)

    def rewrite(
        self,
        changes_df: DataFrame,
        merge: Callable[[DataFrame | None], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions present in `changes_df` with the result of `merge`.

        `merge` receives their existing rows, or None if there are none. All other partitions keep
        their files, and any rows that `merge` returns for them are appended.
        """
        state = self._state()
        if state.has_applied(batch_id):
            return
        if state.version == 0:
            self._restart(state, merge(None), batch_id=batch_id)
            return

        values = {""}
        if state.partition_by:
            partitions_df = changes_df.select(state.partition_by).distinct()
            values = {str(value) for (value,) in partitions_df.collect()}
        affected_paths = [
            path for path in state.paths if _parse_partition_value(path) in values
        ]
        merged_df = merge(self._scan(state, affected_paths) if affected_paths else None)
        self._extend(
            state, sorted(set(state.paths) - set(affected_paths)), merged_df, batch_id
        )

    def sync_columns(self, schema: StructType) -> SchemaChange:
        """Evolve the table to match `schema`. Added columns are null for existing rows.

        This is a metadata-only change unless a column changes type or a dropped column is added
        back. Those cases require a rewrite, as existing files would expose stale types or values.
        """
        state = self._state()
        if state.version == 0:
            return SchemaChange([], [], [])
        old_types = {
            column.name: column.dataType for column in StructType.fromJson(state.schema)
        }
        new_types = {column.name: column.dataType for column in schema}
        change = SchemaChange(
            added=[name for name in new_types if name not in old_types],
            removed=[name for name in old_types if name not in new_types],
            retyped=[
                name
                for name in new_types
                if name in old_types and old_types[name] != new_types[name]
            ],
        )
        if change.retyped or set(change.added) & set(state.dropped_columns):
            columns = [
                (col(name) if name in old_types else lit(None))
                .cast(data_type)
                .alias(name)
                for name, data_type in new_types.items()
            ]
            self._restart(state, self.read().select(columns), batch_id=state.batch_id)
        elif list(old_types) != list(new_types):
            dropped = state.dropped_columns + change.removed
            self._publish(
                replace(state, schema=schema.jsonValue(), dropped_columns=dropped)
            )
        return change

    def usage(self) -> tuple[int, int]:
        """Return the data file count and total size in bytes, including superseded files."""
        return folders.usage(self.spark, self._data)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions whose average file size is less than half of `target_bytes`."""
        state = self._state()
        target_file_counts = {}
        paths_to_compact = []
        for value, group in groupby(
            sorted(state.paths, key=_parse_partition_value), _parse_partition_value
        ):
            paths = list(group)
            usages = (
                folders.usage(self.spark, f"{self._data}/{path}") for path in paths
            )
            num_files, size = map(sum, zip(*usages))
            if num_files > max(1, 2 * size / target_bytes) and not all(
                _MERGED in p for p in paths
            ):
                target_file_counts[value] = max(1, round(size / target_bytes))
                paths_to_compact += paths
        if not paths_to_compact:
            return

        df = _repartition_by_file_count(
            self._scan(state, paths_to_compact), state.partition_by, target_file_counts
        )
        retained_paths = sorted(set(state.paths) - set(paths_to_compact))
        self._publish(
            replace(state, paths=retained_paths + self._write(state, df, _MERGED))
        )

    def expire(self, retention: timedelta) -> list[str]:
        """Delete data written by the current run and superseded at least `retention` ago.

        Returns:
            Expired folders that were skipped because earlier runs wrote them.
        """
        versions = range(1, self.version() + 1)
        cutoff = time.time() - retention.total_seconds()
        cutoff_state = self._state(
            bisect_right(versions, cutoff, key=lambda v: self._state(v).published_at)
        )
        active_paths = set(cutoff_state.paths)
        skipped_paths = []
        active_dirs = {path.partition("/")[0] for path in active_paths}
        for write_dir in folders.list_entry_names(
            self.spark, self._data, f"{_WRITE}=*"
        ):
            if _parse_version(write_dir) > cutoff_state.version:
                continue
            expired = (
                set(self._paths_of(write_dir, cutoff_state)) - active_paths
                if write_dir in active_dirs
                else {write_dir}
            )
            managed_folder = _own_writes.get(
                folders.qualify_path(self.spark, f"{self._data}/{write_dir}")
            )
            for path in sorted(expired):
                if managed_folder:
                    managed_folder.remove(path.partition("/")[2])
                else:
                    skipped_paths.append(f"{self._data}/{path}")
        return skipped_paths

    def _state(self, version: int | None = None) -> _TableState:
        version = self.version() if version is None else version
        return _TableState(**self._versions.read(version)) if version else _TableState()

    def _scan(self, state: _TableState, paths: Sequence[str]) -> DataFrame:
        if state.version == 0:
            raise FileNotFoundError(f"No table has been written at {self.location}")
        schema = StructType.fromJson(state.schema)
        if not paths:
            return self.spark.read.schema(schema).parquet()
        columns = list(map(quote_identifier, schema.names))
        reader = self.spark.read.schema(schema.add(_WRITE, "string")).option(
            "basePath", self._data
        )
        return reader.parquet(*(f"{self._data}/{path}" for path in paths)).selectExpr(
            *columns
        )

    def _paths_of(self, write_dir: str, state: _TableState) -> list[str]:
        if not state.partition_by:
            return [write_dir]
        names = folders.list_entry_names(
            self.spark, f"{self._data}/{write_dir}", f"{state.partition_by}=*"
        )
        return [f"{write_dir}/{name}" for name in names]

    def _write(self, state: _TableState, df: DataFrame, suffix: str = "") -> list[str]:
        folder = ManagedFolder(
            self.spark, self._data, f"{_WRITE}={state.version + 1}{suffix}"
        )
        _own_writes[folder.location] = folder
        if state.partition_by and suffix != _MERGED and not self._gathered:
            df = rebalance_for_write(df, state.partition_by)
        if state.partition_by and self._order:
            df = df.sortWithinPartitions(state.partition_by, *self._order)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(
            folder.location, partitionBy=state.partition_by, compression="zstd"
        )
        return self._paths_of(folder.name, state)

    def _restart(self, state: _TableState, df: DataFrame, **metadata) -> None:
        partition_by = self._partition_by or state.partition_by
        partition_by = partition_by if partition_by in df.columns else None
        new_state = _TableState(
            state.version, df.schema.jsonValue(), partition_by, **metadata
        )
        self._publish(replace(new_state, paths=self._write(new_state, df)))

    def _extend(
        self,
        state: _TableState,
        retained_paths: list[str],
        df: DataFrame,
        batch_id: int | None,
    ) -> None:
        schema = StructType.fromJson(state.schema)
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"The rows do not fit {self.location}; call sync_columns first"
            )
        last_batch_id = state.batch_id if batch_id is None else batch_id
        self._publish(
            replace(
                state,
                paths=retained_paths + self._write(state, df),
                batch_id=last_batch_id,
            )
        )

    def _publish(self, state: _TableState) -> None:
        next_state = replace(state, version=state.version + 1, published_at=time.time())
        self._versions.publish(next_state.version, asdict(next_state))


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop underscore-prefixed internal columns, which only subsequent loads need."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))


class Warehouse:
    """A catalog of tables stored under one location, plus session-scoped views."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._views: dict[str, DataFrame] = {}

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which need not exist yet."""
        return StoredTable(self.spark, f"{self.location}/{name}")

    def stored_names(self) -> list[str]:
        """Return the names of all tables with a committed version."""
        names = folders.list_entry_names(self.spark, self.location)
        return [name for name in names if self.table(name).exists()]

    def expose(self, name: str, df: DataFrame) -> None:
        """Register `df` as a temporary view in the warehouse and Spark SQL without storing it."""
        df.createOrReplaceTempView(name)
        self._views[name] = df

    def has(self, name: str) -> bool:
        """Return whether a view or table with this name exists."""
        return name in self._views or self.table(name).exists()

    def countable_by_footers(self, name: str) -> bool:
        """Return whether `name` resolves to a `countable_by_footers` table rather than a view."""
        return name not in self._views and self.table(name).countable_by_footers()

    def read(self, name: str) -> DataFrame:
        """Read a view, or a stored table without its internal columns."""
        if name in self._views:
            return self._views[name]
        return drop_internal_columns(self.table(name).read())
