"""File utilities for any Hadoop filesystem that Spark is configured to use."""

from __future__ import annotations

import json
from bisect import bisect_left
from fnmatch import fnmatchcase
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def usage(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a folder's file count and total size in bytes."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    summary = filesystem.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def list_entry_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of direct children matching a glob, or [] for a missing folder."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    names = (entry.getPath().getName() for entry in filesystem.listStatus(path))
    return sorted(name for name in names if fnmatchcase(name, pattern))


def read_parquet_columns(spark: SparkSession, folder: str) -> list[str]:
    """Return the ordered leaf columns of a folder's last Parquet file, or [] if it has no rows."""
    filesystem, path = _resolve_hadoop_path(
        spark, f"{folder}/{list_entry_names(spark, folder, 'part-*')[-1]}"
    )
    parquet_reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    row_groups = parquet_reader.readFooter(filesystem.getConf(), path).getBlocks()
    columns = row_groups[0].getColumns() if row_groups else []
    return [column.getPath().toDotString() for column in columns]


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a small file to a new path on the same filesystem."""
    (filesystem, source), (_, target) = _resolve_hadoop_path(
        spark, src
    ), _resolve_hadoop_path(spark, dst)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        filesystem, source, filesystem, target, False, False, filesystem.getConf()
    )


def replace_atomically(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically rename a fully written file to `dst`, overwriting any existing file."""
    (filesystem, source), (_, target) = _resolve_hadoop_path(
        spark, src
    ), _resolve_hadoop_path(spark, dst)
    if filesystem.getUri().getScheme() == "file":
        # Do not move Hadoop's checksum files, since other tools would not keep them up to date.
        filesystem = filesystem.getRawFileSystem()
    elif filesystem.exists(target):
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        )
        context.rename(source, target, options)
        return
    if not (
        filesystem.mkdirs(target.getParent()) and filesystem.rename(source, target)
    ):
        raise OSError(f"Cannot write {dst}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, as it appears in Spark's file listings."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


class ManagedFolder:
    """A uniquely named folder under `parent`.

    The library only deletes through this class, so a run can only remove folders it created.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self._filesystem, self._path = _resolve_hadoop_path(
            spark, f"{parent}/{self.name}"
        )
        self.location = self._filesystem.makeQualified(self._path).toString()

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder or one of its subfolders."""
        path = self._path.suffix(f"/{subfolder}") if subfolder else self._path
        self._filesystem.delete(path, True)
        self._filesystem.cancelDeleteOnExit(path)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted when Spark exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first; the write must be retried against its version."""


class VersionLog:
    """A commit log of numbered JSON records, where the highest number is the current version.

    Data is written to a new folder, then referenced in a record committed by a single rename.
    Readers see either the old or the new state, and an interrupted job leaves the old state intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._filesystem, self._folder = _resolve_hadoop_path(spark, folder)

    def _record(self, version: int):
        return self._folder.suffix(f"/{version:010d}.json")

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Versions are contiguous, so the search does not need to list the folder.
        """

        def is_missing(version: int) -> bool:
            return not self._filesystem.exists(self._record(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the record for a version."""
        stream = self._filesystem.open(self._record(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, version: int, record: dict[str, Any]) -> None:
        """Commit a record, raising `ConcurrentWriteError` if the version already exists."""
        temp_path = self._folder.suffix(f"/draft-{uuid4().hex}")
        target = self._record(version)
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if self._filesystem.exists(target) or not self._filesystem.rename(
            temp_path, target
        ):
            raise ConcurrentWriteError(
                f"{target.toString()} was published by another writer"
            )
