"""List files as DataFrames, distribute them across tasks and open them on executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, substr
from pyspark.sql.streaming import DataStreamReader

from staymart.sources import folders

# By default, a file stream ignores files more than a week older than the latest file.
MAX_FILE_AGE = "36500d"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_PER_TASK = 64
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def is_safe_relative_path(path: str = "file_path") -> Column:
    """Check that a relative path has no empty, '.' or '..' segments, preventing path traversal."""
    return ~col(path).rlike(r"(\A|/)\.{0,2}(/|\z)")


def _load_file_listing(
    reader: DataFrameReader | DataStreamReader, root: str, subfolder: str
) -> DataFrame:
    binary_reader = reader.format("binaryFile").schema(_LISTING_SCHEMA)
    files_df = binary_reader.option("recursiveFileLookup", True).load(
        f"{root}/{subfolder}"
    )
    return files_df.select(
        substr("path", lit(len(root) + 2)).alias("file_path"), "length"
    )


def empty_file_listing(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the file listing columns."""
    return spark.range(0).selectExpr("'' as file_path", "id as length")


def list_files(spark: SparkSession, root: str, subfolder: str = "") -> DataFrame:
    """Recursively list a subfolder's files as `file_path` (relative to `root`) and `length`."""
    if not folders.exists(spark, root):
        raise FileNotFoundError(f"The folder {root} does not exist")
    if not folders.exists(spark, f"{root}/{subfolder}"):
        return empty_file_listing(spark)
    return _load_file_listing(spark.read, folders.qualify_path(spark, root), subfolder)


def watch_files(spark: SparkSession, root: str, subfolder: str) -> DataFrame:
    """Return the streaming equivalent of `list_files`, emitting each file once.

    The subfolder is passed to Spark as a glob pattern, so it need not exist yet.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return _load_file_listing(
        reader, folders.qualify_path(spark, root), f"{{{subfolder}}}"
    )


def repartition_files(files_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Repartition by row count rather than bytes, since each row represents a file or split."""
    row_count = files_df.count() if row_count is None else row_count
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        max(row_count // _FILES_PER_TASK, min(row_count, parallelism), 1)
    )


def open_filesystem(location: str) -> arrow_fs.FileSystem:
    """Return an Arrow filesystem rooted at a fully qualified Hadoop path, for use in tasks."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return arrow_fs.SubTreeFileSystem(path, arrow_fs.LocalFileSystem())
    filesystem, base = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}"
    )
    return arrow_fs.SubTreeFileSystem(base, filesystem)


def with_file_lengths(files_df: DataFrame, root: str) -> DataFrame:
    """Add the `length` of each `file_path` under `root`, read on executors; null if missing."""
    root = folders.qualify_path(files_df.sparkSession, root)

    def get_file_lengths(paths: pa.Array) -> pa.Array:
        file_infos = open_filesystem(root).get_file_info(paths.to_pylist())
        return pa.array([info.size for info in file_infos], pa.int64())

    return files_df.withColumn(
        "length", arrow_udf(get_file_lengths, "bigint")("file_path")
    )


@contextmanager
def open_input_stream(
    folder: arrow_fs.FileSystem, path: str, piece: list[int] | None = None
) -> Iterator[pa.NativeFile]:
    """Open a decompressed file stream, or the byte range `piece`. Read errors include the path."""
    try:
        if piece:
            start, stop = piece
            with folder.open_input_file(path) as file:
                yield file.get_stream(start, stop - start)
        else:
            with folder.open_input_stream(
                path, "gzip" if path.endswith(".gz") else None
            ) as stream:
                yield stream
    except (OSError, ValueError) as error:
        raise ValueError(f"Cannot read {path}: {error}") from error
