"""Scratch space on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from staymart.sources.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors can reach")


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_scratch_root(spark), f"staymart-{purpose}")
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return folder


def _write_and_reload(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    location = f"{folder.location}/rows"
    df.write.parquet(location)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(location)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `releasing_scratch` block ends, or else as long as the application.
    """
    return _create_temp_folder(spark, purpose).location


@contextmanager
def scratch_context() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Results must be saved before then."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. It also prepares an aggregate for a join
    with a large table: with its actual size known, Spark can broadcast it if it is small, or else
    split the large side's skewed keys, which it cannot do against an unmaterialized aggregate.
    """
    return _write_and_reload(df, _create_temp_folder(df.sparkSession, purpose))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch folders."""
    folder = _create_temp_folder(spark, purpose)
    with scratch_context():
        return _write_and_reload(compute(), folder)


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must no longer be in use."""
    for df in materialized_dfs:
        _materialized_folders.pop(df).remove()
