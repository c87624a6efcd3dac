"""Replay an input table as a stream to backfill a streaming job's tables from past loads."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from staymart.functions.keys import SNAPSHOT_KEYS
from staymart.sources.file_tasks import MAX_FILE_AGE
from staymart.sources.inputs import input_path, read_input
from staymart.sources.scratch import create_scratch_folder


def _write_replay_files(
    df: DataFrame, columns: Sequence[str], num_partitions: int
) -> str:
    """Write rows to a scratch folder, hash-partitioned by load so loads arrive out of order."""
    folder = f"{create_scratch_folder(df.sparkSession, 'replay')}/rows"
    load_keys = [name for name in (*SNAPSHOT_KEYS, "loaded_at") if name in df.columns]
    partition_col = pmod(xxhash64(*load_keys), lit(num_partitions)).alias("lane")
    if df.isEmpty():
        # Empty input must still produce one batch so that the job's tables are created.
        df.select(*columns).write.parquet(folder)
    else:
        df.select(*columns, partition_col).write.partitionBy("lane").parquet(folder)
    return folder


def replay_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    max_batches: int = 3,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Stream the selected columns of a feed table in at most `max_batches` micro-batches.

    By default, loads are copied and distributed across batches out of order. With `in_place`,
    nothing is copied and each batch reads a subset of the table's original files.
    """
    df = read_input(spark, data_dir, table_name)
    folder = (
        input_path(data_dir, table_name)
        if in_place
        else _write_replay_files(df, columns, max_batches)
    )
    schema = df.select(*columns).schema
    num_files = len(spark.read.schema(schema).parquet(folder).inputFiles())
    reader = spark.readStream.option(
        "maxFilesPerTrigger", math.ceil(num_files / max_batches)
    )
    return (
        reader.option("maxFileAge", MAX_FILE_AGE)
        .schema(schema)
        .parquet(folder)
        .select(*columns)
    )
