"""Split large CSV files on record boundaries so they can be read in parallel.

Quoted fields may contain newlines, so a newline only ends a record after an even number of quotes.
Tasks count the quotes in fixed-size chunks, and a running total identifies the first record
boundary in each chunk. An unbalanced quote only affects later split points, so the task that reads
the split containing it rejects the file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from staymart.sources.csv_records import line_feeds
from staymart.sources.file_tasks import (
    open_filesystem,
    open_input_stream,
    repartition_files,
)
from staymart.sources.scratch import materialize

_CHUNK_STATS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "quotes": pa.int64(),
        "after_even": pa.int64(),
        "after_odd": pa.int64(),
    }
)


def _scan_chunk(data: bytes, offset: int) -> dict[str, int]:
    """Return a chunk's quote count and the offset after its first newline of each quote parity."""
    quotes, newlines, is_odd = line_feeds(data)
    parities, first_indices = np.unique(is_odd.astype(int), return_index=True)
    field_names = [("after_even", "after_odd")[parity] for parity in parities]
    return {
        "quotes": len(quotes),
        **dict(zip(field_names, offset + newlines[first_indices] + 1)),
    }


def split_csv_files(files_df: DataFrame, root: str, split_bytes: int) -> DataFrame:
    """Split uncompressed files into byte ranges of about `split_bytes` each.

    Returns one row per split, with its start and stop offsets in the `piece` column.
    """

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem(root)
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            offset = chunk["offset"]
            with open_input_stream(
                filesystem, chunk["file_path"], [offset, offset + split_bytes]
            ) as stream:
                stats = _scan_chunk(stream.read(split_bytes), offset)
            yield pa.RecordBatch.from_pylist([chunk | stats], _CHUNK_STATS_SCHEMA)

    offsets_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) as offset"
    chunk_stats_df = repartition_files(
        files_df.selectExpr("file_path", offsets_expr)
    ).mapInArrow(
        scan_chunks,
        "file_path string, offset long, quotes long, after_even long, after_odd long",
    )
    file_window = Window.partitionBy("file_path").orderBy("offset")
    start_expr = "case when offset = 0 then 0 when earlier % 2 = 0 then after_even else after_odd end"
    bounds_df = (
        chunk_stats_df.withColumn(
            "earlier", F.sum("quotes").over(file_window) - col("quotes")
        )
        .withColumn("start", expr(start_expr))
        .filter("start is not null")
        .select("file_path", "start", lead("start").over(file_window).alias("stop"))
    )
    splits_df = files_df.join(materialize(bounds_df, "pieces"), "file_path").filter(
        "start < length"
    )
    return splits_df.select(
        *files_df.columns, expr("array(start, coalesce(stop, length)) as piece")
    )
