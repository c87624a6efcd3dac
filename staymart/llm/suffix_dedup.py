"""Exact substring deduplication using suffix arrays over a prefix-free parse.

Equal substrings are adjacent in the corpus's suffix order. That order is built from the parse (see
`prefix_free`), which has roughly one *entry* per 67 bytes, rather than from individual bytes:

1. Parse texts within their partitions and shuffle the entries as fingerprints. Drop entries whose
   parse suffix has a unique prefix, since none of their windows can have a duplicate.
2. Deduplicate entries, as the dictionary does for phrases, so later steps scale with the amount of
   distinct repeated content rather than with the number of copies.
3. Range-partition and sort the remaining entries to get the suffix array of the parse.
4. Combine each block of that array with its dictionary's suffix array to sort all windows.
   Adjacent equal windows are duplicates.
5. Reverse, sort and match unresolved entries again to group them by prefix. This handles frequent
   passages, which fill many blocks with entries that differ only in the preceding bytes.
6. Compare by digest the few windows whose neighbours may be in another block in both sort orders.

To avoid skew, no step sends all occurrences of a frequent passage to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    struct,
    substring,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from staymart.llm import spans
from staymart.llm.batches import flatten_bytes, slice_by_bytes
from staymart.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    left_join_on_key,
    sort_for_deterministic_batches,
    select_keyed_bytes,
    override_spark_conf,
    stored,
    text_bytes,
)
from staymart.llm.prefix_free import PrefixFreeParser, SortedWindows, sort_windows
from staymart.sources.scratch import materialize_result

_BATCH_ENTRIES = 600_000
_SAMPLED_ENTRIES = 30_000
_SAMPLE_SIZE_CONF = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
_RANGE_COLUMNS = [*KEY, "start", "stop"]
_FINGERPRINT_COLUMNS = ["core", "whole"]
_ENTRY_SCHEMA = f"""{KEY_SCHEMA}, core bigint, whole bigint, start int, head int, length int,
    copies int, company int, salt int"""
_FORWARD_SCHEMA = f"{KEY_SCHEMA}, start int, stop int, head binary, tail binary"
_BACKWARD_SCHEMA = f"{KEY_SCHEMA}, start int, stop int, digest binary"


def _fingerprints(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    substrings = map(data.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(starts)).view(
        np.int64
    )


def _deduplicate_within_batch(entries: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Keep the first occurrence of each entry and record its occurrence count in `copies`.

    Only the ranges of the duplicates are needed, so contiguous ones are merged, with `copies` = 0.
    """
    _, first_idx, group_ids = np.unique(
        entries["whole"], return_index=True, return_inverse=True
    )
    indices = np.arange(len(group_ids))
    canonical_idx = np.where(
        entries["core"][first_idx[group_ids]] == entries["core"],
        first_idx[group_ids],
        indices,
    )
    entries["copies"] = np.bincount(canonical_idx, minlength=len(canonical_idx))

    duplicates = indices[canonical_idx != indices]
    starts = entries["start"][duplicates]
    stops = (entries["start"] + entries["length"])[duplicates]
    is_run_start, is_run_end = spans.run_boundaries(
        entries["row"][duplicates], starts, stops
    )
    entries["length"][duplicates[is_run_start]] = (
        stops[is_run_end] - starts[is_run_start]
    )
    return {
        name: np.delete(column, duplicates[~is_run_start])
        for name, column in entries.items()
    }


def _iter_entry_batches(
    texts: pa.Array, parsing: PrefixFreeParser
) -> Iterator[dict[str, np.ndarray]]:
    """Yield parsed entries in batches of bounded size, even if every byte starts a phrase."""
    names = ("row", "core", "whole", "start", "head", "length")
    buffered = []
    num_entries = 0
    for text_slice in slice_by_bytes(texts):
        data, text_starts = flatten_bytes(texts[text_slice])
        rows, starts, triggers, stops = parsing.entries(data, text_starts)
        core_hashes = _fingerprints(data.tobytes(), triggers, triggers + parsing.core)
        entry_hashes = _fingerprints(data.tobytes(), starts, stops)
        position_columns = starts - text_starts[rows], triggers - starts, stops - starts
        buffered.append(
            [rows + text_slice.start, core_hashes, entry_hashes, *position_columns]
        )
        num_entries += len(rows)
        if num_entries >= _BATCH_ENTRIES or text_slice.stop == len(texts):
            yield dict(zip(names, map(np.concatenate, zip(*buffered))))
            buffered, num_entries = [], 0


def _salt_entries(entries: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Salt all but the first occurrence of each core in the batch.

    `company` flags entries whose core is already known to repeat. The `salt` prevents skew when a
    passage appears in every document.
    """
    _, first_idx, group_ids, counts = np.unique_all(entries["core"])
    salt = np.arange(1, len(group_ids) + 1)
    salt[first_idx] = 0
    return entries | {
        "company": (counts[group_ids] > 1) | (entries["copies"] != 1),
        "salt": salt,
    }


def _parse(
    batches: Iterator[pa.RecordBatch], parsing: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for raw_entries in _iter_entry_batches(batch["text"], parsing):
            entries = _salt_entries(_deduplicate_within_batch(raw_entries))
            keys = batch.select(KEY).take(entries.pop("row"))
            int32_columns = {
                n: c.astype(np.int32)
                for n, c in entries.items()
                if n not in _FINGERPRINT_COLUMNS
            }
            yield pa.record_batch(
                dict(zip(KEY, keys.columns)) | entries | int32_columns
            )


def _find_shared_entries(texts: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    """Return entries whose core (the bytes common to all their windows) occurs more than once."""
    entries = sort_for_deterministic_batches(texts).mapInArrow(
        lambda batches: _parse(batches, parsing), _ENTRY_SCHEMA
    )
    min_occurrences = F.sum(col("company") + 1).over(Window.partitionBy("core", "salt"))
    shared_entries = entries.withColumn("company", min_occurrences - 1).filter(
        col("company") > 0
    )
    return stored(shared_entries.drop("salt", "company"), "suffixes")


def _find_unresolved_entries(
    texts: DataFrame, distinct_entries: DataFrame
) -> DataFrame:
    """Return entries that occur once and all entries sharing their cores, with their bytes."""
    unresolved_cores = (
        distinct_entries.filter(col("copies") == 1).select("core").distinct()
    )
    entries_by_doc = (
        distinct_entries.join(stored(unresolved_cores, "suffixes"), "core")
        .groupBy(KEY)
        .agg(collect_list(struct("start", "head", "length")).alias("entries"))
    )
    start, head_length = col("start"), col("head")
    entries = (
        texts.dropDuplicates(KEY)
        .join(entries_by_doc, KEY)
        .select(*KEY, "text", inline("entries"))
        .select(
            *KEY,
            "start",
            substring("text", start + 1, head_length).alias("head"),
            substring(
                "text", start + head_length + 1, col("length") - head_length
            ).alias("tail"),
        )
    )
    return stored(entries, "suffixes")


def bounded_sort_sample(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the range-partitioning sample size, to as little as one row per partition.

    Spark collects the sample on the driver: by default 100 rows per partition, with all their bytes.
    """
    max_sample_size = max(
        1, _SAMPLED_ENTRIES // int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    configured_size = int(spark.conf.get(_SAMPLE_SIZE_CONF))
    return override_spark_conf(
        spark, _SAMPLE_SIZE_CONF, min(configured_size, max_sample_size)
    )


def _to_text_ranges(
    block: pa.RecordBatch, entry_idx, starts, stops, **binary_columns
) -> pa.RecordBatch:
    """Convert entry-relative ranges to text offsets and append binary columns (null if None)."""
    entry_starts = block["start"].to_numpy()[entry_idx]
    bounds = [(entry_starts + offsets).astype(np.int32) for offsets in (starts, stops)]
    binary_arrays = [
        pa.array(values or [None] * len(entry_idx), pa.binary())
        for values in binary_columns.values()
    ]
    columns = [*block.select(KEY).take(entry_idx).columns, *bounds, *binary_arrays]
    return pa.record_batch(columns, [*_RANGE_COLUMNS, *binary_columns])


def _covered_ranges(
    windows: SortedWindows, mask: np.ndarray, size: int
) -> list[np.ndarray]:
    """Merge each entry's selected windows into one range; return entry indices, starts and stops."""
    entry_idx, offsets = np.divmod(
        np.sort((windows.entry * size + windows.offset)[mask]), size
    )
    is_run_start, is_run_end = spans.run_boundaries(entry_idx, offsets, offsets + size)
    return [entry_idx[is_run_start], offsets[is_run_start], offsets[is_run_end] + size]


def _match_forwards(
    block: pa.RecordBatch, parsing: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges repeated within a block, then each entry's unresolved part, reversed."""
    heads = block["head"].to_pylist()
    tails = block["tail"].to_pylist()
    size = parsing.window
    windows = sort_windows(heads, tails, parsing)
    yield _to_text_ranges(
        block,
        *_covered_ranges(windows, windows.is_repeated, size),
        head=None,
        tail=None,
    )

    unresolved = _covered_ranges(windows, windows.is_first_open, size)
    reversed_entries = [
        parsing.mirrored(heads[e][start:], tails[e][: stop - len(heads[e])])
        for e, start, stop in zip(*unresolved)
    ]
    yield _to_text_ranges(
        block,
        *unresolved,
        head=[h for h, _ in reversed_entries],
        tail=[t for _, t in reversed_entries],
    )


def _match_backwards(
    block: pa.RecordBatch, parsing: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges repeated within a reversed block, then unresolved windows with digests."""
    heads = block["head"].to_pylist()
    tails = block["tail"].to_pylist()
    size = parsing.window
    windows = sort_windows(heads, tails, parsing)
    lengths = block["stop"].to_numpy() - block["start"].to_numpy()

    def to_forward_ranges(entry_idx, starts, stops, digest=None) -> pa.RecordBatch:
        return _to_text_ranges(
            block,
            entry_idx,
            lengths[entry_idx] - stops,
            lengths[entry_idx] - starts,
            digest=digest,
        )

    yield to_forward_ranges(*_covered_ranges(windows, windows.is_repeated, size))

    entry_idx = windows.entry[windows.is_first_open]
    offsets = windows.offset[windows.is_first_open]
    positions = zip(entry_idx.tolist(), offsets.tolist())
    digests = [
        xxh3_128_digest((heads[e] + tails[e])[start : start + size])
        for e, start in positions
    ]
    yield to_forward_ranges(entry_idx, offsets, offsets + size, digests)


def _find_repeated_ranges(
    docs: DataFrame, parsing: PrefixFreeParser, block_entries: int
) -> DataFrame:
    texts = select_keyed_bytes(docs)
    entries = _find_shared_entries(texts, parsing)
    representative = F.min(struct(*KEY, "start", "head", "length")).alias("example")
    counted_entries = entries.filter("copies > 0")
    batch_duplicates = entries.filter("copies = 0")
    merged = counted_entries.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.sum("copies").alias("copies"), representative
    )
    distinct_entries = stored(
        merged.select(*_FINGERPRINT_COLUMNS, "copies", "example.*"), "suffixes"
    )
    exact_duplicates = counted_entries.join(
        distinct_entries.filter("copies > 1"), _FINGERPRINT_COLUMNS, "left_semi"
    )

    def sort_and_match(
        unsorted_entries: DataFrame, match_block: Callable, schema: str
    ) -> DataFrame:
        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, block_entries):
                    yield from match_block(batch.slice(start, block_entries), parsing)

        with bounded_sort_sample(docs.sparkSession):
            return stored(
                unsorted_entries.orderBy("tail", "head").mapInArrow(
                    match_partition, schema
                ),
                "suffixes",
            )

    unresolved_entries = _find_unresolved_entries(texts, distinct_entries)
    forward_results = sort_and_match(
        unresolved_entries, _match_forwards, _FORWARD_SCHEMA
    )
    reversed_entries = forward_results.filter(col("tail").isNotNull())
    backward_results = sort_and_match(
        reversed_entries, _match_backwards, _BACKWARD_SCHEMA
    )
    cross_block_duplicates = (
        backward_results.filter(col("digest").isNotNull())
        .withColumn("blocks", count("*").over(Window.partitionBy("digest")))
        .filter(col("blocks") > 1)
    )
    return (
        exact_duplicates.unionByName(batch_duplicates)
        .withColumn("stop", col("start") + col("length"))
        .select(_RANGE_COLUMNS)
        .union(forward_results.filter(col("tail").isNull()).select(_RANGE_COLUMNS))
        .union(backward_results.filter(col("digest").isNull()).select(_RANGE_COLUMNS))
        .union(cross_block_duplicates.select(_RANGE_COLUMNS))
    )


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, block_entries: int = 1000
) -> DataFrame:
    """Add `removed` (each text's duplicate UTF-8 byte ranges) and `kept` (the remaining bytes).

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs elsewhere, in
    the same text or another. All occurrences are removed, including overlapping ones, and matches
    never span texts. A range boundary can split a character, so `kept` is binary. Substrings count
    as equal when 128 bits of hashes match. `block_entries` only limits memory use per task.

    Null texts are treated as empty, and texts shorter than `min_bytes` are kept. Duplicate rows
    match each other. IDs do not affect matching and may be null. No rows are dropped, empty input
    gives empty output, and existing `removed` and `kept` columns are overwritten.
    """
    parsing = PrefixFreeParser(min_bytes)

    def compute_removed_spans() -> DataFrame:
        ranges = _find_repeated_ranges(docs, parsing, block_entries)
        return spans.union_per_document(ranges).withColumnRenamed("spans", "removed")

    joined = left_join_on_key(
        docs, materialize_result(docs.sparkSession, compute_removed_spans, "suffixes")
    )
    joined = joined.withColumn("removed", coalesce("removed", spans.empty_spans()))
    return joined.withColumn(
        "kept", spans.remove_spans(text_bytes(), col("removed")).cast("binary")
    )
