"""Hash-based deduplication of lines and paragraphs across a corpus.

Texts are split into units, and each unit is normalised to its lower-cased words. Digests are
grouped across the corpus; the first occurrence by id and offset is kept and the rest are removed.
Only digests and offsets are shuffled for this step.

A passage pasted into the middle of a line shares no complete line with its source, so lines can
also be split into sentences. Short sentences and stock phrases recur in unrelated texts, so
repeats are only removed when they form a run of a minimum length. A complete line shared by
several documents is treated as boilerplate and removed regardless of length.

A passage can also start and end mid-sentence, or contain no complete sentence. Its exact word
boundaries are found by hashing every sliding window of the minimum length. Identical windows have
the same anchor (the word n-gram with the lowest hash), and adjacent windows usually share it.
Anchors are therefore grouped first, and only windows with a repeated anchor are shuffled. These can
still be several times larger than their texts, so they are compared in multiple passes, each
covering a subset of the anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    dense_rank,
    expr,
    greatest,
    inline,
    lit,
    rank,
    transform,
)

from staymart.llm import spans
from staymart.llm.batches import slice_by_bytes
from staymart.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    left_join_on_key,
    sort_for_deterministic_batches,
    select_keyed_bytes,
    stored,
)
from staymart.llm.words import RangeHash, RangeHasher, Words, WordSplitter
from staymart.sources.scratch import release

_SENTENCE_ENDS = [ord(mark) for mark in ".!?。！？؟।"]
# Sentences with fewer words are merged into the next sentence.
_SENTENCE_WORDS = 5
# Minimum length of a repeated passage that does not consist of complete units.
_PASSAGE_WORDS = 20
_ANCHOR_WORDS = 7
_WINDOW_PASSES = 2
_GROUP_BYTES = 1 << 22
_SECOND_HASH_BASE = 0xD6E8FEB86659FD93
_SEGMENT_SCHEMA = f"""{KEY_SCHEMA}, start int, stop int, words int, digest bigint, check int,
    salt int, copies int, documents int"""

# Maps a batch of rows, their words and a word-range hash function to text segments. Returns arrays
# of first word indices, exclusive end word indices, start offsets and stop offsets.
_Segmenter = Callable[[pa.RecordBatch, Words, RangeHash], list[np.ndarray]]


@dataclass(frozen=True)
class UnitSettings:
    """Settings for line or paragraph deduplication. A `paragraph` ends at a blank line.

    Adjacent repeats are removed if they total at least `min_words` words. Complete lines or
    paragraphs found in at least `min_documents` documents are deduplicated regardless of length.
    `split_sentences` also matches sentences within them, and any passage of at least
    `max(min_words, 20)` words.
    """

    unit: Literal["line", "paragraph"] = "line"
    split_sentences: bool = True
    min_words: int = 20
    min_documents: int = 3

    def __post_init__(self):
        if self.unit not in ("line", "paragraph"):
            raise ValueError(f"Unknown unit {self.unit!r}")


def _count_preceding_marks(words: Words, marks: list[int]) -> np.ndarray:
    """Count occurrences of the code points in `marks` between each word and the previous word."""
    positions = np.flatnonzero(
        np.logical_or.reduce([words.characters == mark for mark in marks])
    )
    return np.bincount(
        np.searchsorted(words.starts, positions), minlength=len(words.starts) + 1
    )


def _unit_boundaries(words: Words, settings: UnitSettings) -> np.ndarray:
    """Return the first word index of each unit, followed by the end index of the last unit."""
    is_boundary = _count_preceding_marks(words, [ord("\n")]) >= (
        1 if settings.unit == "line" else 2
    )
    is_boundary[words.first_words] = True
    if settings.split_sentences:
        sentence_starts = np.flatnonzero(
            is_boundary | (_count_preceding_marks(words, _SENTENCE_ENDS) > 0)
        )
        is_boundary[
            sentence_starts[1:][np.diff(sentence_starts) >= _SENTENCE_WORDS]
        ] = True
    return np.flatnonzero(is_boundary)


def _unit_ranges(
    words: Words, boundaries: np.ndarray, texts: np.ndarray
) -> list[np.ndarray]:
    """Return each unit's offsets, including the rest of its lines and any trailing blank lines."""
    line_starts = np.append(0, np.flatnonzero(words.characters == ord("\n")) + 1)
    begin = words.starts[boundaries[:-1]]
    end = words.stops[boundaries[1:] - 1]
    current_line = line_starts[np.searchsorted(line_starts, begin, "right") - 1]
    next_line = line_starts[np.searchsorted(line_starts, end, "right")]
    starts = np.where(current_line >= np.append(0, end)[:-1], current_line, begin)
    stops = np.minimum(
        np.append(starts, line_starts[-1])[1:], words.text_starts[texts + 1] - 1
    )
    for unit in np.flatnonzero(next_line < stops).tolist():
        if words.characters[next_line[unit] : stops[unit]].max() > ord(" "):
            stops[unit] = next_line[unit]
    return [starts - words.text_starts[texts], stops - words.text_starts[texts]]


def _deduplicate_and_sort(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = np.stack([batch[name].to_numpy() for name in KEY], axis=1)
    return batch.take(np.unique(keys, axis=0, return_index=True)[1])


def _segment_units(
    settings: UnitSettings, rows: pa.RecordBatch, words: Words, digest: RangeHash
) -> list[np.ndarray]:
    boundaries = _unit_boundaries(words, settings)
    return [
        boundaries[:-1],
        boundaries[1:],
        *_unit_ranges(words, boundaries, words.text_of(boundaries[:-1])),
    ]


def _anchored_windows(size: int, words: Words, digest: RangeHash) -> list[np.ndarray]:
    """Return the first word index of each `size`-word window within a text, and of its anchor."""
    positions = np.arange(len(words.starts))
    window_starts = positions[
        positions + size <= np.repeat(words.first_words[1:], np.diff(words.first_words))
    ]
    if not len(window_starts):
        return [window_starts, window_starts]
    ngram_starts = positions[: len(positions) - _ANCHOR_WORDS + 1]
    hashes = sliding_window_view(
        digest(ngram_starts, ngram_starts + _ANCHOR_WORDS), size - _ANCHOR_WORDS + 1
    )
    return [window_starts, window_starts + hashes.argmin(axis=1)[window_starts]]


def _segment_anchors(
    size: int, rows: pa.RecordBatch, words: Words, digest: RangeHash
) -> list[np.ndarray]:
    _, anchors = _anchored_windows(size, words, digest)
    first = anchors[np.diff(anchors, prepend=-1) > 0]
    end = first + _ANCHOR_WORDS
    text_starts = words.text_starts[words.text_of(first)]
    return [
        first,
        end,
        words.starts[first] - text_starts,
        words.stops[end - 1] - text_starts,
    ]


def _segment_windows(
    size: int, rows: pa.RecordBatch, words: Words, digest: RangeHash
) -> list[np.ndarray]:
    """Return the windows whose anchor digest appears in the batch's `anchors` column."""
    window_starts, anchors = _anchored_windows(size, words, digest)
    repeated_anchors = rows["anchors"].flatten().to_numpy().view(np.uint64)
    window_starts = window_starts[
        np.isin(digest(anchors, anchors + _ANCHOR_WORDS), repeated_anchors)
    ]
    boundaries = np.arange(len(words.starts) + 1)
    starts, stops = _unit_ranges(words, boundaries, words.text_of(boundaries[:-1]))
    return [
        window_starts,
        window_starts + size,
        starts[window_starts],
        stops[window_starts + size - 1],
    ]


def _count_occurrences(
    rows: np.ndarray, digest: np.ndarray, check: np.ndarray, min_documents: int
) -> list[np.ndarray]:
    """Return each segment's `salt`, and its `copies` and `documents` counts within the batch.

    Only the first occurrence in a batch can be the first in the corpus. Once `min_documents` is
    reached, the rest are known repeats and are salted to avoid skew: a line found in every
    document would otherwise be shuffled to a single task.
    """
    order = np.argsort(digest, kind="stable")
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(digest[order]) != 0) | (np.diff(check[order]) != 0)
    group_ids = np.cumsum(is_first) - 1
    doc_counts = np.bincount(
        group_ids, is_first | (np.diff(rows[order], prepend=-1) != 0)
    )[group_ids]
    salt = np.where(is_first | (doc_counts < min_documents), 0, order + 1)
    stats = np.empty((3, len(order)), np.int32)
    stats[:, order] = salt, np.bincount(group_ids)[group_ids], doc_counts
    return list(stats)


def _pieces(texts: DataFrame, cut: _Segmenter, min_documents: int = 1) -> DataFrame:
    """Segment keyed texts with `cut` and return each segment's offsets, digests and counts."""

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        hashers = (RangeHasher(), RangeHasher(_SECOND_HASH_BASE))
        deduplicated = map(_deduplicate_and_sort, batches)
        for batch in (
            b[group]
            for b in deduplicated
            for group in slice_by_bytes(b["text"], _GROUP_BYTES)
        ):
            segments = []
            for chunk in slice_by_bytes(batch["text"]):
                words = splitter.split(batch["text"][chunk])
                range_hashes = [hasher.over(words.hashes) for hasher in hashers]
                first, end, *offsets = cut(batch[chunk], words, range_hashes[0])
                digests = [range_hash(first, end) for range_hash in range_hashes]
                segments.append(
                    [
                        words.text_of(first) + chunk.start,
                        *offsets,
                        end - first,
                        *digests,
                    ]
                )
            row_indices, start, stop, word_counts, digest, check = map(
                np.concatenate, zip(*segments)
            )

            int32_columns = [
                column.astype(np.int32) for column in (start, stop, word_counts)
            ]
            columns = [*int32_columns, digest.view(np.int64), check.astype(np.int32)]
            columns += _count_occurrences(row_indices, digest, check, min_documents)
            names = [field.split()[0] for field in _SEGMENT_SCHEMA.split(",")]
            yield pa.record_batch(
                [*batch.select(KEY).take(row_indices).columns, *columns], names
            )

    return sort_for_deterministic_batches(texts).mapInArrow(
        hash_segments, _SEGMENT_SCHEMA
    )


def _find_repeats(
    texts: DataFrame, cut: _Segmenter, min_documents: int = 1
) -> DataFrame:
    """Return all but the first occurrence of each segment in at least `min_documents` documents."""
    digest_window = Window.partitionBy("digest", "check", "salt")
    segments = _pieces(texts, cut, min_documents)
    ranked = segments.withColumn(
        "rank", rank().over(digest_window.orderBy(*KEY, "start"))
    )
    if min_documents > 1:
        known_doc_count = greatest(
            "documents", dense_rank().over(digest_window.orderBy(*KEY))
        )
        ranked = ranked.withColumn("known", known_doc_count).withColumn(
            "most", F.max("known").over(digest_window)
        )
        ranked = ranked.filter(col("most") >= min_documents)
    return ranked.filter((col("salt") > 0) | (col("rank") > 1))


def _find_long_runs(texts: DataFrame, settings: UnitSettings) -> DataFrame:
    def has_min_words(run: Column) -> Column:
        return (
            aggregate(run["words"], lit(0), lambda acc, x: acc + x)
            >= settings.min_words
        )

    runs = spans.runs_per_document(
        _find_repeats(texts, partial(_segment_units, settings)), ["words"]
    )
    long_run_spans = transform(
        F.filter("runs", has_min_words), spans.covering_span
    ).alias("spans")
    return stored(runs.select(*KEY, long_run_spans), "repeats")


def _find_boilerplate(texts: DataFrame, settings: UnitSettings) -> DataFrame:
    segment_whole_units = partial(
        _segment_units, replace(settings, split_sentences=False)
    )
    repeats = _find_repeats(texts, segment_whole_units, settings.min_documents)
    return stored(spans.union_per_document(repeats), "repeats")


def _find_repeated_passages(texts: DataFrame, size: int) -> list[DataFrame]:
    total_copies = F.sum("copies").over(Window.partitionBy("digest", "salt"))
    anchors = _pieces(texts, partial(_segment_anchors, size)).select(
        *KEY, "digest", total_copies.alias("total")
    )
    repeated_anchors = anchors.filter(col("total") > 1).groupBy(KEY)
    repeated_anchors = stored(
        repeated_anchors.agg(collect_set("digest").alias("anchors")), "repeats"
    )
    # Force a sort-merge join: the anchor arrays compress so well that Spark would otherwise
    # broadcast more data than fits in memory.
    candidates = stored(texts.join(repeated_anchors.hint("merge"), KEY), "repeats")
    release(repeated_anchors)

    span_dfs = []
    for pass_index in range(_WINDOW_PASSES):
        pass_anchors = expr(
            f"filter(anchors, anchor -> pmod(anchor, {_WINDOW_PASSES}) = {pass_index})"
        )
        pass_candidates = candidates.withColumn("anchors", pass_anchors).filter(
            F.size("anchors") > 0
        )
        repeats = _find_repeats(pass_candidates, partial(_segment_windows, size))
        span_dfs.append(stored(spans.union_per_document(repeats), "repeats"))
    release(candidates)
    return span_dfs


def find_repeated_spans(
    docs: DataFrame, settings: UnitSettings = UnitSettings()
) -> DataFrame:
    """Return the `KEY` and `removed` code point ranges of each document that contains repeats."""
    texts = select_keyed_bytes(docs)
    span_dfs = [_find_long_runs(texts, settings)]
    if settings.min_words > 1:
        span_dfs.append(_find_boilerplate(texts, settings))
    if settings.split_sentences:
        span_dfs += _find_repeated_passages(
            texts, max(settings.min_words, _PASSAGE_WORDS)
        )
    ranges = reduce(DataFrame.unionByName, span_dfs).select(*KEY, inline("spans"))
    merged_spans = stored(spans.union_per_document(ranges), "repeats")
    release(*span_dfs)
    return merged_spans.withColumnRenamed("spans", "removed")


def remove_repeated_units(
    docs: DataFrame, settings: UnitSettings = UnitSettings()
) -> DataFrame:
    """Remove repeats from `text` and record their original code point ranges in `removed`.

    Among identical units, the first occurrence in the document with the lowest id is kept. Null
    ids rank last, and ties on id are broken by text hash. Rows with the same id and text count as
    one document and get the same result. Texts that are null, empty or contain no words are
    unchanged, and a text consisting entirely of repeats becomes empty. No rows are dropped, and
    any existing `removed` column is overwritten.
    """
    joined = left_join_on_key(docs, find_repeated_spans(docs, settings))
    joined = joined.withColumn("removed", coalesce("removed", spans.empty_spans()))
    return joined.withColumn("text", spans.remove_spans(col("text"), col("removed")))
