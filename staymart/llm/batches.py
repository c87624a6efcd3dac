"""Helpers for processing Arrow batches of texts in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from staymart.llm.corpus import text_bytes

# Small enough for the intermediate arrays of one slice to fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 17


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`; an oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(end_offsets):
        limit = (end_offsets[start - 1] if start else 0) + max_bytes
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield slice(start, stop)
        start = stop


def map_text_batches(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    max_slice_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply a transform to the text bytes in an Arrow UDF, initializing it once per task."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, max_slice_bytes):
                yield transform(texts[batch_slice])

    return arrow_udf(transform_batches, result_type)(text_bytes())


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the offsets into a binary array without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_distinct_chunks(
    texts: pa.Array, is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split texts between adjacent bytes where `is_boundary` is true and dictionary-encode them.

    Returns the distinct chunks, the dictionary index of every chunk in order, and the offsets of
    the texts in that index array.
    """
    data, text_offsets = flatten_bytes(texts)
    boundary_mask = np.zeros(len(data) + 1, bool)
    boundary_mask[1:-1] = is_boundary(data[:-1], data[1:])
    boundary_mask[text_offsets] = True
    chunk_offsets = np.flatnonzero(boundary_mask)
    chunks = split_bytes(data, chunk_offsets).dictionary_encode()
    chunk_indices = chunks.indices.to_numpy()
    return (
        chunks.dictionary.to_pylist(),
        chunk_indices,
        np.searchsorted(chunk_offsets, text_offsets),
    )


class ChunkCache(dict):
    """Memoize a function by chunk.

    Short chunks are cached until the cache is full. Frequent chunks tend to appear early, so no
    eviction is needed.
    """

    CHUNKS, CHUNK_BYTES = 600_000, 48

    def __init__(self, function: Callable[[bytes], object]):
        self._function = function

    def __missing__(self, chunk: bytes):
        result = self._function(chunk)
        if len(self) < self.CHUNKS and len(chunk) <= self.CHUNK_BYTES:
            self[chunk] = result
        return result
