"""Word n-gram shingling, MinHash signatures and exact set intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from staymart.llm.batches import lengths_to_offsets, slice_by_bytes
from staymart.llm.words import RangeHasher, WordSplitter, mix64

# Tokens in more sets than this are counted by matrix multiplication; the rest are counted pairwise.
_SMALL_SET_COUNT = 16
_MATRIX_CELLS = 1 << 21


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


class Shingler:
    """Converts texts to sets of hashed n-grams of `size` lower-cased, space-separated words.

    A text with fewer words produces a single shingle of all its words, so no set is empty.
    """

    def __init__(self, size: int):
        self._size, self._hasher = size, RangeHasher()
        self._splitter = WordSplitter(keep_punctuation=True)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each UTF-8 encoded text."""
        return [
            shingles
            for part in slice_by_bytes(texts)
            for shingles in self._sets(texts[part])
        ]

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = self._splitter.split(texts)
        counts = np.maximum(np.diff(words.first_words) - self._size + 1, 1)
        offsets = lengths_to_offsets(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            (words.first_words - offsets)[:-1], counts
        )
        stops = np.minimum(
            starts + self._size, np.repeat(words.first_words[1:], counts)
        )
        shingles = self._hasher.over(words.hashes)(starts, stops)
        return [
            _distinct(text_shingles)
            for text_shingles in np.split(shingles, offsets[1:-1])
        ]


def compute_minhashes(sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Compute each set's MinHash signature using `num_perm` pseudorandom permutations.

    Two sets share a given MinHash value with probability equal to their Jaccard similarity.
    """
    tokens = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets([len(token_set) for token_set in sets])[:-1]
    multipliers = (
        mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    return np.stack(
        [np.minimum.reduceat(tokens * m, starts) for m in multipliers], axis=1
    )


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with zeros on the diagonal."""
    n_sets, tokens = len(sets), np.concatenate(sets)
    order = np.argsort(tokens)
    set_ids = np.repeat(np.arange(n_sets), [len(token_set) for token_set in sets])[
        order
    ]
    boundaries = np.flatnonzero(np.diff(tokens[order])) + 1
    freqs = np.diff(boundaries, prepend=0, append=len(tokens))
    overlap = np.zeros((n_sets, n_sets), np.float32)

    n_remaining = (
        np.repeat(lengths_to_offsets(freqs)[1:], freqs) - np.arange(len(tokens)) - 1
    )
    is_common = np.repeat(freqs > _SMALL_SET_COUNT, freqs)
    idx, distance = np.flatnonzero(~is_common), 1
    while len(idx := idx[n_remaining[idx] >= distance]):
        np.add.at(
            overlap.ravel(),
            set_ids[idx] * n_sets + set_ids[idx + distance],
            np.float32(1),
        )
        distance += 1
    overlap = overlap + overlap.T

    common_freqs = freqs[freqs > _SMALL_SET_COUNT]
    set_ids = set_ids[is_common]
    width = _MATRIX_CELLS // n_sets
    offsets = lengths_to_offsets(common_freqs)
    for start in range(0, len(common_freqs), width):
        counts = common_freqs[start : start + width]
        incidence = np.zeros((n_sets, len(counts)), np.float32)
        rows = set_ids[offsets[start] : offsets[start + len(counts)]]
        incidence[rows, np.repeat(np.arange(len(counts)), counts)] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, 0)
    return overlap.astype(np.int32)
