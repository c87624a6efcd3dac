"""Prefix-free parsing and the suffix ordering derived from it.

Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, "Prefix-Free Parsing for Building Big BWTs",
2019. A phrase runs from one trigger string to the end of the next. Phrase suffixes that include the
closing trigger are prefix-free, so text suffixes are ordered by their phrase suffixes in the
dictionary, with ties broken by the parse suffixes that follow.

This module holds the task-local steps; `suffix_dedup` distributes them over a corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staymart.llm.batches import flatten_bytes, lengths_to_offsets

_HASHED_BYTES = 8
_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser for finding duplicate *windows*, which are substrings of `window` bytes.

    A string of `trigger` bytes is a trigger if its minimum rolling hash is at either end. Unlike
    requiring a hash to be zero modulo p, this bounds the gap between triggers by `max_gap` in any
    text, so every window contains the end of the phrase that it starts in.
    """

    window: int

    def __post_init__(self):
        if self.window < 3 * _HASHED_BYTES:
            raise ValueError(f"A window needs at least {3 * _HASHED_BYTES} bytes")

    @property
    def max_gap(self) -> int:
        """The maximum distance between the starts of consecutive triggers."""
        return self.window // 3

    @property
    def trigger(self) -> int:
        """The trigger length in bytes."""
        return self.max_gap + _HASHED_BYTES

    @property
    def core(self) -> int:
        """The minimum number of bytes from a window's first trigger to the end of the window."""
        return self.window - self.max_gap + 1

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each trigger."""
        if len(data) < self.trigger:
            return np.zeros(0, int)
        hashes = data * np.uint32(_HASH_BASE)
        for width in (1, 2, 4):
            hashes = (
                hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 2**32))
                + hashes[width:]
            )
        min_hashes, width, gap = hashes, 1, self.max_gap
        while step := min(width, gap + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return np.flatnonzero(
            (min_hashes == hashes[:-gap]) | (min_hashes == hashes[gap:])
        )

    def entries(self, data: np.ndarray, text_starts: np.ndarray) -> list[np.ndarray]:
        """Return the text index, start, trigger and stop for each phrase in which a window starts.

        The range from start to stop covers exactly the windows that reach this trigger first.
        """
        triggers = self.triggers(data)
        text_indices = np.searchsorted(text_starts, triggers, "right") - 1
        starts = np.maximum(np.append(-1, triggers)[:-1] + 1, text_starts[text_indices])
        stops = np.minimum(triggers + self.window, text_starts[text_indices + 1])
        has_window = stops - starts >= self.window
        return [
            column[has_window] for column in (text_indices, starts, triggers, stops)
        ]

    def mirrored(self, head: bytes, tail: bytes) -> tuple[bytes, bytes]:
        """Return the head and tail of the reversed entry, split so its core starts the tail."""
        return tail[self.core :][::-1], (head + tail[: self.core])[::-1]


def suffix_ranks(strings: pa.Array) -> np.ndarray:
    """Return the suffix array rank of every suffix of the strings; ties share the lowest rank.

    Uses prefix doubling. A suffix leaves the active set once it is unique or fully compared.
    """
    data, offsets = flatten_bytes(strings)
    active_suffixes = np.arange(len(data))
    lengths = np.repeat(offsets[1:], np.diff(offsets)) - active_suffixes
    # The initial sort key packs seven bytes at nine bits each; zero marks the end of a string.
    symbols = np.append(data, [0] * 7) + 1
    keys = np.zeros(len(data), np.int64)
    depth = 7
    for i in range(depth):
        keys = keys << 9 | symbols[i : i + len(data)] * (lengths > i)

    ranks = np.zeros(len(data), np.int64)
    while len(active_suffixes):
        order = np.argsort(keys)
        suffixes = active_suffixes[order]
        positions = np.arange(len(order))
        splits = np.diff(keys[order], prepend=-1, append=-1) != 0
        old_start = np.maximum.accumulate(
            positions * (np.diff(ranks[suffixes], prepend=-1) != 0)
        )
        ranks[suffixes] += np.maximum.accumulate(positions * splits[:-1]) - old_start

        active_suffixes = suffixes[
            ~(splits[:-1] & splits[1:]) & (lengths[suffixes] >= depth)
        ]
        next_ranks = (ranks.take(active_suffixes + depth, mode="clip") + 1) * (
            lengths[active_suffixes] > depth
        )
        keys = ranks[active_suffixes] << 32 | next_ranks
        depth = 2 * depth
    return ranks


def _common_prefix_lengths(strings: list[bytes], width: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent strings."""
    padded = np.array(strings, f"S{width + 1}").view(np.uint8).reshape(len(strings), -1)
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, width] = True
    lengths = np.array([len(string) for string in strings])
    return np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])


@dataclass(frozen=True)
class SortedWindows:
    """Windows in suffix order, each identified by an `entry` and an `offset` within it."""

    entry: np.ndarray
    offset: np.ndarray
    equals_previous: np.ndarray
    # Whether entries before or after this slice could contain a duplicate of the window.
    is_open: np.ndarray

    @property
    def is_repeated(self) -> np.ndarray:
        """Whether each window equals one of its neighbours."""
        return self.equals_previous | np.roll(self.equals_previous, -1)

    @property
    def is_first_open(self) -> np.ndarray:
        """Whether each window has `is_open` set and is the first in its group of equal windows."""
        return self.is_open & ~self.equals_previous


def sort_windows(
    heads: list[bytes], tails: list[bytes], parser: PrefixFreeParser
) -> SortedWindows:
    """Sort all windows in a contiguous slice of the parse's suffix array.

    Each entry is split at its trigger into a head and a tail; the tails must be in ascending order.
    Reversed (`mirrored`) entries are also accepted. Their phrases are not prefix-free, so the
    resulting order is not lexicographic, but equal windows are still adjacent.
    """
    head_lengths = np.array([len(head) for head in heads])
    window_counts = head_lengths + [len(tail) for tail in tails] - parser.window + 1
    entry = np.repeat(np.arange(len(heads)), window_counts)
    offset = np.arange(len(entry)) - lengths_to_offsets(window_counts)[entry]

    phrases = [head + tail[: parser.trigger] for head, tail in zip(heads, tails)]
    parse = pa.array(phrases, pa.large_binary()).dictionary_encode()
    phrase_starts = flatten_bytes(parse.dictionary)[1][parse.indices.to_numpy()]
    dictionary_ranks = suffix_ranks(parse.dictionary)[phrase_starts[entry] + offset]

    order = np.argsort(dictionary_ranks * len(heads) + entry)
    entry = entry[order]
    offset = offset[order]
    dictionary_ranks = dictionary_ranks[order]

    # A window with h bytes in the head needs window - h bytes of the tail. For each h, number the
    # intervals of the parse's suffix array whose tails share a prefix of that length.
    required_lcp = parser.window - np.arange(parser.max_gap)
    lcp = np.append(parser.window, _common_prefix_lengths(tails, parser.window))
    intervals = np.cumsum(lcp < required_lcp[:, None], axis=1, dtype=np.int32)
    bytes_in_head = head_lengths[entry] - offset
    interval = intervals[bytes_in_head, entry]

    equals_previous = np.append(
        False, (np.diff(dictionary_ranks) == 0) & (np.diff(interval) == 0)
    )
    is_open = (interval == 0) | (interval == intervals[bytes_in_head, -1])
    return SortedWindows(entry, offset, equals_previous, is_open)
