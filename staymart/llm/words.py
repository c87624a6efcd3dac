"""Vectorized tokenization of text batches into word hashes, without allocating per-word strings."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staymart.llm.batches import lengths_to_offsets

RangeHash = Callable[[np.ndarray, np.ndarray], np.ndarray]

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit avalanche mix."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RangeHasher:
    """Computes polynomial hashes of arbitrary ranges of a sequence from one prefix sum."""

    def __init__(self, base: int = _HASH_BASE):
        self._factors = np.array([[base], [pow(base, -1, 2**64)]], np.uint64)
        self._powers = self._factors

    def over(self, values: np.ndarray) -> RangeHash:
        """Return a function that hashes ranges of `values`, given start and stop offsets."""
        if self._powers.shape[1] <= len(values):
            self._powers = self._factors.repeat(
                len(values) * 9 // 8 + 1, axis=1
            ).cumprod(axis=1)
        powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
        return lambda starts, stops: mix64(
            (prefix_sums.take(stops) - prefix_sums.take(starts))
            * inverse_powers.take(starts)
        )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Offsets count code points in the newline-joined texts."""

    characters: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    range_hash: RangeHash
    # Start offset of each text, in characters and in words, plus the end offset of the last text.
    text_starts: np.ndarray
    first_words: np.ndarray

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first_words, word_idx, "right") - 1

    def strings(self, text_idx: int) -> list[str]:
        """Return the lowercased words of one text."""
        folded = self.folded[
            self.text_starts[text_idx] : self.text_starts[text_idx + 1]
        ]
        return folded.tobytes().decode("utf-32-le").replace("\0", " ").split()


class WordSplitter:
    """Lowercases texts and splits them into alphanumeric runs, or on whitespace only."""

    def __init__(self, *, keep_punctuation: bool = False):
        self._folding = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self._folding.view("U1")
        if keep_punctuation:
            is_separator = np.strings.isspace(characters)
        else:
            is_separator = ~np.strings.isalnum(characters)
            marks = [
                n
                for n in range(0x300, 0x2000)
                if unicodedata.category(chr(n))[0] == "M"
            ]
            is_separator[marks] = False
        uppercase = np.flatnonzero(np.strings.isupper(characters))
        self._folding[uppercase] = [
            ord(chr(code).lower()[0]) for code in uppercase.tolist()
        ]
        self._folding[is_separator] = 0
        self._hasher = RangeHasher()

    def split(self, texts: pa.Array) -> Words:
        """Tokenize texts given as UTF-8 bytes."""
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        characters = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        folded = self._folding.take(characters)
        boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
        starts = boundaries[::2].copy()
        stops = boundaries[1::2].copy()
        text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
        range_hash = self._hasher.over(folded)
        first_words = np.searchsorted(starts, text_starts)
        hash_fields = range_hash(starts, stops), range_hash
        return Words(
            characters, folded, starts, stops, *hash_fields, text_starts, first_words
        )

    def hashes_of(self, words: list[str]) -> np.ndarray:
        """Return the hash of each entry in `words`. Each entry must be a single word."""
        return self.split(pa.array([" ".join(words)], pa.binary())).hashes
