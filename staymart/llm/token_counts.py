"""Linear-time WordPiece token counting without materializing the tokens.

The vocabulary is a trie with failure links (Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece
Tokenization", 2021). When a character has no transition, the failure link leads to the state that
remains after popping the longest matching pieces off the front. Each link stores the number of
pieces popped, so no character is read twice.
"""

from __future__ import annotations

import string
import unicodedata
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm.batches import (
    ChunkCache,
    split_distinct_chunks,
    lengths_to_offsets,
    map_text_batches,
)
from staymart.llm.vocabularies import CONTINUATION_PREFIX

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START, _WORD_MIDDLE, _DEAD_END = 0, 1, -1
_MAX_SLICE_BYTES = 1 << 21
# Python treats these control characters as whitespace; Unicode does not.
_NON_SPACE_CONTROLS = "\x1c\x1d\x1e\x1f"


def _normalize_whitespace(character: str) -> str:
    if character in string.punctuation or unicodedata.category(character).startswith(
        "P"
    ):
        return f" {character} "
    return (
        " "
        if character.isspace() and character not in _NON_SPACE_CONTROLS
        else character
    )


def _words(text: str) -> list[str]:
    """Split on whitespace, treating each punctuation mark as a separate word."""
    if text.isalnum():
        return [text]
    return [
        word for word in "".join(map(_normalize_whitespace, text)).split(" ") if word
    ]


def _is_chunk_start(_before: np.ndarray, after: np.ndarray) -> np.ndarray:
    is_separator = np.zeros(256, bool)
    is_separator[list((string.whitespace + string.punctuation).encode())] = True
    return is_separator.take(after)


class PieceCounter:
    """Longest-match automaton for counting WordPiece tokens. Continuation pieces start with '##'."""

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(piece) for piece in pieces}
        self._failure = [_DEAD_END] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link(terminal_states)
        self._known = None

    def _insert(self, piece: str) -> int:
        state = _WORD_MIDDLE if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            state = self._edges[state].setdefault(character, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state

    def _link(self, terminal_states: set[int]) -> None:
        """Build failure links breadth-first, since each points to a state closer to a root."""
        queue = deque([_WORD_START, _WORD_MIDDLE])
        while queue:
            parent = queue.popleft()
            for character, state in self._edges[parent].items():
                queue.append(state)
                if state in terminal_states:
                    self._failure[state], self._popped[state] = _WORD_MIDDLE, 1
                    continue
                fallback = self._failure[parent]
                pop_count = self._popped[parent]
                while fallback != _DEAD_END and character not in self._edges[fallback]:
                    fallback, pop_count = (
                        self._failure[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback != _DEAD_END:
                    self._failure[state], self._popped[state] = (
                        self._edges[fallback][character],
                        pop_count,
                    )

    def count(self, word: str) -> int | None:
        """Return a word's greedy longest-match token count, or None if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        state, num_tokens = _WORD_START, 0
        for character in word:
            while character not in edges[state]:
                state, num_tokens = failure_links[state], num_tokens + pop_counts[state]
                if state == _DEAD_END:
                    return None
            state = edges[state][character]
        while state > _WORD_MIDDLE:
            state, num_tokens = failure_links[state], num_tokens + pop_counts[state]
        return None if state == _DEAD_END else num_tokens

    def _count_chunk(self, chunk: bytes) -> tuple[int, int, int]:
        counts = [
            self.count(word) for word in _words(chunk.strip().decode(errors="replace"))
        ]
        num_unknown = counts.count(None)
        return len(counts), sum(filter(None, counts)) + num_unknown, num_unknown

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of `COUNT_COLUMNS` for each UTF-8 encoded text."""
        if self._known is None:
            self._known = ChunkCache(self._count_chunk)
        chunks, chunk_ids, text_starts = split_distinct_chunks(texts, _is_chunk_start)
        counts = np.array(list(map(self._known.__getitem__, chunks)), np.int64)
        columns = counts.reshape(-1, len(COUNT_COLUMNS)).T
        sums = [
            np.diff(lengths_to_offsets(column.take(chunk_ids))[text_starts])
            for column in columns
        ]
        return pa.StructArray.from_arrays(sums, COUNT_COLUMNS)


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add `n_words`, `n_tokens` (the greedy WordPiece token count) and `n_unknown` for each text.

    Words are split on whitespace, and each punctuation mark is a word. Matching is case-sensitive
    with no word length limit. A word that cannot be tokenized counts as one unknown token. Null or
    empty texts get zero counts. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Existing columns with these three names are overwritten.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))
    result_type = f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>"
    counts = map_text_batches(
        lambda: broadcast_counter.value.count_texts, result_type, _MAX_SLICE_BYTES
    )
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})
