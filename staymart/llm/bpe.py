"""Byte-level BPE encoding and decoding.

A word starts as a doubly linked list of its bytes. A priority queue holds the merge rank of every
adjacent pair; entries invalidated by an earlier merge are skipped when popped. Decoding
concatenates the vocabulary strings. Neither operation requires a shuffle, and each worker caches
the encodings of frequent words.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from staymart.llm.batches import (
    ChunkCache,
    split_bytes,
    split_distinct_chunks,
    flatten_bytes,
    lengths_to_offsets,
    map_text_batches,
)
from staymart.llm.vocabularies import byte_alphabet, token_bytes

_MAX_SLICE_BYTES = 1 << 21
_TOMBSTONE = -1
# Below this code point, all recent Unicode versions agree on which characters are letters.
_END_OF_CYRILLIC = "\u0530"


def _is_word_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the pre-tokenizer regex splits regardless of context."""

    def is_letter(byte: np.ndarray) -> np.ndarray:
        return (byte | 0x20) - ord("a") < 26

    is_word_end = is_letter(before) & (after < 0x80) & ~is_letter(after)
    return is_word_end | ((after == ord(" ")) & (before > ord(" ")) & (before < 0x7F))


class BytePairCodec:
    """Byte-level BPE codec using the vocabulary, merges and added tokens of a tokenizer JSON."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text("utf-8"))
        if not self._is_supported(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        # 1-based merge ranks, indexed by left and right id. `_TOMBSTONE` maps to the empty last entry.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        self._merged = [_TOMBSTONE]
        for left, right in (m.split(" ") if isinstance(m, str) else m for m in merges):
            self._ranks[vocab[left]][vocab[right]] = len(self._merged)
            self._merged.append(vocab[left + right])

        self._alphabet = byte_alphabet()
        self._byte_ids = {
            byte: vocab[chr(code_point)] for code_point, byte in self._alphabet.items()
        }
        # Letter classification varies by Unicode version, so use the reference pre-tokenizer.
        self._splitter = ByteLevel(add_prefix_space=False)

        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(
            b"(%s)" % (b"|".join(longest_first) or b"(?!)")
        )

        id_to_bytes = {token_id: token for token, token_id in self._added.items()}
        id_to_bytes |= {
            i: token_bytes(t, self._alphabet)
            for t, i in vocab.items()
            if i not in id_to_bytes
        }
        # All unknown ids map to the last entry.
        self._strings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self._known = None

    @staticmethod
    def _is_supported(config: dict) -> bool:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        model_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        token_flags = ("single_word", "lstrip", "rstrip")
        return (
            (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
            and not config["normalizer"]
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(model.get(option) for option in model_options)
            and not any(
                token[flag] for token in config["added_tokens"] for flag in token_flags
            )
        )

    def merge(self, word: bytes) -> list[int]:
        """Return a word's token ids, applying merges in rank order, leftmost first on ties."""
        ranks, size = self._ranks, len(word)
        # The tail sentinel also serves as the head sentinel, via index -1.
        symbols = [*map(self._byte_ids.__getitem__, word), _TOMBSTONE]
        prev_index = [*range(-1, size)]
        next_index = [*range(1, size + 2)]
        heap = [
            r * size + i
            for i in range(size)
            if (r := ranks[symbols[i]].get(symbols[i + 1]))
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry // size, entry % size
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged = self._merged[rank]
            before = prev_index[left]
            after = next_index[right]
            symbols[left], symbols[right] = merged, _TOMBSTONE
            next_index[left], prev_index[after] = after, left
            if rank := ranks[symbols[before]].get(merged):
                heappush(heap, rank * size + before)
            if rank := ranks[merged].get(symbols[after]):
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if text.removeprefix(" ").isalpha() and max(text) < _END_OF_CYRILLIC:
            return array("i", self.merge(chunk)).tobytes()
        ids = array("i")
        for word, _ in self._splitter.pre_tokenize_str(text):
            ids.extend(self.merge(token_bytes(word, self._alphabet)))
        return ids.tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, given as UTF-8 bytes, into token ids."""
        if self._known is None:
            self._known = ChunkCache(self._encode_chunk)
        # Split each text into alternating plain-text segments and added tokens.
        split_texts = [self._added_pattern.split(text) for text in texts.to_pylist()]
        segments = pa.array(
            [segment for parts in split_texts for segment in parts[::2]], pa.binary()
        )
        chunks, chunk_indices, segment_starts = split_distinct_chunks(
            segments, _is_word_boundary
        )
        encoded = pa.array(
            list(map(self._known.__getitem__, chunks)), pa.large_binary()
        )
        data, chunk_starts = flatten_bytes(encoded.take(chunk_indices))
        token_starts = chunk_starts[segment_starts] // 4

        first_segments = lengths_to_offsets([len(parts[::2]) for parts in split_texts])
        added_ids = [
            self._added[token] for parts in split_texts for token in parts[1::2]
        ]
        ids = np.insert(
            data.view(np.int32), np.delete(token_starts, first_segments), added_ids
        )
        offsets = (
            token_starts[first_segments]
            + first_segments
            - np.arange(len(first_segments))
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        tokens = self._strings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, token_starts = flatten_bytes(tokens)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = split_bytes(data, token_starts[lengths_to_offsets(lengths)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text and return both the token ids and their decoded text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode `text` into `token_ids`, matching the output of the `tokenizers` library.

    No special tokens are inserted, but any that appear in the text are mapped to their ids. Null
    or empty text yields no ids, and invalid UTF-8 is read as U+FFFD. Rows are encoded
    independently, so duplicates are preserved and empty input produces empty output. An existing
    `token_ids` column is overwritten.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)
    ids = map_text_batches(
        lambda: codec_bc.value.encode, "array<int>", _MAX_SLICE_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids`, including special tokens, and add or overwrite the `decoded` column.

    Null lists, null ids and unknown ids decode to an empty string. Invalid UTF-8, such as at the
    end of a truncated list, decodes to U+FFFD.
    """
    codec_bc = df.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec_bc.value.decode, batches)

    ids = col("token_ids").try_cast("array<int>")
    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(ids))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in a single pass, to verify that the encoding is lossless."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)
    result_type = "struct<token_ids: array<int>, decoded: string>"
    result = map_text_batches(
        lambda: codec_bc.value.round_trip, result_type, _MAX_SLICE_BYTES
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
