"""Readers for the vocabulary files of public tokenizers."""

from __future__ import annotations

import json
import os
from pathlib import Path

CONTINUATION_PREFIX = "##"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def byte_alphabet() -> dict[int, int]:
    """Map each code point of a byte-level vocabulary to the byte it encodes.

    Visible Latin-1 characters map to themselves; other bytes use code points from U+0100 up.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {byte: byte for byte in visible} | dict(enumerate(remapped, 256))


def token_bytes(token: str, alphabet: dict[int, int]) -> bytes:
    """Convert a byte-level token to raw bytes using the `byte_alphabet` mapping."""
    return token.translate(alphabet).encode("latin-1")


def _as_word_pieces(tokens: list[str], word_start: str) -> list[str]:
    pieces = [
        t[1:] if t.startswith(word_start) else CONTINUATION_PREFIX + t for t in tokens
    ]
    # The word-start marker is also a standalone token, so any single character can start a word.
    return [piece for piece in pieces if piece] + [
        token for token in tokens if len(token) == 1
    ]


def _sentencepiece_tokens(path: Path) -> list[str]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    regular_ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    return [model.id_to_piece(i) for i in regular_ids]


def read_word_pieces(path: str | Path) -> list[str]:
    """Read a vocabulary in WordPiece format, with continuation pieces prefixed by '##'.

    Accepts a SentencePiece `.model`, a WordPiece tokenizer `.json`, or one piece per line.
    """
    path = Path(path)
    if path.suffix == ".model":
        return _as_word_pieces(
            _sentencepiece_tokens(path), "\N{LOWER ONE EIGHTH BLOCK}"
        )
    if path.suffix != ".json":
        return path.read_text("utf-8").split()
    model = json.loads(path.read_text("utf-8"))["model"]
    if (
        model["type"] != "WordPiece"
        or model["continuing_subword_prefix"] != CONTINUATION_PREFIX
    ):
        raise ValueError(
            f"{path} is not a WordPiece tokenizer with the prefix {CONTINUATION_PREFIX}"
        )
    return list(model["vocab"])
