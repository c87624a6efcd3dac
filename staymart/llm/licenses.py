"""License notice detection using conditional compression.

Candidate blocks are the windows of text around legal cue words. Each block is compressed once
without a dictionary and once with each template as a raw Zstandard dictionary; the more of the
template it contains, the more bytes are saved. The savings rank templates but never exclude them,
because the savings from a short template are within compression noise. Two licenses can differ by a
single word, so every template whose required words are present is verified with a word-level diff.
No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from staymart.llm.batches import map_text_batches
from staymart.llm.license_templates import Template, common_templates

CUE_PATTERN = (
    r"licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain|free\s+software"
    r"|this\s+software|creative\s+commons|gpl|under\s+cc"
)

_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "saved_bytes": pa.int32(),
        "similarity": pa.float64(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)
_MATCHES_TYPE = """array<struct<license: string, start: int, stop: int, saved_bytes: int,
    similarity: double, missing: array<string>, added: array<string>>>"""

_WORD_PATTERN = re.compile(
    r"v?\d+(?:\.\d+)*|[^\W\d_]+?(?=v\d)|[^\W\d_]+", re.IGNORECASE
)
# Words that change or negate the license a notice refers to, as does a missing version number.
_DISTINGUISHING_WORDS = frozenset(
    """affero agpl apache boost bsd cc documentation eclipse endorse gpl isc lesser lgpl mit mozilla
    nc nd noderivatives noncommercial not sa sharealike under""".split()
)
_CUE_WINDOW_SIZE = 300
_COMPRESSION_LEVEL = 9


class Match(NamedTuple):
    """A matched notice, with its code point offsets and the words that differ from the template."""

    license: str
    start: int
    stop: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


def _normalize_word(word: str) -> str:
    word = word.lower()
    if word[-1].isdigit():
        return word.removeprefix("v").removesuffix(".0")
    return word.replace("licence", "license")


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class _CompiledTemplate:
    """A template preprocessed for compressing and diffing blocks of normalised words."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.wording)
        ]
        self._required = {
            w for w in self.words if w in _DISTINGUISHING_WORDS or w[0].isdigit()
        }
        self._required |= set(self.words) & set(
            re.findall("[a-z]+", self.license.lower())
        )
        # Add padding because Zstandard does not index the last eight bytes of a dictionary or input.
        content = _encode_words(self.words) + bytes(8)
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)

    def can_be_in(self, block: set[str]) -> bool:
        """Return whether the block contains all of the template's required words."""
        return self._required <= block

    def differences(
        self, block: list[str]
    ) -> tuple[range, list[str], list[str]] | None:
        """Return the matched span, missing words and added words, or None if a match is ruled out."""
        if not self.can_be_in(set(block)):
            return None
        anchor = SequenceMatcher(None, self.words, block, False).find_longest_match()
        margin = 4 + len(self.words) // 4
        window_start = max(0, anchor.b - anchor.a - margin * (anchor.a > 0))
        window = block[window_start : anchor.b - anchor.a + len(self.words) + margin]
        matching_runs = SequenceMatcher(
            None, self.words, window, False
        ).get_matching_blocks()[:-1]
        if not matching_runs:
            return None
        template_indices = {run.a + i for run in matching_runs for i in range(run.size)}
        block_indices = {
            window_start + run.b + i for run in matching_runs for i in range(run.size)
        }
        span = range(min(block_indices), max(block_indices) + 1)
        missing = [
            word for i, word in enumerate(self.words) if i not in template_indices
        ]
        added = [block[i] for i in span if i not in block_indices]
        negated = "not" in block[max(0, span.start - 2) : span.start]
        if (
            negated
            or self._required.intersection(missing)
            or _DISTINGUISHING_WORDS.intersection(added)
        ):
            return None
        return span, missing, added


class LicenseScanner:
    """Scans texts for license templates, requiring a word-level similarity of `min_similarity`."""

    def __init__(
        self, templates: Sequence[Template], cue_pattern: str, min_similarity: float
    ):
        self._cues = cue_pattern
        self._min_similarity = min_similarity
        self._alone = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._references = [_CompiledTemplate(template) for template in templates]
        self._stride = 2 * max(len(template.words) for template in self._references)

    def _savings(
        self, words: list[str], templates: list[_CompiledTemplate]
    ) -> list[int]:
        data = _encode_words(words) + b"\1\2\3\4\5\6\7\b"
        baseline_size = len(self._alone.compress(data))
        return [
            baseline_size - len(template.compressor.compress(data))
            for template in templates
        ]

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield blocks of words near cues. Long windows are split with overlap so each notice fits in one."""
        windows: list[list[int]] = []
        for cue in re.finditer(self._cues, text, re.IGNORECASE):
            if not windows or cue.start() - _CUE_WINDOW_SIZE > windows[-1][1]:
                windows.append([max(0, cue.start() - _CUE_WINDOW_SIZE), 0])
            windows[-1][1] = cue.end() + _CUE_WINDOW_SIZE
        for start, stop in windows:
            words = list(_WORD_PATTERN.finditer(text, start, stop))
            for offset in range(0, max(1, len(words) - self._stride), self._stride):
                yield words[offset : offset + 2 * self._stride]

    def _ranked(self, words: list[str]) -> list[tuple[_CompiledTemplate, int]]:
        distinct_words = set(words)
        candidates = [
            template
            for template in self._references
            if template.can_be_in(distinct_words)
        ]
        return sorted(
            zip(candidates, self._savings(words, candidates)), key=lambda pair: -pair[1]
        )

    def _confirmed(self, block: list[re.Match]) -> Iterator[Match]:
        words = [_normalize_word(word[0]) for word in block]
        for template, saved_bytes in self._ranked(words):
            unmatched_words = list(words)
            while differences := template.differences(unmatched_words):
                span, missing, added = differences
                similarity = (
                    2 * (len(span) - len(added)) / (len(span) + len(template.words))
                )
                if similarity < self._min_similarity:
                    break
                start = block[span[0]].start()
                stop = block[span[-1]].end()
                yield Match(
                    template.license,
                    start,
                    stop,
                    saved_bytes,
                    similarity,
                    missing,
                    added,
                )
                unmatched_words[span.start : span.stop] = [""] * len(span)

    def scan(self, text: str) -> list[Match]:
        """Return the notices in text order, resolving overlaps by similarity-weighted length."""

        def rank_key(match: Match) -> tuple:
            return (match.start - match.stop) * (
                2 * match.similarity - 1
            ), -match.saved_bytes

        candidates = [
            match for block in self._blocks(text) for match in self._confirmed(block)
        ]
        covered, selected = bytearray(len(text)), []
        for match in sorted(candidates, key=rank_key):
            if not any(covered[match.start : match.stop]):
                covered[match.start : match.stop] = b"\1" * (match.stop - match.start)
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def scan_all(self, texts: pa.Array) -> pa.Array:
        """Return the notices for each text in an array of UTF-8 encoded texts."""
        cue_mask = pc.match_substring_regex(
            texts, self._cues, ignore_case=True
        ).to_pylist()
        notices = [
            self.scan(texts[i].as_py().decode(errors="replace")) if has_cue else []
            for i, has_cue in enumerate(cue_mask)
        ]
        return pa.array(notices, pa.list_(_MATCH_ARROW_TYPE))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    cue_pattern: str = CUE_PATTERN,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add the `notices` found anywhere in each text, and their distinct, sorted `licenses`.

    Each notice has the fields of `Match`. Matching ignores case, punctuation and line breaks.
    Custom templates must contain a `cue_pattern` match at least every 600 characters. If two
    templates match a span equally well, the one listed first is used.

    Texts without a notice, including null and empty texts, get two empty arrays. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output. Existing
    columns with these names are replaced.
    """
    templates = list(templates or common_templates())

    def create_scan_fn():
        return LicenseScanner(templates, cue_pattern, min_similarity).scan_all

    scanned = docs.withColumn(
        "notices", map_text_batches(create_scan_fn, _MATCHES_TYPE, 1 << 22)
    )
    return scanned.withColumn("licenses", sort_array(array_distinct("notices.license")))
