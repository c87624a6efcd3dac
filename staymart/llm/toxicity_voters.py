"""Lexicon and regex voters for toxicity. Each is a weak signal, weighted by a label model."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymart.llm.words import Words, WordSplitter

# Common abusive English words by category, plus courtesy words.
LEXICONS = {
    "insult": """buffoon clown clowns cretin dumb dumbass fool fools halfwit idiot idiotic idiots
        imbecile jerk loser losers moron moronic morons stupid""",
    "contempt": """despicable disgusting filth filthy garbage parasite parasites pathetic repulsive
        scum scumbag subhuman trash vermin vile worthless""",
    "profanity": """asshole assholes bastard bastards bitch bitches bullshit crap dickhead fuck
        fucked fucker fucking motherfucker prick shit shitty wanker""",
    "courtesy": "appreciate congratulations grateful kindly please regards sincerely thank thanks",
}
# Phrase patterns, matched case-insensitively.
PATTERNS = {
    "name_calling": r"\byou(?: are|'re)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid|dumb)",
    "threat": r"\b(?:kill|hurt|destroy|strangle) (?:you|yourself)\b|\bhope you die\b",
    "dismissal": r"\b(?:shut up|go to hell|screw you|piss off|nobody likes you)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}
# Prior log-odds weight of each voter. Positive weights vote for toxic and negative weights
# for clean.
VOTERS = {
    "insult": 1.0,
    "contempt": 0.5,
    "profanity": 1.5,
    "learned_term": 0.5,
    "several_learned_terms": 1.0,
    "repeated_abuse": 2.0,
    "persistent_abuse": 1.0,
    "frequent_abuse": 1.0,
    "abusive_tone": 1.5,
    "name_calling": 3.0,
    "threat": 3.0,
    "dismissal": 2.0,
    "masked_profanity": 2.0,
    "shouting": 0.3,
    "no_abuse": -3.0,
    "passing_mention": -2.0,
    "courtesy": -0.5,
}
PRIOR_LOG_ODDS = -2.0

STEM_MARK = "*"
_STEM_LENGTHS = range(3, 9)
_FILTER_BITS = 18


def expand_with_stems(words: Collection[str]) -> list[str]:
    """Return the words and their stems, which act as prefix wildcards."""
    return [
        *words,
        *(w[:n] + STEM_MARK for n in _STEM_LENGTHS for w in words if len(w) >= n),
    ]


class _HashLookup:
    """Vectorized lookup of a small set of hashes in a large array, with a bitmap prefilter."""

    def __init__(self, hashes: np.ndarray, values: Sequence[int]):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = np.array(values, int)[order]
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[self._slots(hashes)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _FILTER_BITS)).view(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and their mapped values."""
        candidates = np.flatnonzero(self._possible.take(self._slots(hashes)))
        lookup_idx = np.searchsorted(self._hashes[:-1], hashes[candidates])
        is_match = self._hashes[lookup_idx] == hashes[candidates]
        return candidates[is_match], self._values[lookup_idx[is_match]]


@dataclass(frozen=True)
class Evidence:
    """Which `VOTERS` fire for each text, and the number of `hits` per (`text`, `term`) pair."""

    votes: np.ndarray
    text: np.ndarray
    term: np.ndarray
    hits: np.ndarray


class VoterEnsemble:
    """Runs all voters and counts `vocabulary` terms, using the `learned` subset as a lexicon."""

    def __init__(self, vocabulary: Sequence[str], learned: Sequence[str] = ()):
        self._splitter = WordSplitter()
        self._is_learned = np.isin(vocabulary, learned)
        term_ids = {term: term_id for term_id, term in enumerate(vocabulary)}
        stems = {t[:-1]: term_ids.pop(t) for t in vocabulary if t.endswith(STEM_MARK)}
        prefixes = {stem[:n]: -1 for stem in stems for n in _STEM_LENGTHS}
        self._words, self._stems = self._lookup(term_ids), self._lookup(
            prefixes | stems
        )
        lexicons = enumerate(LEXICONS.values())
        self._listed = self._lookup(
            {word: n for n, words in lexicons for word in words.split()}
        )

    def _lookup(self, values: dict[str, int]) -> _HashLookup:
        return _HashLookup(
            self._splitter.hashes_of(list(values)), list(values.values())
        )

    def _find_stems(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and matching stem IDs per prefix length, pruning non-matches."""
        candidates = np.arange(len(words.starts))
        for length in _STEM_LENGTHS:
            candidates = candidates[
                words.stops[candidates] - words.starts[candidates] >= length
            ]
            starts = words.starts[candidates]
            matched, stem_ids = self._stems.find(
                words.range_hash(starts, starts + length)
            )
            candidates = candidates[matched]
            yield candidates[stem_ids >= 0], stem_ids[stem_ids >= 0]

    @staticmethod
    def _pattern_votes(texts: pa.Array) -> dict[str, np.ndarray]:
        def matches(pattern: str) -> np.ndarray:
            mask = pc.match_substring_regex(texts, pattern, ignore_case=True)
            return mask.to_numpy(zero_copy_only=False)

        has_match = matches("|".join(PATTERNS.values()))
        return {
            name: matches(p) if has_match.any() else has_match
            for name, p in PATTERNS.items()
        }

    def examine(self, texts: pa.Array) -> Evidence:
        """Compute votes and term counts for complete texts, given as UTF-8 bytes."""
        words = self._splitter.split(texts)
        n_terms = max(1, len(self._is_learned))

        def count_per_text(indices: np.ndarray) -> np.ndarray:
            return np.bincount(words.text_of(np.unique(indices)), minlength=len(texts))

        matches = [self._words.find(words.hashes), *self._find_stems(words)]
        word_idx, term_ids = np.divmod(
            np.unique(np.concatenate([i * n_terms + t for i, t in matches])), n_terms
        )
        pairs, hits = np.unique(
            words.text_of(word_idx) * n_terms + term_ids, return_counts=True
        )

        lexicon_hits, category_ids = self._listed.find(words.hashes)
        by_category = {
            name: lexicon_hits[category_ids == n] for n, name in enumerate(LEXICONS)
        }
        learned_hits = word_idx[self._is_learned[term_ids]]
        abuse_counts = count_per_text(
            np.append(np.setdiff1d(lexicon_hits, by_category["courtesy"]), learned_hits)
        )
        word_counts = np.diff(words.first_words)
        pattern_votes = self._pattern_votes(texts)
        ends_in_capital = (words.characters != words.folded).take(words.stops - 1)

        votes = pattern_votes | {
            name: count_per_text(idx) > 0 for name, idx in by_category.items()
        }
        votes |= {
            "learned_term": count_per_text(learned_hits) >= 1,
            "several_learned_terms": count_per_text(learned_hits) >= 2,
            "repeated_abuse": abuse_counts >= 2,
            "persistent_abuse": abuse_counts >= 4,
            "frequent_abuse": abuse_counts * 200 > word_counts,
            "abusive_tone": (abuse_counts >= 2) & (abuse_counts * 100 > word_counts),
            "shouting": count_per_text(np.flatnonzero(ends_in_capital)) * 2
            > word_counts + 4,
            "no_abuse": (abuse_counts == 0)
            & ~np.any(list(pattern_votes.values()), axis=0),
            "passing_mention": (abuse_counts > 0) & (abuse_counts * 500 < word_counts),
        }
        vote_matrix = np.stack([votes[name] for name in VOTERS], axis=1)
        return Evidence(vote_matrix, *np.divmod(pairs, n_terms), hits)
