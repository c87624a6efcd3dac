import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.llm import suffix_dedup
from staymart.llm.batches import flatten_bytes
from staymart.llm.corpus import stored
from staymart.llm.prefix_free import PrefixFreeParser, sort_windows, suffix_ranks
from staymart.llm.suffix_dedup import bounded_sort_sample, remove_repeated_strings
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

RUNS = st.lists(
    st.tuples(st.sampled_from([b"a", b"ab", b"\0", b"\xffxyz"]), st.integers(1, 20))
)
REPETITIVE_BYTES = RUNS.map(lambda runs: b"".join(unit * count for unit, count in runs))


def brute_force_dedup(texts, window_size):
    """Return the removed byte ranges and the retained bytes for each text."""
    counts = Counter(
        text[n : n + window_size]
        for text in texts
        for n in range(len(text) - window_size + 1)
    )
    results = {}
    for text in texts:
        removal_mask = bytearray(len(text))
        for n in range(len(text) - window_size + 1):
            if counts[text[n : n + window_size]] > 1:
                removal_mask[n : n + window_size] = b"x" * window_size
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[text] = [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], retained_bytes
    return results


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=4))
def test_suffix_ranks_match_naive_sort(strings):
    suffixes = [string[n:] for string in strings for n in range(len(string))]
    ranks = {suffix: n for n, suffix in reversed(list(enumerate(sorted(suffixes))))}
    assert suffix_ranks(pa.array(strings, pa.binary())).tolist() == [
        ranks[s] for s in suffixes
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES | st.binary(max_size=90), max_size=4))
def test_prefix_free_window_order_matches_naive_sort(texts):
    parser, texts = PrefixFreeParser(30), [*texts, b"abc" * 12]
    data, text_starts = flatten_bytes(pa.array(texts, pa.binary()))
    _, *bounds = parser.entries(data, text_starts)
    entries = sorted(
        (bytes(data[t:stop]), bytes(data[start:t])) for start, t, stop in zip(*bounds)
    )
    tails, heads = map(list, zip(*entries))

    order = sort_windows(heads, tails, parser)
    windows = [
        (heads[e] + tails[e])[n : n + 30] for e, n in zip(order.entry, order.offset)
    ]
    assert windows == sorted(
        text[n : n + 30] for text in texts for n in range(len(text) - 29)
    )
    assert order.equals_previous.tolist() == [
        a == b for a, b in zip(windows, [None, *windows])
    ]


@pytest.mark.parametrize("size, block_entries", [(400, 1000), (40, 7)])
def test_substring_dedup_matches_brute_force(spark, size, block_entries):
    rng = random.Random(size)
    original = generate_text(rng, 400)
    passage = generate_text(rng, 70)
    noise = rng.randbytes(1000).hex()
    texts = [replace_random_words(rng, original, rng.randint(0, 8)) for _ in range(25)]
    texts += [
        f"{generate_text(rng, 30)} {passage[rng.randint(0, 9) :]} {generate_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += ["a" * size, "b" * (size + 1), "xyz" * 900, f"{noise[:450]}|{noise[:450]}"]
    texts += [f"<{noise[500 : 500 + size]}>", f"[{noise[500 : 500 + size]}]"]
    texts += [f"<{noise[1000 : 999 + size]}>", f"[{noise[1000 : 999 + size]}]"]
    texts += [noise[1500:1530], noise[1530 : 1500 + size], noise[1500 : 1500 + size]]
    rows = [*enumerate(texts), *make_edge_case_rows()]

    expected = brute_force_dedup([(text or "").encode() for _, text in rows], size)
    result = remove_repeated_strings(
        make_corpus(spark, rows, "removed", "kept"), size, block_entries
    )
    for row in collect_and_verify(result, rows):
        assert (list(map(tuple, row.removed)), row.kept) == expected[
            (row.text or "").encode()
        ]


def test_shared_passage_keeps_intermediate_row_counts_bounded(spark, monkeypatch):
    rng, row_counts = random.Random(3), []
    passage = generate_text(rng, 70)
    rows = [
        (n, f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}")
        for n in range(2000)
    ]

    def stored_spy(df, purpose):
        result = stored(df, purpose)
        row_counts.append(result.count())
        return result

    monkeypatch.setattr(suffix_dedup, "stored", stored_spy)
    expected = brute_force_dedup([text.encode() for _, text in rows], 400)
    for row in collect_and_verify(
        remove_repeated_strings(make_corpus(spark, rows)), rows
    ):
        assert (list(map(tuple, row.removed)), row.kept) == expected[row.text.encode()]
    assert max(row_counts) < 10 * len(rows)


@pytest.mark.parametrize("block_entries", [1, 5, 60])
def test_removes_duplicates_extending_past_both_ends_of_frequent_passage(
    spark, block_entries
):
    rng = random.Random(block_entries)
    passages = [rng.randbytes(length).hex() for length in (15, 17, 19, 22)]

    def make_padding():
        return "".join(rng.choices("xé", k=rng.randint(0, 12)))

    rows = [
        (n, f"{make_padding()}{rng.choice(passages)}{make_padding()}")
        for n in range(600)
    ]
    expected = brute_force_dedup([text.encode() for _, text in rows], 42)
    for row in collect_and_verify(
        remove_repeated_strings(make_corpus(spark, rows), 42, block_entries), rows
    ):
        assert (list(map(tuple, row.removed)), row.kept) == expected[row.text.encode()]


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_corpus_without_full_window_is_unchanged(spark, rows):
    result = collect_and_verify(remove_repeated_strings(make_corpus(spark, rows)), rows)
    assert all(
        (row.removed, row.kept) == ([], (row.text or "").encode()) for row in result
    )


@pytest.mark.parametrize(
    "ranges, per_range", [(8, "100"), (10_000, "3"), (100_000, "1")]
)
def test_sort_sample_size_decreases_with_partition_count(spark, ranges, per_range):
    session = spark.newSession()
    config_key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    session.conf.set("spark.sql.shuffle.partitions", ranges)
    with bounded_sort_sample(session):
        assert session.conf.get(config_key) == per_range
    assert session.conf.get(config_key) == "100"
