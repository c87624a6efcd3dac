import random
from itertools import combinations

import numpy as np

from staymart.llm.chosen_path import recall_lower_bound
from staymart.llm.jaccard_join import JoinSettings, keep_one_per_class, similarity_join
from staymart.llm.shingles import pairwise_intersection_sizes
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    words,
)


def shingles(text):
    tokens = (text or "").lower().split()
    return {tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4))}


def brute_force_similarity_join(rows):
    """Compute each row's class ID, class size and link count by comparing all pairs."""
    shingle_sets = [shingles(text) for _, text in rows]
    link_counts = [0] * len(rows)
    classes = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                classes[a] | classes[b],
            )
            for member in merged:
                classes[member] = merged
    class_ids = [
        min({rows[n][0] for n in members} - {None}, default=None) for members in classes
    ]
    return dict(zip(rows, zip(class_ids, map(len, classes), link_counts)))


def assert_matches_brute_force(spark, rows, settings):
    expected = brute_force_similarity_join(rows)
    for row in collect_and_verify(
        similarity_join(make_corpus(spark, rows, "n_links", "set_id"), settings), rows
    ):
        assert (row.class_id, row.class_size, row.n_links) == expected[
            row.doc_id, row.text
        ]


def test_matches_brute_force_on_duplicates_chains_and_edge_cases(spark):
    rng = random.Random(3)
    chain = [generate_text(rng, 200)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 3))
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    boundary_cases = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
    ]
    texts = [
        *chain,
        chain[4],
        chain[4].replace(" ", "\n "),
        *map(" ".join, boundary_cases),
    ]
    texts += ["a b", "A B", "a c"]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], JoinSettings()
    )


def test_splitting_or_tiling_skewed_buckets_preserves_all_links(spark):
    rng = random.Random(4)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 30)
    texts = [replace_random_words(rng, original, rng.randint(0, 3)) for _ in range(80)]
    texts += [f"{passage} {generate_text(rng, 70)}" for _ in range(100)]
    texts += [replace_random_words(rng, text, 1) for text in texts[-20:]]
    settings = JoinSettings(small_bucket=20, tile_sets=25)
    assert_matches_brute_force(spark, list(enumerate(texts)), settings)


def test_deduplicates_to_one_row_per_class(spark):
    rng = random.Random(5)
    text_a = generate_text(rng, 200)
    text_b = generate_text(rng, 200)
    rows = [
        (None, text_a),
        (4, replace_random_words(rng, text_a, 1)),
        (5, text_a),
        (7, text_b),
        (7, text_b),
    ]
    assert sorted(
        row.doc_id for row in keep_one_per_class(make_corpus(spark, rows)).collect()
    ) == [4, 7]


def test_empty_input_returns_no_rows(spark):
    assert similarity_join(make_corpus(spark, [])).collect() == []


def test_intersection_sizes_include_rare_and_common_tokens():
    rng = random.Random(6)
    token_sets = [{int(rng.paretovariate(0.4)) for _ in range(n)} for n in range(60)]
    expected = [
        [len(a & b) if a is not b else 0 for a in token_sets] for b in token_sets
    ]
    assert (
        pairwise_intersection_sizes(
            [np.array(list(s), np.int64) for s in token_sets]
        ).tolist()
        == expected
    )


def test_recall_increases_with_runs_and_decreases_with_depth():
    few_runs, many_runs, shallow_runs = (
        recall_lower_bound(0.8, depths) for depths in ([8] * 3, [8] * 12, [1] * 12)
    )
    assert few_runs < many_runs < 0.99999 < shallow_runs
