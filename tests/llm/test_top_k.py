import random
from operator import mul

import numpy as np
import pytest

from staymart.llm.top_k import SortedLists, quantize, top_k_search


def make_vectors(spark, rows, element_type="bigint"):
    df = spark.createDataFrame(rows, f"vec_id bigint, vector array<{element_type}>")
    return df.selectExpr("*", "'mine' as block", "'mine' as score")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = ((-sum(map(mul, query, v)), i) for i, v in candidates if i != query_id)
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_blocked_search_matches_brute_force_with_ties_zeros_and_uneven_lengths(spark):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(rng.choice([3, 4]))]) for n in range(200)
    ]
    rows += [(n, [2, 2, 2, 2]) for n in range(200, 300)] + [(300, [0, 0]), (310, [])]
    queries = [row for row in rows if row[0] % 10 == 0]
    block_sizes = {"candidates_per_block": 70, "queries_per_block": 12}
    result = top_k_search(
        make_vectors(spark, queries),
        make_vectors(spark, rows),
        5,
        skip_own=True,
        **block_sizes,
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_top_k(queries, rows, 5)
    )


def test_search_terminates_early_with_exact_results():
    points = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3))
    query = np.array([5, -3, 2])
    ids, scores, depth = SortedLists(np.arange(len(points)), points).search(query, 5)
    assert ids.tolist() == np.argsort(-points @ query, kind="stable")[:5].tolist()
    assert scores.tolist() == (points[ids] @ query).tolist()
    assert depth < len(points) / 8


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, 9.0]),
        (1, [0.5, 9.0]),
        (2, [0.1, 0.0]),
        (2, [0.75, 0.0]),
    ]
    rows += [
        (3, None),
        (4, [None, 1.0]),
        (5, [float("nan"), 1.0]),
        (6, [float("inf"), 1.0]),
    ]
    df = make_vectors(spark, [*rows, (None, [9.0, 9.0])], "double")
    result = top_k_search(df.filter("vec_id in (0, 3, 5)"), df, 5)
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 0, 1.0),
        (0, 2, 2, 0.75),
        (0, 3, 1, 0.5),
    ]


def test_scores_saturate_at_max_bigint(spark):
    df = make_vectors(spark, [(0, [2**62, 1]), (1, [4, 0]), (2, [0, 7])])
    result = top_k_search(df.filter("vec_id = 0"), df, 2, skip_own=True)
    assert sorted(map(tuple, result.collect())) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 7)]


def test_quantize_rounds_down(spark):
    df = make_vectors(spark, [(0, [0.999, -0.001]), (1, [float("nan")])], "double")
    assert [row[0] for row in df.select(quantize("vector", 256)).collect()] == [
        [255, -1],
        None,
    ]


@pytest.mark.parametrize("queries, candidates", [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_queries_or_candidates_return_no_rows(spark, queries, candidates):
    assert (
        top_k_search(
            make_vectors(spark, queries), make_vectors(spark, candidates), 3
        ).collect()
        == []
    )
