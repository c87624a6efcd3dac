import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from staymart.llm import mixing
from staymart.llm.mixing import MixSettings
from tests.llm.corpora import make_edge_case_rows, get_physical_plan

SETTINGS = MixSettings(weights=(3, 1, 2), budget=1.5, block_tokens=16, shard_blocks=20)


def make_source_corpus(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return docs.selectExpr(
        "*", *(f"'mine' as {name}" for name in ("size", "offset", "doc", "row"))
    )


def sum_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return totals


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus of four sources with 400, 3000, 1000 and 600 globally unique tokens."""
    rng, rows = random.Random(9), []
    for source, num_tokens in {"B": 400, "a": 3000, "é": 1000, None: 600}.items():
        boundaries = [
            0,
            *sorted(rng.sample(range(1, num_tokens), num_tokens // 40)),
            num_tokens,
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            rows.append(
                (
                    len(rows),
                    " \n".join(f"{source}{n}" for n in range(start, stop)),
                    source,
                )
            )
    return make_source_corpus(spark, rows)


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.plan_mix(docs, SETTINGS)


def test_source_shortfall_is_redistributed_by_weight(mix):
    # 'B', null and then 'é' are capped at twice their size; 'a' fills the rest of the 7,500 tokens.
    expected = {"B": 800, "a": 3500, "é": 2000, None: 1200}
    rows = mixing.count_sampled_tokens(mix).collect()
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert sum_by_source(rows, "taken") == expected
    assert all(row.size <= row.taken <= 2 * row.size for row in rows)


def test_documents_and_blocks_contain_same_sampled_tokens(docs, mix):
    documents = mixing.build_mixed_documents(docs, mix).collect()
    blocks = mixing.build_mixed_blocks(docs, mix).collect()
    token_counts = Counter(token for row in documents for token in row.text.split())
    assert token_counts == Counter(
        token for row in blocks for token in row.text.split()
    )
    assert (token_counts.total(), max(token_counts.values())) == (7500, 2)
    assert {(row.size, row.offset, row.doc, row.row) for row in documents} == {
        ("mine",) * 4
    }
    assert all(len(row.text.split()) == row.n_tokens <= 16 for row in blocks)
    assert sum(row.n_tokens < 16 for row in blocks) <= 8
    sources_per_shard = Counter(
        shard for shard, _ in {(row.shard, row.source) for row in blocks}
    )
    assert len(sources_per_shard) == 24 and min(sources_per_shard.values()) >= 2


def test_plan_is_independent_of_partitioning_and_uses_no_python_udfs(docs, mix):
    repartitioned_mix = mixing.plan_mix(docs.repartition(5), SETTINGS)
    assert Counter(repartitioned_mix.pieces.collect()) == Counter(mix.pieces.collect())
    assert "Python" not in get_physical_plan(mixing.count_sampled_tokens(mix))


def test_named_weights_exclude_unlisted_sources(docs):
    settings = MixSettings(weights={"a": 3, None: 1}, budget=0.2, block_tokens=16)
    rows = mixing.count_sampled_tokens(mixing.plan_mix(docs, settings)).collect()
    assert +sum_by_source(rows, "taken") == {"a": 750, None: 250}


def test_edge_case_and_duplicate_rows_are_separate_documents(spark):
    rows = [(doc_id, text, "x") for doc_id, text in make_edge_case_rows()]
    rows += [(1, "a b c\vd", "y")] * 50 + [(2, "", "z")]
    mix = mixing.plan_mix(make_source_corpus(spark, rows), MixSettings((3, 1, 2), 1.5))
    actual = mixing.count_sampled_tokens(mix).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    assert all(0 <= row.taken <= 2 * row.size for row in actual)
    assert {(row.size, row.taken) for row in actual if row.source != "x"} == {
        (3, 6),
        (0, 0),
    }
    assert all(
        abs(sum_by_source(actual, "taken")[row.source] - row.target) <= 0.5
        for row in actual
    )


def test_permute_index_produces_permutation_for_any_size(spark):
    indices_df = spark.sql(
        "select n, explode(sequence(0, n - 1)) i from values 1, 2, 7, 100 as t(n)"
    )
    rows = indices_df.withColumn(
        "to", mixing.permute_index(col("i"), col("n"), lit(5))
    ).collect()
    permutations = {n: [row.to for row in rows if row.n == n] for n in (1, 2, 7, 100)}
    assert all(
        sorted(permutation) == list(range(n)) for n, permutation in permutations.items()
    )
    assert (
        sum(abs(a - b) == 1 for a, b in zip(permutations[100], permutations[100][1:]))
        < 10
    )


def test_empty_input_returns_empty_mix(spark):
    mix = mixing.plan_mix(make_source_corpus(spark, []), SETTINGS)
    assert mixing.count_sampled_tokens(mix).collect() == []
    assert (
        mixing.build_mixed_documents(make_source_corpus(spark, []), mix).collect() == []
    )
