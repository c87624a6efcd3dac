import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from staymart.llm.fingerprints import (
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def terms(text):
    return set(re.findall(r"\w+", text.lower()))


def test_fingerprints_match_iff_terms_in_idf_range_match(spark):
    rng = random.Random(10)
    texts = [f"The {' '.join(rng.choices('abcdeF', k=3))}, rare{n}" for n in range(60)]
    doc_frequency = Counter(term for text in texts for term in terms(text))
    terms_in_range = {term for term, count in doc_frequency.items() if 3 <= count <= 54}
    docs = make_corpus(spark, enumerate(texts))
    lexicon = build_lexicon(docs, min_idf=0.1, max_idf=3)
    assert len(lexicon.listed) == len(terms_in_range) == 6

    result = add_fingerprints(docs, lexicon)
    pairs = {
        (row.fingerprint, frozenset(terms(row.text) & terms_in_range))
        for row in result.collect()
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({term_set for _, term_set in pairs})
        < len(texts)
    )
    assert not re.search("Exchange|EvalPython", get_physical_plan(result))


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(11)
    texts = [generate_text(rng, 300) for _ in range(40)]
    lexicon = build_lexicon(make_corpus(spark, enumerate(texts)))
    pairs = [
        (edits, text, replace_random_words(rng, text, edits))
        for text in texts
        for edits in (0, 3, 75, 300)
    ]
    df = spark.createDataFrame(pairs, "edits int, a string, b string")
    for name in "ab":
        df = add_fingerprints(df.withColumn("text", col(name)), lexicon)
        df = df.withColumn(name, col("fingerprint"))
    mean = dict(
        df.groupBy("edits").agg(avg(fingerprint_similarity("a", "b"))).collect()
    )
    assert 1 == mean[0] > mean[3] > 0.5 > mean[75] > 0.1 > 0.02 > mean[300] >= 0


def test_edge_case_fingerprints_match_iff_texts_match(spark):
    rows = make_edge_case_rows()
    result = collect_and_verify(
        add_fingerprints(make_corpus(spark, rows, "fingerprint", "term")), rows
    )
    pairs = {(row.text or "", row.fingerprint) for row in result}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


@pytest.mark.parametrize("frequent_terms", [0, 200])
def test_fingerprints_unchanged_when_lexicon_exceeds_memory_limit(
    spark, frequent_terms
):
    rng = random.Random(12)
    rows = [
        *((n, f"The {generate_text(rng, 80)}") for n in range(30)),
        *make_edge_case_rows(),
    ]
    docs = make_corpus(spark, rows, "fingerprint", "term", "terms")
    in_memory = build_lexicon(docs)
    spilled = build_lexicon(docs, frequent_terms=frequent_terms)
    assert in_memory.rest is None and len(spilled.frequent) == frequent_terms
    assert (
        len(spilled.listed) + spilled.rest.count()
        == len(in_memory.listed)
        < len(in_memory.frequent)
    )

    expected, actual = (
        add_fingerprints(docs, lexicon) for lexicon in (in_memory, spilled)
    )
    assert Counter(collect_and_verify(actual, rows)) == Counter(expected.collect())
    assert "Python" not in get_physical_plan(actual)


def test_empty_input_returns_no_rows(spark):
    assert add_fingerprints(make_corpus(spark, [])).collect() == []
