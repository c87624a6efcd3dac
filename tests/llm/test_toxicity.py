"""Tests for toxicity classification. All abusive texts are synthetic test data."""

import random

import numpy as np
import pytest

from staymart.llm.label_model import fit_label_model, sigmoid
from staymart.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    words,
)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def make_synthetic_corpus():
    """Build rows where every tenth text has English insults and the next has invented slurs."""
    rng, rows = random.Random(12), []
    for doc_id in range(600):
        tokens = words(rng, rng.randint(20, 150))
        if doc_id % 10 == 0:
            tokens += rng.choices(["idiot", "Moron!", "“scum”", "pathetic"], k=3)
        if doc_id % 10 == 1:
            tokens += [f"zurg{suffix}" for suffix in words(rng, 3)]
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    valid_labels = [(n, int(n % 10 < 2)) for n in range(200)]
    edge_case_labels = [(0, 0), (1, 1), (None, 1), (5, None), (6, 7), (10**6, 1)]
    docs = make_corpus(
        spark, make_synthetic_corpus() + make_edge_case_rows(), "toxic", "votes"
    )
    return fit_toxicity(docs, make_labels(spark, valid_labels + edge_case_labels))


def test_classifies_unlabelled_documents_by_fixed_and_learned_terms(spark, model):
    docs = make_corpus(spark, make_synthetic_corpus()[200:])
    scored = score_toxicity(docs, model).collect()
    assert all(row.predicted == (row.doc_id % 10 < 2) for row in scored)
    assert {row.doc_id % 10 for row in drop_toxic(docs, model).collect()} == set(
        range(2, 10)
    )
    assert [term[:3] for term in model.lexicon if term.endswith("*")].count("zur") == 1
    assert model.voter_accuracies()["repeated_abuse"] > 0.95


def test_flags_abuse_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(random.Random(1), 20_000) + " stupid idiot" * 100),
    ]
    for row in collect_and_verify(
        score_toxicity(make_corpus(spark, rows, "score", "predicted"), model), rows
    ):
        assert 0 <= row.score <= 1 and row.predicted == (row.doc_id == 1)


def test_toxic_near_duplicates_do_not_displace_other_lexicon_terms(spark):
    rng = random.Random(15)
    rare_terms = ["".join(rng.choices("bcfgjqwxy", k=9)) for _ in range(1_500)]
    near_duplicates = [
        (1_000 + n, replace_random_words(rng, " ".join(rare_terms + ["idiot"] * 30), 3))
        for n in range(60)
    ]
    label_rows = [(n, int(n % 10 < 2)) for n in range(200)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    docs = make_corpus(spark, make_synthetic_corpus() + near_duplicates)
    labels = make_labels(spark, label_rows)

    model = fit_toxicity(docs, labels)
    scored = score_toxicity(
        make_corpus(spark, make_synthetic_corpus()[200:]), model
    ).collect()
    assert sum(row.predicted != (row.doc_id % 10 < 2) for row in scored) == 0
    single_fetch_model = fit_toxicity(
        docs, labels, ToxicitySettings(terms_per_fetch=100_000)
    )
    assert model.lexicon == single_fetch_model.lexicon


def test_fixed_voters_detect_toxicity_without_labels(spark):
    docs = make_corpus(spark, [*make_synthetic_corpus(), (602, "HEAR YE!! " * 20)])
    scored = score_toxicity(docs, fit_toxicity(docs, make_labels(spark, [])))
    assert all(row.predicted == (row.doc_id % 10 == 0) for row in scored.collect())


def test_empty_corpus_falls_back_to_priors(spark):
    model = fit_toxicity(make_corpus(spark, []), make_labels(spark, []))
    assert score_toxicity(make_corpus(spark, []), model).collect() == []
    docs = make_corpus(spark, [(0, "Good morning."), (1, "Shut up, you stupid idiot.")])
    assert all(
        row.predicted == row.doc_id for row in score_toxicity(docs, model).collect()
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(13)
    y_true = rng.random(50_000) < 0.3
    false_positive_rates = np.array([0.02, 0.05, 0.1, 0.02, 0.3])
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], 0.8, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    initial_probs = sigmoid(2.0 * patterns.sum(axis=1) - 5)

    model = fit_label_model(patterns, counts, np.zeros((2, len(counts))), initial_probs)
    expected_accuracies = [y_true[vote_mask].mean() for vote_mask in votes.T]
    assert model.accuracies(np.ones(6)) == pytest.approx(expected_accuracies, abs=0.05)
    assert model.correlations()[4, 5] > 0.95 > 0.1 > abs(model.correlations()[0, 1])
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.sum(1) > 2) == y_true
    ).mean()
