"""Tests for the built-in corpus jobs against the sample tables."""

import re
import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from staymart.llm import queries, queries_sql
from staymart.llm.vocabularies import tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.test_suffix_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def data_dir(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES_SQL),
    ],
    ids=["nearest_vectors", "near_duplicate_classes"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"create view {name} as from '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(
            job(spark, data_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_token_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.BPE_FILE)))

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids), *(
            sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), text)
        )

    actual = {
        row[0]: row[1:] for row in queries.bpe_round_trip(spark, data_dir).collect()
    }
    assert actual == {doc_id: compute_digests(text) for doc_id, text in texts.items()}


def test_suffix_array_dedup_matches_brute_force(spark, data_dir, texts):
    expected = brute_force_dedup([text.encode() for text in texts.values()], 400)

    def get_expected_stats(text_bytes):
        removed_spans, deduped_bytes = expected[text_bytes]
        return (
            len(text_bytes),
            len(text_bytes) - len(deduped_bytes),
            len(removed_spans),
            sha256(deduped_bytes).hexdigest(),
        )

    actual = {
        row[0]: row[1:] for row in queries.suffix_array_dedup(spark, data_dir).collect()
    }
    assert actual == {
        doc_id: get_expected_stats(text.encode()) for doc_id, text in texts.items()
    }


def test_detects_notice_iff_document_has_license_line(spark, data_dir, texts):
    scanned = queries.license_notices(spark, data_dir).collect()
    matched_ids = {row.doc_id for row in scanned if row.licenses}
    assert matched_ids == {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)license|rights reser", text)
    }


def test_toxicity_precision_and_recall_on_held_out_set(spark, samples):
    scores = queries.toxicity_scores(spark, f"{samples}/sf0.01").toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    labels = pq.read_table(f"{samples}/sf0.01/labels.parquet").to_pandas()
    held_out = scores[scores.held_out].merge(labels, on="doc_id")
    true_positives = (held_out.toxic & held_out.predicted).sum()
    assert (
        true_positives >= 0.9 * held_out.predicted.sum()
        and true_positives >= 0.8 * held_out.toxic.sum() > 0
    )
