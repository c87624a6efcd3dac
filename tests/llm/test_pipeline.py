"""Tests for the corpus pipeline. The toxic texts are synthetic test data."""

import random

import pytest

import corpus_pipeline
from staymart.llm import bpe
from staymart.llm.queries import BPE_FILE
from staymart.llm.vocabularies import tokenizer_file
from staymart.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def write_tables(spark, data_dir, rows, labels):
    documents = [
        (doc_id, text, None, "ab"[(doc_id or 0) % 2], len(text or ""))
        for doc_id, text in rows
    ]
    documents_df = spark.createDataFrame(documents, DOCUMENT_SCHEMA).selectExpr(
        "*", "0 as removed", "0 as doc"
    )
    documents_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(14)
    texts, passage = {n: generate_text(rng, 200) for n in range(40)}, generate_text(
        rng, 64
    )
    texts |= {n: f"{generate_text(rng, 60)} stupid idiot scum" for n in range(40, 46)}
    texts |= {50: texts[0], 51: replace_random_words(rng, texts[1], 1)}
    texts |= {n: f"{generate_text(rng, 80)}\n{passage}" for n in (60, 61)}
    labels = [(n, int(n >= 40)) for n in range(20, 43)]
    data_dir = write_tables(
        spark, tmp_path, [*texts.items(), *make_edge_case_rows()], labels
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), "test")
        results.append(docs.collect())
    assert all(
        list(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in results[:-1]
    )
    non_toxic, doc_deduped, substring_deduped = (
        {row.doc_id: row.text for row in rows} for rows in results[:3]
    )

    assert set(texts) - set(non_toxic) == set(range(40, 46))
    assert set(non_toxic) - set(doc_deduped) == {50, 51, 9002, 9003}
    assert [
        n for n in texts if n in substring_deduped and substring_deduped[n] != texts[n]
    ] == [61]
    assert substring_deduped[61] == texts[61].removesuffix(passage)
    tokens_before_mix, tokens_after_mix = (
        sum(len((row.text or "").split()) for row in rows) for rows in results[2:4]
    )
    assert tokens_after_mix == pytest.approx(1.5 * tokens_before_mix, abs=1)
    assert all(row.n_chars == len(row.text) for row in results[3])
    decoded = bpe.decode(docs, bpe.BytePairCodec(tokenizer_file(BPE_FILE))).collect()
    assert sorted(row.decoded for row in decoded) == sorted(
        row.text for row in results[3]
    )
    assert all(row.is_lossless for row in results[4])


def test_encoding_is_lossless_except_for_invalid_utf8(spark):
    # The last text is deliberately invalid UTF-8.
    texts = "array(null, '', 'é <|endoftext|>', string(x'61ff'))"
    docs = spark.sql(
        f"select posexplode({texts}) as (doc_id, text), 'en' lang, 'a' source"
    )
    encoded = (
        corpus_pipeline.encode_tokens(spark, docs, "unused").orderBy("doc_id").collect()
    )
    assert [row.is_lossless for row in encoded] == [True, True, True, False]


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (result.columns[-1], result.collect()) == ("token_ids", [])
