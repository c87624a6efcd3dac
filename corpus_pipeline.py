"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage consumes the output of the previous one. Stage outputs are materialized to shared
storage, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from staymart.llm import bpe, jaccard_join, mixing, repeated_units, toxicity
from staymart.llm.corpus import text_or_empty
from staymart.llm.queries import BPE_FILE, TRAINING_MIX, read_table, training_labels
from staymart.llm.vocabularies import tokenizer_file
from staymart.sources.scratch import materialize_result, release

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and drop those it classifies as toxic."""
    model = toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs.select(DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates.

    Null and blank texts form a single cluster.
    """
    return jaccard_join.keep_one_per_class(docs.select(DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, dropping documents this leaves blank."""
    deduped = repeated_units.remove_repeated_units(docs.select(DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduped.filter((size("removed") == 0) | col("text").rlike(r"\S"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so each source has its target share of words."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return _recompute_n_chars(
        mixing.build_mixed_documents(docs, mixing.plan_mix(docs, TRAINING_MIX))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids` and token count. Null or empty texts have no tokens.

    `is_lossless` indicates whether decoding the ids reproduces the original text.
    """
    encoded = bpe.encode_and_decode(docs, bpe.BytePairCodec(tokenizer_file(BPE_FILE)))
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    is_lossless = (col("decoded") == text_or_empty()).alias("is_lossless")
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, is_lossless, "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, using `labels` to train the toxicity model.

    See each operator for its handling of nulls, ties and duplicate rows. Columns outside the
    document schema are dropped, and empty input produces empty output at every stage.
    """
    docs = source = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        if docs is not source:
            release(docs)
        docs = result
    return docs
