"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from staymart.llm import bpe, mixing, spans, top_k, toxicity
from staymart.llm.corpus import text_bytes
from staymart.llm.jaccard_join import similarity_join
from staymart.llm.licenses import scan_licenses
from staymart.llm.repeated_units import remove_repeated_units
from staymart.llm.suffix_dedup import remove_repeated_strings
from staymart.llm.token_counts import COUNT_COLUMNS, count_tokens
from staymart.llm.vocabularies import read_word_pieces, tokenizer_file
from staymart.sources.inputs import input_path

BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
TRAINING_MIX = mixing.MixSettings(weights=(3, 1, 2), budget=1.5, max_passes=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table."""
    return spark.read.parquet(input_path(data_dir, name))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by quantized inner product for every 50th embedding."""
    vector = top_k.quantize("embedding", 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k_search(
        vectors.filter(col("vec_id") % 50 == 0), vectors, 5, skip_own=True
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    codec = bpe.BytePairCodec(tokenizer_file(BPE_FILE))
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), codec
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, greedily matched word pieces and out-of-vocabulary words."""
    vocab = read_word_pieces(tokenizer_file(WORD_PIECE_FILE))
    return count_tokens(read_table(spark, data_dir, "documents"), vocab).select(
        "doc_id", *COUNT_COLUMNS
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings.

    Returns each document's removal statistics and a hash of its remaining text.
    """
    return remove_repeated_strings(
        read_table(spark, data_dir, "documents"), 400
    ).select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        spans.total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    joined = similarity_join(read_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "class_id", "class_size", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled token count in the training mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.count_sampled_tokens(mixing.plan_mix(docs, TRAINING_MIX))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the position and text of each notice."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "notices")


def repeated_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and report their spans in the original text."""
    return remove_repeated_units(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        spans.total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        "removed",
    )
