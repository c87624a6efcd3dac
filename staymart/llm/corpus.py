"""Document keys and helpers for joining narrow, shuffled results back to the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, transform, xxhash64

from staymart.sources.scratch import materialize

# Ids can be null or duplicated, so documents are keyed by id and text hash.
KEY = ["doc", "text_hash"]
KEY_SCHEMA = "doc bigint, text_hash bigint"
NULL_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if a lambda references it."""
    return transform(array(value), func)[0]


def key_columns() -> dict[str, Column]:
    """Return the expressions for `KEY`. They are never null, and null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID))
    return dict(zip(KEY, [doc_id, xxhash64(text_or_empty())]))


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `KEY` columns and the given columns."""
    return docs.select(
        *(key.alias(name) for name, key in key_columns().items()), *columns
    )


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select the `KEY` columns and `text` as bytes."""
    return select_with_key(docs, text_bytes().alias("text"))


def sort_for_deterministic_batches(texts: DataFrame) -> DataFrame:
    """Sort each partition by `KEY` so that task retries get the same Arrow batches."""
    return texts.sortWithinPartitions(KEY)


def temp_column_name() -> str:
    """Generate a unique name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def _with_temp_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    temp_keys = [temp_column_name() for _ in KEY]
    return docs.withColumns(dict(zip(temp_keys, key_columns().values()))), temp_keys


def left_join_on_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must be unique on `KEY`, to `docs`; unmatched rows get nulls."""
    keyed_docs, join_keys = _with_temp_key(docs)
    result_columns = [name for name in results.columns if name not in KEY]
    results = results.withColumnsRenamed(dict(zip(KEY, join_keys)))
    return (
        keyed_docs.drop(*result_columns)
        .join(results, join_keys, "left")
        .drop(*join_keys)
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate `docs` on `KEY` and keep the rows whose key appears in `keys`."""
    keyed_docs, join_keys = _with_temp_key(docs)
    selected_keys = keys.select(KEY).toDF(*join_keys)
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(selected_keys, join_keys, "left_semi")
        .drop(*join_keys)
    )


@contextmanager
def override_spark_conf(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Temporarily override a Spark config value for actions run within the block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` to shared scratch storage and clean up its shuffle files immediately.

    Spark would otherwise keep them until its next garbage collection, and they can be as large as
    the corpus.
    """
    with override_spark_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return materialize(df, purpose)
