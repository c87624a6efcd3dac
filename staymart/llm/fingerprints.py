"""I-Match document fingerprints, implemented with built-in Spark functions only.

The lexicon contains terms with mid-range inverse document frequency (IDF): more common terms are
uninformative, and rarer ones are often noise (Chowdhury, Frieder, Grossman and McCabe, 2002). A
signature is the hash of a text's sorted, distinct terms within a subset of the lexicon. An edit
only changes the signatures of subsets that contain an edited term, so using several random subsets
makes the fingerprint robust (Kołcz, Chowdhury and Alspector, 2004).

The first subset is the full lexicon and the others shrink geometrically. For a text of any length,
some subsets therefore contain only a few of its terms, so similarity degrades gradually with edits.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from math import ceil, exp, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode_outer,
    get,
    lit,
    lower,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from staymart.functions.literals import array_literal
from staymart.llm.corpus import (
    KEY,
    left_join_on_key,
    bind_once,
    select_with_key,
    temp_column_name,
    stored,
    text_or_empty,
)
from staymart.sources.scratch import release

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
_TERM_HASH_RANGE = 2**62


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the terms within an IDF range.

    frequent: a bounded list of the most frequent terms in the corpus, sent to every task.
    listed:   the frequent terms that fall within the IDF range.
    rest:     a DataFrame of every remaining `term` in the range, or None if there are none.
    """

    frequent: list[int]
    listed: list[int]
    rest: DataFrame | None


def _hash_terms(text: Column) -> Column:
    """Hash each distinct lowercased word in a text to a value below `_TERM_HASH_RANGE`."""
    words = array_remove(split(lower(text), _SEPARATORS), "")
    return array_distinct(
        transform(words, lambda w: shiftrightunsigned(xxhash64(w), 2))
    )


def _build_membership_test(terms: Collection[int]) -> Callable[[Column], Column]:
    """Build a predicate that tests membership in `terms` using a literal hash table."""
    hash_table = [[] for _ in range(len(terms) // 2 + 1)]
    for term in terms:
        hash_table[term % len(hash_table)].append(term)
    buckets = array_literal(hash_table, "array<bigint>")
    return lambda term: array_contains(
        get(buckets, (term % len(hash_table)).cast("int")), term
    )


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 0.69,
    max_idf: float = 6.9,
    frequent_terms: int = 500_000,
) -> Lexicon:
    """Build a lexicon of all terms with an IDF between `min_idf` and `max_idf`.

    IDF is ln(total rows / rows containing the term), computed over all rows. The defaults select
    terms that occur in 0.1% to 50% of the rows. `frequent_terms` limits how many terms are held in
    memory and does not affect the fingerprints.
    """
    num_docs = docs.count()
    min_doc_freq = max(1, ceil(num_docs * exp(-max_idf)))
    max_doc_freq = floor(num_docs * exp(-min_idf))
    terms = docs.select(explode_outer(_hash_terms(text_or_empty())).alias("term"))
    doc_freqs = terms.groupBy("term").agg(count("term").alias("texts"))
    doc_freqs = stored(doc_freqs.filter(col("texts") >= min_doc_freq), "lexicon")

    top_terms = (
        doc_freqs.orderBy(desc("texts"), "term").limit(frequent_terms + 1).collect()
    )
    frequent = [term for term, _ in top_terms[:frequent_terms]]
    frequent_in_range = [
        term
        for term, doc_freq in top_terms[:frequent_terms]
        if doc_freq <= max_doc_freq
    ]
    if len(top_terms) == len(frequent):
        release(doc_freqs)
        return Lexicon(frequent, frequent_in_range, None)
    infrequent = doc_freqs.filter(
        (col("texts") <= max_doc_freq) & ~_build_membership_test(frequent)(col("term"))
    )
    return Lexicon(frequent, frequent_in_range, infrequent.select("term"))


def _lookup_infrequent_terms(
    docs: DataFrame, lexicon: Lexicon, output_col: str
) -> DataFrame:
    """Collect each `KEY`'s terms in `lexicon.rest`. Frequent terms skip the join to avoid skew."""
    is_frequent = _build_membership_test(lexicon.frequent)
    infrequent = select_with_key(
        docs,
        F.filter(_hash_terms(text_or_empty()), lambda t: ~is_frequent(t)).alias(
            "terms"
        ),
    )
    matched = infrequent.select(*KEY, explode_outer("terms").alias("term")).join(
        lexicon.rest, "term"
    )
    return stored(
        matched.groupBy(KEY).agg(collect_set("term").alias(output_col)), "lexicon"
    )


def _subset_params(index: int, fraction: float) -> Column:
    """Return a subset's random XOR mask and limit. It contains the terms where hash ^ mask < limit."""
    xor_mask = shiftrightunsigned(xxhash64(lit(index)), 2)
    return struct(
        xor_mask.alias("flip"), lit(int(fraction * _TERM_HASH_RANGE)).alias("limit")
    )


def _fingerprint(
    lexicon_terms: Column, num_subsets: int, min_fraction: float
) -> Column:
    fractions = [
        min_fraction ** (i / max(1, num_subsets - 1)) for i in range(num_subsets)
    ]
    subsets = array(
        *(_subset_params(index, fraction) for index, fraction in enumerate(fractions))
    )

    def build_signatures(terms: Column) -> Column:
        def filter_terms(subset: Column) -> Column:
            return F.filter(
                terms, lambda term: term.bitwiseXOR(subset["flip"]) < subset["limit"]
            )

        def hash_subset(subset_terms: Column) -> Column:
            return when(
                size(subset_terms) > 0, F.hex(xxhash64(subset_terms))
            ).otherwise("")

        signatures = array_join(
            transform(transform(subsets, filter_terms), hash_subset), "-"
        )
        fallback = concat(
            F.hex(xxhash64(text_or_empty())), lit("-" * (num_subsets - 1))
        )
        return when(size(terms) > 0, signatures).otherwise(fallback)

    return bind_once(sort_array(lexicon_terms), build_signatures)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets that are empty on both sides."""
    matches = zip_with(
        split(left, "-"),
        split(right, "-"),
        lambda a, b: when(concat(a, b) != "", a == b),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def add_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon | None = None,
    num_subsets: int = 40,
    min_fraction: float = 0.001,
) -> DataFrame:
    """Add or replace the `fingerprint` column, building the lexicon from `docs` by default.

    A fingerprint consists of hexadecimal signatures joined by '-'. A subset with no matching terms
    has an empty signature. The first signature is the classic I-Match signature. A text with no
    lexicon terms uses the hash of its full text instead, so it only matches exact duplicates.

    Frequent terms are looked up without a shuffle; only `lexicon.rest` requires a join. Identical
    texts get identical fingerprints, as do null and empty texts. Duplicate rows each count towards
    the document frequencies. Empty input produces empty output.
    """
    lexicon = lexicon or build_lexicon(docs)
    infrequent_col = temp_column_name()
    terms = F.filter(
        _hash_terms(text_or_empty()), _build_membership_test(lexicon.listed)
    )
    if lexicon.rest is not None:
        docs = left_join_on_key(
            docs, _lookup_infrequent_terms(docs, lexicon, infrequent_col)
        )
        terms = concat(terms, coalesce(infrequent_col, array()))
    fingerprint = _fingerprint(terms, num_subsets, min_fraction)
    return docs.withColumn("fingerprint", fingerprint).drop(infrequent_col)
