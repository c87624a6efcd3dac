"""Toxicity scoring with weak supervision.

1. Learn a lexicon of words and stems, in any language, from the labelled examples if there are any.
   It supplements the fixed lexicons and patterns in `toxicity_voters`.
2. Apply every voter (labelling function) to every document in the corpus.
3. Fit a generative `label_model` that estimates voter accuracies and correlations from the counts
   of each vote pattern and assigns each document a posterior label.
4. Train a logistic regression classifier on those labels, with votes and terms as features.

Scores depend only on the text, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    length,
    lit,
    rtrim,
    shiftrightunsigned,
    size,
    sort_array,
    xxhash64,
)

from staymart.llm.batches import map_text_batches, slice_by_bytes
from staymart.llm.corpus import stored, text_bytes, text_or_empty
from staymart.llm.label_model import LabelModel, fit_label_model, fit_logistic, sigmoid
from staymart.llm.toxicity_voters import (
    PRIOR_LOG_ODDS,
    STEM_MARK,
    VOTERS,
    VoterEnsemble,
    expand_with_stems,
)
from staymart.llm.words import WordSplitter
from staymart.sources.scratch import scratch_context

_MAX_SLICE_BYTES = 1 << 19
_VOTER_BITMASKS = 1 << np.arange(len(VOTERS))
_PRIOR_WEIGHTS = np.array(list(VOTERS.values()))
# Candidate term thresholds: number of toxic examples, and toxic-to-clean frequency ratio.
_MIN_EXAMPLES, _MIN_RATIO = 3, 7
# Each hit multiplies a toxic example's residual weight by `_UNEXPLAINED`. A term enters the lexicon
# if the weight it removes, minus `_STRAY_COST` per hit in a clean example, exceeds `_MIN_GAIN`.
_UNEXPLAINED = 0.6
_MIN_GAIN = 1.25
_STRAY_COST = 0.08
_EXAMPLE_HITS_TYPE = pa.list_(pa.struct({"example": pa.int64(), "hits": pa.int32()}))
_COUNTS_SCHEMA = """term string, uses long, toxic_uses long, strays long,
    found array<struct<example: long, hits: int>>"""
# Ties in gain are broken by these columns in descending order, then by term in ascending order.
_RANKING_COLUMNS = ["support", "ratio", "letters"]


@dataclass(frozen=True)
class ToxicitySettings:
    """Sample size limits for training. Votes are always counted over all rows.

    Terms are learned from at most `examples_per_class` labelled rows per class. Candidates are
    fetched in batches of `terms_per_fetch` until none has enough gain; the batch size does not
    affect the lexicon. The classifier uses all fetched terms as features and is trained on at most
    `training_rows` rows with posterior labels.
    """

    examples_per_class: int = 5_000
    terms_per_fetch: int = 2_000
    training_rows: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. `weights` holds the intercept, then one weight per voter and vocabulary term."""

    vocabulary: list[str]
    lexicon: list[str]
    label_model: LabelModel
    weights: np.ndarray

    def voter_accuracies(self) -> dict[str, float]:
        """Return each voter's estimated accuracy when it does not abstain."""
        return dict(
            zip(VOTERS, self.label_model.accuracies(_PRIOR_WEIGHTS > 0).tolist())
        )


def _extract_evidence(vocabulary: Sequence[str], lexicon: Sequence[str] = ()) -> Column:
    """Extract each text's `votes` bitmask, matched vocabulary `terms` and their counts (`hits`)."""

    def make_extractor():
        ensemble = VoterEnsemble(vocabulary, lexicon)

        def extract_batch(texts: pa.Array) -> pa.Array:
            evidence = ensemble.examine(texts)
            offsets = np.searchsorted(evidence.text, np.arange(len(texts) + 1)).astype(
                np.int32
            )
            values = (evidence.term.astype(np.int32), evidence.hits.astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, column) for column in values]
            votes = evidence.votes @ _VOTER_BITMASKS
            return pa.StructArray.from_arrays(
                [votes, *lists], ["votes", "terms", "hits"]
            )

        return extract_batch

    result_type = "struct<votes: bigint, terms: array<int>, hits: array<int>>"
    return map_text_batches(make_extractor, result_type, _MAX_SLICE_BYTES).alias(
        "evidence"
    )


def _sample_at_most(limit: int, df: DataFrame, sample_hash: Column) -> DataFrame:
    """Sample up to `limit` rows with the lowest hashes, prefiltering to shuffle about that many."""
    df = df.withColumn("lot", shiftrightunsigned(sample_hash, 1))
    prefiltered = df.filter(col("lot") / 2.0**63 <= 1.1 * limit / max(1, df.count()))
    return prefiltered.distinct().orderBy("lot").limit(limit).drop("lot")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    toxic, clean = (
        _sample_at_most(
            max_per_class, labels.filter(col("toxic") == value), xxhash64("doc_id")
        )
        for value in (1, 0)
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    sampled = texts.join(broadcast(toxic.union(clean)), "doc_id")
    deduplicated = sampled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return stored(
        deduplicated.repartition(num_partitions, "text").drop("doc_id").distinct(),
        "toxicity",
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term counts over each text's distinct words, in total (`uses`) and in toxic texts.

    `strays` counts a term's hits in clean texts, and `found` lists its hits per toxic example.
    """
    splitter = WordSplitter()
    for batch in batches:
        for text_slice in slice_by_bytes(batch["text"], 1 << 20):
            words, toxic_hits = splitter.split(batch["text"][text_slice]), defaultdict(
                list
            )
            term_counts, toxic_counts, clean_hits = counters = (
                Counter(),
                Counter(),
                Counter(),
            )
            for text_idx, row in enumerate(
                batch.select(["example", "toxic"])[text_slice].to_pylist()
            ):
                text_words = words.strings(text_idx)
                terms, hits = expand_with_stems(set(text_words)), Counter(
                    expand_with_stems(text_words)
                )
                term_counts.update(terms)
                if row["toxic"]:
                    toxic_counts.update(terms)
                    for term, count in hits.items():
                        toxic_hits[term].append((row["example"], count))
                else:
                    clean_hits.update(
                        {term: min(count, 10) for term, count in hits.items()}
                    )
            columns = [
                np.fromiter(map(counter.get, term_counts, repeat(0)), np.int64)
                for counter in counters
            ]
            columns.append(
                pa.array(
                    [toxic_hits.get(term, []) for term in term_counts],
                    _EXAMPLE_HITS_TYPE,
                )
            )
            names = ["term", "uses", "toxic_uses", "strays", "found"]
            yield pa.record_batch(
                [pa.array(list(term_counts), pa.string()), *columns], names
            )


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    toxic_count = F.sum("toxic_uses")
    clean_count = F.sum("uses") - F.sum("toxic_uses")
    ratio = (toxic_count / (class_counts[1] + 1)) / (
        (clean_count + 0.5) / (class_counts[0] + 1)
    )
    toxic_hits = flatten(collect_list("found"))
    candidates = (
        examples.mapInArrow(_count_terms, _COUNTS_SCHEMA)
        .groupBy("term")
        .agg(
            toxic_hits.alias("found"),
            ratio.alias("ratio"),
            F.sum("strays").alias("strays"),
        )
        .withColumn("support", size("found"))
        .filter((col("support") >= _MIN_EXAMPLES) & (col("ratio") >= _MIN_RATIO))
        .withColumn("found", sort_array("found"))
    )
    term_length = length(rtrim("term", lit(STEM_MARK))).alias("letters")
    columns = (
        "term",
        "support",
        "ratio",
        term_length,
        "strays",
        "found.example",
        "found.hits",
    )
    return stored(candidates.select(*columns), "toxicity")


def _flatten_list_column(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    lists = table[name].combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()


class _Candidates:
    """A batch of candidate terms and their hits in toxic examples. Example `ids` must be sorted."""

    def __init__(self, table: pa.Table, ids: np.ndarray, lexicon: list[str]):
        self.terms = table["term"].to_pylist()
        self._term, example_ids = _flatten_list_column(table, "example")
        self._text = np.searchsorted(ids, example_ids)
        self._explains = 1 - _UNEXPLAINED ** _flatten_list_column(table, "hits")[1]
        self._cost = _STRAY_COST * table["strays"].to_numpy()
        self._rule_out_forms(lexicon)

    def _rule_out_forms(self, selected_terms: list[str]) -> None:
        """Exclude prefixes and extensions of the selected terms to avoid double-counting words."""
        selected_stems = tuple(term.rstrip(STEM_MARK) for term in selected_terms)
        prefixes = {stem[:n] for stem in selected_stems for n in range(1, len(stem))}
        stems = (term.rstrip(STEM_MARK) for term in self.terms)
        self._cost[
            np.array(
                [s.startswith(selected_stems) or s in prefixes for s in stems], bool
            )
        ] = np.inf

    def gains(self, residuals: np.ndarray) -> np.ndarray:
        """Return each term's marginal gain: the residual weight it covers, minus its cost."""
        coverage = self._explains * residuals[self._text]
        return np.bincount(self._term, coverage, len(self.terms)).round(9) - self._cost

    def choose(self, term_idx: int, residuals: np.ndarray) -> str:
        """Select and return a term, reducing the `residuals` of its examples in place."""
        term_mask = self._term == term_idx
        residuals[self._text[term_mask]] *= 1 - self._explains[term_mask]
        self._rule_out_forms([self.terms[term_idx]])
        return self.terms[term_idx]


def _rank_by_gain(
    candidates: DataFrame, ids: np.ndarray, residuals: np.ndarray, lexicon: list[str]
) -> DataFrame:
    """Add each candidate's marginal `gain` over the current lexicon and sort by it, descending."""

    def add_gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = _Candidates(pa.table(batch), ids, lexicon).gains(residuals)
            yield batch.append_column("gain", pa.array(gains))

    schema = candidates.withColumn("gain", lit(None).cast("double")).schema
    order = map(desc, ["gain", *_RANKING_COLUMNS])
    return candidates.mapInArrow(add_gain, schema).orderBy(*order, "term")


def _learn_terms(examples: DataFrame, fetch_size: int) -> tuple[list[str], list[str]]:
    """Return the vocabulary of all fetched candidates and the lexicon selected from it.

    Terms are selected greedily by their marginal coverage of the toxic examples, so words that only
    recur in near-duplicates of a toxic text add nothing once that text is covered.
    Gains never increase, so the best fetched term is the global best as long as it beats the lowest
    gain at fetch time. After that, Spark re-ranks all candidates.
    """
    examples = examples.withColumn("example", xxhash64("text"))
    candidates = _find_candidate_terms(examples)
    ids = np.unique(
        examples.filter(col("toxic") == 1).select("example").toArrow()[0].to_numpy()
    )
    sort_keys = [
        *((name, "descending") for name in _RANKING_COLUMNS),
        ("term", "ascending"),
    ]

    vocabulary = set()
    lexicon = []
    residuals = np.ones(len(ids))
    unfetched_bound = np.inf
    while unfetched_bound > _MIN_GAIN:
        table = (
            _rank_by_gain(candidates, ids, residuals, lexicon)
            .limit(fetch_size)
            .toArrow()
        )
        unfetched_bound = (
            pc.min(table["gain"]).as_py() if len(table) == fetch_size else -np.inf
        )
        fetched = _Candidates(table.sort_by(sort_keys), ids, lexicon)
        gain_threshold = _MIN_GAIN
        vocabulary.update(fetched.terms)
        while (gains := fetched.gains(residuals)).max(initial=-np.inf) > gain_threshold:
            lexicon.append(fetched.choose(gains.argmax(), residuals))
            gain_threshold = max(_MIN_GAIN, unfetched_bound)
    return sorted(vocabulary), lexicon


def _unpack_votes(table: pa.Table) -> np.ndarray:
    return table["votes"].to_numpy()[:, None] & _VOTER_BITMASKS != 0


def _fit_voters(evidence: DataFrame, labels: DataFrame) -> LabelModel:
    label_conditions = (col("toxic").eqNullSafe(value) for value in (None, 0, 1))
    counts = [
        count_if(cond).alias(f"rows_{n}") for n, cond in enumerate(label_conditions)
    ]
    table = (
        evidence.join(labels, "doc_id", "left").groupBy("votes").agg(*counts).toArrow()
    )
    table = table.sort_by("votes")
    votes, (unlabelled, *labelled) = _unpack_votes(table), map(
        np.array, table.columns[1:]
    )
    prior_probs = sigmoid(PRIOR_LOG_ODDS + votes @ _PRIOR_WEIGHTS)
    return fit_label_model(votes, unlabelled, np.stack(labelled), prior_probs)


def _fit_classifier(
    sample: DataFrame, label_model: LabelModel, num_terms: int
) -> np.ndarray:
    table = sample.groupBy("votes", "terms").count().orderBy("votes", "terms").toArrow()
    votes, (term_row_idx, term_idx) = _unpack_votes(table), _flatten_list_column(
        table, "terms"
    )
    row_idx, feature_idx = np.nonzero(np.insert(votes, 0, True, axis=1))
    return fit_logistic(
        np.append(row_idx, term_row_idx),
        np.append(feature_idx, 1 + len(VOTERS) + term_idx),
        label_model.posterior(votes),
        table["count"].to_numpy(),
        np.concatenate([[PRIOR_LOG_ODDS], _PRIOR_WEIGHTS, np.zeros(num_terms)]),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on a corpus, with `labels` (`doc_id`, `toxic` 0 or 1) for any subset.

    Labels that are null, invalid or have no matching document are ignored. A document with
    conflicting labels counts as toxic. Without labels, only the fixed voters are used; if there are
    no documents either, the model falls back to their priors.
    """
    label = col("toxic").cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    with scratch_context():
        labels = stored(
            valid_labels.groupBy("doc_id").agg(F.max(label).alias("toxic")), "toxicity"
        )
        examples = _sample_examples(docs, labels, settings.examples_per_class)
        vocabulary, lexicon = _learn_terms(examples, settings.terms_per_fetch)

        sample_hash = xxhash64("doc_id", text_or_empty()).alias("lot")
        evidence = docs.select(
            "doc_id", sample_hash, _extract_evidence(vocabulary, lexicon)
        )
        evidence = evidence.select("doc_id", "lot", "evidence.votes", "evidence.terms")
        evidence = stored(evidence, "toxicity")
        label_model = _fit_voters(evidence, labels)
        sample = _sample_at_most(settings.training_rows, evidence, col("lot"))
        weights = _fit_classifier(sample, label_model, len(vocabulary))
    return ToxicityModel(vocabulary, lexicon, label_model, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and `predicted` (1 if `score` >= `threshold`, else 0).

    Null or empty texts score like any text without evidence, and identical texts get equal scores.
    No rows are dropped, empty input stays empty, and both columns are overwritten if they exist.
    """
    scored = docs.withColumn("score", toxicity_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the predicted probability that a row's `text` is toxic."""
    (intercept,), voter_weights, term_weights = np.split(
        model.weights, [1, 1 + len(VOTERS)]
    )
    vocabulary = model.vocabulary
    lexicon = model.lexicon

    def make_scorer():
        ensemble = VoterEnsemble(vocabulary, lexicon)

        def score_batch(texts: pa.Array) -> pa.Array:
            evidence = ensemble.examine(texts)
            term_logits = np.bincount(
                evidence.text, term_weights[evidence.term], len(texts)
            )
            return pa.array(
                sigmoid(
                    intercept
                    + (evidence.votes * voter_weights).sum(axis=1)
                    + term_logits
                )
            )

        return score_batch

    return map_text_batches(make_scorer, "double", _MAX_SLICE_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(toxicity_score(model) < threshold)
