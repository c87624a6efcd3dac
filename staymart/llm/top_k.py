"""Exact top-k inner-product search using the threshold algorithm.

Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001. Each dimension is a
sorted list, scanned in the direction given by the sign of the query's component. Every candidate
encountered is scored in full. The values at the current depth give an upper bound on the scores of
unseen candidates, and the search stops once that bound falls below the kth score.

Candidates and queries are hash-partitioned into blocks of bounded size. Each task searches one
candidate block for one query block, and the per-block results are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

_LONG = np.iinfo(np.int64)


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN component."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return coalesce(all_finite, lit(False))


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null unless the vector `is_finite`."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


class SortedLists:
    """Index over a block of candidates, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1, kind="stable").astype(np.int32)
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((self._ids[rows], -scores))
        _, best_per_id = np.unique(self._ids[rows[order]], return_index=True)
        top_idx = order[np.sort(best_per_id)[:k]]
        return rows[top_idx], scores[top_idx]

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the IDs and scores of the top `k` candidates, and the scan depth reached."""
        size = len(self._ids)
        # Zero weights do not affect the ranking, but an all-zero query still needs one list to scan.
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, int)
        directions = (query[dimensions] > 0).astype(int)
        weights = query[dimensions]
        seen = self._ids == excluded_id
        rows = np.zeros(0, int)
        scores = np.zeros(0, query.dtype)
        depth = 0
        while depth < size and not seen.all():
            start, depth = depth, min(size, 2 * depth + 1)
            accessed = self._lists[directions, dimensions, start:depth]
            previously_seen = seen.copy()
            seen[accessed] = True
            new_rows = np.flatnonzero(seen & ~previously_seen)
            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), query
            )
            if len(rows) == k:
                meets_cutoff = new_scores >= scores[-1]
                new_rows = new_rows[meets_cutoff]
                new_scores = new_scores[meets_cutoff]
            rows, scores = self._best(
                np.append(rows, new_rows), np.append(scores, new_scores), k
            )
            upper_bound = self._vectors[accessed[:, -1], dimensions] @ weights
            # Compare strictly: an unseen candidate with a smaller ID could still win a tie.
            if len(rows) == k and upper_bound < scores[-1]:
                break
        return self._ids[rows], scores, depth


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad the vectors to a common width, using a dtype that avoids inner-product overflow."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    width = max(1, *(int(length.max()) for length in lengths))
    matrices = []
    for table, length in zip(tables, lengths):
        values = pc.list_flatten(table["vector"]).to_numpy()
        matrices.append(np.zeros((len(length), width), values.dtype))
        matrices[-1][np.arange(width) < length[:, None]] = values
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    if matrices[0].dtype.kind == "i" and width * max_abs**2 > _LONG.max:
        return [matrix.astype(object) for matrix in matrices]
    return matrices


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and candidates.num_rows:
        query_vectors, candidate_vectors = _to_padded_matrices(queries, candidates)
        index = SortedLists(candidates["vec_id"].to_numpy(), candidate_vectors)
        for query_id, query in zip(queries["vec_id"].to_pylist(), query_vectors):
            ids, scores, _ = index.search(query, k, query_id if skip_own else None)
            if scores.dtype == object:
                scores = scores.clip(_LONG.min, _LONG.max)
            results["query_id"] += [query_id] * len(ids)
            results["vec_id"] += ids.tolist()
            results["score"] += scores.tolist()
    types = [pa.int64(), pa.int64(), queries.schema.field("vector").type.value_type]
    return pa.table(results, pa.schema(zip(results, types)))


def _assign_blocks(
    df: DataFrame, element_type: str, block_size: int
) -> tuple[DataFrame, int]:
    valid_vectors = df.filter(col("vec_id").isNotNull() & is_finite("vector")).select(
        col("vec_id").cast("bigint"), col("vector").cast(f"array<{element_type}>")
    )
    num_blocks = max(1, ceil(df.count() / block_size))
    block_id = pmod(F.hash("vec_id", "vector"), lit(num_blocks))
    return valid_vectors.distinct().withColumn("block", block_id), num_blocks


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = False,
    candidates_per_block: int = 16_384,
    queries_per_block: int = 4_096,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id, rank, vec_id, score`.

    Both inputs need `vec_id` and `vector`; other columns are ignored. Ties go to the smaller ID.
    `skip_own` excludes a query's own ID from its results. Integer vectors give exact scores,
    clamped to the bigint range; other types give doubles.

    Rows with a null ID, a null vector or a null or non-finite component are ignored. Short or empty
    vectors are zero-padded. Rows with the same ID are deduplicated, keeping the highest score.
    If there are fewer than `k` candidates, all are returned. An empty input gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    types = [df.schema["vector"].dataType.elementType for df in (queries, candidates)]
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in types)
        else "double"
    )
    queries, num_query_blocks = _assign_blocks(queries, element_type, queries_per_block)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, element_type, candidates_per_block
    )

    def replicate_rows(df: DataFrame, num_blocks: int) -> DataFrame:
        return df.withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))

    block_results = (
        replicate_rows(queries, num_candidate_blocks)
        .groupBy("block", "partner")
        .cogroup(
            replicate_rows(candidates, num_query_blocks).groupBy("partner", "block")
        )
        .applyInArrow(
            lambda query_block, candidate_block: _search_block(
                query_block, candidate_block, k, skip_own
            ),
            f"query_id bigint, vec_id bigint, score {element_type}",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        block_results.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
