"""Jaccard similarity self-join on each document's set of word n-grams (shingles).

Documents with identical shingle sets are merged first. The `chosen_path` recursion groups similar
sets into candidate buckets, within which exact shingles are compared by brute force. Large buckets
are split into tiles, and each pair of tiles (a cell) is processed by one task. Tasks never emit the
full list of linked pairs. They emit a link count per set and a star graph per connected component,
from which the equivalence classes are built.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
)
from xxhash import xxh3_128_digest

from staymart.llm.batches import slice_by_bytes
from staymart.llm.chosen_path import NUM_MINHASHES, build_candidate_buckets
from staymart.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    NULL_ID,
    left_join_on_key,
    select_keyed_bytes,
    select_one_row_per_key,
    stored,
)
from staymart.llm.shingles import (
    Shingler,
    pairwise_intersection_sizes,
    compute_minhashes,
)
from staymart.operators.components import connected_components
from staymart.sources.scratch import materialize_result

_SET_SCHEMA = (
    f"{KEY_SCHEMA}, set_id binary, size bigint, sketch bigint, samples array<int>"
)
_LINKS_SCHEMA = pa.schema(
    {"set_id": pa.binary(), "links": pa.int64(), "hub": pa.binary()}
)
_CELL_KEYS = ["home", "low_tile", "high_tile"]


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Texts are linked if their `words`-word shingles reach `threshold` similarity.

    `recall` is the minimum probability of finding a link. This worst case applies to a pair exactly
    at the threshold that reaches the deepest bucket in every run; outside large buckets, a miss is
    a thousand times less likely. The other settings limit the work per task without dropping data.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    small_bucket: int = 500
    tile_sets: int = 600
    tile_shingles: int = 600_000

    def __post_init__(self):
        if not (
            self.words >= 1 and 0 < self.threshold <= 1 and 0 < self.recall <= 0.9999
        ):
            raise ValueError(
                "Needs words >= 1, 0 < threshold <= 1 and 0 < recall <= 0.9999"
            )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    shingler = Shingler(shingle_size)
    for batch in batches:
        output_batches = []
        for chunk in slice_by_bytes(batch["text"], 1 << 18):
            shingle_sets = shingler.sets(batch["text"][chunk])
            minhashes = compute_minhashes(shingle_sets, NUM_MINHASHES)
            offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * NUM_MINHASHES
            columns = {
                "set_id": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "size": [len(shingles) for shingles in shingle_sets],
                "sketch": np.packbits(np.bitwise_count(minhashes) & 1).view(np.int64),
                "samples": pa.ListArray.from_arrays(
                    offsets, minhashes.view(np.int32).ravel()
                ),
            }
            output_batches.append(
                pa.record_batch({name: batch[name][chunk] for name in KEY} | columns)
            )
        yield pa.concat_batches(output_batches)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.full(len(adjacency), -1)
    for node in np.flatnonzero(adjacency.any(axis=1)).tolist():
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _compare_cell(
    rows: list[dict], shingler: Shingler, threshold: float
) -> Iterator[dict]:
    bucket_id, low_tile, high_tile = itemgetter(*_CELL_KEYS)(rows[0])
    shingle_sets = shingler.sets(
        pa.array([row["text"] for row in rows], pa.large_binary())
    )
    sizes = np.array([len(s) for s in shingle_sets], np.int32)
    intersections = pairwise_intersection_sizes(shingle_sets)
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    if not len(linked_indices):
        return
    rows, adjacency = [rows[i] for i in linked_indices], adjacency[
        np.ix_(linked_indices, linked_indices)
    ]

    # Count each link only once: in the first bucket both sets share, in the cell for their tiles.
    earlier_buckets = [
        np.array([b for b in row["homes"] if b < bucket_id], np.int64) for row in rows
    ]
    count_mask = adjacency & (pairwise_intersection_sizes(earlier_buckets) == 0)
    if low_tile != high_tile:
        tiles = np.array([row["tile"] for row in rows])
        count_mask &= tiles[:, None] != tiles
    link_counts = count_mask @ np.array([row["copies"] for row in rows])
    for row, count, root in zip(
        rows, link_counts.tolist(), _find_component_roots(adjacency).tolist()
    ):
        yield {"set_id": row["set_id"], "links": count, "hub": rows[root]["set_id"]}


def _compare_batches(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    shingler = Shingler(settings.words)
    chunks = (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    )
    cells = groupby(
        (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(*_CELL_KEYS)
    )
    cell_results = (
        _compare_cell(list(rows), shingler, settings.threshold) for _, rows in cells
    )
    for links in batched((link for result in cell_results for link in result), 10_000):
        yield pa.RecordBatch.from_pylist(list(links), _LINKS_SCHEMA)


def _find_links(
    texts: DataFrame, shingle_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the linked document count (`links`) and component root (`hub`) per set and cell."""
    members = build_candidate_buckets(
        shingle_sets, settings.threshold, settings.recall, settings.small_bucket
    )
    members = stored(
        members.join(shingle_sets.select("set_id", "size", "copies", *KEY), "set_id"),
        "join",
    )
    tiles_by_shingles = F.sum(least(col("size") / settings.tile_shingles, lit(1)))
    num_tiles = ceil(greatest(F.count("*") / settings.tile_sets, tiles_by_shingles))
    tile_counts = stored(members.groupBy("home").agg(num_tiles.alias("tiles")), "join")
    bucket_assignments = (
        members.join(tile_counts, "home")
        .groupBy(KEY)
        .agg(
            F.min("set_id").alias("set_id"),
            F.min("copies").alias("copies"),
            collect_list(struct("home", "tiles")).alias("stops"),
        )
    )
    cells = (
        texts.dropDuplicates(KEY)
        .join(bucket_assignments, KEY)
        .select(
            "set_id",
            "copies",
            "text",
            col("stops.home").alias("homes"),
            inline("stops"),
        )
        .withColumn("tile", pmod(F.hash("set_id"), "tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumn("low_tile", least("tile", "partner"))
        .withColumn("high_tile", greatest("tile", "partner"))
        .drop("tiles", "partner")
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "set_id")
    )
    schema = "set_id binary, links bigint, hub binary"
    return stored(
        cells.mapInArrow(lambda batches: _compare_batches(batches, settings), schema),
        "join",
    )


def _compute_classes(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = select_keyed_bytes(docs)
    signatures = texts.mapInArrow(
        lambda batches: _compute_signatures(batches, settings.words), _SET_SCHEMA
    )
    signatures = stored(signatures, "join")
    representative = F.min(struct(*KEY, "size", "sketch", "samples")).alias("first")
    shingle_sets = signatures.groupBy("set_id").agg(
        F.count("*").alias("copies"), representative
    )
    shingle_sets = stored(shingle_sets.select("set_id", "copies", "first.*"), "join")

    links = _find_links(texts, shingle_sets, settings)
    star_edges = links.select(col("set_id").alias("a"), col("hub").alias("b"))
    components = connected_components(star_edges).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled_sets = stored(
        shingle_sets.join(
            link_counts.join(components, "set_id"), "set_id", "left"
        ).select(
            "set_id",
            "copies",
            struct(*KEY).alias("first"),
            coalesce("component", "set_id").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        ),
        "join",
    )
    classes = labelled_sets.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    set_classes = labelled_sets.join(stored(classes, "join"), "component")
    doc_classes = signatures.join(set_classes, "set_id")
    return doc_classes.select(*KEY, "leader", "class_size", "n_links").distinct()


def _materialize_classes(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Materialize the class representative's key (`leader`), `class_size` and `n_links` per `KEY`."""
    return materialize_result(
        docs.sparkSession, lambda: _compute_classes(docs, settings), "join"
    )


def similarity_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add `class_id`, `class_size` and `n_links`, the number of other rows with similar text.

    A class is a connected component of linked rows. Its id is the smallest row id, and is null only
    if all row ids are null. The similarity threshold is inclusive. A text shorter than one shingle
    is only linked to texts with the same words, so all null, empty and blank texts form one class.
    Duplicate rows are linked to each other. No rows are dropped, empty input produces empty output,
    and existing columns with these three names are replaced.
    """
    class_id = nullif(col("leader.doc"), lit(NULL_ID)).alias("class_id")
    classes = _materialize_classes(docs, settings)
    return left_join_on_key(
        docs, classes.select(*KEY, class_id, "class_size", "n_links")
    )


def keep_one_per_class(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate by keeping one row with the smallest id from each `similarity_join` class."""
    representatives = _materialize_classes(docs, settings).filter(
        struct(*KEY) == col("leader")
    )
    return select_one_row_per_key(docs, representatives)
