"""Connected components by iterative graph contraction.

Each iteration merges every node into its lowest-priority neighbour, until no edges remain (Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). Priorities
alternate between node ids, which collapse a star centred on its smallest node in one iteration, and
pseudorandom hashes, which shrink even a sorted chain by a constant factor. The edges of high-degree
nodes are partially aggregated before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from staymart.sources.scratch import materialize, materialize_result, release


def _node_priority(node_col: str, iteration: int) -> Column:
    rank = xxhash64(node_col, lit(iteration)) if iteration % 2 else lit(0)
    return struct(rank.alias("rank"), col(node_col).alias("id"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct(), "components")


def _contract_edges(edges: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return the `node` to `component` mapping and the remaining edges."""
    min_priority = least(_node_priority("a", iteration), _node_priority("b", iteration))
    mapping = materialize(
        edges.select(
            explode(array("a", "b")).alias("node"), min_priority.alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["id"].alias("component")),
        "components",
    )
    for node_col in "ab":
        joined = edges.join(mapping.withColumnRenamed("node", node_col), node_col)
        edges = joined.withColumn(node_col, col("component")).select("a", "b")
    return mapping, _normalize_edges(edges)


def _label_components(edges: DataFrame) -> DataFrame:
    edges, mappings = _normalize_edges(edges), []
    while not edges.isEmpty():
        mapping, remaining_edges = _contract_edges(edges, len(mappings))
        release(edges)
        edges = remaining_edges
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        parent_labels = labels.toDF("component", "merged_into")
        label = coalesce("merged_into", "component").alias("component")
        labels = mapping.join(parent_labels, "component", "left").select("node", label)
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that has an edge (`a`, `b`) to another node.

    Each component is labelled with the id of an arbitrary member node.
    """
    return materialize_result(
        edges.sparkSession, lambda: _label_components(edges), "components"
    )
