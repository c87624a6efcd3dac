"""Candidate buckets for a set similarity join, using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018. Each set is
represented by `NUM_MINHASHES` MinHash values. A bucket samples on average 1 / threshold signature
positions, and for each position its members are assigned to child buckets by MinHash value. Two
sets at the threshold are therefore expected to share one bucket at every depth, while less similar
sets are quickly separated. Recursion stops when a bucket is small or its members are too similar
for a split to separate them. Independent runs are repeated until the target recall is reached.
"""

from __future__ import annotations

from math import ceil, comb, prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from staymart.functions.literals import array_literal
from staymart.llm.corpus import stored
from staymart.operators.frames import union_all

NUM_MINHASHES = 64
# Recursion depth assumed when estimating the initial number of runs.
_TYPICAL_DEPTH = 8
# Probability that the sketch filter wrongly rejects a pair at the threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6


def _collision_probability(similarity: float, threshold: float, depth: int) -> float:
    """Return the probability that sets with this MinHash similarity share a bucket at `depth`."""
    min_fanout, extra_child_prob = divmod(1 / threshold, 1)
    collision_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - similarity * collision_prob
        collision_prob = 1 - miss_prob**min_fanout * (
            1 - extra_child_prob + extra_child_prob * miss_prob
        )
    return collision_prob


def _binomial_pmf(k: int, p: float) -> float:
    return comb(NUM_MINHASHES, k) * p**k * (1 - p) ** (NUM_MINHASHES - k)


def _max_hamming_distance(threshold: float) -> int:
    """Return the maximum Hamming distance allowed between sketches of similar sets.

    Unequal MinHash values produce different sketch bits with probability 1/2.
    """
    pmf = [
        _binomial_pmf(bits, (1 - threshold) / 2) for bits in range(NUM_MINHASHES + 1)
    ]
    return next(
        bits
        for bits in range(NUM_MINHASHES + 1)
        if sum(pmf[bits + 1 :]) <= _SKETCH_FALSE_NEGATIVE_RATE
    )


def recall_lower_bound(threshold: float, depths: list[int]) -> float:
    """Return a lower bound on recall at the threshold, assuming full depth in every run."""
    miss_prob = _SKETCH_FALSE_NEGATIVE_RATE
    for matches in range(NUM_MINHASHES + 1):
        all_miss_prob = prod(
            1 - _collision_probability(matches / NUM_MINHASHES, threshold, depth)
            for depth in depths
        )
        miss_prob += _binomial_pmf(matches, threshold) * all_miss_prob
    return 1 - miss_prob


def _assign_child_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child buckets of its current `buckets`."""
    uniform = pmod(xxhash64("parent"), lit(2**20)) / 2**20
    branches = sequence(lit(1), floor(1 / threshold + uniform).cast("int"))
    minhash_index = pmod(F.hash("parent", "pick"), lit(NUM_MINHASHES))
    bucket = xxhash64("parent", "pick", get("samples", minhash_index))
    return (
        sets.withColumn("parent", explode("buckets"))
        .withColumn("pick", explode(branches))
        .select("set_id", "sketch", bucket.alias("bucket"))
    )


def _mean_similarity() -> Column:
    """Estimate a group's mean pairwise similarity from its 1-bit MinHash sketches."""
    squared_biases = (
        f"pow(2 * avg(getbit(sketch, {bit})) - 1, 2)" for bit in range(NUM_MINHASHES)
    )
    return expr(" + ".join(squared_biases)) / NUM_MINHASHES


def _split_buckets(
    sets: DataFrame, run_ids: range, threshold: float, small_bucket_size: int
) -> tuple[list[DataFrame], int]:
    """Split buckets for several runs at once, returning the leaf buckets and the depth reached."""
    sets = sets.withColumn("buckets", array_literal(run_ids, "bigint"))
    leaves = []
    while True:
        children = _assign_child_buckets(sets, threshold)
        bucket_sizes = children.groupBy("bucket").agg(
            count("*").alias("members"), F.min(xxhash64("set_id")).alias("home")
        )
        bucket_sizes = stored(bucket_sizes.filter(col("members") > 1), "paths")
        members = stored(children.join(bucket_sizes, "bucket"), "paths")

        # A split multiplies the number of pairs by (mean similarity / threshold).
        buckets_to_split = (
            members.filter(col("members") > small_bucket_size)
            .groupBy("bucket")
            .agg(_mean_similarity().alias("similarity"))
            .filter(col("similarity") < 0.6 * threshold)
        )
        buckets_to_split = stored(buckets_to_split.select("bucket"), "paths")
        leaves.append(members.join(buckets_to_split, "bucket", "left_anti"))
        if buckets_to_split.isEmpty():
            return leaves, len(leaves)
        active_sets = members.join(buckets_to_split, "bucket").groupBy("set_id")
        active_sets = active_sets.agg(collect_list("bucket").alias("buckets"))
        sets = stored(
            sets.select("set_id", "sketch", "samples").join(active_sets, "set_id"),
            "paths",
        )


def _filter_by_sketch_distance(members: DataFrame, threshold: float) -> DataFrame:
    """Keep members of small buckets within the maximum Hamming distance of another member."""
    window = Window.partitionBy("bucket")
    max_distance = _max_hamming_distance(threshold)
    neighbors = F.filter(
        "sketches", lambda s: bit_count(s.bitwiseXOR(col("sketch"))) <= max_distance
    )
    with_sketches = members.withColumn("sketches", collect_list("sketch").over(window))
    canonical_id = F.min(xxhash64("set_id")).over(window).alias("home")
    return with_sketches.filter(size(neighbors) > 1).select("set_id", canonical_id)


def build_candidate_buckets(
    sets: DataFrame, threshold: float, recall: float, small_bucket_size: int
) -> DataFrame:
    """Assign each `set_id` to candidate buckets (`home`) for all-pairs comparison.

    `sets` has a `set_id`, a MinHash signature in `samples`, and a `sketch` with one bit per
    MinHash. A bucket is identified by its minimum `set_id` hash, which merges the nearly identical
    buckets that similar sets form in different runs. Sets with no candidate match are dropped.
    """
    leaves, depths = [], []
    while recall_lower_bound(threshold, depths) < recall:
        expected_depth = max([_TYPICAL_DEPTH, *depths])
        num_runs = 1
        while (
            recall_lower_bound(threshold, depths + [expected_depth] * num_runs) < recall
        ):
            num_runs = ceil(num_runs * 1.1)
        new_leaves, depth = _split_buckets(
            sets,
            range(len(depths), len(depths) + num_runs),
            threshold,
            small_bucket_size,
        )
        leaves += new_leaves
        depths += [depth] * num_runs
    members = union_all(leaves)
    is_small = col("members") <= small_bucket_size
    candidates = _filter_by_sketch_distance(members.filter(is_small), threshold)
    return stored(
        candidates.union(
            members.filter(~is_small).select(candidates.columns)
        ).distinct(),
        "paths",
    )
