"""Mix sources to target weights using only built-in Spark functions.

1. Pack the documents of each source, in pseudorandom order, into fixed-length blocks.
2. Sample an output shard for every block in a source's quota. The per-shard source counts are
   therefore multinomial, while each source's total is exact.
3. Use the counts to number each source's slots across the shards. A pseudorandom permutation, one
   per source and epoch, maps each slot to a block.
4. Join slots to blocks on source and block index.

A token is a run of characters other than ASCII whitespace. Planning reads texts only to count their
tokens; they are not shuffled until the plan is applied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from staymart.functions.literals import array_literal
from staymart.llm.corpus import (
    KEY,
    bind_once,
    select_with_key,
    temp_column_name,
    stored,
    text_or_empty,
)
from staymart.operators.frames import join_null_safe
from staymart.sources.scratch import release

_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_SPACED_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
# Split each source's cumulative token sum into buckets so a large source never runs as one task.
_NUM_BUCKETS = 4096
_DRAWS_PER_ROW = 4096
_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    `weights` is either a mapping by source, where unlisted sources get zero weight, or a sequence
    cycled over the sources in code point order, nulls last. The mix contains `budget` times the
    corpus token count, and samples at most `max_passes` times the tokens of any source. A source's
    shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_passes: float = 2.0
    block_tokens: int = 2048
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "Needs weights, and neither they nor the budget may be negative"
            )
        if min(self.max_passes, self.block_tokens, self.shard_blocks) <= 0:
            raise ValueError(
                "max_passes, block_tokens and shard_blocks must be positive"
            )

    def weight(self) -> Column:
        """Return the weight expression for a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            cases = (
                when(col("source").eqNullSafe(s), w) for s, w in self.weights.items()
            )
            return coalesce(*cases, lit(0)).cast("double")
        index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return get(
            array_literal(map(float, self.weights), "double"), index % len(self.weights)
        )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    sources: `source`, with its `source_size` and `target` in tokens.
    packed:  one row per input row, with its `size` and token `offset` within its source.
    pieces:  one row per document in a sampled block: the output `shard`, the source's `slot` and
             `epoch`, and the document's `n_tokens` tokens starting at `first_token`.
    """

    sources: DataFrame
    packed: DataFrame
    pieces: DataFrame


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _div(dividend + divisor - 1, divisor)


def _explode_range(start: Column, stop: Column) -> Column:
    """Generate one row per integer in the half-open range [`start`, `stop`)."""
    return explode(when(start < stop, sequence(start, stop - 1)))


def _exclusive_cumsum(value: Column | str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of [0, `size`) selected by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and
    works for any size.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        should_swap = xxhash64(key, round_num, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("bigint"), swap_or_not)


def _pack_documents(docs: DataFrame, seed: int) -> DataFrame:
    size = (
        regexp_count(text_or_empty(), lit(_TOKEN_PATTERN)).cast("bigint").alias("size")
    )
    source = col("source").cast("string").alias("source")
    # Count duplicates per input partition, so a heavily duplicated row collapses to a few rows.
    doc_counts = stored(
        select_with_key(
            docs, "doc_id", source, size, spark_partition_id().alias("part")
        )
        .groupBy(*KEY, "doc_id", "source", "size", "part")
        .agg(F.count("*").alias("copies"))
        .withColumn("lane", pmod(xxhash64(lit(seed), *KEY), lit(_NUM_BUCKETS))),
        "mix",
    )
    n_tokens = col("size") * col("copies")
    buckets = doc_counts.groupBy("source", "lane").agg(F.sum(n_tokens).alias("tokens"))
    bucket_start = _exclusive_cumsum(
        "tokens", Window.partitionBy("source").orderBy("lane")
    )
    buckets = buckets.select("source", "lane", bucket_start.alias("start"))

    bucket_window = Window.partitionBy("source", "lane").orderBy(
        xxhash64(*KEY), *KEY, "part"
    )
    joined = join_null_safe(doc_counts, buckets, ["source", "lane"])
    joined = joined.withColumn(
        "start", col("start") + _exclusive_cumsum(n_tokens, bucket_window)
    )
    offset = col("start") + col("copy") * col("size")
    rows = joined.withColumn("copy", _explode_range(lit(0), col("copies")))
    packed = stored(
        rows.select(*KEY, "doc_id", "source", "size", offset.alias("offset")), "mix"
    )
    release(doc_counts)
    return packed


def _allocate_token_targets(packed: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the token budget by weight, capping each source at its capacity (water-filling).

    Sources saturate in order of capacity per unit weight. Assuming for each source that exactly
    those before it are saturated gives a lower bound on the tokens per unit weight. The correct
    assumption gives the exact value, which is therefore the largest bound.
    """
    sources = packed.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight")
    capacity = col("source_size") * float(settings.max_passes)
    global_window = Window.partitionBy()
    by_saturation = Window.orderBy(
        asc_nulls_last(try_divide(capacity, weight)), "source"
    )
    budget = F.sum("source_size").over(global_window) * float(settings.budget)
    weight_left = F.sum(weight).over(global_window) - _exclusive_cumsum(
        weight, by_saturation
    )
    lower_bound = try_divide(
        budget - _exclusive_cumsum(capacity, by_saturation), weight_left
    )
    fill_level = coalesce(F.max("at_least").over(global_window), lit(0.0))
    return (
        sources.withColumn("weight", settings.weight())
        .withColumn("at_least", when(weight > 0, lower_bound))
        .select(
            "source",
            "source_size",
            least(capacity, weight * fill_level).alias("target"),
        )
    )


def _slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the `shard`, `slot`, `epoch`, `block` index and `length` of each block to sample."""
    size = col("source_size")
    quota = col("owed")
    block_size = settings.block_tokens
    n_blocks = _ceil_div(size, block_size)
    rounded_target = least(F.round("target"), floor(size * float(settings.max_passes)))
    total_slots = F.sum("slots").over(Window.partitionBy())
    quotas = (
        sources.withColumn("owed", rounded_target.cast("bigint"))
        .filter(quota > 0)
        .withColumn(
            "slots", _div(quota, size) * n_blocks + _ceil_div(quota % size, block_size)
        )
        .withColumn("shards", _ceil_div(total_slots, settings.shard_blocks))
    )

    first_draw = col("batch") * _DRAWS_PER_ROW
    shard = pmod(xxhash64(lit(settings.seed), "source", "draw"), "shards")
    shard_counts = (
        quotas.withColumn(
            "batch", _explode_range(lit(0), _ceil_div(col("slots"), _DRAWS_PER_ROW))
        )
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source", "batch"
        )
        .withColumn(
            "draw",
            _explode_range(first_draw, least(first_draw + _DRAWS_PER_ROW, "slots")),
        )
        .groupBy("source", "source_size", "owed", shard.alias("shard"))
        .count()
    )

    first_slot = _exclusive_cumsum(
        "count", Window.partitionBy("source").orderBy("shard")
    )
    epoch = _div(col("slot"), n_blocks)
    index = col("slot") % n_blocks
    key = xxhash64(lit(settings.seed), "source", epoch)
    n_full_blocks = _div(size, block_size)
    # Keep the partial block last in each epoch, so the slot number determines its token offset.
    block = when(
        index < n_full_blocks, permute_index(index, n_full_blocks, key)
    ).otherwise(index)
    return (
        shard_counts.withColumn("first", first_slot)
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source", "shard"
        )
        .withColumn("slot", _explode_range(col("first"), col("first") + col("count")))
        .select(
            "source",
            "shard",
            "slot",
            epoch.alias("epoch"),
            block.alias("block"),
            least(lit(block_size), quota - epoch * size - index * block_size).alias(
                "length"
            ),
        )
    )


def plan_mix(docs: DataFrame, settings: MixSettings) -> MixPlan:
    """Plan which tokens go to which shard. `docs` must have a `source` column.

    Each source supplies its target, rounded to whole tokens, sampled without replacement within an
    epoch. The plan depends only on the rows and the settings, not on row order or partitioning.
    Null is treated as a regular source. Null or blank texts have size 0 and are never sampled; long
    texts span multiple blocks. Duplicate rows count as separate documents. Other columns are
    ignored, and an empty corpus produces an empty plan.
    """
    packed = _pack_documents(docs, settings.seed)
    sources = stored(_allocate_token_targets(packed, settings), "mix")

    length = settings.block_tokens
    start = col("offset")
    stop = col("offset") + col("size")
    doc_blocks = packed.filter(col("size") > 0).withColumn(
        "block", _explode_range(_div(start, length), _ceil_div(stop, length))
    )
    piece_start = greatest(start, col("block") * length)
    n_tokens = least(stop, col("block") * length + col("length")) - piece_start
    # Force a sort-merge join: Spark would size the slots from the few sources and broadcast them.
    slots = _slots(sources, settings).hint("merge")
    pieces = (
        join_null_safe(doc_blocks, slots, ["source", "block"])
        .withColumns({"first_token": piece_start - start, "n_tokens": n_tokens})
        .filter(col("n_tokens") > 0)
        .drop("length")
    )
    return MixPlan(sources, packed, pieces)


def count_sampled_tokens(plan: MixPlan) -> DataFrame:
    """Count the tokens sampled from each input row.

    Returns `doc_id`, `size`, `source_size`, `target`, the count as `taken`, and `source`.
    """
    keys = [*KEY, "source", "offset"]
    counts = plan.pieces.groupBy(keys).agg(F.sum("n_tokens").alias("taken"))
    df = join_null_safe(
        join_null_safe(plan.packed, counts, keys, "left"), plan.sources, ["source"]
    )
    n_sampled = coalesce("taken", lit(0)).alias("taken")
    return df.select("doc_id", "size", "source_size", "target", n_sampled, "source")


def _spaced_tokens() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_SPACED_TOKEN_PATTERN), 0)


def _slice_text(tokens: Column, piece: Column) -> Column:
    start, count = (piece[name].cast("int") for name in ("first_token", "n_tokens"))
    return array_join(F.slice(tokens, start + 1, count), "")


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as rows of `docs`, one for each epoch in which a document is sampled.

    Fully sampled documents keep their text unchanged. Partially sampled documents keep only the
    sampled tokens, with their original spacing.
    """
    sorted_parts = sort_array(collect_list(struct("first_token", "n_tokens")))
    samples = plan.pieces.groupBy(*KEY, "source", "offset", "size", "epoch").agg(
        when(F.sum("n_tokens") < col("size"), sorted_parts).alias("parts")
    )
    key = temp_column_name()
    parts_col = temp_column_name()
    samples = samples.select(
        struct(*KEY, "source").alias(key), col("parts").alias(parts_col)
    )
    keyed_docs = select_with_key(
        docs, col("source").cast("string"), struct("*").alias("row")
    )
    deduped = keyed_docs.select(
        struct(*KEY, "source").alias(key), "row.*"
    ).dropDuplicates([key])

    def concat_parts(tokens: Column) -> Column:
        return array_join(
            transform(parts_col, lambda part: _slice_text(tokens, part)), ""
        )

    sampled_text = bind_once(_spaced_tokens(), concat_parts)
    text = when(col(parts_col).isNull(), col("text")).otherwise(sampled_text)
    return deduped.join(samples, key).withColumn("text", text).drop(key, parts_col)


def build_mixed_blocks(
    docs: DataFrame, plan: MixPlan, separator: str = "\n"
) -> DataFrame:
    """Return the mix as training blocks: `shard, source, slot, n_tokens, doc_ids` and `text`.

    Documents within a block are joined with `separator`.
    """
    piece = struct(
        "shard", "source", "slot", "offset", "doc_id", "first_token", "n_tokens"
    )
    doc_pieces = plan.pieces.groupBy(*KEY, "offset").agg(
        collect_list(piece).alias("pieces")
    )
    texts = select_with_key(docs, text_or_empty().alias("text")).dropDuplicates(KEY)

    def attach_text(tokens: Column) -> Column:
        return transform(
            "pieces", lambda part: part.withField("text", _slice_text(tokens, part))
        )

    pieces_with_text = bind_once(_spaced_tokens(), attach_text)
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "text")))
    return (
        texts.join(doc_pieces, KEY)
        .select(inline(pieces_with_text))
        .groupBy("shard", "source", "slot")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            array_join(sorted_pieces["text"], separator).alias("text"),
        )
    )
