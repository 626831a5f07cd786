"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

1. A word budget is allocated by weight, giving each source a target.
2. Each source's documents are concatenated in random order, repeated per epoch, and truncated at
   the target. That stream is split into equal-length blocks; the block count is the source's quota.
3. The output shards are bisected recursively. At each split, the left half's blocks are sampled
   without replacement from the node's blocks. Every shard therefore has the composition a global
   block shuffle would give it, shard sizes differ by at most one block, and all quotas are exact.
4. Each shard takes a contiguous range of every source's permuted blocks and shuffles its rows.

Only counts pass through the tree, and everything uses built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    floor,
    get,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallygate.llm.frames import (
    content_hash,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from tallygate.llm.prefix_sums import BUCKET_BITS, running_totals
from tallygate.llm.quota_tree import split_quotas
from tallygate.workspace import materialize

# These limits cap the size of the broadcast plan, which has one entry per source and shard.
MAX_SOURCES = 20_000
MAX_PLAN_CELLS = 4_000_000

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_BLOCK_STRIDE = (1 << 61) - 1


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` maps sources, including `None`, to weights; unlisted sources get weight 0. A sequence
    is instead assigned round-robin to the sources in code point order, null last. `budget` is the
    mix size as a multiple of the total word count. Each document is used at most `max_epochs` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    shards: int = 16
    block_words: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "give some weights; neither they nor the budget may be negative"
            )
        if min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError("max_epochs, shards and block_words must be positive")


def plan_mix(
    documents: DataFrame, config: MixConfig, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Add `size` in words, `source_size`, the source's `target`, and `draws` to every document.

    `draws` holds the `epoch`, `block`, `shard` and `shuffle_key` of each draw, and is empty for
    unsampled documents. Documents are never split, so a source misses its target by at most half a
    document. Any shortfall is redistributed to the other sources by weight. A null `source` is
    treated as a separate source, a null text has size 0, and duplicate rows are separate documents.
    """
    output_columns = {
        "size": col("amount"),
        "source_size": col("total"),
        "target": col("target"),
        "draws": _document_draws(config),
    }
    return restore_columns(
        _build_document_plan(documents, config, bucket_bits), output_columns
    )


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    details: Sequence[str] = ("epoch", "shard", "shuffle_key"),
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Return the mixed dataset: one row per document draw, with the draw fields named in `details`.

    Shards are read in `shuffle_key` order. Each is sorted in `2 ** bucket_bits` range buckets of
    that key, so that no task holds a whole shard.
    """
    draws = _build_document_plan(documents, config, bucket_bits).select(
        "*", inline(_document_draws(config))
    )
    bucket_id = shiftright("shuffle_key", 64 - bucket_bits)
    shuffled = draws.repartition("shard", bucket_id).sortWithinPartitions(
        "shard", "shuffle_key"
    )
    return restore_columns(shuffled, {name: col(name) for name in details})


def _build_document_plan(
    documents: DataFrame, config: MixConfig, bucket_bits: int
) -> DataFrame:
    """Compute each document's offset in its source's stream and join the plan for that source."""
    prepared = stash_columns(
        documents,
        group=struct(col("source").cast("string").alias("source")),
        amount=regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        order=content_hash(documents, config.seed),
    )
    with_offsets, totals = running_totals(prepared, bucket_bits)
    return with_offsets.join(broadcast(_build_source_plan(totals, config)), "group")


def _build_source_plan(totals: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `total`, `target`, `quota` and per-shard block offsets (`firsts`)."""
    num_sources = totals.count()
    if num_sources > MAX_SOURCES or num_sources * config.shards > MAX_PLAN_CELLS:
        raise ValueError(
            f"{num_sources} sources over {config.shards} shards are too many for one mix"
        )
    name_window = Window.orderBy(col("group.source").asc_nulls_last())
    ranked = totals.withColumn("rank", row_number().over(name_window) - 1)
    targets = _with_targets(
        ranked.withColumn("weight", _weight(config.weights)), config
    )
    sources = materialize(
        targets.withColumn("quota", ceil(col("target") / config.block_words))
    )
    shard_offsets = split_quotas(sources, config.shards, config.seed)
    plan = sources.join(shard_offsets, "rank").select(
        "group", "total", "target", "quota", "firsts"
    )
    return materialize(plan)


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    source_keys = [struct(lit(name).cast("string").alias("source")) for name in weights]
    weight_map = map_from_arrays(
        array(*source_keys), lit([float(w) for w in weights.values()])
    )
    return coalesce(weight_map[col("group")], lit(0.0))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by water-filling: each source's `target` is min(capacity, level * weight).

    Sources saturate in order of capacity / weight. Assuming that all earlier sources are saturated
    gives each source a lower bound on the level, which is exact for the first unsaturated source.
    """
    capacity = col("total") * config.max_epochs
    weight = col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "rank"
    )
    reverse_window = Window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("rank")
    )
    remaining_budget = config.budget * F.sum("total").over(global_window) - (
        F.sum(capacity).over(saturation_window) - capacity
    )
    levels = sources.withColumn(
        "level", try_divide(remaining_budget, F.sum(weight).over(reverse_window))
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return levels.withColumn("target", least(capacity.cast("double"), level * weight))


def _document_draws(config: MixConfig) -> Column:
    """Return a document's draws: one for each epoch in which its midpoint is below the target."""

    def get_start_offset(epoch: Column) -> Column:
        return epoch * col("total") + col("before")

    def build_draw(epoch: Column) -> Column:
        block = floor(get_start_offset(epoch) / config.block_words)
        shift = xxhash64(lit(config.seed), "group")
        permuted = pmod(
            block.cast("decimal(18,0)") * _BLOCK_STRIDE + shift, col("quota")
        )
        return struct(
            epoch.alias("epoch"),
            block.alias("block"),
            _find_block_shard(permuted.cast("long"), config.shards).alias("shard"),
            xxhash64("order", epoch).alias("shuffle_key"),
        )

    epochs = sequence(lit(0), lit(config.max_epochs - 1))
    selected_epochs = F.filter(
        epochs,
        lambda epoch: get_start_offset(epoch) + col("amount") / 2 < col("target"),
    )
    return transform(selected_epochs, build_draw)


def _find_block_shard(block: Column, num_shards: int) -> Column:
    """Binary search for the last shard whose block range starts at or before `block`."""
    strides = lit([1 << bit for bit in reversed(range(num_shards.bit_length()))])

    def advance(shard: Column, stride: Column) -> Column:
        return when(get("firsts", shard + stride) <= block, shard + stride).otherwise(
            shard
        )

    return aggregate(strides, lit(0), advance)
