"""Split block quotas among shards by recursive multivariate-hypergeometric draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tallygate.llm.frames import uniform


def split_quotas(sources: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return `firsts` for each source `rank`: per shard, the `quota` blocks in earlier shards.

    Ranks are zero-based. Each tree node is a row covering the shard range [`low`, `high`). For
    every source, it holds the number of blocks in that range and the number preceding it.
    """
    quotas_by_rank = sort_array(collect_list(struct("rank", "quota")))["quota"]
    nodes = sources.agg(
        quotas_by_rank.alias("quotas"), F.sum("quota").alias("blocks")
    ).select(
        "blocks",
        lit(0).alias("low"),
        lit(num_shards).alias("high"),
        "quotas",
        transform("quotas", lambda quota: quota * 0).alias("firsts"),
    )
    for _ in range((num_shards - 1).bit_length()):
        nodes = _split_nodes(nodes, num_shards, seed)
    offsets = nodes.select("low", posexplode("firsts").alias("rank", "first"))
    offsets_by_shard = sort_array(collect_list(struct("low", "first")))["first"]
    return offsets.groupBy("rank").agg(offsets_by_shard.alias("firsts"))


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of `successes` among `total` items appear in `draws`, determined by `seed`.

    Uses the Gumbel-max trick in one pass over the outcomes' unnormalised log-probabilities. Only
    outcomes within 5 * sqrt(n) of the mean are scanned, where n = min(successes, draws). By
    Hoeffding's bound the rest have probability below 1e-21, beyond the resolution of a 64-bit draw.
    """
    mean = successes.cast("double") * draws / greatest(total, lit(1))
    radius = 5 * sqrt(least(successes, draws))
    min_outcome = greatest(lit(0), draws + successes - total, floor(mean - radius))
    max_outcome = least(successes, draws, ceil(mean + radius))

    def make_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("outcome"))
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        score = acc["log_chance"] - log(-log(uniform(seed, k)))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        current = make_state(acc["log_chance"] + log(pmf_ratio), score, k)
        return current.withField("best", greatest(acc["best"], current["best"]))

    initial = make_state(lit(0.0), lit(float("-inf")), min_outcome)
    return aggregate(sequence(min_outcome, max_outcome), initial, update_state)["best"][
        "outcome"
    ]


def _split_nodes(nodes: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Replace each node with its two children. A single-shard node becomes its own right child."""
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)

    def capacity(stop: Column) -> Column:
        """Return the number of blocks in shards [`low`, `stop`) when all are filled evenly."""
        return floor(col("blocks") * stop / num_shards) - floor(
            col("blocks") * low / num_shards
        )

    def make_state(total: Column, draws: Column, allocations: Column) -> Column:
        return struct(
            total.alias("total"), draws.alias("wanted"), allocations.alias("taken")
        )

    def allocate_source(acc: Column, quota: Column) -> Column:
        """Sample one source's allocation as a univariate draw, conditional on earlier sources."""
        total = acc["total"]
        draws = acc["wanted"]
        allocations = acc["taken"]
        draw_seed = xxhash64(lit(seed), low, high, size(allocations))
        sample = array(sample_hypergeometric(quota, total, draws, draw_seed))
        next_state = transform(
            sample,
            lambda n: make_state(
                total - quota, draws - n, array_append(allocations, n)
            ),
        )
        return next_state[0]

    def make_node(
        start: Column, stop: Column, quotas: Column, offsets: Column
    ) -> Column:
        fields = {"low": start, "high": stop, "quotas": quotas, "firsts": offsets}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def make_children(final_state: Column) -> Column:
        left_quotas = final_state["taken"]
        right_quotas = zip_with(
            "quotas", left_quotas, lambda quota, allocated: quota - allocated
        )
        right_offsets = zip_with(
            "firsts", left_quotas, lambda offset, allocated: offset + allocated
        )
        return array(
            make_node(low, middle, left_quotas, col("firsts")),
            make_node(middle, high, right_quotas, right_offsets),
        )

    initial = make_state(capacity(high), capacity(middle), array().cast("array<long>"))
    children = nodes.select(
        "blocks", inline(aggregate("quotas", initial, allocate_source, make_children))
    )
    return children.filter(low < high)
