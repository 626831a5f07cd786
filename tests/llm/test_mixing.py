import random
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallygate.llm.mixing import MixConfig, mix_sources, plan_mix
from tallygate.llm.quota_tree import sample_hypergeometric, split_quotas
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    split,
    with_conflicting_columns,
)


def skewed_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "Web", "books", "é", "z", None], [30, 8, 4, 1, 6, 3], k=900
    )
    rows = [
        (n, random_text(rng, rng.randrange(1, 30)), "en", s)
        for n, s in enumerate(sources)
    ]
    return [*rows, *EDGE_CASE_ROWS[:-1]]


def reference_targets(sizes: Counter, weights: dict, config: MixConfig) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    targets, limits = dict.fromkeys(sizes, 0), {
        s: config.max_epochs * n for s, n in sizes.items()
    }
    unallocated = config.budget * sizes.total()
    while unallocated > 1e-9 and (
        eligible_sources := [s for s in sizes if weights[s] and targets[s] < limits[s]]
    ):
        for source in eligible_sources:
            targets[source] += (
                unallocated
                * weights[source]
                / sum(weights[s] for s in eligible_sources)
            )
        unallocated = sum(max(targets[s] - limits[s], 0) for s in sizes)
        targets = {s: min(targets[s], limits[s]) for s in sizes}
    return targets


@pytest.mark.parametrize(
    "recipe",
    [
        MixConfig((3, 1, 2), budget=1.5, max_epochs=2, shards=5, block_words=64),
        MixConfig({"web": 1, None: 2, "absent": 5}, budget=0.3, shards=1),
        MixConfig({"books": 1}, budget=9, max_epochs=3, shards=2),
    ],
)
def test_sources_meet_their_targets_within_half_a_document(spark, recipe):
    rows, sizes = skewed_corpus(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    if isinstance(recipe.weights, dict):
        weights = {source: recipe.weights.get(source, 0) for source in sorted_sources}
    else:
        weights = {
            source: recipe.weights[n % 3] for n, source in enumerate(sorted_sources)
        }
    targets = reference_targets(sizes, weights, recipe)

    plan_df = plan_mix(
        with_conflicting_columns(documents(spark, rows)), recipe, bucket_bits=3
    ).cache()
    assert_columns_preserved(plan_df, "size", "source_size", "target", "draws")
    sampled_sizes = dict.fromkeys(sizes, 0)
    for row in plan_df.collect():
        assert (row.size, row.source_size) == (len(split(row.text)), sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert len(row.draws) <= recipe.max_epochs
        sampled_sizes[row.source] += row.size * len(row.draws)
    assert plan_df.count() == len(rows)
    assert sampled_sizes == pytest.approx(targets, abs=15)


def test_whole_blocks_are_sharded_evenly_and_deterministically(spark):
    config = MixConfig((1,), budget=1.2, max_epochs=2, shards=6, block_words=40)
    corpus = documents(
        spark, [(n, f"{n} a b c d", "en", f"s{n % 4 // 3}") for n in range(1000)]
    )
    shards_by_block = defaultdict(set)
    planned_draws = []
    for row in plan_mix(corpus, config).collect():
        for draw in row.draws:
            shards_by_block[row.source, draw.block].add(draw.shard)
            planned_draws.append((draw.shard, draw.shuffle_key, row.doc_id, draw.epoch))
    blocks_per_shard = Counter(shard for (shard,) in shards_by_block.values())
    assert sorted(blocks_per_shard) == list(range(6))
    assert max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1

    mixed_df = mix_sources(corpus.repartition(3), config).withColumn(
        "task", spark_partition_id()
    )
    rows = mixed_df.select("task", "shard", "shuffle_key", "doc_id", "epoch").collect()
    assert rows == sorted(rows)
    assert sorted(row[1:] for row in rows) == sorted(planned_draws)


@pytest.mark.parametrize("shards", [1, 13])
def test_split_quotas_preserves_totals_and_proportions(spark, shards):
    quotas = [5_000_000, 0, 1, 7, 3_000_000, 200_000]
    sources_df = spark.createDataFrame(list(enumerate(quotas)), "rank int, quota long")
    start_offsets = [
        offsets
        for _, offsets in values(
            split_quotas(sources_df, shards, seed=1), "rank", "firsts"
        )
    ]
    shard_quotas = np.diff(np.column_stack([start_offsets, quotas]))
    assert shard_quotas.min() >= 0 and shard_quotas.sum(axis=1).tolist() == quotas
    assert np.ptp(shard_quotas.sum(axis=0)) <= 1
    expected = np.array(quotas)[:, None] / shards
    assert (np.abs(shard_quotas - expected) <= 5 * np.sqrt(expected)).all()


def test_samples_follow_hypergeometric_distribution(spark):
    successes = 12
    population = 20
    sample_size = 11
    trials = 40_000
    sample_col = sample_hypergeometric(
        *(lit(n).cast("long") for n in (successes, population, sample_size)), col("id")
    )
    counts = dict(spark.range(trials).groupBy(sample_col).count().collect())
    for k in range(sample_size + 1):
        prob = (
            comb(successes, k)
            * comb(population - successes, sample_size - k)
            / comb(population, sample_size)
        )
        assert counts.get(k, 0) == pytest.approx(
            trials * prob, abs=4 * (trials * prob) ** 0.5
        )


@pytest.mark.parametrize(
    "settings", [{"weights": ()}, {"weights": (1, -1)}, {"shards": 0}]
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**{"weights": (1,)} | settings)
