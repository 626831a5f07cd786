from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallygate.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

NUM_KEYS = 60_000
TREE = ShardTree.even(12, per_rack=2, racks_per_region=2)


def count_shard_moves(
    spark, old_tree: ShardTree, new_tree: ShardTree
) -> dict[tuple[int, int], int]:
    key = col("id")
    shard_pairs = spark.range(NUM_KEYS).groupBy(
        old_tree.locate(key).alias("a"), new_tree.locate(key).alias("b")
    )
    return {
        (old, new): count
        for old, new, count in shard_pairs.count().collect()
        if old != new
    }


def reweight_shard(shard_number: int, weight: float) -> ShardTree:
    shards = (
        replace(s, weight=weight) if s.number == shard_number else s
        for s in TREE.shards
    )
    return ShardTree(tuple(shards))


def test_keys_are_distributed_by_weight_in_unbalanced_tree(spark):
    shards = [(7, "a", "x", 1), (3, "a", "x", 3), (5, "a", "y", 2)]
    shards += [(1, "b", "x", 4), (0, "c", "x", 0)]
    tree = ShardTree(tuple(Shard(*shard) for shard in shards))
    counts = dict(
        spark.range(NUM_KEYS).groupBy(tree.locate(col("id"))).count().collect()
    )
    assert counts == pytest.approx(
        {n: NUM_KEYS * w / 10 for n, *_, w in shards if w}, rel=0.04
    )
    assert not count_shard_moves(spark, tree, ShardTree(tree.shards[::-1]))


@pytest.mark.parametrize("tree", [ShardTree.even(5), TREE, TREE.grown()])
def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark, tree):
    move_counts = count_shard_moves(spark, tree, tree.grown())
    assert {new for _, new in move_counts} == {len(tree.shards)}
    assert sum(move_counts.values()) == pytest.approx(
        NUM_KEYS / (len(tree.shards) + 1), rel=0.05
    )


def test_rows_move_only_into_subtree_with_increased_weight(spark):
    move_counts = count_shard_moves(spark, TREE, reweight_shard(0, 3.0))
    assert move_counts
    # Shard 0 shares a rack with shard 1 and a region with shards 1 to 3.
    assert all(
        any(new < subtree_size <= old for subtree_size in (1, 2, 4))
        for old, new in move_counts
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    corpus = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *((n, "copy") for n in range(500))])
    )
    sharded_df = assign_shards(corpus, TREE, bucket_bits=3)
    assert_columns_preserved(sharded_df, "shard", "slot")
    assignments = values(sharded_df, "shard", "slot", "doc_id")
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (n, slot) for n in range(12) for slot in range(shard_sizes[n])
    ]
    assert len({(shard, doc_id) for shard, _, doc_id in assignments}) == len(
        {row[2] for row in assignments}
    )
    assert (
        values(assign_shards(corpus.repartition(7), TREE), "shard", "slot", "doc_id")
        == assignments
    )


def test_output_files_contain_consecutive_slots(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(n, "a") for n in range(25)]), ShardTree.even(1)
    )
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=10)
    files = sorted((tmp_path / "out").glob("shard=0/part=*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(start, min(start + 10, 25))) for start in (0, 10, 20)]


@pytest.mark.parametrize("shards", [(), (Shard(0, "a", "x", -1),), TREE.shards[:1] * 2])
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
