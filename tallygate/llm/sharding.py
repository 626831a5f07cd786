"""Sharding by a weighted hash tree of regions, racks and shards, using built-in Spark functions.

Rows descend from the root by weighted rendezvous hashing. Each child is scored with an exponential
variate derived from the row's key and the child's name, divided by its weight, and the lowest score
wins. A child thus gets rows in proportion to its weight, and its score is independent of its
siblings. When weights change, no row moves between two subtrees whose weights are both unchanged.
Based on Weil et al., "CRUSH" (SC 2006).
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    floor,
    lit,
    log,
    struct,
    transform,
    xxhash64,
)

from tallygate.llm.frames import (
    content_hash,
    quoted_col,
    restore_columns,
    stash_columns,
    uniform,
)
from tallygate.llm.prefix_sums import BUCKET_BITS, running_totals


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """Shards grouped by region and rack.

    A subtree's weight is the sum of its shard weights. A weight of 0 drains a shard.
    """

    shards: tuple[Shard, ...]
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite, none negative and one positive")

    @classmethod
    def even(
        cls, num_shards: int, per_rack: int = 4, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equal-weight shards, numbered from 0, filling racks and regions in order."""
        per_region = per_rack * racks_per_region
        return cls(
            tuple(
                Shard(
                    number,
                    f"region-{number // per_region}",
                    f"rack-{number // per_rack}",
                )
                for number in range(num_shards)
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a tree with one more shard, such that rows move only to the new shard.

        The shard gets its own region, so no other subtree changes weight. Adding it to an existing
        rack would increase that rack's weight and also move some rows to neighbouring shards.
        """
        number = max(shard.number for shard in self.shards) + 1
        new_shard = Shard(number, f"annex-{number}", f"annex-{number}", weight)
        return ShardTree((*self.shards, new_shard), self.seed)

    def locate(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are cast to string, and null is a valid key."""
        paths = [
            (s.region, s.rack, str(s.number), s.weight) for s in self.shards if s.weight
        ]
        # Each level holds arrays of child nodes, indexed by the parent's position in the level above.
        levels, parents = [], [()]
        for depth in (1, 2, 3):
            weights: Counter = Counter()
            for path in sorted(paths):
                weights[path[:depth]] += path[-1]
            children_by_parent: dict[tuple, list[Column]] = {
                parent: [] for parent in parents
            }
            for index, (node, weight) in enumerate(weights.items()):
                children_by_parent[node[:-1]].append(_child_struct(node, weight, index))
            levels.append(
                array(*(array(*children) for children in children_by_parent.values()))
            )
            parents = list(weights)
        key_hash = xxhash64(lit(self.seed), key.cast("string"))

        def select_child(parent_index: Column, level: Column) -> Column:
            def score_child(child: Column) -> Column:
                score = -log(uniform(key_hash, child["name"])) / child["weight"]
                return struct(score.alias("wait"), child["place"].alias("place"))

            return array_min(transform(level[parent_index], score_child))["place"]

        shard_numbers = lit([int(leaf[-1]) for leaf in parents])
        return shard_numbers[aggregate(array(*levels), lit(0), select_child)]


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key_col: str = "doc_id",
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    The shard depends only on the key and the tree, so rows with equal or null keys are co-located.
    Slots are ordered by a hash of the whole row, which shuffles each shard deterministically.
    Duplicate rows get consecutive slots. Each shard is indexed in `2 ** bucket_bits` buckets.
    """
    prepared = stash_columns(
        df,
        group=tree.locate(quoted_col(key_col)),
        order=content_hash(df, tree.seed),
        amount=lit(1),
    )
    # With a nullable group, the join below would recompute the shard just for its null check.
    indexed, _ = running_totals(prepared.fillna({"group": 0}), bucket_bits)
    return restore_columns(indexed, {"shard": col("group"), "slot": col("before")})


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write `assign_shards` output to a new directory, partitioned as `shard=N/part=M` in slot order."""
    with_part = sharded.withColumn("part", floor(col("slot") / rows_per_file))
    ordered = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _child_struct(path: tuple[str, ...], weight: float, index: int) -> Column:
    name = xxhash64(*map(lit, path)).alias("name")
    return struct(name, lit(float(weight)).alias("weight"), lit(index).alias("place"))
