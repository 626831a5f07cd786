"""Many-to-one joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Grouping `lookup_df` by the
    key just before the join, or grouping by it afterwards, would silently disable this. Packing
    the join key into a struct avoids both cases. Spark decides whether to broadcast based on the
    size of `lookup_df`.
    """
    value_cols = [name for name in lookup_df.columns if name not in key_cols]
    packed_df = lookup_df.select(struct(*key_cols).alias("_key"), *value_cols)
    return df.join(packed_df, struct(*key_cols) == col("_key"), how).drop("_key")


def semi_join(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in `other_df`, which may have duplicates. Matching is null-safe."""
    return lookup_join(df, other_df.select(*key_cols).distinct(), key_cols, "left_semi")


def approx_semi_join(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in `other_df`, plus rare false positives from hash collisions.

    Use this to prefilter a large table before an exact match. Keys are compared by their 64-bit
    hashes, which Spark can often broadcast even when the keys themselves are far too large.
    """
    key_hash = xxhash64(*key_cols).alias("_hash")
    return semi_join(
        df.select("*", key_hash), other_df.select(key_hash), ["_hash"]
    ).drop("_hash")


def anti_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep rows with no null-safe key match in `lookup_df`, which must have one row per key."""
    return lookup_join(df, lookup_df.select(*key_cols), key_cols, "left_anti")


def with_share_of_total(
    df: DataFrame, group_cols: Sequence[str], value_col: str, share_col: str
) -> DataFrame:
    """Add `share_col`: `value_col` divided by its group total, or null if the total is 0.

    Totals are aggregated and joined back because a window would send a whole group to one task.
    """
    totals = df.groupBy(*group_cols).agg(F.sum(value_col).alias("_total"))
    joined_df = lookup_join(df, totals, group_cols, "left")
    return joined_df.withColumn(share_col, try_divide(value_col, "_total")).drop(
        "_total"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
