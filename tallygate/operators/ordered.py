"""Lag, running aggregates and as-of joins for skewed keys that are too large for one task.

A plain window sends all rows of a key to one task, and one server, vendor or topic partition can
hold a third of a table. These operators split each key into ordered buckets, process the buckets
in parallel, and pass at most two rows per bucket through a window over the whole key.

`bucket` must be a non-decreasing function of `order_by`, such as `time_bucket` of its first column.
It affects how evenly the work is distributed, but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    isnull,
    lag,
    lead,
    lit,
    struct,
)

from tallygate.functions.nulls import all_not_null
from tallygate.functions.times import floor_timestamp
from tallygate.operators.joins import union_by_name

# Even a key with a third of a very large table has only about a million rows per minute, and a
# year has half a million minutes, so both the per-bucket and per-key windows stay small.
BUCKET_DURATION = timedelta(minutes=1)


def time_bucket(time_col: str) -> Column:
    """Return the default bucket expression for a sort order that starts with a timestamp."""
    return floor_timestamp(time_col, BUCKET_DURATION)


def with_previous_row(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add the preceding row's `lag_cols` as the struct `previous`, dropping each key's first row.

    `order_by` must have no ties within a key.
    """
    bucket_window = Window.partitionBy(*key_cols, "_slot").orderBy(*order_by)
    key_window = Window.partitionBy(*key_cols).orderBy(*order_by)
    previous = lag(struct(*lag_cols))
    lagged_df = df.withColumn("_slot", bucket).withColumns(
        {
            "previous": previous.over(bucket_window),
            "_closes": lead("_slot").over(bucket_window).isNull(),
        }
    )
    is_first_in_bucket = isnull("previous")
    boundary_df = (
        lagged_df.filter(is_first_in_bucket | col("_closes"))
        .withColumns(
            {"_opens": is_first_in_bucket, "previous": previous.over(key_window)}
        )
        .filter("_opens")
    )
    pairs = union_by_name(lagged_df, boundary_df).filter(all_not_null("previous"))
    return pairs.select(*df.columns, "previous")


def with_running_aggregate(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    agg_func: Callable[[str], Column] = F.sum,
    descending: bool = False,
) -> DataFrame:
    """Replace `value_col` with its running sum, minimum or maximum, including the current row.

    Each bucket is seeded with an extra row holding the aggregate of all preceding buckets.
    """
    direction = desc if descending else asc
    bucketed_df = df.withColumn("_slot", bucket)
    prior_buckets_window = (
        Window.partitionBy(*key_cols)
        .orderBy(direction("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        bucketed_df.groupBy(*key_cols, "_slot")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_func(value_col).over(prior_buckets_window),
                "_opening": lit(True),
            }
        )
        .filter(all_not_null(value_col))
    )
    running_window = (
        Window.partitionBy(*key_cols, "_slot")
        .orderBy(desc_nulls_last("_opening"), *map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregated_df = union_by_name(bucketed_df, seed_df).withColumn(
        value_col, agg_func(value_col).over(running_window)
    )
    return aggregated_df.filter(isnull("_opening")).select(*df.columns)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    left_time_col: str,
    right_time_col: str,
) -> DataFrame:
    """Add `match` to each left row: the latest right row with the same key at or before its time.

    Timestamp ties are broken by comparing the remaining right columns in order and taking the
    greatest. Left rows with no match, or with a null in the join key, are dropped.
    """
    value_cols = [
        name for name in right.columns if name not in (*key_cols, right_time_col)
    ]
    match = struct(right_time_col, *value_cols).alias("match")
    timeline = union_by_name(
        left.withColumns({"_time": col(left_time_col), "_is_left": lit(True)}),
        right.select(
            *key_cols,
            col(right_time_col).alias("_time"),
            lit(False).alias("_is_left"),
            match,
        ),
    ).filter(all_not_null(*key_cols))
    forward_filled_df = with_running_aggregate(
        timeline, key_cols, ["_time", "_is_left"], time_bucket("_time"), "match", F.max
    )
    return forward_filled_df.filter(col("_is_left") & all_not_null("match")).select(
        *left.columns, "match"
    )
