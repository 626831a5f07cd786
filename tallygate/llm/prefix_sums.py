"""Per-group running totals in hash order, without shuffling a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tallygate.workspace import materialize

BUCKET_BITS = 12


def running_totals(
    df: DataFrame, bucket_bits: int = BUCKET_BITS
) -> tuple[DataFrame, DataFrame]:
    """Compute the exclusive prefix sum of `amount` within each `group`.

    Returns `df` with the prefix sum in `before`, and a DataFrame with each group's `total`.

    `group` must not be null, and `order` must be a 64-bit hash. Its leading bits split each group
    into even buckets. Buckets are pre-aggregated, so a task sorts a bucket, never a whole group.
    Rows with equal hashes are consecutive.
    """
    bucketed = df.withColumn("bucket", shiftright("order", 64 - bucket_bits))
    bucket_sums = materialize(
        bucketed.groupBy("group", "bucket").agg(F.sum("amount").alias("amount"))
    )
    bucket_offsets = bucket_sums.select(
        "group", "bucket", _exclusive_prefix_sum(["group"], "bucket").alias("before")
    )
    offset_in_bucket = _exclusive_prefix_sum(["group", "bucket"], "order")
    joined = bucketed.join(bucket_offsets, ["group", "bucket"])
    return (
        joined.withColumn("before", col("before") + offset_in_bucket).drop("bucket"),
        bucket_sums.groupBy("group").agg(F.sum("amount").alias("total")),
    )


def _exclusive_prefix_sum(partition_cols: list[str], order_col: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "amount"
    )
