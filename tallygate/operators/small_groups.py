"""Split a table's groups into those that fit in a single task and those that don't.

Graph computations on flows and tenants never cross groups, and nearly all groups are small.
Processing those within a task takes one shuffle, whereas iterating over the whole table takes one
per iteration. Group sizes are computed first, and oversized groups use a distributed algorithm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from tallygate.operators.joins import lookup_join

# Maximum number of rows in a group that is processed by a single task.
MAX_ROWS_PER_TASK = 200_000

# Target number of rows per hash bucket. A task processes all groups in a bucket at once.
_ROWS_PER_BUCKET = 50_000


def split_by_size(
    df: DataFrame, group_cols: Sequence[str], limit: int = MAX_ROWS_PER_TASK
) -> tuple[GroupedData, DataFrame | None]:
    """Return hash buckets of whole groups of up to `limit` rows, and the remaining rows or None.

    `df` is read more than once and should be materialized.
    """
    sizes = df.groupBy(*group_cols).count()
    too_large = col("count") > limit
    total_rows, large_group_count = sizes.agg(
        F.sum("count"), count_if(too_large)
    ).first()
    small_df, large_df = df, None
    if large_group_count:
        large_groups = sizes.filter(too_large).select(*group_cols)
        small_df = lookup_join(df, large_groups, group_cols, "left_anti")
        large_df = lookup_join(df, large_groups, group_cols, "left_semi")
    cores = df.sparkSession.sparkContext.defaultParallelism
    bucket = pmod(
        xxhash64(*group_cols), lit((total_rows or 0) // _ROWS_PER_BUCKET + cores)
    )
    return small_df.withColumn("_bundle", bucket).groupBy("_bundle"), large_df
