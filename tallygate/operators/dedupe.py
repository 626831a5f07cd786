"""First-write-wins deduplication, within a batch and against stored records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, row_number

from tallygate.model.tables import ARRIVAL_ORDER
from tallygate.operators.joins import approx_semi_join, union_by_name

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    Spark applies a small rank limit both before and after the shuffle, so even a key with
    billions of rows shuffles only `n` of them per map task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first row per key according to `order_by`, which defaults to arrival order."""
    return top_n_per_key(df, key_cols, order_by, 1, "_rank").drop("_rank")


def get_new_records(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    order_by: SortOrder = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the first incoming row for each key not in `stored`, using null-safe equality.

    An anti-join would shuffle every stored key regardless of batch size. Instead, stored keys are
    prefiltered by the batch's keys, which is a plain scan for a small batch, and the few that
    remain are included in the deduplication shuffle. `incoming` is read twice.
    """
    existing_keys = approx_semi_join(
        stored.select(*key_cols), incoming, key_cols
    ).withColumn("_stored", lit(True))
    deduped_df = deduplicate_by_key(
        union_by_name(incoming, existing_keys),
        key_cols,
        (desc_nulls_last("_stored"), *order_by),
    )
    return deduped_df.filter(isnull("_stored")).drop("_stored")
