"""DataFrame helpers shared by the LLM operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

_STASH_PREFIX = "aside_"
# Both fields are nullable to match keys read from Parquet. Otherwise Spark casts the join key and
# no longer recognizes that the rows are already partitioned by it.
_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a document's join key: its ID plus a hash of its text, since IDs aren't unique.

    The key is never null, and null IDs within keys compare as equal.
    """
    return struct("doc_id", xxhash64(text_or_empty())).cast(_KEY_TYPE)


def content_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash all columns to give rows a deterministic pseudorandom order."""
    # Spark can't hash maps or variants, so serialize nested values to JSON first.
    columns = [
        (
            to_json(struct(quoted_col(name)))
            if "<" in dtype or dtype == "variant"
            else quoted_col(name)
        )
        for name, dtype in df.dtypes
    ]
    return xxhash64(lit(seed), *columns)


def uniform(*inputs: Column) -> Column:
    """Hash the inputs to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*inputs), 12) + 0.5) / float(1 << 52)


def stash_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add temporary columns, renaming the input columns to avoid name collisions."""
    stashed = (
        quoted_col(name).alias(_STASH_PREFIX + name.encode().hex())
        for name in df.columns
    )
    return df.select(*stashed, *(expr.alias(name) for name, expr in temp_cols.items()))


def restore_columns(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the stashed columns and append `results`, which replace columns of the same name."""
    results = results or {}
    stashed = (alias for alias in df.columns if alias.startswith(_STASH_PREFIX))
    names = {
        alias: bytes.fromhex(alias.removeprefix(_STASH_PREFIX)).decode()
        for alias in stashed
    }
    restored = {
        name: col(alias) for alias, name in names.items() if name.lower() not in results
    }
    # Rename last, or a result could resolve to a restored column named like a temporary one.
    projected = df.select(
        *restored.values(), *(expr.alias("result") for expr in results.values())
    )
    return projected.toDF(*restored, *results)


def join_dedup_results(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Join `dedup_results`, which has one row per document `key`, onto the documents.

    If several rows share a key, at most one is marked `kept`, chosen deterministically.
    """
    result_cols = {name: col(name) for name in dedup_results.columns if name != "key"}
    joined = _rank_within_key(documents).join(dedup_results, "key")
    return restore_columns(
        joined, result_cols | {"kept": col("kept") & (col("rank") == 1)}
    )


def filter_kept_rows(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents that `join_dedup_results` would mark as kept, unchanged.

    The text is shuffled once, and each task drops its local duplicates before the shuffle.
    """
    deduplicated = _rank_within_key(documents).filter(col("rank") == 1)
    return restore_columns(
        deduplicated.join(dedup_results.filter("kept").select("key"), "key")
    )


def _rank_within_key(documents: DataFrame) -> DataFrame:
    """Stash the input columns and add each row's `key` and its `rank` within that key."""
    keyed = stash_columns(
        documents, key=document_key(), tiebreak=content_hash(documents.drop("text"))
    )
    key_window = Window.partitionBy("key").orderBy("tiebreak")
    return keyed.withColumn("rank", row_number().over(key_window))
