"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Names that the operators use for output or temporary columns.
_CONFLICTING_COLUMNS = """
    key row group order amount before bucket count total first kept score size label rank root
    fingerprint leader shard slot target draws epoch predicted lang_pred selected aside_00 odd.name
""".split()


def random_text(rng: random.Random, num_words: int, vocabulary: int = 300) -> str:
    """Generate random sentences of numbered words."""
    words = (
        f"w{rng.randrange(vocabulary)}" + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )
    return " ".join(words)


def split(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


LONG_TEXT = random_text(random.Random(0), 60_000)

# Nulls in every column, empty and long texts, duplicate rows, and duplicate or extreme ids.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "web"),
    (9003, " \t\n", "en", ""),
    (9004, "Ünï CÖDE 字 😀 \x00 end", "de", "Web"),
    (9005, "twice the same row", "en", "web"),
    (9005, "twice the same row", "en", "web"),
    (9005, "another text under that id", "en", "books"),
    (None, "no id at all", "en", None),
    (None, "no id at all", "fr", "books"),
    (None, "twice the same row", None, "web"),
    (-(2**63), "one", "en", "web"),
    (2**63 - 1, "12345 ...", "en", "web"),
    (9006, LONG_TEXT, "en", "books"),
]


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from tuples. Omitted trailing columns are null."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus an unhashable map column."""
    extra = (lit("mine").alias(name) for name in _CONFLICTING_COLUMNS)
    return df.select("*", *extra, create_map(lit(1), lit(2)).alias("mapping"))


def assert_columns_preserved(result: DataFrame, *added: str) -> None:
    """Assert that only the `added` columns overwrite those from `with_conflicting_columns`."""
    assert sorted(result.columns) == sorted(
        {*SCHEMA.names, *_CONFLICTING_COLUMNS, "mapping", *added}
    )
    rows = result.drop("text").collect()
    assert rows
    assert all(
        (row[name] == "mine") != (name in added)
        for row in rows
        for name in _CONFLICTING_COLUMNS
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
