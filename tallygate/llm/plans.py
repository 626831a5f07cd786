"""Predefined queries that apply each operator to a corpus directory.

Each takes `(spark, data_dir)`. The directory holds `documents.parquet` (doc_id, text, lang,
source), `labels.parquet` (doc_id, quality, toxic) and `benchmark.parquet` (item_id, text). Queries
that train a model hold out a fixed fold, so that their results show how well it generalises.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tallygate.llm.decontamination import PositionalIndex
from tallygate.llm.exact_dedup import mark_exact_duplicates
from tallygate.llm.frames import text_or_empty
from tallygate.llm.language import LanguageFilters
from tallygate.llm.mixing import MixConfig, plan_mix
from tallygate.llm.ngram.model import NgramModel
from tallygate.llm.quality import QualityModel
from tallygate.llm.sharding import ShardTree, assign_shards
from tallygate.llm.simhash import mark_near_duplicates
from tallygate.llm.toxicity import ToxicityModel

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
SHARD_TREE = ShardTree.even(16)


def load_reference_sql(name: str) -> str:
    """Load the DuckDB equivalent of the named query from `sql/`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Flag rows in `fold`, based on the CRC-32 of `doc_id` as text. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on four fifths of the corpus labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select("doc_id", held_out(5, 0), "score", "predicted", "offending")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 2."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return marked.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    filters = LanguageFilters.fit(documents.filter(~held_out(3, 1)))
    return filters.predict(documents).select(
        "doc_id", held_out(3, 1), "lang_pred", "score"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and the top-grade probability used to select it."""
    documents = read_table(spark, data_dir, "documents")
    ratings = read_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    scored = QualityModel.fit(documents, ratings).score(documents)
    return scored.select(
        "doc_id", held_out(5, 0), "expected_grade", "tail_probability", "selected"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 80% of them."""
    documents = read_table(spark, data_dir, "documents")
    scores = NgramModel.train(documents.filter(~held_out(5, 1))).score(documents)
    return scores.select(
        "doc_id", held_out(5, 1), *scores.drop("key", "doc_id").columns
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (of 16) and slot, and its shard after adding one more."""
    summaries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(summaries, SHARD_TREE)
    return sharded.withColumn("grown_shard", SHARD_TREE.grown().locate(col("doc_id")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    hashed = documents.select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    marked = mark_exact_duplicates(hashed)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, and their target shards."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    shards = array_compact("draws.shard")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size(shards)).alias("taken"),
        concat_ws(",", shards.cast("array<string>")).alias("shards"),
    )


PLANS = (
    toxicity_scores,
    benchmark_overlap,
    near_duplicate_groups,
    document_languages,
    quality_grades,
    language_model_scores,
    shard_assignments,
    exact_duplicate_groups,
    source_mix,
)
