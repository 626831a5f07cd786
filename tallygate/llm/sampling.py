"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tallygate.llm.frames import document_key, text_or_empty
from tallygate.workspace import materialized

MAX_CLASSES = 32


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text in a training sample."""

    rows: int = 20_000
    text_bytes: int = 24 << 20


@dataclass(frozen=True)
class LabelledSample:
    texts: pa.Array
    labels: np.ndarray
    # Sample weights that restore the original class proportions, normalised to a mean of 1.
    weights: np.ndarray


def draw_stratified_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> LabelledSample:
    """Sample whole texts at random, splitting `limits` equally among the classes.

    The sample depends only on the input rows. Null labels and null ids are ignored, a document with
    several labels takes the highest, and identical texts with the same label are deduplicated.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(label_col).cast("double").alias("label"))
        .dropna()
    )
    size = octet_length(text_or_empty()).alias("size")
    labelled = documents.select("doc_id", document_key().alias("key"), size).join(
        doc_labels, "doc_id"
    )
    duplicate_groups = labelled.groupBy("key.text_hash", "size", "label")
    with materialized(duplicate_groups.agg(F.min("key").alias("key"))) as candidates:
        class_counts = dict(candidates.groupBy("label").count().take(MAX_CLASSES + 1))
        if len(class_counts) > MAX_CLASSES:
            raise ValueError(
                f"{label_col} has more than {MAX_CLASSES} different values"
            )
        class_samples = [
            _sample_class(candidates, label, limits, len(class_counts))
            for label in class_counts
        ]
        sampled_keys = reduce(
            DataFrame.union, class_samples, candidates.select("key", "label").limit(0)
        )
        text = make_valid_utf8(text_or_empty()).alias("text")
        texts = documents.select(document_key().alias("key"), text)
        sampled_texts = texts.join(broadcast(sampled_keys), "key").distinct()
        table = sampled_texts.select("key.*", "text", "label").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    sample_labels = table["label"].to_numpy()
    classes, class_ids, sample_counts = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    weights = (np.array([class_counts[label] for label in classes]) / sample_counts)[
        class_ids
    ]
    weights *= len(weights) / max(weights.sum(), 1)
    return LabelledSample(table["text"].combine_chunks(), sample_labels, weights)


def _sample_class(
    candidates: DataFrame, label: float, limits: SampleLimits, num_classes: int
) -> DataFrame:
    max_bytes = limits.text_bytes // num_classes
    sort_keys = [xxhash64("key"), "key"]
    eligible = candidates.filter((col("label") == label) & (col("size") <= max_bytes))
    sampled = eligible.orderBy(*sort_keys).limit(limits.rows // num_classes)
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(*sort_keys)
    )
    return (
        sampled.withColumn("spent", cumulative_bytes)
        .filter(col("spent") <= max_bytes)
        .select("key", "label")
    )
