"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tallygate.llm.components import find_component_roots
from tallygate.llm.frames import (
    document_key,
    filter_kept_rows,
    text_or_empty,
    join_dedup_results,
)
from tallygate.llm.hamming import MAX_NODE_SIZE, find_spanning_edges
from tallygate.llm.kernels import words as lexing
from tallygate.llm.kernels.arrays import expand_ranges, run_offsets
from tallygate.llm.tasks import make_text_udf
from tallygate.operators.joins import lookup_join
from tallygate.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit fingerprint: a bit is 1 if set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time.
    A text with too few words forms a single shingle, and one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), pa.int64()
    )(text)


def mark_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_node_size: int = MAX_NODE_SIZE,
) -> DataFrame:
    """Add each document's `fingerprint`, `component_id` and `kept` flag.

    Documents are linked if the Hamming distance of their fingerprints is at most `max_distance`.
    Each connected component is identified by its minimum `doc_id`, or null if it has none. Exactly
    one row with that id is kept per component. Empty texts are linked like any others.

    Fingerprints are deduplicated before the search, so exact duplicates don't add to its cost.
    """
    return join_dedup_results(
        documents,
        _compute_dedup_results(documents, shingle_words, max_distance, max_node_size),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row from each component that `mark_near_duplicates` finds."""
    return filter_kept_rows(
        documents,
        _compute_dedup_results(documents, shingle_words, max_distance, MAX_NODE_SIZE),
    )


def _compute_dedup_results(
    documents: DataFrame, shingle_words: int, max_distance: int, max_node_size: int
) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        documents.select(document_key().alias("key"), fingerprint).distinct()
    )
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = find_component_roots(
        find_spanning_edges(unique_fingerprints, max_distance, max_node_size)
    )
    components = lookup_join(
        unique_fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    components = components.withColumn("root", coalesce("root", "fingerprint"))
    canonical_keys = components.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    canonical_by_fingerprint = lookup_join(
        components.drop("first"), canonical_keys, ["root"]
    )
    return lookup_join(
        doc_fingerprints, canonical_by_fingerprint, ["fingerprint"]
    ).select(
        "key",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("kept"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = lexing.split_words(texts, lexing.NON_SPACE)
    delimited_words = pc.binary_join_element_wise(words.spellings, b"", b" ")
    data, offsets = lexing.flatten_binary_array(delimited_words)
    get_bytes = data.tobytes().__getitem__
    word_counts = np.diff(words.bounds)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    text_ids, first_word = expand_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_word]
    ends = (
        offsets[np.minimum(first_word + shingle_words, words.bounds[text_ids + 1])] - 1
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(text_ids), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = map(
            get_bytes, map(slice, starts[batch].tolist(), ends[batch].tolist())
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        run_starts = run_offsets(text_ids[batch])[:-1]
        # Sum four packed 16-bit counters per 64-bit word; a batch is too small to overflow them.
        counters = np.add.reduceat(bits.astype(np.uint16).view(np.uint64), run_starts)
        bit_counts[text_ids[batch][run_starts]] += counters.view(np.uint16)
    majority = np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little")
    return pa.array(majority.view("<i8"))
