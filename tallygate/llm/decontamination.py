"""Find benchmark text in training documents with a distributed positional inverted index.

The corpus is split into segments of a few megabytes, each with its own posting list per term. Every
posting list therefore fits in one task, however frequent its term, and a search reads only the
lists for the benchmark's terms. The index is built once and can be reused across benchmarks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are
compared by value, so matches are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallygate.llm.frames import (
    content_hash,
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from tallygate.llm.kernels import arrays
from tallygate.llm.kernels import words as lexing
from tallygate.llm.kernels.postings import Postings, merge_spans
from tallygate.llm.prefix_sums import running_totals
from tallygate.llm.tasks import map_batches, map_groups
from tallygate.workspace import materialize, materialized, create_scratch_folder

WINDOW_WORDS = 10
# Benchmark items are searched in blocks of this size, plus at most one item. This bounds the
# broadcast size; a larger benchmark takes several passes over the index.
BLOCK_BYTES = 4 << 20

# Sentinel term that never matches a word. Its row lists the segment's documents in order.
_DIRECTORY_TERM = b""
_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_ENTRY_TYPE = pa.struct({"key": _KEY_TYPE, "n_words": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "count": pa.int32(),
        "gaps": pa.binary(),
        "documents": pa.list_(_ENTRY_TYPE),
    }
)
_MATCH_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "item_id": pa.string()}
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    [
        ("segment", pa.int64()),
        ("place", pa.int64()),
        *_ENTRY_TYPE,
        ("matches", pa.list_(_MATCH_TYPE)),
    ]
)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one row per `segment` and `term`.

    `gaps` holds the term's positions as delta-encoded varints.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = lexing.SLICE_BYTES,
    ) -> PositionalIndex:
        """Index every word without a shuffle, writing to a new `path` or else a scratch folder."""
        path = path or create_scratch_folder(documents.sparkSession, "postings").path
        keyed = documents.select(
            document_key().alias("key"), text_or_empty().alias("text")
        )
        index = map_batches(
            keyed,
            lambda batches: _index_segments(batches, segment_bytes),
            _INDEX_SCHEMA,
        )
        index.write.parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path))

    def search(
        self,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find where the benchmark items (`item_id`, `text`) occur in each indexed document.

        Searches for every n-gram of `window_words` words in an item, or the whole item if it is
        shorter. `slop` allows up to that many intervening words. An item without words never
        matches, rows sharing an ID count as one item, and a null ID is treated as an empty string.

        Returns one row per indexed row, with the document's `key` and `doc_id`; `n_words`;
        `matches`, the word spans [`start`, `end`) matched by each `item_id`; `n_hit`, the number
        of words covered by any span; and `item_ids`, sorted as strings.
        """
        if window_words < 1 or slop < 0:
            raise ValueError("window_words must be positive and slop not negative")
        blocks = _iter_benchmark_blocks(benchmark, block_bytes)
        results = [
            materialize(self._search_block(items, window_words, slop))
            for items in blocks
        ]
        by_doc = reduce(DataFrame.union, results).groupBy(
            "segment", "place", "key", "n_words"
        )
        merged = by_doc.agg(
            sort_array(flatten(collect_list("matches"))).alias("matches")
        )
        return merged.select(
            "key",
            "key.doc_id",
            "n_words",
            "matches",
            _count_covered_words(col("matches")).alias("n_hit"),
            sort_array(array_distinct("matches.item_id")).alias("item_ids"),
        )

    def _search_block(self, items: pa.Table, window_words: int, slop: int) -> DataFrame:
        block = _BenchmarkBlock.of(items)
        terms = pa.table(
            {"term": pa.concat_arrays([block.terms, pa.array([_DIRECTORY_TERM])])}
        )
        broadcast_terms = broadcast(self.rows.sparkSession.createDataFrame(terms))

        def search_segment(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, block, window_words, slop)

        segments = self.rows.join(broadcast_terms, "term", "left_semi").groupBy(
            "segment"
        )
        return map_groups(segments, search_segment, _SEARCH_RESULT_SCHEMA)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that `PositionalIndex.search` matches, leaving other rows unchanged."""
    results = PositionalIndex.build(documents).search(benchmark, window_words, slop)
    contaminated = materialize(results.where(col("n_hit") > 0).select("key").distinct())
    return restore_columns(
        stash_columns(documents, key=document_key()).join(
            contaminated, "key", "left_anti"
        )
    )


def _index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[list]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in lexing.iter_text_slices(batch["text"], segment_bytes):
            segment_id = next(segment_ids)
            words = lexing.split_words(batch["text"][row_slice], lexing.ALPHANUMERIC)
            entry_fields = [
                batch["key"][row_slice].cast(_KEY_TYPE),
                np.diff(words.bounds),
            ]
            entries = pa.StructArray.from_arrays(entry_fields, _ENTRY_TYPE.names)
            documents = pa.ListArray.from_arrays([0, len(entries)], entries)
            yield [[segment_id], [_DIRECTORY_TERM], [0], [b""], documents]

            terms, term_ids = words.encode()
            counts = np.bincount(term_ids).astype(np.int32)
            term_offsets = arrays.sizes_to_offsets(counts)
            positions = (
                np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
                & 0xFFFFFFFF
            )
            gaps = np.diff(positions, prepend=0)
            gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
            encoded_gaps, byte_offsets = arrays.encode_varints(gaps)
            posting_lists = lexing.to_binary_array(
                encoded_gaps, byte_offsets[term_offsets]
            )
            null_documents = pa.nulls(len(terms), documents.type)
            yield [
                np.full(len(terms), segment_id),
                terms,
                counts,
                posting_lists,
                null_documents,
            ]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield benchmark items in size-bounded blocks. An empty benchmark yields one empty block."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, text_or_empty().alias("text")).distinct()
    size = octet_length("text") + octet_length("item_id") + 1
    with_size = items.withColumns(
        {"group": lit(0), "order": content_hash(items), "amount": size}
    )
    block = floor(col("before") / block_bytes).alias("block")
    with materialized(
        running_totals(with_size)[0].select("item_id", "text", block)
    ) as with_block:
        for block_id in range((with_block.agg(F.max("block")).first()[0] or 0) + 1):
            yield with_block.where(col("block") == block_id).toArrow()


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Dictionary-encoded benchmark items: `words` holds indices into the distinct `terms`."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> _BenchmarkBlock:
        words = lexing.split_words(items["text"], lexing.ALPHANUMERIC)
        return cls(items["item_id"].combine_chunks(), *words.encode(), words.bounds)

    def windows(
        self, vocab: pa.Array, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window width, yield the windows' item indices and term indices into `vocab`.

        Windows containing an out-of-vocabulary term are skipped.
        """
        term_ids = pc.index_in(self.terms, vocab).fill_null(-1).to_numpy()[self.words]
        oov_prefix_sums = arrays.sizes_to_offsets(term_ids < 0)
        item_lengths = np.diff(self.bounds)
        widths = np.minimum(item_lengths, length)
        for width in np.unique(widths[widths > 0]):
            window_counts = np.where(widths == width, item_lengths - width + 1, 0)
            item_idx, starts = arrays.expand_ranges(self.bounds[:-1], window_counts)
            in_vocab = oov_prefix_sums[starts + width] == oov_prefix_sums[starts]
            yield item_idx[in_vocab], term_ids[
                starts[in_vocab, None] + np.arange(width)
            ]


def _search_segment(
    rows: pa.Table, block: _BenchmarkBlock, window_words: int, slop: int
) -> pa.Table:
    keys, lengths = pc.list_flatten(rows["documents"]).combine_chunks().flatten()
    doc_offsets = arrays.sizes_to_offsets(lengths.to_numpy())
    gaps = arrays.decode_varints(lexing.flatten_binary_array(rows["gaps"])[0])
    postings = Postings(rows["count"].to_numpy(), gaps)
    spans = np.zeros((3, 0), np.int64)
    for item_idx, phrases in block.windows(rows["term"].combine_chunks(), window_words):
        for phrase_idx, start, end in postings.find(phrases, slop):
            within_doc = (
                end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
            )
            new_spans = np.stack([item_idx[phrase_idx], start, end])[:, within_doc]
            spans = merge_spans(np.hstack([spans, new_spans]))
    item_idx, start, end = spans[:, np.argsort(spans[1])]
    doc_start = doc_offsets[np.searchsorted(doc_offsets, start, "right") - 1]
    fields = [start - doc_start, end - doc_start, block.item_ids.take(item_idx)]
    matches = pa.StructArray.from_arrays(fields, _MATCH_TYPE.names)
    doc_matches = pa.ListArray.from_arrays(np.searchsorted(start, doc_offsets), matches)
    segment = pa.repeat(rows["segment"][0], len(keys))
    return pa.table(
        [segment, np.arange(len(keys)), keys, lengths, doc_matches],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match spans, which must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(matches, make_state(lit(0), lit(0)), add_span)["covered"]
