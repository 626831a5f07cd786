"""Count the words and trigrams of a corpus and build the shards of its trie.

There are too many trigrams to shuffle as individual rows, so they are shuffled as runs. A run holds
the sorted, pre-aggregated and compressed trigrams from one slice of the corpus for one shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sequence,
    sort_array,
    struct,
)

from tallygate.llm.kernels import arrays
from tallygate.llm.kernels import words as lexing
from tallygate.llm.ngram import trie
from tallygate.llm.ngram.encoding import ENCODED_COLUMNS, encoded, iter_token_slices
from tallygate.llm.ngram.lexicon import Lexicon, extract_trigrams
from tallygate.llm.ngram.storage import write_shard_file
from tallygate.llm.tasks import map_batches, map_groups
from tallygate.workspace import materialized

_WORD_COUNT_SCHEMA = pa.schema({"word": pa.binary(), "count": pa.int64()})
_RUN_SCHEMA = pa.schema({"shard": pa.int64(), "run": pa.binary()})
_BIGRAM_SCHEMA = pa.schema(
    dict.fromkeys(["first_shard", "shard_count", "last", "word", "count"], pa.int64())
)
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "file": pa.string(),
        "trigrams": pa.int64(),
        "bytes": pa.int64(),
    }
)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` of each `word`. The empty word is the end-of-text token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [[b""], [len(batch)]]
            for row_slice in lexing.iter_text_slices(batch["text"]):
                words = lexing.split_words(batch["text"][row_slice], lexing.NON_SPACE)
                yield words.spellings.value_counts().flatten()

    return (
        map_batches(texts, count_partition, _WORD_COUNT_SCHEMA)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def write_shards(
    texts: DataFrame,
    lexicon: Lexicon,
    words: DataFrame,
    folder: str,
    manifest_path: str,
) -> None:
    """Write the trie files to the URI `folder`, and a manifest mapping each `shard` to its `file`.

    The contexts of a hot word are partitioned across shards by their older word. A frequent word
    pair would still skew one of those shards, so a hot word's trigrams are first pre-aggregated in
    evenly sized partitions. Its bigrams, at most one per word id, are replicated to all its shards.
    """
    task_lexicon = lexicon.without_head()

    def partition_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for _, tokens in iter_token_slices(batch):
                trigrams, counts = trie.count_ngrams(extract_trigrams(tokens))
                last, older, word = trigrams
                shard_ids = task_lexicon.shards(
                    last, arrays.splitmix64_finalize(older).view(np.int64) ^ word
                )
                yield pack_runs(shard_ids, trigrams, counts)

    def merge_and_repartition(runs: pa.Table) -> pa.Table:
        trigrams, counts = _merge_runs(runs["run"].to_pylist())
        last, older, _ = trigrams
        return pa.table(
            pack_runs(task_lexicon.shards(last, older), trigrams, counts),
            schema=_RUN_SCHEMA,
        )

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for run in (run for batch in batches for run in batch["run"]):
            (last, word), counts = trie.count_continuations(unpack_run(run.as_py())[0])
            yield [*task_lexicon.shard_range(last), last, word, counts]

    def build_shard(
        shard_key: tuple[pa.Scalar], runs: pa.Table, hot_bigrams: pa.Table
    ) -> pa.Table:
        trigrams = _merge_runs(runs["run"].to_pylist())
        if len(hot_bigrams):
            word, counts = (
                hot_bigrams[name][0].values.to_numpy() for name in ("word", "count")
            )
            bigrams = (
                np.stack([np.full_like(word, hot_bigrams["last"][0].as_py()), word]),
                counts,
            )
        else:
            bigrams = trie.count_continuations(trigrams[0])
        shard_bytes = trie.build(trigrams, bigrams, task_lexicon.chances)
        entry = (
            shard_key[0].as_py(),
            write_shard_file(folder, shard_bytes),
            len(trigrams[1]),
            len(shard_bytes),
        )
        return pa.table([[value] for value in entry], schema=_SHARD_SCHEMA)

    is_hot = col("shard") < lexicon.spread_shards
    with ExitStack() as stack:
        with encoded(texts, lexicon, words) as rows:
            partial_runs = map_batches(
                rows.select(*ENCODED_COLUMNS), partition_trigrams, _RUN_SCHEMA
            )
            staged_runs = stack.enter_context(materialized(partial_runs))
        hot_groups = staged_runs.filter(is_hot).groupBy("shard")
        with materialized(
            map_groups(hot_groups, merge_and_repartition, _RUN_SCHEMA)
        ) as hot_runs:
            runs = staged_runs.filter(~is_hot).union(hot_runs).groupBy("shard")
            hot_bigrams = _replicate_bigrams(
                map_batches(hot_runs, extract_bigrams, _BIGRAM_SCHEMA)
            ).groupBy("shard")
            map_groups(
                runs.cogroup(hot_bigrams), build_shard, _SHARD_SCHEMA
            ).write.parquet(manifest_path)


def pack_runs(
    shard_ids: np.ndarray, trigrams: np.ndarray, values: np.ndarray
) -> list[list]:
    """Return the distinct shard ids and, for each, a serialized run of its trigrams and values.

    The trigrams must be sorted by their context.
    """
    order = arrays.argsort_rows(shard_ids)
    shard_ids, (last, older, word) = shard_ids[order], trigrams.take(order, axis=1)
    offsets = arrays.run_offsets(shard_ids)
    last_deltas = arrays.delta_encode(last, offsets)
    # Delta encoding of the older word restarts from zero for each last word.
    older_deltas = arrays.delta_encode(older, arrays.run_offsets(shard_ids, last))
    return [
        shard_ids[offsets[:-1]],
        arrays.pack_groups(offsets, last_deltas, older_deltas, word, values[order]),
    ]


def unpack_run(*runs: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize one or more runs into their concatenated trigrams and values."""
    columns, offsets = arrays.unpack_groups(runs)
    columns[0] = arrays.delta_decode(columns[0], offsets)
    columns[1] = arrays.delta_decode(
        columns[1], arrays.run_offsets(arrays.offsets_to_group_ids(offsets), columns[0])
    )
    return columns[:3], columns[3]


def _merge_runs(runs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    if not runs:
        return np.zeros((3, 0), np.int64), np.zeros(0, np.int64)
    return trie.count_ngrams(*unpack_run(*runs))


def _replicate_bigrams(partial_counts: DataFrame) -> DataFrame:
    """Sum the bigram counts of each hot `last` word and replicate them to all of its shards.

    Each `shard` gets parallel `word` and `count` arrays, sorted by word.
    """
    group_keys = ["first_shard", "shard_count", "last"]
    totals = partial_counts.groupBy(*group_keys, "word").agg(
        F.sum("count").alias("count")
    )
    pairs = sort_array(collect_list(struct("word", "count"))).alias("pairs")
    shard = explode(
        sequence("first_shard", col("first_shard") + col("shard_count") - 1)
    )
    bigram_lists = totals.groupBy(*group_keys).agg(pairs)
    return bigram_lists.select(
        shard.alias("shard"), "last", "pairs.word", "pairs.count"
    )
