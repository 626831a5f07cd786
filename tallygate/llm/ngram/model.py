"""Train the trigram model and score documents with it.

The model grows with the corpus and is never broadcast or pruned. Tokens are routed to the shard
that holds their context, and only per-document sums are returned. Every training word keeps its own
n-grams, regardless of frequency or length. In any context, the probabilities of all words and the
out-of-vocabulary token sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygate.filesystem import resolve_uri
from tallygate.llm.frames import document_key, text_or_empty
from tallygate.llm.kernels import arrays
from tallygate.llm.ngram import training, trie
from tallygate.llm.ngram.encoding import ENCODED_COLUMNS, encoded, iter_token_slices
from tallygate.llm.ngram.lexicon import (
    PRIOR,
    Lexicon,
    assign_word_ids,
    extract_trigrams,
)
from tallygate.llm.ngram.storage import mmap_shard_file
from tallygate.llm.tasks import (
    make_array_udf,
    map_batches,
    map_groups,
    releasing_shuffles,
)
from tallygate.workspace import materialize, materialized, create_scratch_folder

LEXICON_SIZE = 1 << 18
SHARD_TOKENS = 1 << 20

# Fixed-point unit for log probabilities. Integer sums don't depend on summation order.
_LOG_UNIT = 2.0**-16
_LOOKUP_BATCH_SIZE = 1 << 19
# Number of lookups per trie traversal, small enough to keep their arrays in the CPU cache.
_LOOKUP_CHUNK_SIZE = 1 << 15

_UNIGRAM_SCORE_TYPE = pa.struct({"n_known": pa.int64(), "base_score": pa.float64()})
_REQUEST_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "run": pa.binary(),
        "first_row": pa.int64(),
        "size": pa.int64(),
    }
)
_RESPONSE_SCHEMA = pa.schema({"first_row": pa.int64(), "reply": pa.binary()})
_SURPRISAL_SUM_SCHEMA = pa.schema({"row": pa.int64(), "surprise": pa.int64()})


@dataclass(frozen=True)
class NgramModel:
    """A sharded trigram language model.

    `words` holds each `word`'s `count` and `id`. `shards` maps each `shard` to its `file` in
    `folder`.
    """

    lexicon: Lexicon
    words: DataFrame
    shards: DataFrame
    folder: str

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        path: str | None = None,
        lexicon_size: int = LEXICON_SIZE,
        shard_tokens: int = SHARD_TOKENS,
    ) -> NgramModel:
        """Train on every token in `text`, writing to a new folder at `path` or a scratch folder.

        Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to
        each text. Each shard is built from about `shard_tokens` tokens. With no training text,
        every token has probability 1. Tasks keep the `lexicon_size` most frequent words in memory
        and look up the rest with a join, so that setting affects performance but never scores.
        """
        if lexicon_size < 0 or shard_tokens < 1:
            raise ValueError(
                "lexicon_size must not be negative, and shard_tokens must be positive"
            )
        spark = documents.sparkSession
        path = path or create_scratch_folder(spark, "ngrams").path
        texts = documents.select(text_or_empty().alias("text"))
        with (
            releasing_shuffles(spark),
            materialized(training.count_words(texts)) as word_counts,
        ):
            assign_word_ids(word_counts).write.parquet(f"{path}/words")
        settings = {
            "lexicon_size": lit(lexicon_size),
            "shard_tokens": lit(shard_tokens),
        }
        spark.range(0, 1, 1, 1).withColumns(settings).drop("id").write.parquet(
            f"{path}/settings"
        )
        words = spark.read.parquet(f"{path}/words")
        folder = resolve_uri(spark, f"{path}/tries")
        with releasing_shuffles(spark):
            lexicon = Lexicon.of(words, lexicon_size, shard_tokens)
            training.write_shards(texts, lexicon, words, folder, f"{path}/shards")
        return cls._at(spark, path, lexicon)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> NgramModel:
        settings = spark.read.parquet(f"{path}/settings").first()
        return cls._at(
            spark, path, Lexicon.of(spark.read.parquet(f"{path}/words"), *settings)
        )

    @classmethod
    def _at(cls, spark: SparkSession, path: str, lexicon: Lexicon) -> NgramModel:
        words, shards = (
            spark.read.parquet(f"{path}/{name}") for name in ("words", "shards")
        )
        return cls(lexicon, words, shards, resolve_uri(spark, f"{path}/tries"))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `key`, `doc_id` and `score`, the log10 probability of its text.

        `n_tokens` is the document's token count, `n_known` the number of those seen in training,
        and `train_tokens` the token count of the training corpus. `base_score` is the unigram
        log10 probability, a baseline for measuring the gain from context.
        """
        texts = documents.select(
            document_key().alias("key"), text_or_empty().alias("text")
        )
        unigram_udf = make_array_udf(
            _make_unigram_scorer(self.lexicon.without_head()), _UNIGRAM_SCORE_TYPE
        )
        with (
            releasing_shuffles(documents.sparkSession),
            encoded(texts, self.lexicon, self.words) as rows,
        ):
            unigram_scores = rows.select(
                "row", "key", "n_tokens", unigram_udf(*ENCODED_COLUMNS).alias("plain")
            )
            scores = unigram_scores.join(self._trigram_sums(rows), "row").select(
                "key",
                "key.doc_id",
                "n_tokens",
                "plain.n_known",
                lit(self.lexicon.tokens).cast("long").alias("train_tokens"),
                "plain.base_score",
                (-col("surprise") * _LOG_UNIT).alias("score"),
            )
            return materialize(scores)

    def _trigram_sums(self, rows: DataFrame) -> DataFrame:
        lexicon = self.lexicon.without_head()
        folder = self.folder
        unigram_prob_fn = lexicon.chances
        tokens = rows.select("row", *ENCODED_COLUMNS)
        requests = map_batches(
            tokens,
            lambda batches: _build_lookup_requests(batches, lexicon),
            _REQUEST_SCHEMA,
        )
        # The sort-merge join co-locates each shard's requests, and Spark splits skewed partitions.
        routed = requests.join(
            self.shards.select("shard", "file").hint("merge"), "shard", "left"
        )
        responses = map_batches(
            routed,
            lambda batches: _process_lookup_requests(batches, folder, unigram_prob_fn),
            _RESPONSE_SCHEMA,
        )
        return map_groups(
            responses.groupBy("first_row"), _sum_responses, _SURPRISAL_SUM_SCHEMA
        )


def _make_unigram_scorer(lexicon: Lexicon):
    def score_unigrams(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), ENCODED_COLUMNS)
        sums = []
        is_known = lexicon.counts > 0
        log_probs = np.log10((lexicon.counts + PRIOR) / lexicon.mass)
        for row_slice, tokens in iter_token_slices(batch):
            offsets = arrays.sizes_to_offsets(batch["n_tokens"][row_slice].to_numpy())
            bands = lexicon.band(tokens)
            fields = [
                arrays.group_sums(by_band[bands], offsets)
                for by_band in (is_known, log_probs)
            ]
            sums.append(pa.StructArray.from_arrays(fields, _UNIGRAM_SCORE_TYPE.names))
        return pa.chunked_array(sums, _UNIGRAM_SCORE_TYPE).combine_chunks()

    return score_unigrams


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[list]:
    """Yield per-shard runs of trigrams, each tagged with its row id relative to `first_row`."""
    for batch in batches:
        for row_slice, tokens in iter_token_slices(batch):
            trigrams = extract_trigrams(tokens)
            row_ids = (
                batch["row"][row_slice]
                .to_numpy()
                .repeat(batch["n_tokens"][row_slice].to_numpy())
            )
            order = arrays.argsort_rows(*trigrams[:2])
            trigrams = trigrams.take(order, axis=1)
            shard_ids = lexicon.shards(*trigrams[:2])
            first_row = row_ids.min()
            run_shards, runs = training.pack_runs(
                shard_ids, trigrams, row_ids[order] - first_row
            )
            yield [
                run_shards,
                runs,
                np.full(len(runs), first_row),
                np.bincount(shard_ids)[run_shards],
            ]


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], folder: str, unigram_prob_fn: trie.ProbabilityFn
) -> Iterator[list]:
    """Yield one response per request. Shards without a file fall back to unigram probabilities."""
    for batch in batches:
        offsets = arrays.run_offsets(batch["shard"].to_numpy())
        for requests in map(batch.slice, offsets[:-1], np.diff(offsets)):
            filename = requests["file"][0].as_py()
            sizes = requests["size"].to_numpy()
            shard = trie.Trie(mmap_shard_file(folder, filename)) if filename else None
            for chunk in arrays.slice_by_size(sizes, _LOOKUP_BATCH_SIZE):
                trigrams, row_ids = training.unpack_run(
                    *requests["run"][chunk].to_pylist()
                )
                surprisals = _compute_surprisals(trigrams, shard, unigram_prob_fn)
                yield [
                    requests["first_row"][chunk],
                    _pack_responses(sizes[chunk], row_ids, surprisals),
                ]


def _compute_surprisals(
    trigrams: np.ndarray, shard: trie.Trie | None, unigram_prob_fn: trie.ProbabilityFn
) -> np.ndarray:
    """Return each trigram's negative log10 probability as an integer in units of `_LOG_UNIT`."""
    if shard:
        log_probs = np.empty(trigrams.shape[1])
        order = arrays.argsort_rows(*trigrams[:2])
        for chunk in np.split(
            order, range(_LOOKUP_CHUNK_SIZE, len(order), _LOOKUP_CHUNK_SIZE)
        ):
            log_probs[chunk] = shard.log_chances(
                trigrams.take(chunk, axis=1), unigram_prob_fn
            )
    else:
        log_probs = np.log10(unigram_prob_fn(trigrams[2]))
    return np.rint(-log_probs / _LOG_UNIT).astype(np.int64)


def _pack_responses(
    sizes: np.ndarray, row_ids: np.ndarray, surprisals: np.ndarray
) -> list[bytes]:
    """Serialize each request's delta-encoded row ids and per-row surprisal sums."""
    group_keys = np.stack(
        [arrays.offsets_to_group_ids(arrays.sizes_to_offsets(sizes)), row_ids]
    )
    (request_ids, row_ids), sums = trie.count_ngrams(group_keys, surprisals)
    offsets = arrays.run_offsets(request_ids)
    return arrays.pack_groups(offsets, arrays.delta_encode(row_ids, offsets), sums)


def _sum_responses(replies: pa.Table) -> pa.Table:
    """Sum the responses for one slice by row. Their total size is bounded by the slice size."""
    (row_deltas, sums), offsets = arrays.unpack_groups(replies["reply"].to_pylist())
    (row_ids,), totals = trie.count_ngrams(
        arrays.delta_decode(row_deltas, offsets)[None], sums
    )
    return pa.table(
        [row_ids + replies["first_row"][0].as_py(), totals],
        schema=_SURPRISAL_SUM_SCHEMA,
    )
