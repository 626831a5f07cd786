"""Compact vocabulary metadata available to every task: the count and shards of each word id.

Each word has a unique id, starting at 2 in descending frequency order. Words with the same count
therefore form a frequency band of consecutive ids, and `n` tokens produce fewer than sqrt(2 n)
bands. Tasks keep the bands and the most frequent words (the head) in memory; all other words (the
tail) stay in a table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from tallygate.llm.kernels import words as lexing
from tallygate.llm.kernels.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    run_offsets,
    splitmix64_finalize,
)
from tallygate.llm.prefix_sums import running_totals

# Reserved ids: the end-of-text token (also used as start padding) and out-of-vocabulary words.
END, UNSEEN = 0, 1
# Additive smoothing pseudocount, applied to both seen and unseen tokens.
PRIOR = 0.5

# Longer words are always looked up in the table, which bounds per-task memory.
_HEAD_WORD_BYTES = 64


@dataclass(frozen=True)
class Lexicon:
    """Frequency bands for all words, plus the head words' `spellings` and `ids` as a fast path."""

    spellings: pa.Array
    ids: np.ndarray
    # Per band: the first id, and the training count and number of shards for each of its words.
    first_id: np.ndarray
    counts: np.ndarray
    shard_count: np.ndarray
    # Per band: the token offset into the concatenated shards, and the tokens allocated per word.
    start: np.ndarray
    room: np.ndarray
    shard_tokens: int
    # Number of shards assigned to hot words, which span multiple shards. These shards come first.
    spread_shards: int
    tokens: int
    # Total token count plus pseudocounts: the denominator of the smoothed unigram probabilities.
    mass: float

    @classmethod
    def of(cls, words: DataFrame, size: int, shard_tokens: int) -> Lexicon:
        """Build a lexicon from the output of `assign_word_ids`, with up to `size` head words."""
        is_short = length("word").between(1, _HEAD_WORD_BYTES)
        head = words.filter(is_short & (col("id") < size + 2)).select("word", "id")
        head = head.toArrow().sort_by("id")
        counts, sizes = _frequency_bands(words)
        total_tokens = int(counts @ sizes)
        vocab_size = int(sizes[counts > 0].sum())
        # Rarer words share a shard, while a hot word that exceeds one is split across several.
        shard_count = np.maximum(-(-counts // shard_tokens), 1)
        is_hot = shard_count > 1
        capacity = np.where(is_hot, shard_count * shard_tokens, counts)
        hot_offsets = sizes_to_offsets(capacity * sizes * is_hot)
        shared_offsets = sizes_to_offsets(capacity * sizes * ~is_hot)
        return cls(
            spellings=head["word"].combine_chunks(),
            ids=head["id"].to_numpy(),
            first_id=sizes_to_offsets(sizes)[:-1],
            counts=counts,
            shard_count=shard_count,
            start=np.where(
                is_hot, hot_offsets[:-1], hot_offsets[-1] + shared_offsets[:-1]
            ),
            room=capacity,
            shard_tokens=shard_tokens,
            spread_shards=int(hot_offsets[-1]) // shard_tokens,
            tokens=total_tokens,
            mass=total_tokens + PRIOR * (vocab_size + 1),
        )

    def without_head(self) -> Lexicon:
        """Return a copy without the head words, for tasks that only need ids.

        This keeps closures small, since executors store each function's captured data in a file.
        """
        return replace(
            self, spellings=pa.array([], self.spellings.type), ids=self.ids[:0]
        )

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the token ids, their per-text offsets, and the tail words.

        Tail words have the placeholder id `UNSEEN` until they are looked up.
        """
        words = lexing.split_words(texts, lexing.NON_SPACE)
        head_indices = self._head.places(words.spellings)
        ids = np.append(self.ids, UNSEEN)[head_indices]
        tokens = np.insert(ids, words.bounds[1:], END)
        offsets = words.bounds + np.arange(len(words.bounds))
        return tokens, offsets, words.spellings.take(np.flatnonzero(head_indices < 0))

    def band(self, ids: np.ndarray) -> np.ndarray:
        """Return the frequency band of each id.

        Most ids are small, so a lookup table of size `len(ids)` avoids a binary search for them.
        """
        band_starts = self.first_id[: np.searchsorted(self.first_id, len(ids))]
        bands = offsets_to_group_ids(np.append(band_starts, len(ids))).take(
            ids, mode="clip"
        )
        misses = np.flatnonzero(ids >= len(ids))
        bands[misses] = np.searchsorted(self.first_id, ids[misses], "right") - 1
        return bands

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self.band(ids)]

    def chances(self, ids: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probability of each token."""
        return (self.count(ids) + PRIOR) / self.mass

    def shard_range(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each last context word's first shard and shard count. Fastest on sorted input."""
        offsets = run_offsets(last)
        ids = last[offsets[:-1]]
        band = self.band(ids)
        start = self.start[band] + (ids - self.first_id[band]) * self.room[band]
        repeats = np.diff(offsets)
        return (start // self.shard_tokens).repeat(repeats), self.shard_count[
            band
        ].repeat(repeats)

    def shards(self, last: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Return the shard of each last context word, hash-partitioning hot words by `salt`."""
        shards, shard_count = self.shard_range(last)
        hot_idx = np.flatnonzero(shard_count > 1)
        shards[hot_idx] += (splitmix64_finalize(salt[hot_idx]) >> 1).view(
            np.int64
        ) % shard_count[hot_idx]
        return shards

    @cached_property
    def _head(self) -> lexing.WordIndex:
        return lexing.WordIndex(self.spellings)


def assign_word_ids(words: DataFrame) -> DataFrame:
    """Add an `id` to each (`word`, `count`) row. The empty word is the end-of-text token."""
    counts, sizes = _frequency_bands(words)
    bands = pa.table({"group": counts, "first_id": sizes_to_offsets(sizes)[:-1]})
    band_starts = words.sparkSession.createDataFrame(bands).filter(
        col("first_id") > UNSEEN
    )
    is_end = length("word") == 0
    rank_columns = {"group": col("count"), "order": xxhash64("word"), "amount": lit(1)}
    ranked, _ = running_totals(words.filter(~is_end).withColumns(rank_columns))
    with_ids = ranked.join(broadcast(band_starts), "group").select(
        "word", "count", (col("first_id") + col("before")).alias("id")
    )
    return with_ids.union(words.filter(is_end).select("word", "count", lit(END)))


def extract_trigrams(tokens: np.ndarray) -> np.ndarray:
    """Return a (last, older, word) trigram per token. Contexts never cross text boundaries."""
    padded = np.concatenate([[END, END], tokens])
    last = padded[1:-1]
    return np.stack([last, np.where(last == END, END, padded[:-2]), tokens])


def _frequency_bands(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's word frequency and number of ids, starting with `END` and `UNSEEN`."""
    by_count = words.groupBy((length("word") == 0).alias("is_end"), "count")
    bands = (
        by_count.agg(F.count("*").alias("size"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    is_end, counts, sizes = (column.to_numpy() for column in bands.columns)
    return np.append([counts[is_end].sum(), 0], counts[~is_end]), np.append(
        [1, 1], sizes[~is_end]
    )
