import random
import time
from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter

from tallygate.llm.ngram import trie
from tallygate.llm.ngram.model import NgramModel
from tallygate.llm.ngram.training import pack_runs, unpack_run
from tests.comparison import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split, with_conflicting_columns

# Words are never empty, so this sentinel cannot collide with a real token.
END_TOKEN = ""


def generate_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text from a Markov chain, with a fixed token at every third position."""
    state, tokens = 0, []
    for position in range(num_words):
        state = (3 * state + int(rng.expovariate(0.5))) % 60
        tokens.append("THE" if position % 3 == 0 else f"w{state}")
    return " ".join(tokens)


class ReferenceModel:
    """Dict-based interpolated Kneser-Ney model. `shard_of` groups counts that share discounts."""

    def __init__(self, texts, shard_of) -> None:
        self.shard_of = shard_of
        self.words = Counter(
            token for text in texts for token in [*split(text), END_TOKEN]
        )
        self.mass = self.words.total() + 0.5 * (len(self.words) + 1)
        self.after = defaultdict(Counter)
        trigram_counts = Counter(
            trigram for text in texts for trigram in self.trigrams(text)
        )
        for (prev2, prev1, word), count in trigram_counts.items():
            self.after[prev1, prev2][word] = count
            self.after[(prev1,)][word] += 1
        counts_by_shard = defaultdict(list)
        for context, successor_counts in self.after.items():
            counts_by_shard[shard_of(*context)] += successor_counts.values()
        self.discounts = {
            shard: trie.discounts(np.array(counts))
            for shard, counts in counts_by_shard.items()
        }

    def trigrams(self, text):
        tokens = [END_TOKEN, END_TOKEN, *split(text), END_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:], strict=False))

    def chance(self, word: str, context: tuple) -> float:
        if not context:
            return (self.words[word] + 0.5) / self.mass
        lower_order_prob = self.chance(word, context[:-1])
        if not (successor_counts := self.after.get(context)):
            return lower_order_prob
        discounts = (0, *self.discounts[self.shard_of(*context)])
        backoff_mass = sum(discounts[min(n, 3)] for n in successor_counts.values())
        discounted_count = (
            successor_counts[word] - discounts[min(successor_counts[word], 3)]
        )
        return (
            discounted_count + backoff_mass * lower_order_prob
        ) / successor_counts.total()

    def score(self, text) -> float:
        trigram_counts = Counter(self.trigrams(text)).items()
        return sum(
            n * log10(self.chance(word, (prev1, prev2)))
            for (prev2, prev1, word), n in trigram_counts
        )


def build_reference_model(model: NgramModel, texts) -> ReferenceModel:
    lexicon = model.lexicon
    word_ids = {row.word.decode(): np.array([row.id]) for row in model.words.collect()}

    def get_shard_key(prev1: str, prev2: str | None = None) -> tuple:
        if prev2 is not None:
            return "trigrams", lexicon.shards(word_ids[prev1], word_ids[prev2]).item()
        return "bigrams", lexicon.shard_range(word_ids[prev1])[0].item()

    return ReferenceModel(texts, get_shard_key)


@pytest.mark.parametrize("settings", [{}, {"lexicon_size": 40, "shard_tokens": 500}])
def test_scores_match_reference_model_within_quantisation_error(
    spark, tmp_path, settings
):
    rng = random.Random(1)
    train_rows = [
        (n, generate_markov_text(rng, 40)) for n in range(200)
    ] + EDGE_CASE_ROWS[:-1]
    NgramModel.train(
        with_conflicting_columns(documents(spark, train_rows)),
        str(tmp_path / "a b"),
        **settings,
    )
    model = NgramModel.open(spark, str(tmp_path / "a b"))
    assert (model.lexicon.shard_count.max() > 1) == bool(settings)
    reference = build_reference_model(model, [row[1] for row in train_rows])

    rows = (
        train_rows[:20]
        + [(n, f"{generate_markov_text(rng, 30)} unheard") for n in range(500, 520)]
        + EDGE_CASE_ROWS
    )
    scores = model.score(with_conflicting_columns(documents(spark, rows))).collect()
    distinct_docs = {(row[0], len(split(row[1])) + 1, row[1]) for row in rows}
    assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in rows)
    for doc_id, num_tokens, text in distinct_docs:
        tokens = [*split(text), END_TOKEN]
        base_score = sum(
            log10((reference.words[token] + 0.5) / reference.mass) for token in tokens
        )
        row = next(
            r
            for r in scores
            if r.doc_id == doc_id and r.base_score == pytest.approx(base_score)
        )
        assert (row.n_tokens, row.train_tokens) == (num_tokens, reference.words.total())
        assert row.n_known == sum(token in reference.words for token in tokens)
        assert row.score == pytest.approx(
            reference.score(text), abs=0.02 + 0.004 * num_tokens
        )


@pytest.mark.parametrize(
    ("stem", "settings"), [("w", {"lexicon_size": 0}), ("w" * 70, {})]
)
def test_rare_and_long_words_have_distinct_contexts(spark, stem, settings):
    # The synthetic words are equally frequent, so only context distinguishes the two scored texts.
    seen_text = f"{stem}1 a"
    other_text = f"{stem}2 b"
    unseen_text = f"{stem}1 b"
    model = NgramModel.train(
        documents(spark, list(enumerate([seen_text, other_text] * 5))), **settings
    )
    scored_df = model.score(documents(spark, [(1, seen_text), (2, unseen_text)]))
    scores = dict(values(scored_df, "doc_id", "score"))
    assert scores[1] > scores[2] + 1


def test_shuffle_files_are_cleaned_up_between_steps(spark, monkeypatch):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    original_write = DataFrameWriter.parquet

    def write_and_assert_cleanup(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        deadline = time.monotonic() + 10
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not list_shuffle_files() - existing_files

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_assert_cleanup)
    corpus = documents(spark, [(1, "a b c"), (2, "b c d")])
    scored_df = NgramModel.train(corpus, lexicon_size=1).score(corpus)
    assert values(scored_df, "doc_id", "n_known") == [(1, 4), (2, 4)]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_vocabulary_is_broadcast_only_for_steps_that_read_text(spark, monkeypatch):
    broadcast_calls = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: broadcast_calls.append(1) or original_broadcast(*args),
    )
    # The synthetic vocabulary is large enough that Spark broadcasts any closure capturing it.
    corpus = documents(spark, [(1, " ".join(f"{n:060}" for n in range(20_000)))])
    assert values(NgramModel.train(corpus).score(corpus), "n_known") == [20_001]
    assert len(broadcast_calls) == 2


def test_frequent_words_are_not_rehashed_per_batch(spark, monkeypatch):
    # All of these synthetic words fit in the lexicon's head (its most frequent words).
    model = NgramModel.train(
        documents(spark, [(1, " ".join(f"w{n}" for n in range(5000)))])
    )
    hashed_arrays, original_index_in = [], pc.index_in
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda *args: hashed_arrays.extend(args) or original_index_in(*args),
    )
    for _ in range(10):
        tokens, _, tail_words = model.lexicon.tokenize(pa.array(["W1 unheard w4999"]))
        assert model.lexicon.count(tokens).tolist() == [1, 0, 1, 1]
        assert tail_words.to_pylist() == [b"unheard"]
    assert sum(map(len, hashed_arrays)) < 2 * 5000


def test_short_run_is_compressed_as_single_frame():
    trigrams, counts = trie.count_ngrams(
        np.random.default_rng(1).integers(0, 1 << 20, (3, 5000))
    )
    _, runs = pack_runs(trigrams[0] >> 13, trigrams, counts)
    zstd_magic = pa.compress(b"", "zstd", asbytes=True)[:4]
    assert [run.count(zstd_magic) for run in runs] == [1] * 128
    assert unpack_run(*runs)[0].tolist() == trigrams.tolist()


def test_rare_word_order_is_preserved_across_batches(spark, configure):
    rng = random.Random(1)
    corpus = documents(
        spark, [(n, generate_markov_text(rng, n % 14)) for n in range(60)]
    )
    columns = ("doc_id", "n_known", "score")
    expected = values(NgramModel.train(corpus).score(corpus), *columns)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    assert (
        values(NgramModel.train(corpus, lexicon_size=0).score(corpus), *columns)
        == expected
    )


@pytest.mark.parametrize("stride", [1 << 21, 1 << 40])
def test_probabilities_are_independent_of_id_bit_width(stride):
    rng = np.random.default_rng(1)
    train_ids, query_ids = rng.integers(0, 20, (2, 3, 2000))
    unigram_probs = rng.dirichlet(np.ones(20))

    def compute_log_probs(scale: int) -> list[float]:
        def get_unigram_probs(ids: np.ndarray) -> np.ndarray:
            return unigram_probs[ids // scale]

        unique_trigrams, counts = trie.count_ngrams(train_ids * scale)
        _, (run,) = pack_runs(np.zeros_like(counts), unique_trigrams, counts)
        trigrams = unpack_run(run)
        serialized_trie = trie.build(
            trigrams, trie.count_continuations(trigrams[0]), get_unigram_probs
        )
        return (
            trie.Trie(serialized_trie)
            .log_chances(query_ids * scale, get_unigram_probs)
            .tolist()
        )

    assert compute_log_probs(stride) == compute_log_probs(1)


def test_probabilities_sum_to_one_in_seen_and_unseen_contexts():
    rng, vocab_size = np.random.default_rng(1), 50
    ids = np.minimum(rng.geometric(0.15, (3, 20_000)), vocab_size - 5)
    trigrams = np.unique(ids, axis=1, return_counts=True)
    get_unigram_probs = rng.dirichlet(np.ones(vocab_size)).take
    serialized_trie = trie.build(
        trigrams, trie.count_continuations(trigrams[0]), get_unigram_probs
    )
    for prev1, prev2 in [
        (1, 1),
        (3, 20),
        (2, vocab_size - 1),
        (vocab_size - 1, 1),
        (0, 0),
    ]:
        query_ids = np.stack(np.broadcast_arrays(prev1, prev2, np.arange(vocab_size)))
        log_probs = trie.Trie(serialized_trie).log_chances(query_ids, get_unigram_probs)
        assert (10**log_probs).sum() == pytest.approx(1, abs=0.01)


def test_empty_training_set_gives_every_token_probability_one(spark):
    model = NgramModel.train(documents(spark, []))
    scored_df = model.score(documents(spark, [(1, "a b"), (2, None)]))
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert values(scored_df, *columns) == [
        (1, 0, 0, 0, 0),
        pytest.approx((3, 0, 0, 0, 0), abs=1e-8),
    ]
