"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share the same hash
functions and are interleaved, with one bit per language in each slot, so ANDing an n-gram's slots
gives a bitmask of all languages that contain it. A document's hits are counted per language and
corrected for each filter's false-positive rate, and the highest-scoring language is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    when,
)

from tallygate.llm.frames import text_or_empty
from tallygate.llm.kernels import words as lexing
from tallygate.llm.kernels.arrays import group_sums
from tallygate.llm.persistence import SerializableMixin
from tallygate.llm.tasks import map_batches, make_text_udf
from tallygate.workspace import materialized

UNDETERMINED = "und"
# The filters take 2 MiB per eight languages, so this caps the model size sent to the executors.
MAX_LANGUAGES = 512

_NGRAM_SIZES = (2, 3, 4, 5)
# An n-gram's slot indices are three disjoint bit fields of its 64-bit key.
_SLOT_BITS = 21
_SLOT_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)
_SLOT_MASK = (1 << _SLOT_BITS) - 1

_NGRAM_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()}
)
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageFilters(SerializableMixin):
    """Per-language Bloom filters, in descending order of training data size.

    Language `i` is bit `i % 8` of the slots in `planes[i // 8]`.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, min_freq: float = 2e-6, max_freq_ratio: float = 4.0
    ) -> LanguageFilters:
        """Fit the filters on the `text` of all documents with a `lang` and at least one word.

        An n-gram is added to a language's filter if its relative frequency is at least `min_freq`,
        which bounds the fill ratio, and no language uses it over `max_freq_ratio` times as often.
        The latter stops quotations and mislabelled text from adding every n-gram to every filter.
        """
        text = make_valid_utf8(text_or_empty()).alias("text")
        labelled = documents.select(col("lang").cast("string"), text).dropna()
        partial_counts = map_batches(labelled, _count_ngrams, _NGRAM_COUNT_SCHEMA)
        ngram_counts = partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        with materialized(ngram_counts) as counts:
            totals_df = counts.groupBy("lang").agg(F.sum("count").alias("total"))
            totals = dict(
                totals_df.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
            )
            if len(totals) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
            planes = _build_bit_planes(
                _select_language_ngrams(counts, totals, min_freq, max_freq_ratio),
                len(totals),
            )
        fill_ratios = [np.mean(planes[i // 8] >> i % 8 & 1) for i in range(len(totals))]
        return cls(tuple(totals), planes, np.array(fill_ratios) ** len(_SLOT_SHIFTS))

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, the fraction of n-grams characteristic of that language.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the model
        has no languages. Ties go to the language with more training text. Requires no shuffle.
        """
        prediction = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if self.languages:
            text = make_valid_utf8(text_or_empty())
            best_match = make_text_udf(self._guess, _PREDICTION_TYPE)(text)
            prediction = when(text.rlike(r"\p{L}"), best_match).otherwise(prediction)
        return documents.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def _guess(self, texts: pa.Array) -> pa.Array:
        words = lexing.split_words(texts, lexing.ALPHABETIC)
        vocabulary, word_ids = words.encode()
        ngrams = list(
            lexing.hash_subword_ngrams(lexing.fold_case(vocabulary), _NGRAM_SIZES)
        )
        ngram_totals = group_sums(
            sum(np.diff(offsets) for _, offsets in ngrams)[word_ids], words.bounds
        )
        hits = []
        for plane in self.planes:
            hits_by_word = sum(
                group_sums(_lookup_language_bits(plane, keys), offsets)
                for keys, offsets in ngrams
            )
            hits_by_language = hits_by_word.T[: len(self.languages) - len(hits)]
            hits += [
                group_sums(counts[word_ids], words.bounds)
                for counts in hits_by_language
            ]
        # A filter with false-positive rate f reports a true hit rate s as s + (1 - s) * f.
        fp_rates = self.false_positive_rates
        scores = ((hits / np.maximum(ngram_totals, 1)).T - fp_rates) / np.maximum(
            1 - fp_rates, 1e-12
        )
        scores = scores.clip(0, 1)
        labels = pa.array(self.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1)], _PREDICTION_TYPE.names
        )


def _lookup_language_bits(plane: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each n-gram's membership bits for the eight languages of a plane."""
    probes = [
        plane[keys.view(np.int64) >> shift & _SLOT_MASK] for shift in _SLOT_SHIFTS
    ]
    return np.unpackbits(np.bitwise_and.reduce(probes), bitorder="little").reshape(
        -1, 8
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for text_slice in lexing.iter_text_slices(texts):
                vocabulary, word_ids = lexing.split_words(
                    texts[text_slice], lexing.ALPHABETIC
                ).encode()
                word_counts = np.bincount(word_ids)
                for keys, offsets in lexing.hash_subword_ngrams(
                    lexing.fold_case(vocabulary), _NGRAM_SIZES
                ):
                    ngrams = pa.array(keys.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        ngrams.indices, word_counts.repeat(np.diff(offsets))
                    )
                    yield [
                        pa.repeat(lang, len(counts)),
                        ngrams.dictionary,
                        counts.astype(np.int64),
                    ]


def _select_language_ngrams(
    counts: DataFrame, totals: dict[str, int], min_freq: float, max_freq_ratio: float
) -> DataFrame:
    """Select the n-grams (`gram`) to insert into the filter of each language (`number`)."""
    language_rows = [
        (lang, lang_id, total) for lang_id, (lang, total) in enumerate(totals.items())
    ]
    languages = counts.sparkSession.createDataFrame(
        language_rows, "lang string, number int, total long"
    )
    frequency = (col("count") / col("total")).alias("share")
    frequencies = counts.join(broadcast(languages), "lang").select(
        "number", "gram", frequency
    )
    frequent_ngrams = frequencies.filter(col("share") >= min_freq)
    with_max_freq = frequent_ngrams.withColumn(
        "top", F.max("share").over(Window.partitionBy("gram"))
    )
    return with_max_freq.filter(col("share") * max_freq_ratio >= col("top"))


def _build_bit_planes(ngrams: DataFrame, num_languages: int) -> np.ndarray:
    """Build the bit planes from the selected n-grams. Collects at most one row per slot and plane."""
    slots = [shiftright("gram", shift).bitwiseAND(_SLOT_MASK) for shift in _SLOT_SHIFTS]
    bits = ngrams.select("number", explode(array(*slots)).alias("slot"))
    grouped = bits.groupBy(
        expr("tinyint(number div 8) AS plane"), expr("int(slot) AS slot")
    )
    table = grouped.agg(
        expr("smallint(bit_or(shiftleft(1, number % 8))) AS mask")
    ).toArrow()
    planes = np.zeros((-(-num_languages // 8), 1 << _SLOT_BITS), np.uint8)
    planes[table["plane"].to_numpy(), table["slot"].to_numpy()] = table[
        "mask"
    ].to_numpy()
    return planes
