"""Encode texts as word ids: frequent (head) words in memory, and the rest (tail) via a join."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, posexplode

from tallygate.llm.kernels import arrays
from tallygate.llm.kernels.words import to_binary_array, flatten_binary_array
from tallygate.llm.ngram.lexicon import UNSEEN, Lexicon
from tallygate.llm.tasks import map_batches, make_text_udf
from tallygate.workspace import materialized

# A text's token count, its token ids with `UNSEEN` placeholders for tail words, and the tail ids.
ENCODED_COLUMNS = ("n_tokens", "head_ids", "tail_ids")

_TOKEN_BATCH_SIZE = 1 << 19
_TOKENS_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head_ids": pa.binary(), "tail": pa.list_(pa.binary())}
)
_TAIL_IDS_SCHEMA = pa.schema({"row": pa.int64(), "tail_ids": pa.binary()})


@contextmanager
def encoded(
    texts: DataFrame, lexicon: Lexicon, words: DataFrame
) -> Iterator[DataFrame]:
    """Yield the rows with `text` replaced by a `row` id and `ENCODED_COLUMNS`.

    The DataFrame is only valid inside the `with` block.
    """
    tokenize_udf = make_text_udf(_make_tokenizer(lexicon), _TOKENS_TYPE)
    tokenized = texts.withColumn("text", tokenize_udf(col("text")))
    # Row ids are assigned as the rows are materialized, so they stay stable across retries.
    with_row_ids = tokenized.select(
        monotonically_increasing_id().alias("row"), "*", "text.*"
    )
    with ExitStack() as stack:
        # Materialize the lookup separately so its shuffles are released before the rows shuffle.
        with (
            materialized(with_row_ids.drop("text")) as rows,
            materialized(_lookup_tail_ids(rows, words)) as tail_ids,
        ):
            joined = stack.enter_context(
                materialized(rows.drop("tail").join(tail_ids, "row", "left"))
            )
        yield joined


def iter_token_slices(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of an encoded batch, each with its decoded token ids."""
    for row_slice in arrays.slice_by_size(
        batch["n_tokens"].to_numpy(), _TOKEN_BATCH_SIZE
    ):
        tokens = arrays.decode_varints(
            flatten_binary_array(batch["head_ids"][row_slice])[0]
        )
        tokens[tokens == UNSEEN] = arrays.decode_varints(
            flatten_binary_array(batch["tail_ids"][row_slice])[0]
        )
        yield row_slice, tokens


def _make_tokenizer(lexicon: Lexicon):
    def tokenize(texts: pa.Array) -> pa.Array:
        tokens, offsets, tail_words = lexicon.tokenize(texts)
        data, byte_offsets = arrays.encode_varints(tokens)
        fields = [
            np.diff(offsets),
            to_binary_array(data, byte_offsets[offsets]),
            pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(tokens == UNSEEN)[offsets], tail_words
            ),
        ]
        return pa.StructArray.from_arrays(fields, _TOKENS_TYPE.names)

    return tokenize


def _lookup_tail_ids(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Look up the ids of each row's `tail` words, preserving their order in the text."""
    exploded = rows.select("row", posexplode("tail").alias("place", "word"))
    word_ids = (
        exploded.join(words, "word", "left")
        .select("row", "place", "id")
        .fillna({"id": UNSEEN})
    )
    sorted_ids = word_ids.repartition("row").sortWithinPartitions("row", "place")
    return map_batches(sorted_ids.drop("place"), _pack_tail_ids, _TAIL_IDS_SCHEMA)


def _pack_tail_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Varint-encode each row's ids into a single binary value.

    The input must be sorted by row. A row's ids may span multiple batches.
    """

    def pack_rows(chunks: list[pa.RecordBatch]) -> list:
        row_ids, word_ids = (
            column.to_numpy() for column in pa.Table.from_batches(chunks).columns
        )
        offsets, (data, byte_offsets) = arrays.run_offsets(
            row_ids
        ), arrays.encode_varints(word_ids)
        return [row_ids[offsets[:-1]], to_binary_array(data, byte_offsets[offsets])]

    pending = []
    for batch in filter(len, batches):
        row_ids = batch["row"].to_numpy()
        last_row_start = int(np.searchsorted(row_ids, row_ids[-1]))
        if last_row_start or (pending and pending[0]["row"][0].as_py() != row_ids[0]):
            yield pack_rows([*pending, batch[:last_row_start]])
            pending = []
        pending.append(batch[last_row_start:])
    if pending:
        yield pack_rows(pending)
