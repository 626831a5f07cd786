"""Exact deduplication using composable polynomial fingerprints, verified byte for byte.

A text's hash is H = sum(byte[i] * x**i) modulo a prime, so H(ab) = H(a) + x**len(a) * H(b). Chunks
can therefore be hashed independently, shifted by their byte offset, and summed in any order.
Texts with equal fingerprints are then compared chunk by chunk with their group's leader, the one
with the largest key. Mismatches are regrouped in another pass, so hash collisions affect runtime
but never correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallygate.llm.frames import (
    document_key,
    filter_kept_rows,
    text_or_empty,
    join_dedup_results,
)
from tallygate.llm.kernels.words import flatten_binary_array
from tallygate.llm.tasks import make_array_udf
from tallygate.operators.joins import lookup_join
from tallygate.workspace import materialize

CHUNK_BYTES = 1 << 15
# (base, prime modulus) pairs, with moduli below 2**31. The fingerprint has one hash per pair.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_017, 2_147_483_629))

# To limit skew, duplicate groups are salted into buckets of about this many members, with the
# leader replicated to each. Once the bucket count is capped, buckets grow and spill to disk.
_MEMBERS_PER_SALT = 64
_MAX_SALT_BUCKETS = 1 << 16


def polynomial_fingerprints(
    documents: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return each document `key` with its count of `rows` and `fingerprint` (length, then hashes).

    The result is independent of `chunk_bytes`. First chunks are hashed in their input partition
    and the rest are repartitioned, so huge documents are spread across many tasks while the text
    of a typical document is never shuffled.
    """
    if not 0 < chunk_bytes <= 1 << 24 or not all(
        1 < prime < 1 << 31 for _, prime in polynomials
    ):
        raise ValueError("chunks must have 1 to 2**24 bytes, and moduli be below 2**31")
    texts = _to_keyed_bytes(documents)
    heads = texts.withColumn("bytes", substring("bytes", 1, chunk_bytes))
    tails = _split_into_chunks(
        texts.filter(length("bytes") > chunk_bytes), chunk_bytes
    ).filter("offset > 0")
    chunks = _split_into_chunks(heads, chunk_bytes).union(
        tails.repartition("key", "offset")
    )
    hashes = _make_shifted_hash_udf(chunk_bytes, polynomials)("bytes", "offset")
    hashed = chunks.select(
        "key", "offset", length("bytes").alias("size"), hashes.alias("hashes")
    )
    hash_sums = [
        F.sum(col("hashes")[i]) % prime for i, (_, prime) in enumerate(polynomials)
    ]
    # Duplicate rows share a key, so deduplicate their chunks before summing.
    by_key = hashed.groupBy(*hashed.columns).count().groupBy("key")
    fingerprint = array(F.sum("size"), *hash_sums)
    return by_key.agg(F.max("count").alias("rows"), fingerprint.alias("fingerprint"))


def mark_exact_duplicates(
    documents: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Add `keep_id` (the largest `doc_id` with the same text), `group_size` (in rows) and `kept`.

    Texts are compared without normalization, and null is treated as empty. Exactly one row per
    group is kept, even if rows are identical. Null IDs sort first, so `keep_id` is null only if
    every ID in the group is null.
    """
    return join_dedup_results(
        documents, _compute_dedup_results(documents, chunk_bytes, polynomials)
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one unchanged row per `mark_exact_duplicates` group."""
    return filter_kept_rows(
        documents, _compute_dedup_results(documents, CHUNK_BYTES, POLYNOMIALS)
    )


def _compute_dedup_results(
    documents: DataFrame, chunk_bytes: int, polynomials: Sequence[tuple[int, int]]
) -> DataFrame:
    pending = materialize(polynomial_fingerprints(documents, chunk_bytes, polynomials))
    verified = []
    while not verified or not pending.isEmpty():
        groups = pending.groupBy("fingerprint").agg(
            F.max("key").alias("leader"), count("*").alias("members")
        )
        candidates = materialize(lookup_join(pending, groups, ["fingerprint"]))
        pending = materialize(
            _find_hash_collisions(
                candidates.filter("members > 1"), documents, chunk_bytes
            )
        )
        verified.append(
            candidates.join(pending, "key", "left_anti").select("key", "rows", "leader")
        )

    members = reduce(DataFrame.union, verified)
    group_sizes = members.groupBy("leader").agg(F.sum("rows").alias("group_size"))
    return lookup_join(members, group_sizes, ["leader"]).select(
        "key",
        col("leader.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("leader")).alias("kept"),
    )


def _find_hash_collisions(
    candidates: DataFrame, documents: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the fingerprint rows of candidates that differ from their leader in any chunk."""
    is_non_leader = col("key") != col("leader")
    num_salts = least(ceil(col("members") / _MEMBERS_PER_SALT), lit(_MAX_SALT_BUCKETS))
    key_salt = array(pmod(xxhash64("key"), num_salts))
    salt = explode(
        when(is_non_leader, key_salt).otherwise(sequence(lit(0), num_salts - 1))
    )
    chunks = _split_into_chunks(
        _to_keyed_bytes(documents).join(candidates, "key"), chunk_bytes
    )
    chunk_window = Window.partitionBy("leader", "lane", "offset").orderBy(is_non_leader)
    is_mismatch = col("bytes") != first("bytes").over(chunk_window)
    compared = chunks.withColumn("lane", salt).withColumn("differs", is_mismatch)
    return compared.filter("differs").select("key", "rows", "fingerprint").distinct()


def _to_keyed_bytes(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode `bytes` into one row per chunk, with its `offset`. Empty text has one empty chunk."""
    max_offset = greatest(length("bytes") - 1, lit(0))
    chunks = transform(
        sequence(lit(0), max_offset, lit(chunk_bytes)),
        lambda offset: struct(
            offset.alias("offset"),
            substring("bytes", offset + 1, chunk_bytes).alias("bytes"),
        ),
    )
    return texts.select(*texts.drop("bytes").columns, inline(chunks))


def _make_shifted_hash_udf(chunk_bytes: int, polynomials: Sequence[tuple[int, int]]):
    """Build a UDF that computes x**offset * H(chunk) for each polynomial."""
    powers = np.ones((len(polynomials), 1), np.int64)
    primes = np.array([[prime] for _, prime in polynomials])
    while (num_powers := powers.shape[1]) < chunk_bytes:
        multiplier = np.array(
            [[pow(base, num_powers, prime)] for base, prime in polynomials]
        )
        powers = np.hstack([powers, powers * multiplier % primes])

    def hash_chunks(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        data, bounds = flatten_binary_array(chunks)
        hashes = np.array(
            [powers[:, : len(c)] @ c for c in np.split(data, bounds[1:-1])]
        ).T
        unique, inverse = np.unique(offsets.to_numpy(), return_inverse=True)
        shifts = np.array(
            [
                [pow(x, int(offset), prime) for offset in unique]
                for x, prime in polynomials
            ]
        )
        shifted = (hashes % primes * shifts[:, inverse] % primes).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(chunks) + 1) * len(primes), shifted
        )

    return make_array_udf(hash_chunks, pa.list_(pa.int64()))
