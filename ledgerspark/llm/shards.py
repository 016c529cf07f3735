"""Reproducible shuffle of a table into equal shards by a keyed permutation.

Rows get a global number in a fixed order; a Feistel network permutes the
numbers, and the permuted number alone says in which shard and slot the row
lies. The place of any row can be computed, or inverted, without a table of
places, and it does not depend on how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.rank import ordinal_rank

ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mix of ``x`` under a round key (multiply and xor-shift)."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permuted(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A permutation of 0..size-1, applied to ``numbers``.

    The network permutes the next even power of two; results outside the
    range walk along their cycle until they fall inside, which keeps it a
    permutation of the range itself. Under four steps are expected.
    """
    half = max(1, -(-(size - 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    x = numbers.astype(np.uint64)
    walking = np.arange(len(x))
    while len(walking):
        left, right = x[walking] >> np.uint64(half), x[walking] & low
        for r in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, (seed * ROUNDS + r) & 0xFFFFFFFF) & low)
        x[walking] = left << np.uint64(half) | right
        walking = walking[x[walking] >= size]
    return x.astype(np.int64)


def assign_shards(rows: DataFrame, order_by: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (0.. without gaps in a shard).

    ``order_by`` fixes the global row numbers, nulls first; rows equal in all
    of these columns may swap places with each other. Shard sizes differ by
    one row at most. Give only the columns that are needed: all of them are
    sorted. An empty table stays empty. ``shard`` and ``slot`` must not be
    columns already.
    """
    if clash := {"shard", "slot"} & set(rows.columns):
        raise ValueError(f"columns already exist: {sorted(clash)}")
    number = "__row_number"
    numbered = ordinal_rank(rows, order_by, number)
    size = numbered.count()

    @F.arrow_udf("long")
    def place(n: pa.Array) -> pa.Array:
        return pa.array(permuted(n.to_numpy(zero_copy_only=False) - 1, size, seed))

    return (numbered.withColumn(number, place(number))
            .select(*[F.col(f"`{c}`") for c in rows.columns],
                    (F.col(number) % shards).cast("int").alias("shard"),
                    F.floor(F.col(number) / F.lit(shards)).cast("long").alias("slot")))
