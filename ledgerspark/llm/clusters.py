"""Clusters of vectors around centroids, found by progressive search.

Vectors and centroids are integers and go through a Walsh-Hadamard transform,
which keeps distances (times the number of components) and stays exact in
integers. It gathers what smooth vectors have in common in the first
coefficients, so the differences there, added up coarse to fine, soon show
which centroids are farther away than the best one can be. Those drop out; the
others are compared on all coefficients, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
LARGEST = 1 << 24  # of an integer component; below it no squared distance of 64 leaves 64 bits
STAGES = (4, 16, 64)  # coefficients compared before centroids drop out


def transformed(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of integer rows, coarse to fine: by the
    number of sign changes of their pattern."""
    n = vectors.shape[1]
    out, width = vectors.astype(np.int64), 1
    while width < n:
        pairs = out.reshape(len(out), n // (2 * width), 2, width)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), n)
        width *= 2
    return out[:, _BY_SIGN_CHANGES[n]]


def _sign_change_order(n: int) -> np.ndarray:
    """Where the pattern with 0, 1, 2, ... sign changes stands in natural order."""
    bits = n.bit_length() - 1
    gray = np.arange(n) ^ (np.arange(n) >> 1)
    return sum(((gray >> b) & 1) << (bits - 1 - b) for b in range(bits)) if bits else gray


_BY_SIGN_CHANGES = {1 << b: _sign_change_order(1 << b) for b in range(11)}


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector (the smaller one of
    equals) and its squared distance, both exact."""
    x, c = transformed(vectors), transformed(centroids)
    n = x.shape[1]
    partial = np.zeros((len(x), len(c)), np.int64)
    alive = np.ones(partial.shape, bool)
    done = 0
    for end in [s for s in STAGES if s < n] + [n]:
        for k in range(len(c)):
            rows = np.flatnonzero(alive[:, k])
            partial[rows, k] += ((x[rows, done:end] - c[k, done:end]) ** 2).sum(axis=1)
        done = end
        if end < n:
            # The rest adds |x - c|^2 <= 2 |x|^2 + 2 |c|^2 at most.
            rest = 2 * ((x[:, end:] ** 2).sum(axis=1)[:, None] + (c[:, end:] ** 2).sum(axis=1))
            best = np.where(alive, partial + rest, np.iinfo(np.int64).max).min(axis=1)
            alive &= partial <= best[:, None]
    distance = np.where(alive, partial, np.iinfo(np.int64).max)
    chosen = distance.argmin(axis=1)
    return chosen, distance[np.arange(len(x)), chosen] // n


def integer_vectors(vectors: DataFrame, vector: str, size: int = 64) -> DataFrame:
    """``vectors`` with ``components``, floor(1024 x) of each x, in place of
    ``vector``. Rows whose vector is null, has another length, or holds a null
    or non-finite component are left out."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where((F.size(vector) == size) & finite).withColumn("components", scaled).drop(vector)


def _matrix(components: pa.Array) -> np.ndarray:
    width = len(components[0]) if len(components) else 1
    found = components.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if len(found) and np.abs(found).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} are not supported")
    return found


def assigned(components: Column, centroids: np.ndarray) -> Column:
    """(cluster, distance) of the nearest centroid for a column of integer vectors."""

    @F.arrow_udf("struct<cluster:int,distance:long>")
    def assign(vectors: pa.Array) -> pa.Array:
        cluster, distance = nearest(_matrix(vectors), centroids)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

    return assign(components)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean (rounded down) of the vectors nearest to it.

    Tasks return one sum for each cluster, so the shuffle is as small as the
    number of tasks.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            found = _matrix(batch.column(0))
            if len(found):
                cluster, _ = nearest(found, centroids)
                np.add.at(total, cluster, found)
                count += np.bincount(cluster, minlength=len(centroids))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(count[some]), pa.array(list(total[some]), pa.list_(pa.int64()))],
                                         ["cluster", "vectors", "total"])

    parts = vectors.select("components").mapInArrow(sums, "cluster int, vectors long, total array<long>")
    each = (parts.select("cluster", "vectors", F.posexplode("total").alias("at", "part")).groupBy("cluster", "at")
            .agg(F.sum("part").alias("total"), F.sum("vectors").alias("vectors")))
    moved = centroids.copy()
    for row in each.collect():  # one row for each centroid and component
        moved[row["cluster"], row["at"]] = row["total"] // row["vectors"]
    return moved


def centroids_of(vectors: DataFrame, start: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The centroids after ``rounds`` of assigning all ``vectors``
    (components) and moving each centroid to the middle of its own. Centroids
    without vectors stay where they are."""
    for _ in range(rounds):
        start = _moved(vectors, start)
    return start


def starting_vectors(vectors: DataFrame, key: str, clusters: int = 8, seed: int = 3) -> np.ndarray:
    """The vectors whose hashed ``key`` comes first, in that order; fewer if
    the table has fewer. Rows without a key come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "components").limit(clusters).select("components").collect()
    return np.array([r["components"] for r in rows], np.int64)
