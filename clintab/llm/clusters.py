"""Clusters of embeddings by exact integer k-means with a progressive nearest-centroid search.

Vectors and centroids are turned into integers and put through the
Walsh-Hadamard transform, which keeps squared distances up to a constant
factor.  Differences are summed up from coarse to fine coefficients, and a
centroid is given up as soon as it is farther away than one already measured
in full.  All arithmetic is exact, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.session import scratch_path

#: Components of a usable vector, a power of two.
SIZE = 64
#: Integer steps for each 1.0 of a component.
SCALE = 64
#: Usable components are smaller than this, so that squared distances fit 64 bits.
REACH = float(1 << 18)
#: Coefficients summed up before the first and each later elimination.
_BLOCKS = [0, 8, 16, 32, 64]
_HELD = 1 << 19  # partial sums handled at once


@lru_cache
def _coarse_first(size: int) -> np.ndarray:
    """Positions of the transform's coefficients, those of the slowest patterns first."""
    patterns = np.ones((1, 1), np.int64)
    while len(patterns) < size:
        patterns = np.block([[patterns, patterns], [patterns, -patterns]])
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(axis=1))


def transform(rows: np.ndarray) -> np.ndarray:
    """Exact Walsh-Hadamard coefficients of integer rows, coarse to fine."""
    n, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(n, size // (2 * step), 2, step)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([a + b, a - b], axis=2)
        step *= 2
    return rows.reshape(n, size)[:, _coarse_first(size)]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first among equals, and its squared distance.

    Both are given as transformed rows.
    """
    best, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    size = vectors.shape[1]
    ends = [x for x in _BLOCKS if x < size] + [size]
    rows = max(1, _HELD // (len(centroids) * ends[1]))
    for at in range(0, len(vectors), rows):
        v = vectors[at : at + rows]
        total = ((v[:, None, : ends[1]] - centroids[None, :, : ends[1]]) ** 2).sum(axis=2)
        limit = ((v - centroids[total.argmin(axis=1)]) ** 2).sum(axis=1)
        i, c = np.nonzero(total <= limit[:, None])
        total = total[i, c]
        for a, b in zip(ends[1:], ends[2:]):
            total = total + ((v[i, a:b] - centroids[c, a:b]) ** 2).sum(axis=1)
            left = total <= limit[i]
            i, c, total = i[left], c[left], total[left]
        order = np.lexsort((c, total, i))
        first = order[np.searchsorted(i[order], np.arange(len(v)))]
        best[at : at + rows], distance[at : at + rows] = c[first], total[first] // size
    return best, distance


def _integers(lists: pa.Array) -> np.ndarray:
    return np.floor(np.asarray(lists.flatten()).astype(np.float64).reshape(len(lists), SIZE) * SCALE).astype(np.int64)


def _moved(usable: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waves = transform(centroids)
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = _integers(batch.column(0))
            label, _ = nearest(transform(x), waves)
            np.add.at(sums, label, x)
            counts += np.bincount(label, minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at]), pa.array(sums[at].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    # One row per cluster and component reaches the driver, whatever the number of vectors.
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    parts = usable.select("embedding").mapInArrow(run, "cluster bigint, n bigint, sums array<bigint>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("component", "total")).groupBy("cluster", "component").agg(exact("n"), exact("total"))
    moved = centroids.copy()
    for r in totals.collect():
        moved[r.cluster, r.component] = int(r.total) // int(r.n)
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    The first centroids are the ``k`` vectors whose seeded vec_id hashes are
    smallest; with fewer vectors there are fewer clusters.  ``distance`` is
    squared and counted in steps of 1 / SCALE, the inertias sum it up over the
    cluster and over all (null beyond 64 bits), and the digest is that of the
    centroid's components in decimal, joined by commas.

    Left out are vectors that are null, have another length than SIZE, or hold
    a component that is null, not finite, or REACH or larger in size.  Repeated
    rows are vectors of their own, and rows with a null vec_id are only taken
    as first centroids when others run out.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < REACH, F.lit(False)))
    usable = vectors.select("vec_id", "embedding").where((F.size("embedding") == SIZE) & fits)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(F.asc_nulls_last(drawn), "embedding").limit(k).select("embedding").toArrow()
    centroids = _integers(first.column(0).combine_chunks()) if first.num_rows else np.zeros((1, SIZE), np.int64)
    for _ in range(rounds):
        centroids = _moved(usable, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waves = transform(centroids)
        for batch in batches:
            label, distance = nearest(transform(_integers(batch.column("embedding"))), waves)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(label.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    path = scratch_path(spark, "clusters")
    usable.mapInArrow(run, f"vec_id {dict(vectors.dtypes)['vec_id']}, cluster int, distance bigint").write.parquet(path)
    assigned = spark.read.parquet(path)
    digests = spark.createDataFrame(
        [(c, sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string"
    )
    own = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own"))
    every = own.agg(F.sum("own").alias("every"))
    # One row per cluster.
    about = own.crossJoin(F.broadcast(every)).join(digests, "cluster").select(
        "cluster", F.col("own").try_cast("bigint").alias("cluster_inertia"), F.col("every").try_cast("bigint").alias("inertia"), "centroid_sha256"
    )
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
