"""Clusters of vectors around centroids, with Orchard's nearest-centroid search.

Vectors are arrays of integers, so distances, sums and centroids are exact and
do not depend on how rows are spread over tasks.

A round assigns every vector to its nearest centroid (squared Euclidean
distance, ties to the smaller number) and moves each centroid to the floor of
its vectors' mean. Each task adds up its own vectors, so only one row per task
and centroid is shuffled, and the driver gets one row per centroid.

To find the nearest centroid, every centroid has a list of the others by
distance. A search walks the list of the best centroid so far, jumps to the
list of a closer one as soon as it meets it, never measures a centroid twice,
and stops at the first one strictly farther from the best than twice the
vector's distance: by the triangle inequality nothing beyond can be as close.
All vectors of a batch take a step of their walks together.

Defined results for odd input: rows whose vector is null are left out of
fitting and get a null assignment. Repeated rows count each time. With fewer
vectors than wanted centroids every vector starts one; an empty table has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from churnlake.llm.vectors import matrix

ASSIGNMENT = StructType([StructField("cluster", IntegerType()), StructField("distance", LongType())])
#: Entries of the table that marks measured centroids, for vectors worked on at once.
MARKS = 1 << 22


class Orchard:
    """Nearest-centroid search over a fixed set of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = np.asarray(centroids, dtype=np.int64)
        k = len(self.centroids)
        self.others = np.zeros((k, max(k - 1, 0)), dtype=np.int64)
        self.apart = np.zeros_like(self.others)
        for c in range(k):
            far = _squared(self.centroids, self.centroids[c])
            far[c] = -1
            order = np.argsort(far, kind="stable")[1:]
            self.others[c], self.apart[c] = order, far[order]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid's number and squared distance for each row."""
        step = max(MARKS // len(self.centroids), 1)
        parts = [self._walk(vectors[i : i + step]) for i in range(0, len(vectors), step)]
        return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.zeros(len(vectors), dtype=np.int64)
        distance = _squared(vectors, self.centroids[best])
        place = np.zeros(len(vectors), dtype=np.int64)
        measured = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        measured[:, 0] = True
        walking = np.arange(len(vectors))
        while True:
            walking = walking[place[walking] < self.others.shape[1]]
            walking = walking[self.apart[best[walking], place[walking]] <= 4 * distance[walking]]
            if not len(walking):
                return best, distance
            met = self.others[best[walking], place[walking]]
            place[walking] += 1
            new = ~measured[walking, met]
            at, met = walking[new], met[new]
            measured[at, met] = True
            d = _squared(vectors[at], self.centroids[met])
            closer = (d < distance[at]) | ((d == distance[at]) & (met < best[at]))
            at = at[closer]
            best[at], distance[at], place[at] = met[closer], d[closer], 0


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def fit_centroids(vectors: DataFrame, start: np.ndarray, rounds: int, vector: str = "vector") -> np.ndarray:
    """Move the ``start`` centroids for a number of rounds; a centroid that no
    vector is nearest to stays where it is."""
    centroids = np.asarray(start, dtype=np.int64)
    for _ in range(rounds if len(centroids) else 0):
        totals = _cluster_totals(vectors.select(F.col(vector).alias("v")).where("v IS NOT NULL"), centroids)
        centroids = centroids.copy()
        for r in totals.collect():  # a row per centroid
            centroids[r["cluster"]] = [s // r["n"] for s in r["sums"]]
    return centroids


def _cluster_totals(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(cluster, n, sums) of the vectors nearest to each centroid."""
    search, (k, dimensions) = Orchard(centroids), centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(k, dtype=np.int64), np.zeros((k, dimensions), dtype=np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), dimensions)
            cluster, _ = search.nearest(rows)
            counts = np.bincount(cluster, minlength=k)
            own = np.flatnonzero(counts)
            if len(own):
                sums[own] += np.add.reduceat(rows[np.argsort(cluster)], np.cumsum(counts[own]) - counts[own])
            n += counts
        own = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"cluster": own.astype(np.int32), "n": n[own], "sums": pa.array(sums[own].tolist(), pa.list_(pa.int64()))})

    parts = vectors.mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>")
    entry = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dimensions)]
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *entry)
    return totals.select("cluster", "n", F.array(*[f"s{i}" for i in range(dimensions)]).alias("sums"))


def nearest_centroid(vector: Column, centroids: np.ndarray) -> Column:
    """A struct of the nearest centroid's number ``cluster`` and the squared
    ``distance`` to it; null for a null vector or without centroids."""
    search, dimensions = Orchard(centroids), centroids.shape[-1]

    def assign(vectors: pa.Array) -> pa.Array:
        there = np.asarray(vectors.is_valid()) & bool(len(search.centroids))
        cluster, distance = np.zeros((2, len(vectors)), dtype=np.int64)
        if there.any():
            cluster[there], distance[there] = search.nearest(matrix(vectors.filter(pa.array(there)), dimensions))
        return pa.StructArray.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(distance)], names=ASSIGNMENT.names, mask=pa.array(~there))

    return F.arrow_udf(assign, ASSIGNMENT)(vector)
