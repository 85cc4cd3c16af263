"""Whitening of embeddings: centred, projected on the directions of greatest
variance, and scaled so that each has variance one and none are correlated.

1. Count and component sums are taken exactly, so the mean is exact.
2. Each task keeps the eigendecomposition of its own rows' covariance, updated
   by one centred outer product per row (:mod:`churnlake.llm.spectrum`).
3. The tasks' spectra are combined in a tree, sixteen at a time, so that neither
   a task nor the driver ever holds more than that many small matrices.
4. A last pass projects all rows on the eigenvectors found and adds up the
   covariance there. It is diagonal but for rounding; its own eigenvectors turn
   the basis into the exact one (the Rayleigh-Ritz method).

Defined results for odd input: null vectors are left out of fitting and get
null. Repeated rows count each time. Directions without variance are left out,
so constant or few vectors give fewer components, and an empty table none.
``deviation`` is null where it doesn't fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from churnlake.llm.spectrum import Spectrum
from churnlake.llm.vectors import matrix
from churnlake.operators.ordering import scratch_table

#: States that are combined in one group.
FAN_IN = 16
WHITENED = StructType([StructField("deviation", LongType()), StructField("values", ArrayType(DoubleType()))])


@dataclass(frozen=True)
class Whitening:
    """``axes`` has a unit eigenvector per row, by falling ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def per_task(vectors: DataFrame, work: Callable[[Iterator[np.ndarray]], np.ndarray], dimensions: int) -> DataFrame:
    """One row (part, state) for each task: ``work`` over its matrices of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = work(matrix(b.column(0), dimensions) for b in batches)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "state": [state.tobytes()]})

    return vectors.mapInArrow(run, "part bigint, state binary")


def combine(parts: DataFrame, merge: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """Merge all states into one, in a tree of groups of ``FAN_IN``."""
    parts = scratch_table(parts, "task-states")
    last = parts.agg(F.max("part")).first()[0]

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        state = merge([np.frombuffer(s, dtype=np.float64) for s in group["state"].to_pylist()])
        return pa.table({"part": [group["part"][0].as_py() // FAN_IN], "state": [state.tobytes()]})

    while last > 0:
        parts, last = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(run, "part bigint, state binary"), last // FAN_IN
    return np.frombuffer(parts.first()["state"], dtype=np.float64)


def _pack(s: Spectrum) -> np.ndarray:
    return np.concatenate([[s.n], s.mean, s.values, s.vectors.ravel()])


def _unpack(state: np.ndarray, dimensions: int) -> Spectrum:
    s = Spectrum(dimensions)
    s.n, (s.mean, s.values) = int(state[0]), state[1 : 1 + 2 * dimensions].reshape(2, dimensions).copy()
    s.vectors = state[1 + 2 * dimensions :].reshape(dimensions, dimensions).copy()
    return s


def fit_whitening(vectors: DataFrame, dimensions: int, components: int, vector: str = "vector") -> Whitening:
    """Fit on all vectors (arrays of integers) that aren't null."""
    rows = vectors.select(F.col(vector).alias("v")).where("v IS NOT NULL")
    exact = rows.agg(F.count("v").alias("n"), *[F.sum(F.col("v")[i]) for i in range(dimensions)]).first()
    n = exact["n"]
    if not n:
        return Whitening(0, np.zeros(dimensions, np.int64), np.zeros((0, dimensions)), np.zeros(0), 0.0)
    sums = np.array(exact[1:], dtype=np.int64)

    def spectrum_of(matrices: Iterator[np.ndarray]) -> np.ndarray:
        s = Spectrum(dimensions)
        for m in matrices:
            for x in m:
                s.add(x)
        return _pack(s)

    def merged(states: list[np.ndarray]) -> np.ndarray:
        first, *others = (_unpack(s, dimensions) for s in states)
        for s in others:
            first.merge(s)
        return _pack(first)

    found = _unpack(combine(per_task(rows, spectrum_of, dimensions), merged), dimensions)
    basis, _ = np.linalg.qr(found.vectors)

    def projected_scatter(matrices: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((dimensions, dimensions))
        for m in matrices:
            p = ((n * m - sums) / n) @ basis
            total += p.T @ p
        return total

    scatter = combine(per_task(rows, projected_scatter, dimensions), lambda states: np.sum(states, axis=0))
    variances, turn = np.linalg.eigh(scatter.reshape(dimensions, dimensions) / n)
    axes = (basis @ turn).T[::-1]
    total, variances = float(variances.sum()), variances[::-1]
    kept = variances[:components] > variances[0] * dimensions * np.finfo(np.float64).eps
    return Whitening(n, sums, axes[:components][kept], variances[:components][kept], total)


def whiten(vector: Column, fitted: Whitening) -> Column:
    """A struct of the whitened ``values`` and the ``deviation``, the squared
    length of ``n * x - sums``; null for a null vector."""

    def run(vectors: pa.Array) -> pa.Array:
        there = np.asarray(vectors.is_valid())
        gaps = fitted.n * matrix(vectors.filter(pa.array(there)), len(fitted.sums)) - fitted.sums
        fits = np.einsum("ij,ij->i", gaps, gaps, dtype=np.float64) < 2.0**62
        deviation = np.zeros(len(vectors), dtype=np.int64)
        deviation[there] = np.einsum("ij,ij->i", gaps, gaps)
        known = there.copy()
        known[there] = fits
        values = np.zeros((len(vectors), len(fitted.axes)))
        values[there] = (gaps / max(fitted.n, 1)) @ fitted.axes.T / np.sqrt(fitted.variances)
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * values.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array(deviation, mask=~known), pa.ListArray.from_arrays(ends, values.ravel())], names=WHITENED.names, mask=pa.array(~there)
        )

    return F.arrow_udf(run, WHITENED)(vector)


def identity_error(whitened: DataFrame, components: int, values: str = "values") -> float:
    """The largest absolute entry of the whitened values' covariance minus the
    identity, measured over all rows."""
    if not components:
        return 0.0
    w = [F.col(values)[i] for i in range(components)]
    entries = [F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.greatest(*entries, F.lit(0.0))).first()[0] or 0.0
