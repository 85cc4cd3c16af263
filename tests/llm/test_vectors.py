"""Clustering and whitening of small random vectors, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.llm.centroids import Orchard, fit_centroids, nearest_centroid
from churnlake.llm.spectrum import Spectrum, secular_pairs
from churnlake.llm.vectors import scaled_vector
from churnlake.llm.whitening import fit_whitening, identity_error, whiten

D = 6


def frame(spark, rows: np.ndarray, parts: int = 5):
    """Vectors with odd rows among them and a column that clashes."""
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    data += [(-1, None), (-2, [1.0] * (D - 1)), (-3, [None] + [1.0] * (D - 1)), (-4, [float("nan")] * D), (-5, [float("inf")] * D), (-6, [])]
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<double>").withColumn("cluster", F.lit("clash"))
    return df.repartition(parts).withColumn("vector", scaled_vector(F.col("embedding"), D, scale=8))


@pytest.mark.parametrize("k", [1, 2, 7, 40])
def test_search_equals_measuring_every_centroid(k):
    rng = np.random.default_rng(k)
    centroids = rng.integers(-4, 5, (k, 3))  # small range: many ties and equal centroids
    vectors = rng.integers(-5, 6, (2000, 3))
    cluster, distance = Orchard(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_rounds_equal_plain_ones(spark):
    rng = np.random.default_rng(0)
    rows = np.concatenate([rng.normal(c, 1, (60, D)) for c in (-5, 0, 4)] + [np.full((90, D), 0.5)])
    whole = np.floor(rows * 8).astype(int)
    start = np.concatenate([whole[:4], [[10**6] * D]])  # nothing is ever nearest to the last
    want = start.copy()
    for _ in range(3):
        near = ((whole[:, None] - want) ** 2).sum(axis=2).argmin(axis=1)
        for c in np.unique(near):
            want[c] = whole[near == c].sum(axis=0) // (near == c).sum()
    df = frame(spark, rows)
    got = fit_centroids(df, start, rounds=3)
    assert (got == want).all()
    assigned = df.withColumn("near", nearest_centroid(F.col("vector"), got)).collect()
    every = ((whole[:, None] - want) ** 2).sum(axis=2)
    for r in assigned:
        assert r["cluster"] == "clash"
        if r["vec_id"] < 0:
            assert r["near"] is None
        else:
            assert tuple(r["near"]) == (every[r["vec_id"]].argmin(), every[r["vec_id"]].min())


def test_clusters_without_vectors(spark):
    df = frame(spark, np.zeros((0, D)))
    none = np.zeros((0, D), dtype=int)
    assert len(fit_centroids(df, none, rounds=2)) == 0
    assert {r[0] for r in df.select(nearest_centroid(F.col("vector"), none)).collect()} == {None}
    assert (fit_centroids(df, np.ones((2, D)), rounds=2) == 1).all()


@pytest.mark.parametrize("m", [1, 2, 9, 50])
def test_secular_roots_are_eigenvalues(m):
    rng = np.random.default_rng(m)
    d, z = np.cumsum(rng.exponential(1, m) ** 3 + 1e-6), rng.normal(size=m) * 10.0 ** rng.integers(-5, 2, m)
    values, vectors = secular_pairs(d, z, 0.7)
    whole = np.diag(d) + 0.7 * np.outer(z, z)
    assert np.allclose(values, np.linalg.eigvalsh(whole), rtol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(m), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-9 * abs(whole).max())


@pytest.mark.parametrize("kind", ["full", "copies", "flat", "constant"])
def test_spectrum_follows_the_scatter_matrix(kind):
    rng = np.random.default_rng(4)
    rows = {
        "full": rng.normal(1000, 5, (300, D)), "copies": np.repeat(rng.normal(size=(4, D)), 30, axis=0),
        "flat": rng.normal(size=(200, 2)) @ rng.normal(size=(2, D)), "constant": np.full((20, D), 3.0),
    }[kind]
    a, b = Spectrum(D), Spectrum(D)
    for x in rows[:17]:
        a.add(x)
    for x in rows[17:]:
        b.add(x)
    a.merge(b)
    a.merge(Spectrum(D))
    gaps = rows - rows.mean(axis=0)
    scatter = gaps.T @ gaps
    assert a.n == len(rows) and np.allclose(a.mean, rows.mean(axis=0))
    assert np.allclose(a.vectors * a.values @ a.vectors.T, scatter, atol=1e-9 * max(abs(scatter).max(), 1))
    assert np.allclose(a.vectors.T @ a.vectors, np.eye(D), atol=1e-12)


def test_whitening_equals_the_eigenvectors_of_all_rows(spark):
    rng = np.random.default_rng(9)
    rows = rng.normal(size=(500, D)) @ rng.normal(size=(D, D)) * 20
    rows[:170] = rows[0]  # a third of all rows are copies
    df = frame(spark, rows, parts=20)  # more tasks than are combined at once
    fitted = fit_whitening(df, D, components=4)
    x = np.floor(rows * 8).astype(int)
    gaps = len(x) * x - x.sum(axis=0)
    cov = (gaps / len(x)).T @ (gaps / len(x)) / len(x)
    values, axes = np.linalg.eigh(cov)
    assert np.allclose(fitted.variances, values[::-1][:4], rtol=1e-12)
    assert np.isclose(fitted.total_variance, values.sum())
    assert np.allclose(np.abs(np.diag(fitted.axes @ axes[:, ::-1])), 1, atol=1e-12)
    whitened = df.select("vec_id", whiten(F.col("vector"), fitted).alias("w"))
    for r in whitened.collect():
        if r["vec_id"] < 0:
            assert r["w"] is None
            continue
        g = gaps[r["vec_id"]]
        assert r["w"]["deviation"] == (g * g).sum()
        assert np.allclose(r["w"]["values"], fitted.axes @ (g / len(x)) / np.sqrt(fitted.variances))
    assert identity_error(whitened.select("w.*"), 4) < 1e-9


def test_whitening_without_variance_or_rows(spark):
    flat = fit_whitening(frame(spark, np.full((5, D), 2.0)), D, components=4)
    assert flat.n == 5 and len(flat.variances) == 0
    line = fit_whitening(frame(spark, np.outer(np.arange(9), np.ones(D))), D, components=4)
    assert len(line.variances) == 1
    df = frame(spark, np.zeros((0, D)))
    none = fit_whitening(df, D, components=4)
    assert none.n == 0 and {r[0] for r in df.select(whiten(F.col("vector"), none)).collect()} == {None}
