"""Whitening against NumPy's eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from mycoflow.llm import queries
from mycoflow.llm.whitening import Spectrum, add_vectors, clean_vectors, combine, fit_whitening, rank_one_update, transform


def scatter(s: Spectrum) -> np.ndarray:
    return s.vectors * s.values @ s.vectors.T


@pytest.mark.parametrize("seed", range(6))
def test_rank_one_updates(seed):
    rng = np.random.default_rng(seed)
    matrix, values, vectors = np.zeros((9, 9)), np.zeros(9), np.eye(9)
    # Made up for the test: repeated, sparse, tiny and zero updates.
    for x in [*rng.normal(size=(6, 9)), *np.eye(9)[:4], np.ones(9), np.ones(9), np.zeros(9), 1e-9 * rng.normal(size=9), *rng.normal(size=(20, 9))]:
        values, vectors = rank_one_update(values, vectors, x)
        matrix += np.outer(x, x)
        assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-12)
        assert np.allclose(vectors * values @ vectors.T, matrix, atol=1e-12 * max(1, np.trace(matrix)))


def test_spectra_of_parts_combine():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 5
    total = None
    for part in np.split(x, [3, 40, 41, 300]):
        own = None
        for block in np.array_split(part, 3):
            own = add_vectors(own, block) if len(block) else own
        total = combine(total, own)
    assert total.count == 500 and np.allclose(total.mean, x.mean(axis=0))
    assert np.allclose(scatter(total), np.cov(x.T, bias=True) * 500)


def test_whitened_covariance_is_the_identity(spark):
    rng = np.random.default_rng(2)
    x = np.floor(64 * rng.normal(size=(700, 10)) * np.arange(1, 11)) + 1e6
    df = spark.createDataFrame([(i, v.tolist(), "other") for i, v in enumerate(x)], "vec_id long, embedding array<double>, whitened string").repartition(5)
    model = fit_whitening(df)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.eigenvalues, values[::-1], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(model.components.T * vectors[:, ::-1], axis=0)), 1, atol=1e-12)
    assert model.identity_error < 1e-10 and model.trace == pytest.approx(values.sum())
    out = transform(df, model, count=4)
    assert out.columns == ["vec_id", "embedding", "whitened"]
    y = np.array([r.whitened for r in out.collect()])
    assert np.allclose(np.cov(y.T, bias=True), np.eye(4), atol=1e-10)


def test_unusable_and_constant_vectors(spark):
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [2.0, 3.0]), (7, [2.0, 3.0]), (8, [1.0])]
    df = clean_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(r.vec_id for r in df.collect()) == [6, 7]
    model = fit_whitening(df)
    assert (model.trace, model.identity_error) == (0, 0)
    assert transform(df, model).first().whitened == [None, None]
    assert fit_whitening(df.limit(0)) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_numpy(spark, data_root, folder):
    rows = [r for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(v is not None and np.isfinite(v) for v in r.embedding)]
    x = np.floor(64 * np.array([r.embedding for r in rows], dtype=float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    expected = {}
    for r, v in zip(rows, x):
        white = np.abs((v - sums / n) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))
        expected.setdefault(r.vec_id, []).append((int(((n * v - sums) ** 2).sum()), white))
    found = queries.whitened_embeddings(spark, f"{data_root}/{folder}").collect()
    assert len(found) == 16 * len(rows)
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert any(r.deviation == d and abs(abs(r.whitened) - w[r.component - 1]) < 1e-7 for d, w in expected[r.vec_id])


def test_report_of_an_empty_table(spark, scratch):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, scratch).count() == 0
