"""Principal components over mixed features against NumPy, on the driver and on the cluster."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from mycoflow.operators import mixed_pca, pca
from mycoflow.sources import read_table


def _expected(rows, k=2):
    """(component, feature) -> (loading, ratio) from the full matrix."""
    levels = [sorted({r[i] for r in rows}, key=str.encode) for i in (0, 1)]
    names = [f"{f}={v}" for f, lv in zip(("genus", "cap_color"), levels) for v in lv] + ["ring_count"]
    x = np.array([[float(r[i] == v) for i in (0, 1) for v in levels[i]] + [r[2]] for r in rows])
    values, vectors = np.linalg.eigh(np.cov(x.T))
    out = {}
    for j in range(k):
        v = vectors[:, -1 - j]
        v = -v if v[int(np.argmax(np.abs(v) >= np.abs(v).max() - 1e-12))] < 0 else v
        out |= {(j + 1, n): (a, values[-1 - j] / values.sum()) for n, a in zip(names, v)}
    return out


def _found(df):
    return {(r.component, r.feature): (r.loading, r.explained_ratio) for r in df.collect()}


def _same(found, expected, tolerance=1e-8):
    assert found.keys() == expected.keys()
    assert max(abs(a - b) for key in found for a, b in zip(found[key], expected[key])) < tolerance


def _used(rows):
    """What counts as a used specimen, in plain Python."""
    for r in rows:
        doc = json.loads(r["phenotype_data"]) if r["phenotype_data"] else {}
        color, rings = doc.get("cap_color"), doc.get("ring_count")
        if r["genus"] is not None and isinstance(color, str) and isinstance(rings, (int, float)) and not isinstance(rings, bool):
            yield r["genus"], color, float(rings)


def test_the_distributed_solver_agrees(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(f"g{int(rng.paretovariate(0.7)) % 60}", f"c{int(rng.paretovariate(1.1)) % 40}", rng.gauss(1e6, 0.3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "genus string, cap_color string, ring_count double")
    monkeypatch.setattr(mixed_pca, "DENSE_PAIRS", 100)
    _same(_found(mixed_pca.principal_components(df, df.columns)), _expected(rows))


def test_trait_model_is_the_same_with_many_levels(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(f"r{i}", f"a{int(rng.paretovariate(0.6)) % 50}", f"b{int(rng.paretovariate(1.2)) % 30}") for i in range(1500)]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    small = pca.fit(df, ["a", "b"], 2)
    monkeypatch.setattr(mixed_pca, "DENSE_PAIRS", 100)
    large = pca.fit(df, ["a", "b"], 2)
    assert large.columns == small.columns and large.used_rows == small.used_rows
    assert np.allclose(large.components, small.components, atol=1e-8) and np.allclose(large.mean, small.mean)
    assert np.allclose(large.explained, small.explained)


def test_few_rows_and_missing_features(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), (None, 2.0), ("c", float("nan"))], "t string, x double")
    rows = mixed_pca.feature_rows(df.selectExpr("t", "x", "'{}' as phenotype_data"), ["t", "x"])
    assert [tuple(r) for r in rows.collect()] == [("a", 1.0)]
    assert mixed_pca.principal_components(rows, ["t", "x"]).count() == 0
