"""Nearest neighbours against an exhaustive search."""

import numpy as np
import pytest

from mycoflow.llm import neighbours, queries
from mycoflow.llm.neighbours import nearest_neighbours, perturbations


def exhaustive(ids, x, asked, k=10):
    out = {}
    for i in asked:
        d = np.linalg.norm(x - x[np.flatnonzero(ids == i)[0]], axis=1)
        out[i] = [(int(ids[j]), d[j]) for j in np.lexsort((ids, d)) if ids[j] != i][:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def recall(got, expected):
    hits = total = 0
    for i, near in expected.items():
        scores = dict(got[i])
        hits += sum(j in scores and abs(scores[j] - d) < 1e-12 for j, d in near)
        total += len(near)
    return hits / total


def test_perturbations_are_ordered_and_complete():
    rows = perturbations(3)
    assert len(rows) == 27 and len({tuple(r) for r in rows}) == 27 and not rows[0].any()
    assert all(not (r[j] and r[5 - j]) for r in rows for j in range(3))


def test_finds_neighbours_in_clusters_and_noise(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 200)     # so that the cluster fills several pieces
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(size=(1500, 24)), rng.normal(size=24) + 0.01 * rng.normal(size=(1400, 24)), np.ones((30, 24)), 1e3 * np.eye(24)[:1]])
    ids = rng.permutation(len(x))
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<double>").repartition(7)
    got = found(nearest_neighbours(df, df.where(f"vec_id % 20 = 0 or vec_id = {ids[-1]}")))
    expected = exhaustive(ids, x, [int(i) for i in ids if i % 20 == 0 or i == ids[-1]])
    assert got.keys() == expected.keys() and all(len(v) == 10 for v in got.values())
    assert recall(got, expected) >= 0.9
    assert [i for i, _ in got[int(ids[-1])]] == [i for i, _ in expected[int(ids[-1])]]


def test_unusable_vectors_and_few_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, -1.0], 1), (2, [1.0, -1.0], 1), (3, [0.0, 0.0], 1), (4, None, 1), (5, [1.0, None], 1),
            (6, [float("nan"), 1.0], 1), (7, [1.0], 1), (None, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    assert found(nearest_neighbours(df, df)) == {0: [(1, 1.0), (2, 1.0)], 1: [(0, 1.0), (2, 2.0)], 2: [(0, 1.0), (1, 2.0)]}
    assert nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest_neighbours(df, df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_report_reaches_the_recall(spark, data_root, folder):
    rows = [r for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").dropDuplicates(["vec_id"]).collect()
            if r.embedding is not None and all(v is not None and np.isfinite(v) for v in r.embedding) and any(r.embedding)]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    got, expected = found(queries.nearest_embeddings(spark, f"{data_root}/{folder}")), exhaustive(ids, x, [int(i) for i in ids if i % 100 == 0])
    assert got.keys() == expected.keys() and recall(got, expected) >= 0.9
