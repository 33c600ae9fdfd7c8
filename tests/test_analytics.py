"""PCA against NumPy, sketches against exact answers, the classifier on held-out rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mycoflow.operators import pca
from mycoflow.operators import sketches
from mycoflow.plans import catalogue, commands, workflow
from mycoflow.operators import requests as rq
from mycoflow.sources import read_table


def _numpy_pca(rows, features, k):
    levels = [sorted({r[f] for r in rows}, key=lambda v: v.encode("utf-8")) for f in features]
    cols = [f"{f}={v}" for f, lv in zip(features, levels) for v in lv]
    x = np.array([[1.0 if r[f] == v else 0.0 for f, lv in zip(features, levels) for v in lv] for r in rows])
    xc = x - x.mean(axis=0)
    cov = xc.T @ xc / (len(rows) - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for j in order:
        v = vecs[:, j]
        a = np.abs(v)
        first = int(np.argmax(a >= a.max() - 1e-12))
        comps.append(-v if v[first] < 0 else v)
    return cols, np.array(comps), vals[order] / vals.clip(min=0).sum(), xc @ np.array(comps).T


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pca_matches_numpy(spark, data_root, folder):
    d = str(data_root / folder)
    feats = list(pca.DEFAULT_FEATURES)
    rows = pca.trait_rows(read_table(spark, d, "specimens"), feats)
    local = [r.asDict() for r in rows.collect()]
    cols, comps, ratios, scores = _numpy_pca(local, feats, 2)
    model = pca.fit(rows, feats, 2)
    assert model.columns == cols
    assert np.allclose(model.explained, ratios, atol=1e-9)
    # Components are unique up to ties in the eigenvalues; compare when they are well separated.
    assert np.allclose(model.components, comps, atol=1e-8)
    got = {(r["id"], r["component"]): r["score"] for r in pca.scores(rows, model).collect()}
    for i, r in enumerate(local):
        for j in range(2):
            assert got[(r["id"], j + 1)] == pytest.approx(scores[i, j], abs=1e-9)


def test_heavy_hitters_bounds(spark, sf001):
    dec = rq.decode_commands(read_table(spark, sf001, "commands")).where("valid")
    n = dec.count()
    exact = {r["recommendation_id"]: r["c"] / n for r in dec.groupBy("recommendation_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["recommendation_id"]: r["estimated_share"] for r in commands.approx_heavy_recommendations(spark, sf001).collect()}
    for k, f in exact.items():
        if f >= 0.01:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 and abs(est - exact[k]) <= 0.005


def test_heavy_hitters_are_exact(spark):
    rows = [("hot",)] * 3000 + [(f"k{i % 300}",) for i in range(6000)] + [("warm",)] * 600 + [(None,)] * 400
    df = spark.createDataFrame(rows, "k string").repartition(40)
    got = {r["k"]: r["s"] for r in sketches.heavy_hitters(df, "k", "s").collect()}
    assert got == {"hot": 0.3, "warm": 0.06}


def test_daily_active_actors_within_five_percent(spark, sf001):
    got = {r["day"]: r["active_actors"] for r in commands.approx_daily_active_actors(spark, sf001).collect()}
    calls = (read_table(spark, sf001, "commands").select("ts", "actor_id")
             .unionByName(read_table(spark, sf001, "proposals").select("ts", "actor_id"))
             .where(F.col("actor_id").isNotNull()))
    exact = {r["day"]: r["n"] for r in calls.groupBy(F.to_date("ts").alias("day"))
             .agg(F.countDistinct("actor_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_accept_time_quantile_ranks(spark, sf001):
    secs = [r["seconds"] for r in workflow.time_to_terminal(spark, sf001).where("terminal_status = 'accepted'").collect()]
    n = len(secs)
    for r in workflow.approx_accept_time_quantiles(spark, sf001).collect():
        q, v = r["q"], r["seconds"]
        assert sum(x <= v for x in secs) >= (q - 0.01) * n and sum(x >= v for x in secs) >= (1 - q - 0.01) * n


def test_classifier_held_out_accuracy(spark, sf001):
    pred = catalogue.edibility_classifier(spark, sf001)
    raw = read_table(spark, sf001, "mushroom")
    truth = raw.where(F.col("class").isin("e", "p")).select(
        "id", F.when(F.col("class") == "p", "poisonous").otherwise("edible").alias("truth"))
    held = truth.where(F.substring("id", -1, 1).isin("0", "1", "2", "3"))
    j = pred.join(held, "id")
    assert j.count() == held.count() == pred.count()
    acc = j.agg(F.avg((F.col("predicted") == F.col("truth")).cast("double"))).collect()[0][0]
    assert acc >= 0.9
    assert j.where((F.col("p_poisonous") < 0) | (F.col("p_poisonous") > 1)).count() == 0


def test_command_latency_quantile_ranks(spark, sf001):
    from mycoflow.functions.dates import seconds_between
    out = commands.command_replay_outcomes(spark, sf001)
    ts = read_table(spark, sf001, "commands").dropDuplicates(["request_id"]).select("request_id", "ts")
    recs = read_table(spark, sf001, "recommendations").select(F.col("id").alias("recommendation_id"), "created_at")
    lat = (out.join(ts, "request_id").join(recs, "recommendation_id")
           .select("outcome", seconds_between(F.col("created_at"), F.col("ts")).alias("s")).collect())
    by = {}
    for r in lat:
        by.setdefault(r["outcome"], []).append(r["s"])
    got = commands.command_latency_by_outcome(spark, sf001).collect()
    assert {r["outcome"] for r in got} == set(by)
    for r in got:
        xs = by[r["outcome"]]
        assert r["commands"] == len(xs)
        for q, v in ((0.5, r["p50_seconds"]), (0.9, r["p90_seconds"]), (0.99, r["p99_seconds"])):
            assert sum(x <= v for x in xs) >= (q - 0.01) * len(xs)
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * len(xs)
