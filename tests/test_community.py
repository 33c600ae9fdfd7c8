"""Trust, broken histories and restores on small tables made up for the tests, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mycoflow.functions.statuses import TRANSITIONS
from mycoflow.operators import community, restore

T0 = dt.datetime(2026, 1, 1)
HISTORY = "id string, recommendation_id string, status string, created_at timestamp"
STEPS = {(a, b) for (a, _), b in TRANSITIONS.items()}


def explained(rows) -> bool:
    """Whether some order of the (time, status) rows is a run of the workflow."""
    return any(p[0][1] == "pending" and all(a[0] <= b[0] and (a[1], b[1]) in STEPS for a, b in zip(p, p[1:]))
               for p in permutations(rows))


def test_unexplained_histories(spark):
    rng = random.Random(3)
    runs = [["pending", "viewed", "rejected", "accepted"], ["pending", "expired"], ["pending", "viewed", "expired"]]
    rows, expected = [], {}
    for n in range(400):
        statuses = rng.choice(runs)[:rng.randrange(1, 5)]
        times = sorted(rng.randrange(4) for _ in statuses)
        if n % 2:
            statuses = [rng.choice([s, s, s, "viewed", "accepted", "Pending"]) for s in statuses]
            rng.shuffle(times)
        own = list(zip(times, statuses))
        rows += [(f"{n}-{i}", str(n), s, T0 + dt.timedelta(hours=t)) for i, (t, s) in enumerate(own)]
        if not explained(own):
            broken = min(t for t, _ in own if not explained([r for r in own if r[0] <= t]))
            expected[str(n)] = len(own), T0 + dt.timedelta(hours=broken)
    found = community.unexplained_histories(spark.createDataFrame(rows, HISTORY)).collect()
    assert {r.recommendation_id: (r.entries, r.broken_at) for r in found} == expected
    assert len(found) == len(expected) > 50


def _trust(users, recs):
    place = {u: i for i, u in enumerate(users)}
    votes = np.zeros((len(users), len(users)))
    for sender, recipient, status in recs:
        if status == "accepted" and sender != recipient and sender in place and recipient in place:
            votes[place[sender], place[recipient]] += 1
    cast = votes.sum(axis=0)
    shares = np.where(cast > 0, votes / np.maximum(cast, 1), 1 / len(users))
    return dict(zip(users, np.linalg.solve(np.eye(len(users)) - 0.85 * shares, np.full(len(users), 0.15))))


@pytest.mark.parametrize("ring", [False, True])
def test_trust_scores(spark, ring):
    rng = random.Random(4)
    users = [f"u{i}" for i in range(40)]
    recs = [(rng.choice(users[:15] + ["gone"]), rng.choice([*users, None]), rng.choice(["accepted", "pending"])) for _ in range(150)]
    if ring:  # two users who vote only for each other keep what they are given
        recs = [r for r in recs if not {"u0", "u1"} & set(r)] + [("u0", "u1", "accepted"), ("u1", "u0", "accepted"), ("u0", "u5", "accepted")]
    found = community.trust_scores(spark.createDataFrame([(u,) for u in users], "id string"),
                                   spark.createDataFrame(recs, "from_user_id string, to_user_id string, status string")).collect()
    assert {r.user_id: r.trust for r in found} == pytest.approx(_trust(users, recs), rel=1e-3)


def test_trust_takes_no_more_steps_for_more_users(spark, monkeypatch):
    written, write = [], community.cut_lineage
    monkeypatch.setattr(community, "cut_lineage", lambda df: written.append(1) or write(df))
    tables = []
    for copies in (1, 500):
        users = spark.range(copies * 2).select(F.col("id").cast("string").alias("id"))
        recs = spark.range(copies * 2).select(F.col("id").cast("string").alias("from_user_id"), F.lit("accepted").alias("status"),
                                              F.col("id").bitwiseXOR(F.lit(1)).cast("string").alias("to_user_id"))
        written.clear()
        assert {round(r.trust, 6) for r in community.trust_scores(users, recs, tolerance=0.01).collect()} == {1.0}
        tables.append(len(written))
    assert tables[0] == tables[1]


def test_trust_without_votes_or_users(spark):
    users, recs = spark.createDataFrame([("a",), ("b",)], "id string"), spark.createDataFrame([], "from_user_id string, to_user_id string, status string")
    assert {tuple(r) for r in community.trust_scores(users, recs).collect()} == {("a", 1.0), ("b", 1.0)}
    assert community.trust_scores(users.limit(0), recs).collect() == []


def test_recommendations_without_recipient_spread_in_a_restore(spark):
    users = spark.createDataFrame([("a",)], "id string")
    recs = spark.createDataFrame([(str(i), "a", None, "pending") for i in range(200)], "id string, from_user_id string, to_user_id string, status string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        tasks = restore.judged_recommendations(recs, users).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 100


def test_restore_sets_faulty_rows_aside_and_repeats(spark, scratch):
    users = spark.createDataFrame([("a", "x@y", "p"), ("b", "x@y", "p"), ("c", "z@y", "p" * 256), ("d", "z@y", "p" * 255)],
                                  "id string, email string, password string")
    recs = spark.createDataFrame([("1", "a", "d", "pending"), ("2", "a", "a", "pending"), ("3", "b", None, "pending"),
                                  ("4", "a", None, "odd"), ("5", "a", "c", "s" * 21)],
                                 "id string, from_user_id string, to_user_id string, status string")
    history = spark.createDataFrame([("h1", "1", "pending", T0), ("h2", "3", "pending", T0), ("h3", "9", "s" * 21, T0), ("h4", None, "viewed", T0)], HISTORY)
    done = restore.restore(users, recs, history, f"{scratch}/one")
    refused = {r.id: r.rule for _, rows in done.values() for r in rows.select("id", "rule").collect()}
    assert refused == {"b": "unique", "c": "length", "2": "check", "3": "foreign_key", "5": "length", "h2": "foreign_key", "h3": "length"}
    loaded = [rows for rows, _ in done.values()]
    assert sorted(loaded[1].collect()) == sorted(recs.where("id in ('1', '4')").collect())
    again = restore.restore(*loaded, f"{scratch}/two")
    assert all(rows.isEmpty() for _, rows in again.values())
