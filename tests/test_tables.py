"""Table maintenance operators: defaults, lookups, compare-and-set, JDBC reading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import sequential_model as model
from mycoflow.operators import workflow as wf
from mycoflow.plans import accounts, workflow
from mycoflow.sources import plan_key_ranges, publish_table, read_jdbc, read_table


def test_fill_defaults_keeps_explicit_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, "hi")], "request_id long, note string")
    out = wf.fill_defaults(df, {"id": "generated_id", "status": "pending", "note": "x"}, kind="recommendation")
    rows = {r["request_id"]: r for r in out.collect()}
    assert rows[1]["note"] is None and rows[2]["note"] == "hi"
    assert rows[1]["status"] == "pending"
    again = {r["request_id"]: r["id"] for r in
             wf.fill_defaults(df, {"id": "generated_id"}, kind="recommendation").collect()}
    assert again == {k: v["id"] for k, v in rows.items()}
    assert len(set(again.values())) == 2


def test_lookup_marks_missing(spark):
    recs = spark.createDataFrame([("r1", "pending")], "id string, status string")
    reqs = spark.createDataFrame([(1, "r1"), (2, "r9"), (3, None)], "request_id long, recommendation_id string")
    got = {r["request_id"]: (r["found"], r["rec_status"]) for r in wf.lookup_recommendations(recs, reqs).collect()}
    assert got == {1: (True, "pending"), 2: (False, None), 3: (False, None)}


def test_compare_and_set(spark):
    recs = spark.createDataFrame([("r1", "pending", None), ("r2", "viewed", "u1"), ("r3", "pending", None)],
                                 "id string, status string, to_user_id string")
    t = dt.datetime(2026, 1, 1)
    ups = spark.createDataFrame([("r1", "pending", "viewed", "u2", t, 1), ("r2", "pending", "viewed", "u3", t, 2),
                                 ("r9", "pending", "viewed", "u3", t, 3)],
                                "id string, expected_status string, status string, to_user_id string, ts timestamp, "
                                "request_id long")
    snap, res = wf.compare_and_set(recs, ups)
    assert {r["id"]: (r["status"], r["to_user_id"]) for r in snap.collect()} == {
        "r1": ("viewed", "u2"), "r2": ("viewed", "u1"), "r3": ("pending", None)}
    assert {r["request_id"]: r["result"] for r in res.collect()} == {1: "applied", 2: "stale", 3: "stale"}


def test_signups_and_proposals_match_sequential_model(spark, sf001):
    rows = lambda n: [r.asDict() for r in read_table(spark, sf001, n).collect()]
    expected, _, _ = model.replay_all(rows("signups"), [], rows("proposals"), [], rows("users"), [])
    sign = {("signups", r["request_id"]): r["outcome"] for r in accounts.signup_outcomes(spark, sf001).collect()}
    props = {("proposals", r["request_id"]): r["outcome"] for r in workflow.proposal_outcomes(spark, sf001).collect()}
    assert {**sign, **props} == expected


def test_read_jdbc_from_embedded_derby(spark, sf0001):
    url = "jdbc:derby:memory:mycoflow_test;create=true"
    users = read_table(spark, sf0001, "users")
    users.write.jdbc(url, "USERS_COPY", mode="overwrite")
    back = read_jdbc(spark, url, "USERS_COPY")
    assert back.count() == users.count()
    parts = read_jdbc(spark, url, "USERS_COPY",
                      predicates=["CAST(\"id\" AS VARCHAR(64)) < '8'", "CAST(\"id\" AS VARCHAR(64)) >= '8'"])
    assert parts.rdd.getNumPartitions() == 2
    assert sorted(r[0] for r in parts.select("id").collect()) == sorted(r[0] for r in users.select("id").collect())


def test_refresh_from_jdbc_source(spark, sf0001, scratch):
    from mycoflow.plans.catalogue import PipelineConfig, refresh_from_config, silver_rows
    url = "jdbc:derby:memory:mycoflow_catalogue;create=true"
    raw = read_table(spark, sf0001, "mushroom")
    raw.write.jdbc(url, "MUSHROOM_SRC", mode="overwrite")
    cfg = PipelineConfig(bronze_path=f"{scratch}/bronze", silver_table="silver_jdbc.mushrooms",
                         warehouse=f"{scratch}/warehouse", jdbc_url=url, source_table="MUSHROOM_SRC",
                         jdbc_key='CAST("id" AS VARCHAR(64))', jdbc_connections=4, as_of="2026-02-01")
    out = refresh_from_config(spark, cfg)
    expected = silver_rows(spark, sf0001, "2026-02-01")
    assert out.count() == expected.count()
    assert out.exceptAll(expected.select(*out.columns)).count() == 0


def test_planned_ranges_give_each_row_once(spark):
    # Made up for the test: a common beginning, a quote, missing and repeated keys.
    keys = [f"019b-{i:04d}" for i in range(300)] + ["it's"] * 50 + ["", "Z", None, None]
    url = "jdbc:derby:memory:mycoflow_ranges;create=true"
    spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "id string, n long").write.jdbc(url, "KEYS", mode="overwrite")
    ranges = plan_key_ranges(spark, url, "KEYS", 'CAST("id" AS VARCHAR(64))', 5)
    parts = read_jdbc(spark, url, "KEYS", predicates=ranges)
    assert sorted(r["n"] for r in parts.collect()) == list(range(len(keys)))
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 150


def test_a_stopped_publish_leaves_the_old_table(spark, scratch):
    name = "versions_test.items"
    old = spark.createDataFrame([(1, "a"), (2, "b")], "n long, day string")
    publish_table(old, name, "day", location=scratch)
    broken = old.withColumn("n", F.when(F.col("n") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("n")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        publish_table(broken, name, "day", location=scratch)
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "a"), (2, "b")]
    new = publish_table(spark.createDataFrame([(3, "b"), (4, "c")], "n long, day string"), name, "day", location=scratch)
    assert sorted(map(tuple, new.collect())) == [(3, "b"), (4, "c")]
    assert spark.table(name).where("day = 'a'").count() == 0
    wider = publish_table(spark.createDataFrame([(5, "x", "d")], "n long, more string, day string"), name, "day", location=scratch)
    assert wider.columns == ["n", "more", "day"] and wider.count() == 1
