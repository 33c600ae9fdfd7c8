"""Jobs that extend or change stored tables: every change shows, and reruns add nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mycoflow.operators import workflow as wf
from mycoflow.plans import commands, workflow
from mycoflow.sources import extend_table, read_table
from mycoflow.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 3, 1)
NAMES = ("users", "recommendations", "events_recommendation", "proposals", "commands")


def copy_tables(spark, source, target, **changed):
    for name in NAMES:
        changed.get(name, read_table(spark, source, name)).write.parquet(f"{target}/{name}.parquet")


def test_history_follows_its_input(spark, sf0001, scratch):
    history = read_table(spark, sf0001, "events_recommendation")
    more = history.limit(5).withColumn("id", F.concat(F.lit("new-"), "id"))
    copy_tables(spark, sf0001, scratch, events_recommendation=history.unionByName(more))
    for job in (workflow.history_after_proposals, commands.command_replay_history):
        before, after = job(spark, sf0001), job(spark, scratch)
        assert after.count() == before.count() + 5 > history.count() + 5
        assert more.join(after, list(more.columns), "left_anti").count() == 0
        assert after.exceptAll(before.unionByName(more)).count() == 0


def test_extending_again_adds_no_second_copy(spark, scratch):
    kind = "id string, v int"
    current, new = spark.createDataFrame([("a", 1), ("b", 2)], kind), spark.createDataFrame([("b", 9), ("c", 3)], kind)
    once = extend_table(current, new, f"{scratch}/once")
    twice = extend_table(once, new, f"{scratch}/twice")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("a", 1), ("b", 2), ("c", 3)]


def test_one_of_two_updates_is_applied(spark):
    recs = spark.createDataFrame([("r1", "pending", None)], "id string, status string, to_user_id string")
    updates = spark.createDataFrame([("r1", "pending", "viewed", "u1", 2), ("r1", "pending", "expired", "u2", 1),
                                     ("r1", "pending", "expired", "u2", 1), (None, "pending", "expired", "u2", 1)],
                                    "id string, expected_status string, status string, to_user_id string, request_id long")
    snapshot, results = wf.compare_and_set(recs, updates)
    assert [tuple(r) for r in snapshot.collect()] == [("r1", "expired", "u2")]
    assert sorted((r.request_id, r.result) for r in results.collect()) == [(1, "applied"), (1, "stale"), (1, "stale"), (2, "stale")]


def test_idle_recommendations_expire_once(spark, scratch):
    def rec(name, status, created):
        return (name, "u1", None, "m1", status, None, created, created)

    old, fresh = DAY - dt.timedelta(days=30), DAY - dt.timedelta(days=29)
    recs = [rec("idle", "pending", old), rec("seen", "viewed", old), rec("active", "pending", old), rec("young", "pending", fresh)]
    history = [("h1", "active", "pending", fresh), ("h2", "other", "viewed", DAY)]
    spark.createDataFrame(recs, SCHEMAS["recommendations"]).write.parquet(f"{scratch}/recommendations.parquet")
    spark.createDataFrame(history, SCHEMAS["events_recommendation"]).write.parquet(f"{scratch}/events_recommendation.parquet")
    found = workflow.stale_recommendation_expiry(spark, scratch)
    assert {r.id: r.status for r in found.collect()} == {"idle": "expired", "seen": "viewed", "active": "pending", "young": "pending"}
    root = found.inputFiles()[0].rsplit("/", 2)[0]
    added = read_table(spark, root, "events_recommendation").where("status = 'expired'").collect()
    assert [(r.recommendation_id, r.created_at) for r in added] == [("idle", DAY)]
    again = workflow.stale_recommendation_expiry(spark, root)
    assert again.exceptAll(found).count() == 0
    root = again.inputFiles()[0].rsplit("/", 2)[0]
    assert read_table(spark, root, "events_recommendation").count() == len(history) + 1


def test_without_history_nothing_expires(spark, sf0001, scratch):
    copy_tables(spark, sf0001, scratch, events_recommendation=spark.createDataFrame([], SCHEMAS["events_recommendation"]))
    recs = read_table(spark, sf0001, "recommendations")
    assert workflow.stale_recommendation_expiry(spark, scratch).exceptAll(recs).count() == 0
