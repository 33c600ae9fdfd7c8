"""Property tests: random small workloads replayed by Spark equal the sequential model,
and bulk changes keep the tables' constraints."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import sequential_model as model
from mycoflow.operators import replay as rp
from mycoflow.operators import requests as rq
from mycoflow.operators.constraints import audit
from mycoflow.plans import accounts, workflow
from mycoflow.sources import read_table

USERS = [f"00000000-0000-4000-8000-{i:012d}" for i in range(1, 5)]
RECS = [f"00000000-0000-4000-9000-{i:012d}" for i in range(1, 4)]
T0 = dt.datetime(2026, 1, 1)

command = st.tuples(
    st.integers(0, 20),                                            # seconds after T0 (ties allowed)
    st.sampled_from(USERS + [None, "00000000-0000-4000-8000-000000000099"]),   # actor
    st.sampled_from(RECS + ["00000000-0000-4000-9000-000000000099"]),          # recommendation
    st.sampled_from(["view", "accept", "reject", "expire", "View", "", "archive"]),
    st.booleans())                                                 # well-formed body
start_status = st.sampled_from(["pending", "viewed", "rejected", "accepted", "expired", "archived"])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(cmds=st.lists(command, min_size=1, max_size=25), statuses=st.lists(start_status, min_size=3, max_size=3),
       senders=st.lists(st.sampled_from(USERS), min_size=3, max_size=3))
def test_replay_equals_sequential_model(spark, cmds, statuses, senders):
    users = [{"id": u, "user_name": "n", "email": f"{u}@x", "password": "h"} for u in USERS[:3]]
    recs = [{"id": r, "from_user_id": s, "to_user_id": None, "mushroom_id": RECS[0], "status": st_,
             "note": None, "created_at": T0, "updated_at": T0} for r, s, st_ in zip(RECS, senders, statuses)]
    log = []
    for i, (sec, actor, rec, event, ok) in enumerate(cmds):
        body = f'{{"recommendationId":"{rec}","event":"{event}"}}' if ok else f'{{"recommendationId":"{rec}"'
        log.append({"request_id": i + 1, "ts": T0 + dt.timedelta(seconds=sec), "actor_id": actor, "body": body})
    expected, final = model.replay_commands(log, recs, users)
    users_df = spark.createDataFrame(users, "id string, user_name string, email string, password string")
    recs_df = spark.createDataFrame(recs, "id string, from_user_id string, to_user_id string, mushroom_id string, "
                                          "status string, note string, created_at timestamp, updated_at timestamp")
    log_df = spark.createDataFrame(log, "request_id long, ts timestamp, actor_id string, body string")
    out, hits, passes = rp.replay(rq.decode_commands(log_df), recs_df, users_df, checkpoint=False)
    got = {r["request_id"]: (r["recommendation_id"], r["outcome"], r["status_after"]) for r in out.collect()}
    assert got == expected
    snap = {r["id"]: (r["status"], r["to_user_id"]) for r in rp.snapshot_after(recs_df, hits, passes).collect()}
    assert snap == {k: (v["status"], v["to_user_id"]) for k, v in final.items()}


def test_bulk_changes_keep_constraints(spark, sf001):
    users = read_table(spark, sf001, "users")
    recs = read_table(spark, sf001, "recommendations")
    hist = read_table(spark, sf001, "events_recommendation")
    base = {"users": users, "recommendations": recs, "events_recommendation": hist}
    keys = ["table_name", "row_id", "rule", "column_name"]
    after_sign = {**base, "users": accounts.users_after_signups(spark, sf001)}
    assert audit(after_sign).join(audit(base), keys, "left_anti").count() == 0
    after_del = {"users": accounts.users_after_deletions(spark, sf001),
                 "recommendations": accounts.recommendations_after_deletions(spark, sf001),
                 "events_recommendation": accounts.history_after_deletions(spark, sf001)}
    # Deleting users may orphan recommendations whose sender was already missing; no
    # other new violation may appear.
    new = audit(after_del).join(audit(base), keys, "left_anti")
    assert new.where(F.col("rule") != "foreign_key").count() == 0
    after_prop = {**base, "recommendations": workflow.recommendations_after_proposals(spark, sf001),
                  "events_recommendation": workflow.history_after_proposals(spark, sf001)}
    new = audit(after_prop).join(audit(base), keys, "left_anti")
    assert new.where(F.col("rule").isin("primary_key", "not_null", "check", "length")).count() == 0


request = st.one_of(
    st.tuples(st.just("signups"), st.integers(0, 30), st.sampled_from(["a@x", "b@x", "A@x", "u1@x", "u2@x"]),
              st.booleans()),
    st.tuples(st.just("deletions"), st.integers(0, 30), st.sampled_from(USERS + ["me", USERS[0].upper()]),
              st.just(True)),
    st.tuples(st.just("proposals"), st.integers(0, 30), st.sampled_from(USERS + [None]), st.booleans()),
    st.tuples(st.just("commands"), st.integers(0, 30),
              st.tuples(st.sampled_from(USERS + [None]), st.sampled_from(RECS),
                        st.sampled_from(["view", "accept", "reject", "expire", "bad"])),
              st.booleans()))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(reqs=st.lists(request, min_size=1, max_size=30),
       senders=st.lists(st.sampled_from(USERS), min_size=3, max_size=3),
       recipients=st.lists(st.sampled_from(USERS + [None]), min_size=3, max_size=3))
def test_service_replay_equals_sequential_model(spark, reqs, senders, recipients):
    from mycoflow.operators.service import replay_service
    # Accounts and requests below are made up for the test; passwords are placeholders.
    users = [{"id": u, "user_name": "n", "email": f"u{i + 1}@x", "password": "h"} for i, u in enumerate(USERS[:3])]
    recs = [{"id": r, "from_user_id": s, "to_user_id": t if t != s else None, "mushroom_id": RECS[0],
             "status": "pending", "note": None, "created_at": T0, "updated_at": T0}
            for r, s, t in zip(RECS, senders, recipients)]
    logs = {"signups": [], "deletions": [], "proposals": [], "commands": []}
    for i, (kind, sec, arg, ok) in enumerate(reqs):
        row = {"request_id": 1000 * (list(logs).index(kind) + 1) + i, "ts": T0 + dt.timedelta(seconds=sec)}
        if kind == "signups":
            row["body"] = f'{{"userName":"n","email":"{arg}","password":"h"}}' if ok else '{"userName":"n"}'
        elif kind == "deletions":
            row["user_id"] = arg
        elif kind == "proposals":
            row["actor_id"] = arg
            row["body"] = (f'{{"fromUserId":"{USERS[0]}","mushroomId":"{RECS[0]}"}}' if ok else '{"fromUserId":1}')
        else:
            actor, rec, event = arg
            row["actor_id"] = actor
            row["body"] = f'{{"recommendationId":"{rec}","event":"{event}"}}' if ok else "{"
        logs[kind].append(row)
    expected, state, deleted = model.replay_all(logs["signups"], logs["deletions"], logs["proposals"],
                                                logs["commands"], users, recs)
    schemas = {"signups": "request_id long, ts timestamp, body string",
               "deletions": "request_id long, ts timestamp, user_id string",
               "proposals": "request_id long, ts timestamp, actor_id string, body string",
               "commands": "request_id long, ts timestamp, actor_id string, body string"}
    frames = {k: spark.createDataFrame(v, schemas[k]) for k, v in logs.items()}
    users_df = spark.createDataFrame(users, "id string, user_name string, email string, password string")
    recs_df = spark.createDataFrame(recs, "id string, from_user_id string, to_user_id string, mushroom_id string, "
                                          "status string, note string, created_at timestamp, updated_at timestamp")
    hist_df = spark.createDataFrame([], "id string, recommendation_id string, status string, created_at timestamp")
    outcomes, _, final_recs, _ = replay_service(frames, users_df, recs_df, hist_df)
    got = {(r["log_name"], r["request_id"]): r["outcome"] for r in outcomes.collect()}
    assert got == expected
    kept = {r["id"]: (r["status"], r["to_user_id"]) for r in final_recs.collect() if r["id"] in set(RECS)}
    assert kept == {k: (v["status"], v["to_user_id"]) for k, v in state.items()}
