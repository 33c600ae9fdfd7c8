"""Command replay, the interleaved service replay and their streaming forms, checked
against the one-request-at-a-time model in ``sequential_model``."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import sequential_model as model
from mycoflow.operators import replay as rp
from mycoflow.operators import requests as rq
from mycoflow.plans import commands as cmd
from mycoflow.sources import read_table
from mycoflow.streaming import workflow as sw
from mycoflow.streaming.common import read_log_stream


def _rows(path):
    df = pd.read_parquet(path)
    df = df.astype(object).where(df.notna(), None)
    return df.to_dict("records")


def _uuid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def test_replay_example(spark):
    u1, u2, u3, u9, r1 = _uuid(1), _uuid(2), _uuid(3), _uuid(9), _uuid(100)
    users = spark.createDataFrame([(u, "n", f"{u}@x", "h") for u in (u1, u2, u3)],
                                  "id string, user_name string, email string, password string")
    t = dt.datetime(2026, 1, 1)
    recs = spark.createDataFrame([(r1, u1, None, _uuid(500), "pending", None, t, t)],
                                 "id string, from_user_id string, to_user_id string, mushroom_id string, status string, "
                                 "note string, created_at timestamp, updated_at timestamp")
    steps = [(u2, "accept"), (u1, "view"), (u9, "view"), (u2, "VIEW"), (u2, "view"), (u2, "reject"),
             (u3, "accept"), (u2, "bogus")]
    log = spark.createDataFrame(
        [(i + 1, t + dt.timedelta(minutes=i + 1), a, f'{{"recommendationId":"{r1.upper()}","event":"{e}"}}')
         for i, (a, e) in enumerate(steps)], "request_id long, ts timestamp, actor_id string, body string")
    out, hits, passes = rp.replay(rq.decode_commands(log), recs, users, checkpoint=False)
    got = [(r["outcome"], r["status_after"]) for r in out.orderBy("request_id").collect()]
    assert got == [("invalid_transition", "pending"), ("self_recommendation", "pending"),
                   ("unknown_actor", "pending"), ("invalid_event", "pending"), ("applied", "viewed"),
                   ("applied", "rejected"), ("applied", "accepted"), ("terminal", "accepted")]
    snap = rp.snapshot_after(recs, hits, passes).collect()[0]
    assert (snap["status"], snap["to_user_id"]) == ("accepted", u3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_sequential_model(spark, data_root, folder):
    d = str(data_root / folder)
    expected, final = model.replay_commands(_rows(f"{d}/commands.parquet"), _rows(f"{d}/recommendations.parquet"),
                                            _rows(f"{d}/users.parquet"))
    got = {r["request_id"]: (r["recommendation_id"], r["outcome"], r["status_after"])
           for r in cmd.command_replay_outcomes(spark, d).collect()}
    assert got == expected
    snap = {r["id"]: (r["status"], r["to_user_id"]) for r in cmd.command_replay_snapshot(spark, d).collect()}
    assert snap == {k: (v["status"], v["to_user_id"]) for k, v in final.items()}


def test_replay_history_is_stable(spark, sf0001):
    a = {r["id"] for r in cmd.command_replay_history(spark, sf0001).collect()}
    b = {r["id"] for r in cmd.command_replay_history(spark, sf0001).collect()}
    assert a == b
    base = read_table(spark, sf0001, "events_recommendation").count()
    applied = cmd.command_replay_outcomes(spark, sf0001).where("outcome = 'applied'").count()
    assert len(a) == base + applied


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_replay_matches_sequential_model(spark, data_root, folder):
    d = str(data_root / folder)
    r = lambda n: _rows(f"{d}/{n}.parquet")
    expected, state, deleted = model.replay_all(r("signups"), r("deletions"), r("proposals"), r("commands"),
                                                r("users"), r("recommendations"))
    got = {(x["log_name"], x["request_id"]): x["outcome"] for x in cmd.full_request_replay(spark, d).collect()}
    assert got == expected


def _split(spark, src, name, folder, parts):
    """Write a log as several files, in (ts, request_id) order, to stream them one by one."""
    df = read_table(spark, src, name).orderBy("ts", "request_id").toPandas()
    df["ts"] = df["ts"].dt.tz_localize("UTC")
    size = -(-len(df) // parts)
    paths = []
    for i in range(parts):
        p = f"{folder}/{name}-{i}.parquet"
        df.iloc[i * size:(i + 1) * size].to_parquet(p, coerce_timestamps="us", allow_truncated_timestamps=True)
        paths.append(p)
    return paths


def test_stream_replay_equals_batch_across_restart(spark, sf0001, scratch):
    import os
    import shutil
    src = f"{scratch}/in"
    staged = f"{scratch}/staged"
    os.makedirs(src)
    os.makedirs(staged)
    files = _split(spark, sf0001, "commands", staged, 3)
    recs = read_table(spark, sf0001, "recommendations")
    users = read_table(spark, sf0001, "users")
    root = f"{scratch}/out"
    # The stream takes files in modification-time order; give each its own time.
    def land(i):
        dst = shutil.copy(files[i], src)
        os.utime(dst, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    for i in range(2):
        land(i)
    sw.apply_command_stream(read_log_stream(spark, src, "commands", 1, glob="commands-*.parquet"), recs, users, root)
    first = spark.read.parquet(f"{root}/outcomes").count()
    # A restart with one more file processes only the new file.
    land(2)
    sw.apply_command_stream(read_log_stream(spark, src, "commands", 1, glob="commands-*.parquet"), recs, users, root)
    streamed = {r["request_id"]: (r["recommendation_id"], r["outcome"], r["status_after"])
                for r in spark.read.parquet(f"{root}/outcomes").collect()}
    batch = {r["request_id"]: (r["recommendation_id"], r["outcome"], r["status_after"])
             for r in cmd.command_replay_outcomes(spark, sf0001).collect()}
    assert 0 < first < len(batch)
    assert streamed == batch
    hist = spark.read.parquet(f"{root}/history")
    assert hist.count() == sum(1 for v in batch.values() if v[1] == "applied")


def test_signup_and_proposal_streams_equal_batch(spark, sf0001, scratch):
    import os
    from mycoflow.plans import accounts, workflow
    for name, apply, batch_job in (("signups", sw.apply_signup_stream, accounts.signup_outcomes),
                                   ("proposals", sw.apply_proposal_stream, workflow.proposal_outcomes)):
        src = f"{scratch}/{name}"
        os.makedirs(src)
        for i, p in enumerate(_split(spark, sf0001, name, src, 3)):
            os.utime(p, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
        root = f"{scratch}/{name}-out"
        apply(read_log_stream(spark, src, name, 1, glob=f"{name}-*.parquet"),
              read_table(spark, sf0001, "users"), root)
        streamed = {r["request_id"]: r["outcome"] for r in spark.read.parquet(f"{root}/outcomes").collect()}
        batch = {r["request_id"]: r["outcome"] for r in batch_job(spark, sf0001).collect()}
        assert streamed == batch, name


def test_hourly_counts_stream(spark, sf0001):
    from mycoflow.plans import streams
    got = {(r["window_start"], r["event"]): r["commands"] for r in streams.command_stream_hourly_counts(spark, sf0001).collect()}
    dec = rq.decode_commands(read_table(spark, sf0001, "commands"))
    exp = {(r["h"], r["event"]): r["n"] for r in
           dec.groupBy(F.date_trunc("hour", "ts").alias("h"), "event").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == exp


def test_replay_with_missing_sender_and_status(spark):
    u1, u2, ra, rb = _uuid(1), _uuid(2), _uuid(100), _uuid(101)
    users = spark.createDataFrame([(u, "n", f"{u}@x", "h") for u in (u1, u2)],
                                  "id string, user_name string, email string, password string")
    t = dt.datetime(2026, 1, 1)
    # Odd rows: one recommendation without a sender, one without a status.
    recs = spark.createDataFrame([(ra, None, None, _uuid(500), "pending", None, t, t),
                                  (rb, u1, None, _uuid(500), None, None, t, t)],
                                 "id string, from_user_id string, to_user_id string, mushroom_id string, status string, "
                                 "note string, created_at timestamp, updated_at timestamp")
    log = spark.createDataFrame(
        [(1, t, u2, f'{{"recommendationId":"{ra}","event":"view"}}'),
         (2, t, u2, f'{{"recommendationId":"{rb}","event":"view"}}'),
         (3, t + dt.timedelta(seconds=1), u1, f'{{"recommendationId":"{ra}","event":"expire"}}')],
        "request_id long, ts timestamp, actor_id string, body string")
    out, hits, passes = rp.replay(rq.decode_commands(log), recs, users, checkpoint=False)
    got = {r["request_id"]: (r["outcome"], r["status_after"]) for r in out.collect()}
    assert got == {1: ("applied", "viewed"), 2: ("invalid_status", None), 3: ("applied", "expired")}
    snap = {r["id"]: (r["status"], r["to_user_id"]) for r in rp.snapshot_after(recs, hits, passes).collect()}
    assert snap == {ra: ("expired", u1), rb: (None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_replay_final_tables(spark, data_root, folder):
    from mycoflow.operators.service import replay_service
    d = str(data_root / folder)
    r = lambda n: _rows(f"{d}/{n}.parquet")
    expected, state, deleted = model.replay_all(r("signups"), r("deletions"), r("proposals"), r("commands"),
                                                r("users"), r("recommendations"))
    logs = {n: read_table(spark, d, n) for n in rq.LOGS}
    _, users, recs, history = replay_service(logs, read_table(spark, d, "users"),
                                             read_table(spark, d, "recommendations"),
                                             read_table(spark, d, "events_recommendation"))
    snapshot_ids = {x["id"] for x in r("recommendations")}
    got = {x["id"]: (x["status"], x["to_user_id"]) for x in recs.collect() if x["id"] in snapshot_ids}
    assert got == {k: (v["status"], v["to_user_id"]) for k, v in state.items()}
    created = sum(1 for (log, _), o in expected.items() if log == "proposals" and o == "created")
    new_recs = recs.where(~F.col("id").isin(list(snapshot_ids))).collect()
    assert len(new_recs) <= created
    assert all(x["from_user_id"] not in deleted for x in new_recs)
    user_ids = {x["id"] for x in users.collect()}
    assert not (user_ids & deleted)
    inserted = sum(1 for (log, _), o in expected.items() if log == "signups" and o == "inserted")
    assert len(user_ids) == len({x["id"] for x in r("users")} - deleted) + inserted
    kept = {x["id"] for x in recs.collect()}
    orphan = history.join(recs.select(F.col("id").alias("recommendation_id")), "recommendation_id", "left_anti")
    known = snapshot_ids | kept
    assert orphan.where(F.col("recommendation_id").isin(list(known))).count() == 0


def test_stream_reads_a_folder_table(spark, sf0001, scratch):
    # The same log stored the way Spark writes tables: a folder of part files.
    from mycoflow.plans import streams
    import os
    d = f"{scratch}/tables"
    os.makedirs(d)
    for name in ("commands", "recommendations", "users"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{d}/{name}.parquet")
    streamed = {r["request_id"]: r["outcome"] for r in streams.command_stream_replay(spark, d).collect()}
    batch = {r["request_id"]: r["outcome"] for r in cmd.command_replay_outcomes(spark, sf0001).collect()}
    assert streamed == batch


def test_busy_recommendations_replay_like_others(spark, sf0001):
    log, recs, users = (read_table(spark, sf0001, t) for t in ("commands", "recommendations", "users"))
    decoded = rq.decode_commands(log)
    quiet, busy = (rp.replay(decoded, recs, users, busy=n)[0] for n in (10 ** 9, 3))
    assert quiet.count() and sorted(map(str, busy.collect())) == sorted(map(str, quiet.collect()))


def test_packed_ids_take_half_the_room_and_come_back(spark):
    from mycoflow.functions.ids import packed_id, unpacked_id
    ids = [_uuid(7), _uuid(7).upper().replace("0000-4", "000A-4"), "", "a" * 16, _uuid(8) + "\n", "\u00e9", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ids)], "n int, id string").withColumn("p", packed_id(F.col("id")))
    rows = df.select("id", F.length("p").alias("size"), unpacked_id(F.col("p")).alias("back")).orderBy("n").collect()
    assert [r.back for r in rows] == ids and [r["size"] == 16 for r in rows] == [True] + [False] * 6
    dec = rq.decode_commands(spark.createDataFrame([], "request_id long, ts timestamp, actor_id string, body string"))
    none = spark.createDataFrame([], "id string, from_user_id string, to_user_id string, status string")
    assert dict(rp.enrich(dec, none, none)[0].dtypes)["recommendation_id"] == "binary"


def test_outcome_table_is_stored_with_packed_ids(spark, monkeypatch):
    from mycoflow.plans import commands
    uuid = "0b6f1c1e-52f4-4a57-9d0e-3a8f6a1b2c3d"
    ids = [(uuid, uuid), (uuid.upper(), uuid), ("not an id", None), ("", None), (None, None)]
    rows = spark.createDataFrame([(i, None, a, r, "accept", "applied", "accepted") for i, (a, r) in enumerate(ids)],
                                 "request_id long, ts timestamp, actor_id string, recommendation_id string, event string, outcome string, status_after string")
    stored, cut = [], commands.cut_lineage
    monkeypatch.setattr(commands, "_replay_commands", lambda *_: (rows, None, None, None))
    monkeypatch.setattr(commands, "cut_lineage", lambda df: stored.append(dict(df.dtypes)) or cut(df))
    found = commands.replay_outcome_table(spark, "").orderBy("request_id").collect()
    assert [(r.actor_id, r.recommendation_id) for r in found] == ids
    assert [(t["actor_id"], t["recommendation_id"]) for t in stored] == [("binary", "binary")]
