"""Reports on small tables made up for the tests, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from statistics import median

from mycoflow.operators import reports
from mycoflow.plans import commands, workflow
from mycoflow.plans.reports import command_retry_report, open_recommendation_risks
from mycoflow.sources import read_table

T0 = dt.datetime(2026, 1, 1)


def test_retry_report(spark):
    rng = random.Random(1)
    sent = [(i, rng.randrange(6), rng.choice([1, 2, None]), T0 + dt.timedelta(milliseconds=rng.choice([0, 1, 59_999, 60_000, 61_000, rng.randrange(300_000)])))
            for i in range(150)]
    requests = [(i, i != 5, "r1" if i % 2 else "r2", "view") for i in range(6)]
    found = reports.retry_report(spark.createDataFrame(sent, "attempt_id long, request_id long, client_id long, sent_at timestamp"),
                                 spark.createDataFrame(requests, "request_id long, valid boolean, recommendation_id string, event string"))
    groups = {}
    for _, request, client, at in sent:
        if client is not None and requests[request][1]:
            groups.setdefault((client, requests[request][2], "view"), []).append((at, request))
    expected = {}
    for key, rows in groups.items():
        ids = {r for _, r in rows}
        peak = max(sum(t <= at < t + dt.timedelta(seconds=60) for at, _ in rows) for t, _ in rows)
        if len(rows) > 1:
            expected[key] = (len(rows), len(ids), len(ids) - 1, len(rows) - len(ids), peak)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected


def test_exact_median(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice([rng.uniform(-3, 3), 1.5, 7.0])) for k in "abc" for _ in range(rng.randrange(1, 60))] + [("d", 2.0), ("d", 9.5)]
    found = {r.k: r["median"] for r in reports.exact_median(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    assert found == {k: median(v for key, v in rows if key == k) for k in "abcd"}


def test_open_risks(spark):
    mushrooms = [("m1", "e", "x", "s", "n", "t"), ("m2", "p", "x", "s", "n", "yes"), ("m3", "p", "x", "s", "n", "f"), ("m4", "e", "x", "s", "n", "1")]
    recs = [("a", "m1", "pending"), ("b", "m2", "viewed"), ("c", "m3", "rejected"), ("d", "m1", "accepted"), ("e", "none", "pending")]
    found = reports.open_risks(
        spark.createDataFrame(recs, "id string, mushroom_id string, status string"),
        spark.createDataFrame(mushrooms, "id string, class string, cap_shape string, cap_surface string, cap_color string, bruises string"),
        spark.createDataFrame([("m1", 2.5)], "mushroom_id string, max_toxicity double"))
    assert {r.id: tuple(r)[2:] for r in found.collect()} == {
        "a": ("edible", 2.5, 2, 1), "b": ("poisonous", None, 2, 0), "c": ("poisonous", None, 0, 0), "e": ("missing", None, None, None)}


def test_jobs_cover_their_tables(spark, sf0001):
    assert command_retry_report(spark, sf0001).where("attempts < 2 or peak_minute > attempts or retries < 0").count() == 0
    still_open = read_table(spark, sf0001, "recommendations").where("status in ('pending', 'viewed', 'rejected')")
    assert open_recommendation_risks(spark, sf0001).count() == still_open.count()


def test_command_dashboards(spark, sf0001):
    outcomes = commands.command_replay_outcomes(spark, sf0001).collect()
    log = {r.request_id: r for r in read_table(spark, sf0001, "commands").collect()}
    days, actors, targets = {}, {}, {}
    for r in outcomes:
        request, applied = log[r.request_id], r.outcome == "applied"
        key = (request.ts.date(), r.outcome)
        days[key] = days.get(key, 0) + 1
        if request.actor_id is not None:
            actors.setdefault(request.actor_id, []).append((applied, r.recommendation_id))
        if r.recommendation_id is not None:
            targets.setdefault(r.recommendation_id, []).append(applied)
    assert {(r.day, r.outcome): r.commands for r in commands.daily_command_outcomes(spark, sf0001).collect()} == days
    assert {r.actor_id: tuple(r)[1:] for r in commands.actor_outcome_profile(spark, sf0001).collect()} == {
        a: (len(x), sum(ok for ok, _ in x), sum(not ok for ok, _ in x), len({t for _, t in x} - {None})) for a, x in actors.items()}
    top = sorted(targets.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
    assert [tuple(r) for r in sorted(commands.busiest_recommendations(spark, sf0001).collect())] == [
        (i, t, len(x), sum(x)) for i, (t, x) in enumerate(top, 1)]


def test_json_shapes(spark, odd):
    recs = {r.id: r for r in read_table(spark, odd, "recommendations").collect()}
    tags = {"viewed": ("Active", "Viewed"), "rejected": ("Active", "Rejected"), "accepted": ("Terminal", "Accepted"), "expired": ("Terminal", "Expired")}
    for r in workflow.recommendation_json_export(spark, odd).collect():
        s = recs[r.id]
        assert json.loads(r.doc) == {"id": s.id, "fromUserId": s.from_user_id, "toUserId": s.to_user_id, "mushroomId": s.mushroom_id,
                                     "status": s.status, "note": s.note}
    for r in workflow.recommendation_response_export(spark, odd).collect():
        s = recs[r.id]
        tag, contents = tags.get(s.status, ("Active", "Pending"))
        assert json.loads(r.doc) == {"recommendationId": s.id, "fromUserId": s.from_user_id, "toUserId": s.to_user_id,
                                     "mushroomId": s.mushroom_id, "status": {"tag": tag, "contents": contents}, "note": s.note}
    history = {(r.id, r.recommendation_id, r.status) for r in read_table(spark, odd, "events_recommendation").collect()}
    docs = [json.loads(r.doc) for r in workflow.history_json_export(spark, odd).collect()]
    assert {(d["id"], d["recommendationId"], d["status"]) for d in docs} == history and all(len(d) == 3 for d in docs)
