"""Column functions and small operators on rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mycoflow.functions.codes import decode, parse_boolean
from mycoflow.functions.names import sanitize_name, sanitized_names
from mycoflow.functions.statuses import TRANSITIONS, longest_path, next_status, status_kind
from mycoflow.operators import accounts as ac
from mycoflow.operators import requests as rq
from mycoflow.operators.paging import page


@pytest.mark.parametrize("raw,clean", [
    ("Cap-Shape", "cap_shape"), ("  Cap  Color ", "cap_color"), ("a__b", "a_b"), ("bruises?", "bruises_"),
    ("1st", "1st"), ("X", "_x"), ("7", "7"), ("%%", "__"), ("año", "a_o"), ("Gill-Color", "gill_color")])
def test_sanitize_name(raw, clean):
    assert sanitize_name(raw) == clean


def test_sanitize_collision_fails():
    with pytest.raises(ValueError):
        sanitized_names(["Cap Shape", "cap_shape"])


def test_decoders(spark):
    df = spark.createDataFrame([("e",), ("s",), ("k",), ("X",), ("",), (None,), ("convex",)], "c string")
    out = df.select(decode("class", F.col("c")).alias("cl"), decode("cap_shape", F.col("c")).alias("sh"),
                    decode("cap_surface", F.col("c")).alias("su"), decode("cap_color", F.col("c")).alias("co")).collect()
    assert [tuple(r) for r in out] == [
        ("edible", "bell", "grooves", "red"), ("unknown", "sunken", "smooth", "unknown"),
        ("unknown", "knobbed", "grooves", "black"), ("unknown", "bell", "grooves", "unknown"),
        ("unknown", "bell", "grooves", "unknown"), ("unknown", "bell", "grooves", "unknown"),
        ("unknown", "bell", "grooves", "unknown")]


def test_parse_boolean(spark):
    vals = ["t", "true", "yes", "1", "y", "f", "false", "no", "0", "n", "maybe", "", None, "T", "TRUE", " t"]
    df = spark.createDataFrame([(v,) for v in vals], "b string")
    plain = [r[0] for r in df.select(parse_boolean("b")).collect()]
    loose = [r[0] for r in df.select(parse_boolean("b", normalize=True)).collect()]
    assert plain == [True] * 5 + [False] * 11
    assert loose == [True] * 5 + [False] * 8 + [True] * 3


def test_paging(spark):
    df = spark.createDataFrame([(f"id{i:02d}",) for i in range(1, 13)], "id string")
    ids = lambda d: [r["id"] for r in d.collect()]
    assert ids(page(df)) == [f"id{i:02d}" for i in range(1, 11)]
    assert ids(page(df, offset=10)) == ["id11", "id12"]
    assert ids(page(df, offset=12)) == [] and ids(page(df, limit=0)) == []
    with pytest.raises(ValueError):
        page(df, limit=-1)
    with pytest.raises(ValueError):
        page(df, offset=-1)


def test_deep_pages_equal_a_full_sort(spark, monkeypatch):
    from mycoflow.operators import paging
    keys = [None, None, "", "é", "ab", "AB", "Ab"] + [f"{i * 7919 % 1000:03x}-x" for i in range(1000)] + ["same"] * 40 + ["same2"]
    df = spark.createDataFrame([(k,) for k in keys], "id string").repartition(5)
    expected = [r[0] for r in df.orderBy(F.lower("id"), "id").collect()]
    monkeypatch.setattr(paging, "RANGE_ROWS", 20)
    for offset in (21, 400, 555, 1020, 1040, 1046, 1047, 5000):
        assert [r[0] for r in paging.page(df, offset=offset).collect()] == expected[offset:offset + 10]
    assert [r[0] for r in paging.page(df, offset=30, limit=900).collect()] == expected[30:930]


def test_signup_emails_case_sensitive(spark):
    users = spark.createDataFrame([("u1", "a", "a@x", "h")], "id string, user_name string, email string, password string")
    t = dt.datetime(2026, 1, 1)
    # Sign-up bodies made up for the test; the password values are placeholders, not real hashes.
    bodies = ['{"userName":"a","email":"a@x","password":"h"}', '{"userName":"b","email":"b@x","password":"h"}',
              '{"userName":"c","email":"b@x","password":"h"}', '{"userName":"d","email":"B@x","password":"h"}',
              '{"userName":"e","email":null,"password":"h"}', '{"userName":"f","email":"c@x"']
    log = spark.createDataFrame([(i + 1, t + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
                                + [(2, t + dt.timedelta(seconds=1), bodies[1])], "request_id long, ts timestamp, body string")
    out = ac.signup_outcomes(rq.decode_signups(log), users)
    got = {r["request_id"]: r["outcome"] for r in out.collect()}
    assert got == {1: "duplicate_email", 2: "inserted", 3: "duplicate_email", 4: "inserted",
                   5: "bad_request", 6: "bad_request"}


def test_cascade(spark):
    recs = spark.createDataFrame([("r1", "u1", "u2"), ("r2", "u2", "u3"), ("r3", "u1", None)],
                                 "id string, from_user_id string, to_user_id string")
    deleted = spark.createDataFrame([("u2",)], "id string")
    assert sorted(r["id"] for r in ac.cascade_recommendations(recs, deleted).collect()) == ["r3"]
    assert sorted(r["id"] for r in ac.removed_recommendations(recs, deleted).collect()) == ["r1", "r2"]
    nobody = spark.createDataFrame([("u9",)], "id string")
    assert ac.cascade_recommendations(recs, nobody).count() == 3


def test_state_machine(spark):
    assert longest_path() == 3
    with pytest.raises(ValueError):
        longest_path({("a", "x"): "b", ("b", "y"): "a"})
    statuses = ["pending", "viewed", "rejected", "accepted", "expired"]
    events = ["view", "accept", "reject", "expire"]
    pairs = [(s, e) for s in statuses for e in events]
    df = spark.createDataFrame(pairs, "s string, e string")
    got = {(r["s"], r["e"]): r["n"] for r in df.select("s", "e", next_status(F.col("s"), F.col("e")).alias("n")).collect()}
    assert got == {p: TRANSITIONS.get(p) for p in pairs}
    kinds = spark.createDataFrame([(s,) for s in statuses + ["Pending", "", None]], "s string")
    assert [r[0] for r in kinds.select(status_kind(F.col("s"))).collect()] == \
        ["active"] * 3 + ["terminal"] * 2 + [None] * 3


def test_uuid_checks(spark):
    d = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), v) for v in
                               ["F7440F57-8118-44BC-846B-836E1FFA6895", "f7440f57-8118-44bc-846b-836e1ffa", "me"]],
                              "request_id long, ts timestamp, user_id string")
    d = d.withColumn("request_id", F.monotonically_increasing_id())
    got = sorted((r["valid"], r["user_id"]) for r in rq.decode_deletions(d).collect())
    assert got == [(False, None), (False, None), (True, "f7440f57-8118-44bc-846b-836e1ffa6895")]


def test_shape_and_decoder_dispatch(spark):
    from mycoflow.operators.records import to_json_records
    users = spark.createDataFrame([("u1", " Añа ", "A@x", "hash")], "id string, user_name string, email string, password string")
    import json
    doc = json.loads(to_json_records(users, "user").collect()[0]["doc"])
    assert doc == {"id": "u1", "username": " Añа ", "email": "A@x"}
    with pytest.raises(ValueError):
        to_json_records(users, "nope")
    with pytest.raises(ValueError):
        rq.decode_requests(users, "nope")


def test_table_level_decoders(spark):
    from mycoflow.functions.codes import decode_cap_color, decode_cap_shape, decode_cap_surface, decode_class
    df = spark.createDataFrame([("e", "k", "y", "l"), ("z", None, "", "N")],
                               "class string, cap_shape string, cap_surface string, cap_color string")
    out = decode_cap_color(decode_cap_surface(decode_cap_shape(decode_class(df)))).collect()
    assert [tuple(r) for r in out] == [("edible", "knobbed", "scaly", "light_brown"),
                                       ("unknown", "bell", "grooves", "unknown")]
    strict = decode_cap_shape(df, default="unknown").collect()
    assert strict[1]["cap_shape"] == "unknown"


def test_json_field_helpers(spark):
    from mycoflow.functions.jsonfields import json_number_field, json_string_field
    df = spark.createDataFrame([('{"n": "2.5", "s": "x"}',), ('{"n": 3, "s": 1}',), (None,)], "t string")
    got = [(r[0], r[1]) for r in df.select(json_number_field(F.col("t"), "n"), json_string_field(F.col("t"), "s")).collect()]
    assert got == [(2.5, "x"), (3.0, None), (None, None)]
