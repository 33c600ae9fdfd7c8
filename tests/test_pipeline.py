"""Bronze and silver round trips, reruns, previews, exports and request quarantine."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from mycoflow.plans import accounts, catalogue, requests
from mycoflow.sources import read_table


def test_bronze_rerun_replaces(spark, sf0001, scratch):
    src = read_table(spark, sf0001, "mushroom")
    catalogue.load_bronze(src, f"{scratch}/bronze", "2026-01-01")
    back = catalogue.load_bronze(src, f"{scratch}/bronze", "2026-01-02")
    assert back.count() == src.count()
    assert {r[0] for r in back.select("ingestion_date").distinct().collect()} == {dt.date(2026, 1, 2)}
    assert back.columns == src.columns + ["ingestion_date"]
    assert back.drop("ingestion_date").exceptAll(src).count() == 0


def test_refresh_publishes_silver(spark, sf0001, scratch):
    out = catalogue.run_pipeline(spark, read_table(spark, sf0001, "mushroom"), f"{scratch}/bronze",
                                 "silver.mushrooms", "2026-03-01", location=f"{scratch}/warehouse")
    again = catalogue.run_pipeline(spark, read_table(spark, sf0001, "mushroom"), f"{scratch}/bronze",
                                   "silver.mushrooms", "2026-03-01", location=f"{scratch}/warehouse")
    assert again.count() == out.count() == read_table(spark, sf0001, "mushroom").count()
    assert again.select("id").distinct().count() == again.count()
    assert dict(again.dtypes)["bruises"] == "boolean"
    preview = catalogue.silver_preview(spark, sf0001, as_of="2026-03-01")
    n = min(100, again.count())
    assert preview.count() == n and preview.select("id").distinct().count() == n
    assert preview.join(again, list(again.columns), "left_anti").count() == 0


def test_silver_fails_on_name_collision(spark, scratch):
    df = spark.createDataFrame([("1", "e", "b")], "id string, `Cap Shape` string, cap_shape string")
    with pytest.raises(ValueError):
        catalogue.cat.clean_catalogue(df, "2026-01-01")


def test_json_exports_round_trip(spark, sf0001):
    docs = catalogue.mushroom_json_export(spark, sf0001)
    raw = {r["id"]: r for r in read_table(spark, sf0001, "mushroom").collect()}
    for r in docs.collect():
        d = json.loads(r["doc"])
        src = raw[r["id"]]
        assert set(d) == {"id", "class", "capShape", "capSurface", "capColor", "season"}
        assert (d["class"], d["capShape"], d["season"]) == (src["class"], src["cap_shape"], src["season"])
    users = accounts.user_json_export(spark, sf0001)
    assert users.count() == read_table(spark, sf0001, "users").count()
    assert all("password" not in json.loads(r["doc"]) for r in users.collect())


def test_quarantine_holds_every_invalid_request(spark, sf0001):
    q = requests.request_quarantine(spark, sf0001)
    n_invalid = (requests.signup_requests_decode(spark, sf0001).where("not valid").count()
                 + requests.proposal_requests_decode(spark, sf0001).where("not valid").count()
                 + requests.command_requests_decode(spark, sf0001).where("not valid").count())
    dels = read_table(spark, sf0001, "deletions").dropDuplicates(["request_id"])
    n_invalid += dels.where(~F.coalesce(F.col("user_id").rlike(
        r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"), F.lit(False))).count()
    assert q.count() == n_invalid
    assert q.select("log_name", "request_id").distinct().count() == q.count()


def test_users_after_signups_keep_emails_unique(spark, sf001):
    users = accounts.users_after_signups(spark, sf001)
    assert users.select("email").distinct().count() == users.count()
    assert users.select("id").distinct().count() == users.count()
    old = read_table(spark, sf001, "users")
    assert old.join(users, list(old.columns), "left_anti").count() == 0
